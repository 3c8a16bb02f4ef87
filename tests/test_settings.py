"""Test settings file parsing and the CLI."""

from datetime import date

import pytest

from duebook import Rules, Settings, cli
from tests import worked_example
from tests.books import write_book
from tests.support import assert_same_rows

# The URL and credentials are dummy test values.
SETTINGS_TOML = """
run_day = 2021-06-01
excluded_codes = ["A"]

[rules]
interest = [13]

[target]
url = "jdbc:mysql://reports.example.com/loans"
table = "delinquency"
user = "nightly"
password_env = "TEST_TARGET_PASSWORD"
options = { batchsize = 500 }
"""


def test_settings_file_overrides_only_specified_keys(monkeypatch):
    monkeypatch.setenv("TEST_TARGET_PASSWORD", "made-up")
    settings = Settings.from_toml(SETTINGS_TOML)
    assert (settings.run_day, settings.excluded_codes) == (date(2021, 6, 1), ("A",))
    assert settings.rules == Rules(interest=(13,))
    assert settings.target.dialect == "mysql"
    credentials = {"user": "nightly", "password": "made-up"}
    assert settings.target.properties == {"batchsize": "500", **credentials}
    assert "made-up" not in repr(settings)


def test_run_day_is_today_by_default():
    assert date.today() <= Settings.from_toml("").run_day <= date.today()


def test_unknown_setting_raises_error():
    with pytest.raises(TypeError, match="founders"):
        Settings.from_toml("[rules]\nfounders = [1]")


@pytest.mark.parametrize(
    ("run_day", "days_ago", "month_end"),
    [
        (date(2020, 3, 15), 0, date(2020, 2, 29)),
        (date(2020, 3, 31), 0, date(2020, 3, 31)),
        (date(2020, 3, 15), 90, date(2019, 11, 30)),
        (date(2020, 3, 29), 30, date(2020, 1, 31)),
        (date(2020, 3, 30), 30, date(2020, 2, 29)),
    ],
)
def test_last_month_end(run_day, days_ago, month_end):
    assert Settings(run_day).last_month_end(days_ago) == month_end


def test_cli_saves_query_result(spark, tmp_path):
    data_dir = write_book(tmp_path / "book", **worked_example.TABLES)
    output_dir = str(tmp_path / "result")
    (settings_path := tmp_path / "settings.toml").write_text("run_day = 1999-01-01")
    options = [
        "--data",
        data_dir,
        "--settings",
        str(settings_path),
        "--run-day",
        "2020-03-15",
    ]
    cli.run(
        spark,
        cli.parse_arguments(["delinquency_snapshot", *options, "--save", output_dir]),
    )
    assert_same_rows(
        spark.read.parquet(output_dir).collect(), worked_example.SNAPSHOT_ROWS
    )
