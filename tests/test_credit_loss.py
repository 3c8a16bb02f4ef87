"""Test expected credit loss with hand-calculated examples and invariants on full datasets."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from duebook.plans.models import credit_loss, queries
from duebook.plans.models.transitions import STATES, RollModel
from duebook.settings import PINNED_SETTINGS
from duebook.sources.schemas import DAY, ID, NUMBER, SUM, TEXT, columns
from tests.books import parse_rows, write_book
from tests.support import create_dataframe

MONTH_END = date(2020, 2, 29)


def table(spark, schema, text):
    return create_dataframe(
        spark, schema, parse_rows(schema, " ".join(schema.names) + text)
    )


def test_provisions_match_hand_calculated_values(spark):
    contracts_df = table(
        spark,
        columns(branch=TEXT, applyid=ID),
        """
        inhouse 1
        inhouse 2
        inhouse 2
        inhouse 4
        partner 1
        partner 3  # nothing outstanding
        """,
    )
    term_schema = columns(
        branch=TEXT, applyid=ID, seqno=NUMBER, due_day=DAY, open_since=DAY
    )
    cash_flows_df = table(
        spark,
        columns(term_schema, cash=SUM, capital=SUM, outstanding=SUM),
        """
        inhouse 1 1 2020-04-10 2020-04-10 100 100 100
        inhouse 1 2 2021-10-10 2021-10-10 100 100 100
        inhouse 2 1 2020-01-15 2020-01-15 0   0   0
        inhouse 2 2 2021-10-10 2021-10-10 121 100 121
        inhouse 4 1 2019-12-15 2019-12-15 0   0   0
        inhouse 4 2 2040-02-10 2040-02-10 100 100 100  # twenty years to run
        partner 1 1 2019-11-30 2019-11-30 125 100 125
        partner 3 1 2019-11-30 -          125 100 0
        """,
    )
    transitions = {("current", "current"): 9, ("current", "91+"): 1}
    transitions |= {("31-60", "31-60"): 4, ("31-60", "91+"): 1}
    transitions |= {("61-90", "61-90"): 99, ("61-90", "91+"): 1}
    model = RollModel(
        np.array([[transitions.get((a, b), 0) for b in STATES] for a in STATES])
    )
    result_df = credit_loss.expected_credit_loss(
        contracts_df, cash_flows_df, model, [0.1, 0.5], MONTH_END
    )

    expected = {
        ("inhouse", 1): (1, 200, ((1 - 0.9**6) + (1 - 0.9**12)) / 2, 0.4),
        ("inhouse", 2): (2, 17.99, 1 - 0.8**24, 0.9 - 0.5 / 1.1),
        ("inhouse", 4): (2, 100, 1 - 0.99**244, 0.4),
        ("partner", 1): (3, 125, 1, 0.9 - 0.5 / 1.25),
    }
    rows_by_key = {(row.branch, row.applyid): row for row in result_df.collect()}
    assert rows_by_key.keys() == expected.keys()
    for key, (stage, *factors) in expected.items():
        row = rows_by_key[key]
        assert row.stage == stage
        actual = [float(row.exposure), row.default_chance, row.loss_given_default]
        assert actual == pytest.approx(factors)
        assert float(row.expected_loss) == pytest.approx(np.prod(factors), abs=0.005)


def test_recent_cohorts_do_not_dilute_later_recovery_rates(spark):
    curves_df = table(
        spark,
        columns(default_month=DAY, months_since=NUMBER, exposure=SUM, recovered=SUM),
        """
        2020-01-01 0 100 10
        2020-01-01 1 100 60
        2020-02-01 0 300 70
        2017-01-01 30 50 5
        """,
    )
    assert credit_loss.compute_monthly_recovery_rates(curves_df) == pytest.approx(
        [0.2, 0.5, *[0] * 28, 0.1]
    )


def test_staging_ignores_overdue_fees_and_falls_back_to_earlier_register_snapshot(
    spark, tmp_path
):
    ledger_text = """
        applyid seqno paytype amount repaydate  realpaiddate repaymonth
        1       1     12      500    2019-09-10 2019-09-10   201909
        1       1     9       5      2019-09-10 -            201909
        1       2     12      500    2020-03-10 -            202003
        2       1     12      500    2019-09-10 2020-03-01   201909
    """
    register_text = "applyid applycd dt fininstid\n1 A 2020-02-27 4\n2 B 2020-02-27 4"
    tables = {"contracts": register_text, "repay_schedule": ledger_text}
    data_dir = write_book(
        tmp_path, **{name: parse_rows(name, text) for name, text in tables.items()}
    )
    provisions_df = queries.expected_credit_loss(spark, data_dir).select(
        "applyid", "overduedays", "stage"
    )
    assert sorted(provisions_df.collect()) == [(1, 0, 1), (2, 172, 3)]
    with pytest.raises(ValueError, match="no copy on or before 2020-01-31"):
        queries.expected_credit_loss(
            spark, data_dir, replace(PINNED_SETTINGS, run_day=date(2020, 2, 28))
        )


def get_validated_provisions(spark, data_dir):
    rows = queries.expected_credit_loss(spark, str(data_dir)).collect()
    assert len({(row.branch, row.applyid) for row in rows}) == len(rows)
    for row in rows:
        assert 0 <= row.expected_loss <= row.exposure <= row.outstanding
        assert 0 <= row.default_chance <= 1 and 0 <= row.loss_given_default <= 1
    return rows


def test_coverage_ratio_increases_with_stage_in_both_branches(spark, data_root):
    rows = get_validated_provisions(spark, data_root / "sf0.01")
    for branch in ("inhouse", "partner"):
        stages = [
            [r for r in rows if (r.branch, r.stage) == (branch, n)] for n in (1, 2, 3)
        ]
        coverage = [
            sum(r.expected_loss for r in s) / sum(r.exposure for r in s) for s in stages
        ]
        assert 0 < coverage[0] < coverage[1] < coverage[2] < 1


def test_provisions_stay_within_bounds_on_messy_and_empty_data(
    spark, messy_book, empty_book
):
    assert get_validated_provisions(spark, messy_book)
    assert not get_validated_provisions(spark, empty_book)
