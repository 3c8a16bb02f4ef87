"""Run configuration: the run date, portfolio rules and storage locations."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

from duebook.rules import DEFAULT_RULES, Rules
from duebook.sources.jdbc import JdbcTarget
from duebook.sources.readers import Source


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    Attributes:
        run_day: The as-of date for computed metrics.
        history_start: The start date for time series reports.
        scoring_day: The date on which contracts are scored. If None, uses the latest month end
            with a known outcome.
        training_cutoffs: Number of earlier cutoff dates used to train the default and cure
            classifiers. Each adds one labelled row per contract.
        rerun_days: Dates that a backfill recomputes even if they are already complete.
        rules: The portfolio's funders and business codes.
        excluded_codes: Contract codes to exclude. If None, reads the `excluded_codes` table.
        tables: The catalog name, path or DataFrame of each source table that is not in the data
            directory.
        loose_types: Whether sources may store dates as strings and amounts as any numeric type.
        change_feed_dir: Landing directory for ledger change files. If None, streams replay the
            stored change log.
        replay_batches: Approximate number of micro-batches used to replay new changes.
        output_dir: Directory for tables and files that persist across runs. If None, each call
            uses a new scratch directory.
        database: The catalog database that exports are loaded into. If None, uses a name derived
            from the loan book, which is stable across runs.
        target: The JDBC reporting table. If None, uses a table in an embedded database.
    """

    run_day: date = field(default_factory=date.today)
    history_start: date = date(2017, 1, 1)
    scoring_day: date | None = None
    training_cutoffs: int = 4
    rerun_days: tuple[date, ...] = ()
    rules: Rules = DEFAULT_RULES
    excluded_codes: tuple[str, ...] | None = None
    tables: Mapping[str, Source] = field(default_factory=dict)
    loose_types: bool = False
    change_feed_dir: str | None = None
    replay_batches: int = 3
    output_dir: str | None = None
    database: str | None = None
    target: JdbcTarget | None = None

    def last_month_end(self, days_ago: int = 0) -> date:
        """Return the latest month end at least `days_ago` days before the run date."""
        day_after_cutoff = self.run_day - timedelta(days=days_ago - 1)
        return day_after_cutoff.replace(day=1) - timedelta(days=1)

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse settings from TOML. Missing keys use defaults and unknown keys raise an error.

        The target's `password_env` names the environment variable that holds its password, which
        keeps secrets out of the file.
        """
        config = _lists_as_tuples(tomllib.loads(text))
        if "rules" in config:
            config["rules"] = Rules(**_lists_as_tuples(config["rules"]))
        if "target" in config:
            target = config["target"]
            if "password_env" in target:
                target["password"] = os.environ[target.pop("password_env")]
            config["target"] = JdbcTarget(**target)
        return cls(**config)


def _lists_as_tuples(config: Mapping[str, Any]) -> dict[str, Any]:
    return {
        key: tuple(item) if isinstance(item, list) else item
        for key, item in config.items()
    }


# Queries called with only a data directory use a fixed run date for reproducibility.
PINNED_SETTINGS = Settings(run_day=date(2020, 3, 15))
