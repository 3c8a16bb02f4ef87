"""Command-line interface for running a query or job by name."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from duebook.registry import QUERIES
from duebook.settings import Settings
from duebook.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    with SparkSession.builder.appName(f"duebook {args.query}").getOrCreate() as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query and either write its result as Parquet or show the first rows."""
    with scratch_scope(spark):
        result = QUERIES[args.query](spark, args.data, _build_settings(args))
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. `--help` lists every query."""
    query_help = "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="duebook",
        description="Loan and lease delinquency analytics on Apache Spark.",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of those listed below"
    )
    parser.add_argument(
        "--data", help="the folder that holds <table>.parquet for each source"
    )
    parser.add_argument(
        "--settings", type=Path, help="a TOML file with the run's settings"
    )
    parser.add_argument(
        "--run-day",
        type=date.fromisoformat,
        help="yyyy-mm-dd; default: the settings', or today",
    )
    parser.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )
    return parser.parse_args(argv)


def _build_settings(args: argparse.Namespace) -> Settings:
    toml_text = args.settings.read_text(encoding="utf-8") if args.settings else ""
    settings = Settings.from_toml(toml_text)
    return replace(settings, run_day=args.run_day or settings.run_day)
