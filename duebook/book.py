"""Lazy access to a lender's source tables."""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from duebook.settings import Settings
from duebook.sources import readers, schemas
from duebook.sources.ledger import normalize_schedule, filter_scheduled_instalments
from duebook.sources.scratch import scratch_path

log = logging.getLogger(__name__)


class Book:
    """Resolves source tables by name and provides output paths for jobs.

    Table locations come from `settings.tables`, falling back to `<data_dir>/<name>.parquet`.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, settings: Settings):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def source(self, name: str) -> readers.Source:
        """Resolve the location of a source table."""
        if name in self.settings.tables:
            return self.settings.tables[name]
        if self.data_dir is None:
            raise ValueError(
                f"no data folder is given and the settings do not locate {name}"
            )
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a source table with its full declared schema."""
        return self._read(readers.read_source, name, schemas.TABLES[name])

    def output_folder(self, name: str) -> str:
        """Return the output directory for a job."""
        return f"{self.output_dir}/{name}"

    @cached_property
    def output_dir(self) -> str:
        """The root output directory. Defaults to a new scratch directory if not configured."""
        if self.settings.output_dir:
            return self.settings.output_dir
        scratch_dir = scratch_path(self.spark, "output")
        log.warning("No output_dir is set, so this run writes to %s", scratch_dir)
        return scratch_dir

    @cached_property
    def short_id(self) -> str:
        """A short hash that identifies this book in table names."""
        return sha256(str(self.source("repay_schedule")).encode()).hexdigest()[:12]

    @cached_property
    def contracts(self) -> DataFrame:
        """Daily snapshots of the contract register, excluding collectors' notes."""
        return self._read(readers.read_contracts, "contracts")

    @cached_property
    def ledger(self) -> DataFrame:
        """The raw in-house ledger."""
        return self.table("repay_schedule")

    @cached_property
    def schedule(self) -> DataFrame:
        """The in-house ledger without row IDs and contract codes, which no metric needs."""
        return self._read(readers.read_schedule, "repay_schedule")

    @cached_property
    def charges(self) -> DataFrame:
        """The normalized in-house ledger."""
        return normalize_schedule(self.schedule)

    @cached_property
    def all_charges(self) -> DataFrame:
        """The union of the normalized current and legacy in-house ledgers."""
        legacy_charges = normalize_schedule(self.table("legacy_schedule"))
        return self.charges.unionByName(legacy_charges.select(self.charges.columns))

    @cached_property
    def charges_with_ids(self) -> DataFrame:
        """The normalized in-house ledger with IDs, for results that identify individual charges."""
        return normalize_schedule(self.ledger)

    @cached_property
    def instalments(self) -> DataFrame:
        """The scheduled principal, interest and balloon charges in the in-house ledger."""
        return filter_scheduled_instalments(self.charges, self.settings.rules)

    @cached_property
    def partner_plan(self) -> DataFrame:
        """The partner bank's header record for each contract."""
        return self._read(readers.read_partner_plan, "partner_plan")

    @cached_property
    def partner_terms(self) -> DataFrame:
        """The partner bank's balances per contract and term."""
        return self._read(readers.read_partner_terms, "partner_terms")

    @cached_property
    def partner_charges(self) -> DataFrame:
        """The partner bank's terms as normalized charges, with no result flag or billing month."""
        return normalize_schedule(
            self.table("partner_schedule").to(self.schedule.schema)
        )

    @cached_property
    def excluded_codes(self) -> DataFrame | Sequence[str]:
        """The contract codes to exclude from snapshots."""
        if self.settings.excluded_codes is None:
            return self.table("excluded_codes")
        return self.settings.excluded_codes

    def _read(self, reader: Callable[..., DataFrame], name: str, *args) -> DataFrame:
        return reader(
            self.spark, self.source(name), *args, loose=self.settings.loose_types
        )
