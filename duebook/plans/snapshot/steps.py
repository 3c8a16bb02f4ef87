"""Queries for the snapshot's intermediate results, used to trace a measure to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from duebook.book import Book
from duebook.operators import keys
from duebook.plans.snapshot import combined, inhouse, partner, parts, scope
from duebook.settings import PINNED_SETTINGS, Settings


def read_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Read the contract register as used by the snapshot."""
    return Book(spark, data_dir, settings).contracts


def read_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Read the in-house ledger as used by the snapshot."""
    return Book(spark, data_dir, settings).schedule


def read_partner_plan(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Read the partner bank's headers as used by the snapshot."""
    return Book(spark, data_dir, settings).partner_plan


def read_partner_terms(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Read the partner bank's terms as used by the snapshot."""
    return Book(spark, data_dir, settings).partner_terms


def normalize_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return every charge with its due date, payment date and payment time."""
    return Book(spark, data_dir, settings).charges


def open_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return contract register rows that are open on the run day."""
    return scope.filter_open_contracts(
        read_contracts(spark, data_dir, settings), settings.run_day
    )


def for_funders(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return contract register rows for the portfolio's funders, across all days."""
    return scope.filter_by_funders(
        read_contracts(spark, data_dir, settings), settings.rules.funders
    )


def exclude_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return contract register rows whose code is neither null nor excluded, across all days."""
    book = Book(spark, data_dir, settings)
    return scope.exclude_contracts(book.contracts, book.excluded_codes)


def matured_charges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return charges that have fallen due and been billed."""
    return parts.matured_charges(
        Book(spark, data_dir, settings).charges, settings.run_day
    )


def past_due_charges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return unpaid matured charges in regular terms, before waivers are applied."""
    return parts.past_due_charges(
        Book(spark, data_dir, settings).charges, settings.run_day
    )


def drop_waived_terms(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the past-due charges that remain after waivers are applied."""
    charges = Book(spark, data_dir, settings).charges
    past_due = parts.past_due_charges(charges, settings.run_day)
    return parts.drop_waived_terms(past_due, charges, settings.rules)


def repaid_capital_charges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return paid principal and balloon charges."""
    return parts.repaid_capital_charges(
        Book(spark, data_dir, settings).charges, settings.rules
    )


def contract_charges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Left join in-scope contracts to their charges; a contract with no charges appears once."""
    book = Book(spark, data_dir, settings)
    in_scope = scope.get_in_scope_contracts(
        book.contracts, [settings.run_day], settings.rules, book.excluded_codes
    )
    return parts.contract_charges(in_scope.drop("dt"), book.charges)


def contract_matured_charges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the matured charges of all open contracts."""
    book = Book(spark, data_dir, settings)
    return parts.contract_matured_charges(
        book.contracts, book.charges, settings.run_day
    )


def days_past_due(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each overdue contract's first overdue term, with its due date and days past due."""
    charges = Book(spark, data_dir, settings).charges
    arrears = parts.arrears_summary(charges, settings.run_day, settings.rules)
    term_dates = parts.term_due_dates(charges, settings.run_day)
    return parts.days_past_due(arrears.select("applyid", "dueseqno"), term_dates)


def attach_measures(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the joined in-house measures, before nulls are filled with 0."""
    book = Book(spark, data_dir, settings)
    run_day, rules = settings.run_day, settings.rules
    return parts.attach_measures(
        parts.contract_balances(
            book.contracts, book.charges, run_day, rules, book.excluded_codes
        ),
        parts.receivables_to_date(book.contracts, book.charges, run_day, rules),
        parts.arrears_summary(book.charges, run_day, rules),
        parts.repaid_terms(book.charges, rules),
    )


def inhouse_defaults(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the in-house snapshot from its components, with default values applied."""
    return inhouse.inhouse_defaults(attach_measures(spark, data_dir, settings))


def partner_arrears(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the overdue amounts and penalty reported in each partner header."""
    return partner.partner_arrears(read_partner_plan(spark, data_dir, settings))


def match_partner_plan(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Join header and term measures for the partner contracts that have both."""
    book = Book(spark, data_dir, settings)
    rollup = partner.partner_rollup(
        book.partner_terms, settings.run_day, settings.rules
    )
    return partner.match_partner_plan(
        rollup, partner.partner_arrears(book.partner_plan)
    )


def align_partner(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Conform all partner contracts to the snapshot schema, without applying code exclusions."""
    return partner.align_partner(match_partner_plan(spark, data_dir, settings))


def combine_portfolios(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Union the in-house and partner rows, with a `branch` column identifying the source."""
    return combined.build_book_snapshot(
        Book(spark, data_dir, settings), with_branch=True
    )


def key_violations(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the snapshot's null or duplicate ids, with their row counts."""
    return keys.key_violations(
        combined.get_snapshot_keys(Book(spark, data_dir, settings))
    )
