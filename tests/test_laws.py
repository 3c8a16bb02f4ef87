"""Test that independently computed query results reconcile wherever they overlap."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest

from duebook import Book
from duebook.plans.accounting.journal import monetary_unit_sample
from duebook.registry import QUERIES
from duebook.settings import PINNED_SETTINGS

# Use different dates from the pinned ones, which the DuckDB reference queries already cover.
SETTINGS = replace(
    PINNED_SETTINGS, run_day=date(2019, 12, 31), history_start=date(2019, 8, 1)
)


@pytest.fixture
def result(spark, messy_book):
    return lambda query_name: QUERIES[query_name](spark, messy_book, SETTINGS).collect()


def test_daily_monthly_and_per_contract_arrears_reconcile_at_month_end(result):
    totals = Counter()
    for row in result("month_end_delinquency"):
        totals[row.month_end] += row.overdue_amount
    assert len(totals) == 5

    daily = {row.calendar_day: row.overdue_amount for row in result("daily_arrears")}
    assert {day: daily[day] for day in totals} == totals
    monthly = sorted(result("arrears_roll_forward"))
    assert [row.closing for row in monthly] == [totals[day] for day in sorted(totals)]
    assert all(
        row.opening == daily[row.book_month - timedelta(days=1)] for row in monthly[1:]
    )


def test_overdue_charges_and_hidden_arrears_cover_all_late_instalments(
    spark, messy_book, result
):
    instalment_types = SETTINGS.rules.instalment
    charges_df = Book(spark, messy_book, SETTINGS).charges.dropna(
        subset=["applyid", "due_day"]
    )
    n_late = sum(
        row.paytype in instalment_types
        and not row.paid_day
        and row.due_day < SETTINGS.run_day
        for row in charges_df.collect()
    )
    n_overdue = sum(
        row.paytype in instalment_types for row in result("overdue_charges")
    )
    assert 0 < n_overdue < n_late
    assert n_overdue + sum(row.n_charges for row in result("hidden_arrears")) == n_late


def test_in_scope_contracts_match_snapshot(result):
    in_scope = {
        row[:2] for row in result("contract_scope") if row.verdict == "in_scope"
    }
    assert in_scope and in_scope == {row[:2] for row in result("inhouse_snapshot")}


def test_every_snapshot_contract_has_payoff_quote(result):
    snapshot_ids = {row.applyid for row in result("inhouse_snapshot")} - {None}
    assert snapshot_ids and snapshot_ids <= {
        row.applyid for row in result("payoff_quotes")
    }


def test_monetary_unit_sample_has_one_hit_per_selection_point(spark, messy_book):
    charges_df = Book(spark, messy_book, SETTINGS).charges_with_ids
    unpaid_total = sum(
        max(row.amount or 0, 0) for row in charges_df.collect() if not row.paid_day
    )
    sample = monetary_unit_sample(charges_df, interval=7_000, first_point=123).collect()
    assert sum(row.n_hits for row in sample) == (unpaid_total - 123) // 7_000 + 1
    with pytest.raises(ValueError, match="first selection point"):
        monetary_unit_sample(charges_df, interval=7_000, first_point=7_001)
