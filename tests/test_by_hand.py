"""Test accounting and history queries against hand-calculated results on a small dataset."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from duebook.registry import QUERIES
from duebook.settings import PINNED_SETTINGS
from tests.books import parse_rows, write_book
from tests.support import assert_same_rows

SETTINGS = replace(PINNED_SETTINGS, history_start=date(2019, 12, 1))
DEC = date(2019, 12, 1)
JAN = date(2020, 1, 1)
FEB = date(2020, 2, 1)

# Contract 1 pays its second term before its first. Contract 2 defaults on 2019-12-10.
LEDGER = """
    chargeid applyid seqno paytype amount repaydate  realpaiddate
    1        1       1     12      100    2019-12-10 2020-02-05
    2        1       2     12      150    2020-01-10 2020-01-10
    3        1       2     13      31     2020-01-10 2020-01-10
    4        1       3     12      50     2020-02-10 2020-01-10
    5        2       1     12      400    2019-09-10 2020-01-20
    6        2       2     12      600    2019-10-10 -
"""
REGISTER = """
    applyid applycd dt         closedate  fininstid
    1       A       2019-12-31 -          4
    1       A       2020-01-31 -          5
    1       A       2020-01-31 -          4
    1       A       2020-02-29 -          5
    1       A       2020-03-15 -          4
    2       B       2020-03-15 2019-12-20 6
    2       B       2020-03-15 2019-12-31 -
"""
PARTNER_SCHEDULE = """
    applyid seqno paytype amount repaydate  realpaiddate
    1       1     12      70     2019-12-01 -
    2       1     12      10     2019-12-01 2019-12-31
    2       2     13      20     2020-01-05 2020-03-16
    2       3     12      -5     2019-01-01 -
"""


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    raw_data = {
        "repay_schedule": LEDGER,
        "contracts": REGISTER,
        "partner_schedule": PARTNER_SCHEDULE,
    }
    tables = {name: parse_rows(name, text) for name, text in raw_data.items()}
    data_dir = write_book(tmp_path_factory.mktemp("by_hand"), **tables)
    return lambda query_name: QUERIES[query_name](spark, data_dir, SETTINGS)


def test_payments_are_allocated_to_oldest_due_date_first(result):
    first_paid_at = datetime(2020, 1, 10)
    second_paid_at = datetime(2020, 2, 5)
    expected = [
        (1, first_paid_at, date(2019, 12, 10), 100, 31),
        (1, first_paid_at, date(2020, 1, 10), 131, 0),
        (1, second_paid_at, date(2020, 1, 10), 50, 26),
        (1, second_paid_at, date(2020, 2, 10), 50, -5),
        (2, datetime(2020, 1, 20), date(2019, 9, 10), 400, 132),
    ]
    assert_same_rows(result("oldest_first_allocation").collect(), expected)


def test_running_balance_orders_same_day_debits_before_credits(result):
    journal_df = (
        result("running_balance")
        .where("applyid = 1")
        .select("side", "chargeid", "balance")
    )
    debits = [("debit", 1, 100), ("debit", 2, 250), ("debit", 3, 281), ("debit", 4, 0)]
    credits = [
        ("credit", 2, 131),
        ("credit", 3, 100),
        ("credit", 4, 50),
        ("credit", 1, -50),
    ]
    assert_same_rows(journal_df.collect(), debits + credits)


def test_interest_accrues_daily(result):
    assert_same_rows(
        result("interest_accrual").collect(), [(DEC, 1, 21.0, 0), (JAN, 1, 10.0, 31)]
    )


def test_principal_rolls_forward(result):
    expected = [
        (DEC, 1000, 300, 0, 0, 0, 1300),
        (JAN, 1300, 0, 50, 150, 400, 700),
        (FEB, 700, 0, 0, 0, 100, 600),
    ]
    assert_same_rows(result("principal_roll_forward").collect(), expected)


def test_roll_rates_track_delinquency_bucket_transitions(result):
    expected = [
        (date(2019, 12, 31), "1-30", "31-60", 1, 1.0),
        (date(2019, 12, 31), "91+", "91+", 1, 1.0),
        (date(2020, 1, 31), "31-60", "settled", 1, 1.0),
        (date(2020, 1, 31), "91+", "91+", 1, 1.0),
    ]
    assert_same_rows(result("roll_rates").collect(), expected)


def test_recoveries_accumulate_from_default_month(result):
    expected = [
        (DEC, 0, 1, 1000, 0, 0.0),
        (DEC, 1, 1, 1000, 400, 0.4),
        (DEC, 2, 1, 1000, 400, 0.4),
    ]
    assert_same_rows(result("recovery_curves").collect(), expected)


def test_payment_history_counts_overdue_terms_at_each_month_end(result):
    expected = [(1, "/" * 21 + "11C", 2, 1), (2, "/" * 18 + "122211", 6, 2)]
    assert_same_rows(result("payment_history_profile").collect(), expected)


def test_reverting_to_earlier_values_creates_new_contract_version(result):
    leap_day = date(2020, 2, 29)
    run_day = date(2020, 3, 15)
    expected = [
        (1, 1, "A", None, 4, date(2019, 12, 31), leap_day, 2),
        (1, 2, "A", None, 5, leap_day, run_day, 1),
        (1, 3, "A", None, 4, run_day, None, 1),
        (2, 1, "B", date(2019, 12, 20), 6, run_day, None, 1),
    ]
    assert_same_rows(result("contract_versions").collect(), expected)


def test_balance_outstanding_on_close_date_is_written_off(result):
    expected = [
        ("inhouse", 2, 6, date(2019, 12, 31), 112, 1000, 0, 400, 600),
        ("partner", 2, 6, date(2019, 12, 31), 0, 0, 20, 0, 20),
    ]
    assert_same_rows(result("write_offs").collect(), expected)


def test_payoff_covers_all_unpaid_charges_except_waived_penalties(spark, tmp_path):
    ledger_text = """
        applyid paytype amount resultflg repaydate  realpaiddate repaymonth
        1       12      1000   0         2020-04-05 -            202004
        1       13      30     1         2020-02-05 2020-02-05   202002
        1       13      40     2         2020-03-05 -            202003
        1       13      31     0         2020-04-05 -            202004  # 10 of 31 days earned
        1       13      20     0         2020-05-05 -            202005
        1       16      1      0         2020-03-01 -            202006  # not billed yet
        1       16      2      -         2020-04-01 -            202004
        1       16      500    6         2020-03-01 -            202003
        1       16      500    8         2020-03-01 -            202003
        1       9       4      0         2020-04-01 -            202004
        1       19      8      0         2020-03-01 -            202003
        1       -       16     0         -          -            -
    """
    charges = parse_rows("repay_schedule", ledger_text)
    data_dir = write_book(
        tmp_path,
        contracts=[
            {"applyid": applyid, "dt": SETTINGS.run_day} for applyid in (1, 2, 3)
        ],
        repay_schedule=charges,
        legacy_schedule=parse_rows(
            "legacy_schedule", "applyid paytype amount\n2 14 700"
        ),
    )
    expected = [
        (1, 1000, 40, 3, 4, 24, 10, 1081, 41),
        (2, 700, 0, 0, 0, 0, 0, 700, 0),
        (3, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    quotes = sorted(QUERIES["payoff_quotes"](spark, data_dir).collect())
    assert quotes == expected
    unpaid_total = sum(row["amount"] for row in charges if not row["realpaiddate"])
    assert quotes[0].payoff + quotes[0].interest_saved == unpaid_total - 2 * 500
