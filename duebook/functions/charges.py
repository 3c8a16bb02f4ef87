"""Row-level predicates for normalized charges (see `duebook.sources.ledger`)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.rules import Rules


def has_type(paytypes: Sequence[int]) -> Column:
    """Whether the charge has one of the given payment types."""
    in_list = ", ".join(f"{paytype:d}" for paytype in paytypes)
    return F.expr(f"paytype IN ({in_list})" if in_list else "false")


def in_regular_term() -> Column:
    """Whether the charge belongs to a regular term; `seqno` <= 0 denotes one-off items."""
    return F.col("seqno") > 0


def is_paid() -> Column:
    """Whether the ledger records a payment, even one made after the run day."""
    return F.isnotnull("paid_time")


def is_unpaid() -> Column:
    """Whether the ledger records no payment."""
    return F.isnull("paid_time")


def is_upcoming(run_day: date) -> Column:
    """Whether the charge is due on or after the run day."""
    return F.col("due_day") >= run_day


def is_billed(run_day: date, month_col: str = "repaymonth") -> Column:
    """Whether the charge's billing month has started. Months are compared as strings."""
    return F.col(month_col) <= f"{run_day:%Y%m}"


def is_matured(run_day: date) -> Column:
    """Whether the charge was due before the run day and has been billed."""
    return (F.col("due_day") < run_day) & is_billed(run_day)


def is_past_due(run_day: date) -> Column:
    """Whether the charge makes its term overdue. Term waivers are not checked here."""
    return is_unpaid() & in_regular_term() & is_matured(run_day)


def is_waiver(rules: Rules) -> Column:
    """Whether the charge is a waived penalty, which excludes its entire term from arrears."""
    is_waived = has_type(rules.penalty) & (F.col("resultflg") == rules.waived_flag)
    return F.coalesce(is_waived, F.lit(False))


def is_owed_penalty(rules: Rules) -> Column:
    """Whether the charge is an unpaid penalty known to be neither waived nor cancelled."""
    is_active = ~F.col("resultflg").isin(rules.waived_flag, rules.cancelled_flag)
    return F.coalesce(has_type(rules.penalty) & is_unpaid() & is_active, F.lit(False))


def is_released_penalty(rules: Rules) -> Column:
    """Whether the charge is a penalty known to be waived or cancelled."""
    is_released = F.col("resultflg").isin(rules.waived_flag, rules.cancelled_flag)
    return F.coalesce(has_type(rules.penalty) & is_released, F.lit(False))


def is_repaid_capital(rules: Rules) -> Column:
    """Whether this is a paid principal or balloon charge, which marks its term as repaid."""
    return has_type(rules.capital) & is_paid()


def is_open_on(day: Column | date) -> Column:
    """Whether the charge was still unpaid at the end of the given day."""
    return F.isnull("paid_day") | (F.col("paid_day") > day)


def first_day_exceeding_dpd(days_past_due: int) -> Column:
    """Return the first date the charge is more than `days_past_due` days overdue; null if never."""
    day = F.date_add("due_day", days_past_due + 1)
    return F.when(is_open_on(day), day)
