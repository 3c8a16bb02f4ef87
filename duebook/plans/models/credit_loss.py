"""Month-end expected credit loss (ECL) provision under the three-stage IFRS 9 model.

A contract's ECL is the present value of its expected cash shortfall:

    loss given default x sum over its open terms of (discounted cash flow x default probability)

A term is lost if the contract defaults before it is paid. Stage 1 (at most 30 days overdue) uses
12-month default probabilities, stage 2 (31 to 90 days) uses lifetime ones, and stage 3 is already
in default. Days overdue are measured from the oldest open instalment, both here and in the
estimated rates, so an unpaid fee never triggers a default. The rates are estimated from the
in-house ledger and applied to both the in-house and partner books.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.book import Book
from duebook.functions.aging import (
    DELINQUENCY_THRESHOLD_DAYS,
    DEFAULT_THRESHOLD_DAYS,
    aging_bucket,
)
from duebook.functions.charges import has_type, is_open_on
from duebook.functions.dates import calendar_months_between
from duebook.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    add_amounts,
    safe_divide,
    to_cents,
    total,
    sum_cents,
)
from duebook.plans.accounting.yields import implied_rate
from duebook.plans.history.cohorts import recovery_curves
from duebook.plans.history.month_ends import roll_rates
from duebook.plans.models.transitions import STATES, RollModel
from duebook.plans.snapshot.combined import get_snapshot_keys
from duebook.plans.snapshot.layout import INHOUSE, PARTNER
from duebook.rules import Rules

STAGE_1_MONTHS = 12
# Maximum number of month ends after its due month for a missed term to exceed 90 days overdue.
MONTHS_TO_DEFAULT = 4


def compute_book_credit_loss(book: Book, month_end: date) -> DataFrame:
    """Estimate rates from the book's history up to `month_end`, and compute each contract's ECL.

    Covers the contracts in the snapshot, based on the latest register copy on or before the month
    end. In-house payments after the month end are ignored. Partner balances have no payment dates
    and are used as is.
    """
    history_start = book.settings.history_start
    rules = book.settings.rules
    (register_day,) = (
        book.contracts.where(F.col("dt") <= month_end).agg(F.max("dt")).first()
    )
    if register_day is None and not book.instalments.isEmpty():
        raise ValueError(f"the contract register has no copy on or before {month_end}")
    return expected_credit_loss(
        get_snapshot_keys(book, register_day or month_end),
        build_term_cash_flows(book.instalments, book.partner_terms, month_end, rules),
        RollModel.fit(roll_rates(book.instalments, history_start, month_end)),
        compute_monthly_recovery_rates(
            recovery_curves(book.instalments, history_start, month_end, rules)
        ),
        month_end,
    )


def expected_credit_loss(
    contracts: DataFrame,
    cash_flows: DataFrame,
    roll_model: RollModel,
    recovery_rates: Sequence[float],
    month_end: date,
) -> DataFrame:
    """Compute the ECL for each `branch` and `applyid` in `contracts` with an outstanding balance.

    `exposure` is the outstanding cash discounted at the contract's implied rate, and
    `expected_loss` is the product of `exposure`, `default_chance` and `loss_given_default`.
    """
    days_overdue = F.col("overduedays")
    join_keys = ["branch", "applyid"]
    stage = (
        F.when(days_overdue > DEFAULT_THRESHOLD_DAYS, 3)
        .when(days_overdue > DELINQUENCY_THRESHOLD_DAYS, 2)
        .otherwise(1)
    )
    default_curves = roll_model.whole_curves()

    def discount(amount: Column, months: Column) -> Column:
        return amount * F.pow(1 + F.col("monthly_rate"), -months)

    def present_value(term: Column) -> Column:
        return discount(term["outstanding"], term["months_out"])

    def probability_weighted_exposure(term: Column) -> Column:
        # Each curve is flat beyond its last month, so that value applies to all later months.
        horizon = F.when(F.col("stage") == 1, STAGE_1_MONTHS).otherwise(
            default_curves.shape[1] - 1
        )
        months = F.least(term["months_out"] + MONTHS_TO_DEFAULT, horizon)
        probabilities = [
            F.when(
                aging_bucket(days_overdue) == state,
                _double_array_literal(curve)[months],
            )
            for state, curve in zip(STATES, default_curves)
        ]
        return present_value(term) * F.coalesce(*probabilities)

    discounted_recovery = _array_sum(
        F.transform(_double_array_literal(recovery_rates), discount)
    )
    exposure = _array_sum(F.transform("terms", present_value))
    loss_components = {
        "exposure": exposure.cast(TOTAL_TYPE),
        "default_chance": coalesce_zero(
            safe_divide(
                _array_sum(F.transform("terms", probability_weighted_exposure)),
                exposure,
            )
        ),
        "loss_given_default": F.least(
            F.greatest(1 - discounted_recovery, F.lit(0.0)), F.lit(1.0)
        ),
    }
    expected_loss = (
        F.col("exposure") * F.col("default_chance") * F.col("loss_given_default")
    )
    return (
        _build_contract_schedules(cash_flows, month_end)
        .join(contracts.select(join_keys).distinct(), join_keys, "left_semi")
        .withColumn("stage", stage)
        .withColumns(loss_components)
        .select(
            F.lit(month_end).alias("month_end"),
            *join_keys,
            "overduedays",
            "stage",
            "outstanding",
            "monthly_rate",
            *loss_components,
            expected_loss.cast(TOTAL_TYPE).alias("expected_loss"),
        )
    )


def build_term_cash_flows(
    instalments: DataFrame, partner_terms: DataFrame, month_end: date, rules: Rules
) -> DataFrame:
    """Return the scheduled `cash`, `capital` and `outstanding` amount per term in both books.

    For an open term, `open_since` is the due date from which days overdue are counted.
    """
    cents = to_cents("amount")
    inhouse_flows = instalments.select(
        F.lit(INHOUSE).alias("branch"),
        "applyid",
        "seqno",
        "due_day",
        F.when(is_open_on(month_end), F.col("due_day")).alias("open_since"),
        cents.alias("cash"),
        F.when(has_type(rules.capital), cents).alias("capital"),
        F.when(is_open_on(month_end), cents).alias("outstanding"),
    )
    amount_owed = add_amounts("termnomprin", "termnomint", "termovdprin", "termovdint")
    is_settled = F.col("status").eqNullSafe(rules.settled_status)
    partner_flows = partner_terms.where(F.col("termno") > 0).select(
        F.lit(PARTNER).alias("branch"),
        "applyid",
        F.col("termno").alias("seqno"),
        F.col("termenddate").alias("due_day"),
        F.when(~is_settled & (amount_owed > 0), F.col("termenddate")).alias(
            "open_since"
        ),
        to_cents(add_amounts(amount_owed, "paidprinbal", "paidintbal")).alias("cash"),
        to_cents(add_amounts("termnomprin", "termovdprin", "paidprinbal")).alias(
            "capital"
        ),
        F.when(~is_settled, to_cents(amount_owed)).alias("outstanding"),
    )
    amount_totals = [
        sum_cents(F.col(name)).alias(name)
        for name in ("cash", "capital", "outstanding")
    ]
    return (
        inhouse_flows.unionByName(partner_flows)
        .groupBy("branch", "applyid", "seqno")
        .agg(
            F.min("due_day").alias("due_day"),
            F.min("open_since").alias("open_since"),
            *amount_totals,
        )
    )


def compute_monthly_recovery_rates(curves: DataFrame) -> list[float]:
    """Return the share of defaulted capital recovered in each month, from 0 to the last observed.

    Each month's rate pools the cohorts that are old enough to have reached that month.
    """
    previous_recovered = F.lag("recovered").over(
        Window.partitionBy("default_month").orderBy("months_since")
    )
    pooled_rates = (
        curves.where(F.col("exposure") > 0)
        .withColumn("received", F.col("recovered") - coalesce_zero(previous_recovered))
        .groupBy("months_since")
        .agg(safe_divide(F.sum("received"), F.sum("exposure")))
    )
    rates_by_month = dict(pooled_rates.collect())
    return [
        rates_by_month.get(month, 0.0)
        for month in range(max(rates_by_month, default=0) + 1)
    ]


def _build_contract_schedules(cash_flows: DataFrame, month_end: date) -> DataFrame:
    """Return the `terms` and implied monthly rate of each contract with an outstanding balance."""
    outstanding = F.greatest("outstanding", F.lit(0))
    term = F.struct(
        "seqno",
        F.col("cash").cast("double").alias("cash"),
        outstanding.cast("double").alias("outstanding"),
        F.greatest(
            calendar_months_between("due_day", F.lit(month_end)), F.lit(0)
        ).alias("months_out"),
    )
    rate = F.when(F.col("financed") > 0, implied_rate("terms", "financed", "repayable"))
    is_inflow = F.col("cash") > 0
    days_overdue = F.greatest(
        F.datediff(F.lit(month_end), F.min("open_since")), F.lit(0)
    )
    return (
        cash_flows.groupBy("branch", "applyid")
        .agg(
            days_overdue.alias("overduedays"),
            total("capital", is_inflow).alias("financed"),
            total("cash", is_inflow).alias("repayable"),
            total(outstanding, is_inflow).alias("outstanding"),
            F.sort_array(F.collect_list(F.when(is_inflow, term))).alias("terms"),
        )
        .where(F.col("outstanding") > 0)
        .withColumn("monthly_rate", coalesce_zero(rate))
    )


def _double_array_literal(values: Sequence[float]) -> Column:
    """Build an array literal from a single string to avoid one JVM call per value."""
    return F.split(F.lit(",".join(repr(float(x)) for x in values)), ",").cast(
        "array<double>"
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
