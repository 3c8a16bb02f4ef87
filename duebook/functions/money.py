"""Exact monetary arithmetic.

Amounts are decimals, so sums do not depend on row order. Spark sums high-precision decimals as heap
objects, which dominates the cost of aggregations that compute many sums over the ledger. These
aggregations sum integer cents instead, using two 64-bit accumulators per sum: one for the high bits
and one for the low bits, so even billions of maximum-value amounts do not overflow.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_CENT = Decimal("0.01")
_LOW_BITS = 30
_HIGH_UNIT = 2**_LOW_BITS * _CENT


def zero_total() -> Column:
    """Return a zero literal cast to `TOTAL_TYPE`."""
    return F.lit(0).cast(TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def add_amounts(*amounts: Column | str) -> Column:
    """Add amounts row-wise, treating nulls as 0."""
    return reduce(add, map(coalesce_zero, amounts)).cast(TOTAL_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are none."""
    if where is not None:
        amount = F.when(where, _to_column(amount))
    return coalesce_zero(F.sum(amount)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def to_cents(amount: Column | str) -> Column:
    """Convert a single amount to integer cents."""
    return (_to_column(amount) * 100).cast("long")


def sum_cents(cents: Column) -> Column:
    """Aggregate `cents` into a decimal total, returning 0 if all values are null."""
    high, low = map(F.sum, _split_high_low(cents))
    return coalesce_zero(high * _HIGH_UNIT + low * _CENT).cast(TOTAL_TYPE)


def split_column_names(*names: str) -> list[str]:
    """Return the high and low column names that `split_cents` generates for the given amounts."""
    return [f"{name}_{suffix}" for name in names for suffix in ("high", "low")]


def split_cents(amounts: Mapping[str, Column]) -> dict[str, Column]:
    """Split each amount in cents into high and low columns for multi-stage aggregation."""
    split_cols = [col for cents in amounts.values() for col in _split_high_low(cents)]
    return dict(zip(split_column_names(*amounts), split_cols))


def partial_sums(*names: str) -> list[Column]:
    """Build partial aggregates that sum each amount's high and low columns separately."""
    return [
        F.expr(f"sum({col_name}) AS {col_name}")
        for col_name in split_column_names(*names)
    ]


def final_sums(*names: str, where: str | None = None) -> list[Column]:
    """Build aggregates that sum split amounts into decimal totals; null if no row has a value.

    `where` is the name of a boolean column used to filter the rows.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""

    def build_total(name: str) -> Column:
        high, low = (
            f"sum({col_name}){filter_clause}" for col_name in split_column_names(name)
        )
        return F.expr(
            f"CAST({high} * {_HIGH_UNIT} + {low} * {_CENT} AS {TOTAL_TYPE}) AS {name}"
        )

    return [build_total(name) for name in names]


def _split_high_low(cents: Column) -> tuple[Column, Column]:
    return F.shiftright(cents, _LOW_BITS), cents.bitwiseAND(2**_LOW_BITS - 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
