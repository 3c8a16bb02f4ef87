"""Bounded-size arrays that summarise a table by hash bucket, built and queried in Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUE_BITS = 32

# A membership filter has one 8-byte entry per key, up to this limit.
_MAX_FILTER_ENTRIES = 2**21


def dense_array(df: DataFrame, size: int, value_type: str = "bigint") -> Column:
    """Build an array with each row's `value` (must be below 2**32) at index `id`, 0 elsewhere."""
    entry = F.shiftleft("id", _VALUE_BITS) + F.coalesce("value", F.lit(0))
    values = F.transform(
        "entries", lambda packed: (packed % 2**_VALUE_BITS).cast(value_type)
    )
    return (
        df.hint("shuffle_hash")
        .join(df.sparkSession.range(size), "id", "right")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(values)
        .scalar()
    )


def might_contain(value: Column, keys: DataFrame, key_col: str) -> Column:
    """Test whether `value` may be in `key_col` of the materialized table `keys`.

    There are no false negatives and few false positives. Applied before a join, this drops most
    unmatched rows ahead of the shuffle. Beyond tens of millions of keys the false positive rate
    keeps rising, which affects performance but not results.
    """
    size = min(max(keys.count(), 1), _MAX_FILTER_ENTRIES)

    def get_bucket_and_mask(key: Column) -> tuple[Column, Column]:
        shift = F.hash(key).bitwiseAND(_VALUE_BITS - 1)
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
        return F.pmod(F.xxhash64(key), F.lit(size)), mask

    bucket, mask = get_bucket_and_mask(F.col(key_col))
    bitmap = dense_array(
        keys.groupBy(bucket.alias("id")).agg(F.bit_or(mask).alias("value")), size
    )
    bucket, mask = get_bucket_and_mask(value)
    return F.get(bitmap, bucket.cast("int")).bitwiseAND(mask) != 0
