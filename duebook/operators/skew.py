"""Joins and splits for skewed tables, where one hot key may hold a large share of all rows.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
That excludes joins against an aggregate, which make up nearly all lookups in this library.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.tasks import estimate_task_count

# Config key and default for the row count up to which a key is never considered hot.
HOT_KEY_ROWS_SETTING = "spark.duebook.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

# Using more salt buckets than partitions evens out hash collisions between buckets.
_SALT_BUCKETS_PER_PARTITION = 4

_TINY_TABLE_BYTES = 2**20
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed or null, to `lookup`, which has few rows per key.

    If either side is small enough for Spark to broadcast, this is a plain join. Otherwise each
    hot key is salted to distribute its rows across tasks, and only that key's lookup rows are
    replicated to each salt bucket.

    Args:
        spread_by: Narrow columns that distinguish the rows of a hot key, used to derive the salt.
            If omitted, the salt comes from the input partition id, which blocks filter pushdown.
        key_counts: Precomputed `keys` with their `count` in `df`. Passing them saves a scan.
        wide: Whether the lookup rows are memory-intensive to sort. If so, the join uses more tasks
            than the session's shuffle partitions when the lookup's source size requires it.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"a lookup join is one of {', '.join(_LOOKUP_JOIN_TYPES)}, not {how}"
        )
    if is_broadcastable(df) or is_broadcastable(lookup):
        return df.join(lookup, list(keys), how)

    # Cast keys to a common type, since equal numbers of different types hash differently.
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in key_schema
    }
    df, lookup = df.withColumns(key_casts), lookup.withColumns(key_casts)
    counts = (
        df.groupBy(*keys).count()
        if key_counts is None
        else key_counts.withColumns(key_casts)
    )
    hot_keys = F.broadcast(_find_hot_keys(counts, keys))

    # Unlike a random salt, both salt sources are stable across task retries.
    row_salt = F.pmod(
        F.xxhash64(*(spread_by or [F.spark_partition_id()])), F.col("_slices")
    )
    all_salts = F.explode_outer(F.sequence(F.lit(0), F.col("_slices") - 1))
    salted_df, replicated_lookup = (
        side.join(hot_keys, F.xxhash64(*keys) == F.col("_key_hash"), "left")
        .select(*side.columns, salt.alias("_slice"))
        .fillna({"_slice": 0})
        for side, salt in ((df, row_salt), (lookup, all_salts))
    )
    salted_keys = [*keys, "_slice"]
    if wide and (n_tasks := estimate_task_count(lookup)) > get_shuffle_partitions(
        lookup
    ):
        salted_df = salted_df.repartition(n_tasks, *salted_keys)
        replicated_lookup = replicated_lookup.repartition(n_tasks, *salted_keys)
    return salted_df.join(replicated_lookup, salted_keys, how).drop("_slice")


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with normal keys and rows with hot keys (None if there are none).

    This triggers a Spark job to count rows per key.
    """
    hot_key_hashes = collect_hot_key_hashes(df, keys)
    if not hot_key_hashes:
        return df, None
    is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
    return df.where(~is_hot), df.where(is_hot)


def collect_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Collect the `xxhash64` of each hot key. There are at most a few per shuffle partition."""
    return [
        key_hash
        for key_hash, _ in _find_hot_keys(df.groupBy(*keys).count(), keys).collect()
    ]


def broadcast_if_tiny(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is tiny, even when automatic broadcast joins are disabled."""
    return F.broadcast(df) if estimate_size_bytes(df) <= _TINY_TABLE_BYTES else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`. For a stored table, this is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs.

    A key is hot if its rows exceed one bucket. Buckets are sized so that the whole table fills at
    most a fixed number of them, which bounds the result without truncating it. Hashing lets null
    be handled like any other key.
    """
    min_bucket_rows = int(
        counts.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(counts)
    total_rows = counts.agg(F.sum("count")).scalar()
    n_buckets = F.ceil(
        F.col("count") / F.greatest(F.lit(min_bucket_rows), total_rows / max_buckets)
    )
    return (
        counts.select(F.xxhash64(*keys).alias("_key_hash"), n_buckets.alias("_slices"))
        .where(F.col("_slices") > 1)
        .groupBy("_key_hash")
        .agg(F.max("_slices").alias("_slices"))
    )
