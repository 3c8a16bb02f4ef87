"""Semi and anti joins that use a Bloom filter to avoid shuffling most of a large table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import is_broadcastable, lookup_join
from duebook.operators.tasks import estimate_source_bytes

# The Bloom filter uses about one byte per stored change record, capped at 64 MB. A saturated
# filter only passes more false positives to the exact join.
_WORDS_PER_BLOCK = 16
_SOURCE_BYTES_PER_BLOCK = 4096
_MAX_BLOCKS = 2**19


def bloom_semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join `rows` to `others`, which should hold a small fraction of the keys in `rows`."""
    included_keys = others.select(*keys).distinct()
    if not (is_broadcastable(rows) or is_broadcastable(included_keys)):
        rows, _ = _split_by_bloom_filter(rows, others, keys)
    return lookup_join(rows, included_keys, keys, "left_semi")


def bloom_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join `rows` to `others`, which should hold a small fraction of the keys in `rows`."""
    excluded_keys = others.select(*keys).distinct()
    if is_broadcastable(rows) or is_broadcastable(excluded_keys):
        return lookup_join(rows, excluded_keys, keys, "left_anti")
    candidates, unmatched = _split_by_bloom_filter(rows, others, keys)
    return lookup_join(candidates, excluded_keys, keys, "left_anti").unionByName(
        unmatched
    )


def _split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be in `others` and those whose key definitely is not.

    Each key of `others` sets three bits in one word of a Bloom filter, which is broadcast.
    """
    # Cast keys to a common type, since equal numbers of different types hash differently.
    key_schema = rows.select(*keys).union(others.select(*keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    n_blocks = min(
        estimate_source_bytes(others) // _SOURCE_BYTES_PER_BLOCK + 1, _MAX_BLOCKS
    )
    block_index = F.expr(f"pmod(shiftright(_hash, 24), {n_blocks})")
    word_index = F.expr(f"int(pmod(shiftright(_hash, 18), {_WORDS_PER_BLOCK}))")
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))")
        for shift in (0, 6, 12)
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    def with_hash_and_block(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", key_hash).withColumn("_block", block_index)

    def aggregate_word(index: int) -> Column:
        return F.bit_or(F.when(word_index == index, mask).otherwise(0))

    words = F.array(*map(aggregate_word, range(_WORDS_PER_BLOCK)))
    bloom_filter = (
        with_hash_and_block(others).groupBy("_block").agg(words.alias("_words"))
    )
    probed = with_hash_and_block(rows).join(F.broadcast(bloom_filter), "_block", "left")
    might_match = F.get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_match).select(rows.columns), probed.where(
        ~might_match
    ).select(rows.columns)
