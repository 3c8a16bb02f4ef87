"""Benchmark contamination detection in training text using spaced-seed hashing.

A seed is the hash of the words that a fixed mask selects from a short span. The mask ignores some
positions, so the seed tolerates substitutions there. A seed match (hit) aligns a document with a
benchmark item, and the surrounding words are compared to verify the overlap. All steps are
DataFrame operations, and only the hits are shuffled, never the corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.documents import join_by_row_key, row_key, anti_join_by_row_key
from duebook.sources.scratch import materialize, scratch_scope

# Padding sentinels for both ends of a text. They differ so that padding never counts as a match.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks that are validated to detect every qualifying overlap.

    Attributes:
        window: Number of consecutive words to compare.
        substitutions: Maximum number of mismatched words per window.
        masks: Equal-length patterns; a seed hashes the words at `#` and ignores those at `-`.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##--####", "###-#-##")

    def __post_init__(self):
        if any(
            len(mask) != self.span or mask[0] + mask[-1] != "##" for mask in self.masks
        ):
            raise ValueError("masks must be equally long, and begin and end with #")
        if self.span + 2 * self.margin > 62:
            raise ValueError(
                "the window is too long for a bit set of 62 words around a seed"
            )
        for mismatches in combinations(range(self.window), self.substitutions):
            if not self._survives(set(mismatches)):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def span(self) -> int:
        """The mask length in words."""
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """The maximum number of words a window can extend past a seed it contains."""
        return self.window - self.span

    @property
    def picks(self) -> list[list[int]]:
        """The offsets of the hashed words for each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    def _survives(self, mismatches: set[int]) -> bool:
        return any(
            mismatches.isdisjoint(start + offset for offset in offsets)
            for offsets in self.picks
            for start in range(self.margin + 1)
        )


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    *,
    seeds_per_pass: int = 500_000,
) -> DataFrame:
    """Find the benchmark items (`item_id`, `text`) that overlap each document.

    Words are lowercased runs of letters and digits. A document overlaps an item if some ungapped
    alignment has at least `window - substitutions` matches within `window` consecutive words.
    An item with fewer words than that threshold must match in full, however short it is.

    Null and empty texts never match. Rows with the same `item_id`, including null, are treated as
    parts of one item. Duplicate documents get the same result.

    Args:
        seeds_per_pass: Approximate number of benchmark seeds per broadcast block, at about 200
            bytes each. Seeds are counted up front, and each block requires one scan of `docs`.

    Returns:
        One row per input row with `doc_id`, `contaminated` and `overlaps`. Each `overlaps` element
        has the `item_id`, the zero-based `first_word` and `last_word` positions in the document,
        and the item's matched (`matched_words`) and total (`item_words`) word counts.
    """
    overlaps = _find_overlaps_by_row(docs, benchmark, seeds, seeds_per_pass)
    empty_array = F.array().cast(overlaps.schema["overlaps"].dataType)
    return join_by_row_key(docs.select("doc_id", "text"), overlaps, "left").select(
        "row.doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.coalesce("overlaps", empty_array).alias("overlaps"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    *,
    seeds_per_pass: int = 500_000,
) -> DataFrame:
    """Drop documents that `find_overlaps` flags as contaminated, preserving all columns."""
    return anti_join_by_row_key(
        docs, _find_overlaps_by_row(docs, benchmark, seeds, seeds_per_pass)
    )


def _find_overlaps_by_row(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, seeds_per_pass: int
) -> DataFrame:
    """Return a materialized table with the `key` and `overlaps` of each contaminated document."""
    with scratch_scope(docs.sparkSession) as materialize_result:
        item_seeds = materialize(_build_item_seeds(benchmark, seeds), "benchmark-seeds")
        num_passes = max(1, math.ceil(item_seeds.count() / seeds_per_pass))
        block_id = F.pmod(F.xxhash64(*item_seeds.columns), F.lit(num_passes))
        short_lengths = (
            item_seeds.select("item_words")
            .where(F.col("item_words") < seeds.span)
            .distinct()
        )
        lengths = sorted(length for (length,) in short_lengths.collect())
        blocks = [item_seeds.where(block_id == i) for i in range(num_passes)]
        hits = [
            materialize(_find_seed_hits(docs, block, seeds, lengths), "seed-hits")
            for block in blocks
        ]
        return materialize_result(
            _verify_hits(reduce(DataFrame.union, hits), seeds), "overlaps"
        )


def _padded_word_hashes(seeds: SpacedSeeds, pad_value: int) -> Column:
    """Hash each word in `text` and pad both ends with `seeds.margin` copies of `pad_value`."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    padding = F.array_repeat(F.lit(pad_value).cast("bigint"), seeds.margin)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.concat(padding, hashes, padding).alias("words")


def _word_at_offset(offset: int) -> Column:
    """Return the padded word hash at `start + offset`; offset 0 begins the seed's left margin."""
    return F.get("words", F.col("start") + offset)


def _contiguous_seed_hash(length: Column, seeds: SpacedSeeds) -> Column:
    """Hash `length` consecutive words from `start`, for items shorter than the masks."""
    return F.xxhash64(
        -length, F.slice("words", F.col("start") + seeds.margin + 1, length)
    )


def _explode_seeds(
    df: DataFrame, seeds: SpacedSeeds, lengths: Sequence[int] = ()
) -> DataFrame:
    """Explode to one row per mask and `start`, the index of the first word the mask covers.

    Each short-item length in `lengths` acts as an additional contiguous mask.
    """
    last_start = F.size("words") - 2 * seeds.margin - min([seeds.span, *lengths])
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    hashes = [
        F.xxhash64(
            F.lit(mask_id),
            *[_word_at_offset(seeds.margin + offset) for offset in offsets],
        )
        for mask_id, offsets in enumerate(seeds.picks)
    ]
    hashes += [_contiguous_seed_hash(F.lit(length), seeds) for length in lengths]
    return df.withColumn("start", F.explode(starts)).withColumn(
        "seed", F.explode(F.array(*hashes))
    )


def _build_item_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    items = benchmark.select("item_id", _padded_word_hashes(seeds, _BEYOND_ITEM))
    word_count = F.size("words") - 2 * seeds.margin
    short_items = items.where(word_count.between(1, seeds.span - 1)).withColumn(
        "start", F.lit(0)
    )
    return (
        _explode_seeds(items, seeds)
        .unionByName(
            short_items.withColumn("seed", _contiguous_seed_hash(word_count, seeds))
        )
        .select(
            "seed",
            "item_id",
            F.col("start").alias("item_start"),
            word_count.alias("item_words"),
            F.slice("words", F.col("start") + 1, seeds.window + seeds.margin).alias(
                "around"
            ),
        )
        .distinct()
    )


def _find_seed_hits(
    docs: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds, lengths: Sequence[int]
) -> DataFrame:
    """Return one row per seed match, with an `agree` bitmask of the matching words around it."""
    match_bits = [
        F.when(_word_at_offset(offset) == F.get("around", offset), 1 << offset)
        .otherwise(0)
        .cast("bigint")
        for offset in range(seeds.window + seeds.margin)
    ]
    hashed_docs = docs.select(row_key(), _padded_word_hashes(seeds, _BEYOND_DOCUMENT))
    return (
        _explode_seeds(hashed_docs, seeds, lengths)
        .join(F.broadcast(item_seeds), "seed")
        .select(
            "key",
            "start",
            "item_id",
            "item_start",
            "item_words",
            reduce(add, match_bits).alias("agree"),
        )
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits in a window with enough matching words and aggregate them by document and item."""
    min_matches = F.least(F.lit(seeds.window - seeds.substitutions), "item_words")
    windows = [
        F.col("agree").bitwiseAND(((1 << seeds.window) - 1) << offset)
        for offset in range(seeds.margin + 1)
    ]
    valid_windows = [
        F.when(F.bit_count(bits) >= min_matches, bits).otherwise(0) for bits in windows
    ]
    match_mask = reduce(lambda acc, bits: acc.bitwiseOR(bits), valid_windows)
    offset = F.explode(F.sequence(F.lit(-seeds.margin), F.lit(seeds.window - 1)))
    item_overlaps = (
        hits.withColumn("matched", match_mask)
        .withColumn("offset", offset)
        .where(F.getbit("matched", F.col("offset") + seeds.margin) == 1)
        .groupBy("key", "item_id")
        .agg(
            F.min(F.col("start") + F.col("offset")).alias("first_word"),
            F.max(F.col("start") + F.col("offset")).alias("last_word"),
            F.size(F.collect_set(F.col("item_start") + F.col("offset"))).alias(
                "matched_words"
            ),
            F.max("item_words").alias("item_words"),
        )
    )
    overlap = F.struct(*item_overlaps.columns[1:])
    return item_overlaps.groupBy("key").agg(
        F.sort_array(F.collect_list(overlap)).alias("overlaps")
    )
