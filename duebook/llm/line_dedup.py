"""Line-level deduplication of exact and near duplicates using an exact set-similarity join.

All steps are DataFrame operations:

1. Deduplicate lines with identical words, keeping the first occurrence, so exact duplicates add no
   cost to later steps.
2. Rank tokens by their frequency across these lines and sort each set, rarest token first.
3. Semi-join on prefix tokens, with length, positional and bitmap filters, to find the few lines
   that have a candidate match. Reload the full word sets for those lines only.
4. Where many candidates share a token, verify each against the token's leader postings, which
   resolves a near-duplicate cluster in linear time. Verify the rest against all candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.documents import join_by_row_key, row_key
from duebook.llm.hash_tables import dense_array, might_contain
from duebook.llm.similarity import JaccardThreshold
from duebook.operators.skew import collect_hot_key_hashes, lookup_join
from duebook.sources.scratch import materialize, scratch_scope

# A token is its frequency bin followed by this many bits of its hash, so rare tokens sort first.
_HASH_BITS = 55
_FREQUENCY_BINS_PER_DOUBLING = 2

# Tokens in fewer than 2**12 sets cannot cause task skew, so hot key detection skips them.
_FIRST_COMMON_TOKEN = 12 * _FREQUENCY_BINS_PER_DOUBLING << _HASH_BITS

# Sets of at least this size use a 128-bit bitmap instead of a 64-bit one.
_WIDE_BITMAP_SIZE = 64

# Tokens with more candidates than this use leader postings. Otherwise direct comparison is faster.
_FEW_CANDIDATES_THRESHOLD = 8

# A set is keyed by its first occurrence. The fingerprint comes first because it sorts faster.
_SET_KEY_COLUMNS = ["fingerprint", "line"]


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, *, rarity_bits: int = 20
) -> DataFrame:
    """Remove every line whose similarity to an earlier line in the corpus is at least `similarity`.

    Texts are split on line feeds, and lines are compared by the Jaccard similarity of their sets of
    lowercase words, delimited by spaces, tabs and carriage returns. Lines are ordered by `doc_id`,
    then by position in the text. An earlier line counts even if it is itself removed, so the result
    depends only on that order.

    Blank lines are always retained, and null texts remain null. Null ids sort last, different
    texts with the same id are ordered by hash, and duplicate rows count once and get the same
    result.

    Args:
        rarity_bits: Number of hash bits used to bucket tokens for frequency counting. Bounds each
            task's lookup table, which takes one byte per bucket. Affects performance only.

    Returns:
        One row per input row: `row`, a struct of the input columns; the deduplicated `text`;
        `n_lines`, the original non-blank line count; `removed_lines`, the zero-based indices of
        removed lines; and `emptied`, whether it had non-blank lines and all were removed.
    """
    threshold = JaccardThreshold(similarity)
    with scratch_scope(docs.sparkSession) as materialize_result:
        sets = materialize(
            _build_distinct_sets(docs, threshold, rarity_bits), "line-sets"
        )
        retained_lines = materialize_result(
            _get_retained_line_numbers(
                sets, _find_near_duplicates(docs, sets, threshold)
            ),
            "survivors",
        )
    return _rebuild_texts(join_by_row_key(docs, retained_lines, "left"))


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace tabs and carriage returns with spaces.

    Splitting on a single literal character is several times faster than splitting on a regex.
    """
    has_tab_or_cr = text.contains("\t") | text.contains("\r")
    return F.lower(
        F.when(has_tab_or_cr, F.regexp_replace(text, r"[\t\r]", " ")).otherwise(text)
    )


def _word_hashes(normalized_line: Column) -> Column:
    """Return the distinct 64-bit hashes of a line's words."""
    hashes = F.transform(F.split(normalized_line, " "), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's normalized `content` and its corpus-order sort key, `line`."""
    numbered_lines = docs.select(row_key(), "text").select(
        "key",
        F.posexplode(F.split(_normalize_text(F.col("text")), "\n")).alias(
            "number", "content"
        ),
    )
    line = F.struct("key", "number").alias("line")
    return numbered_lines.where(F.ltrim("content") != "").select(line, "content")


def _aggregate_line_numbers(sets: DataFrame, agg_expr: Column) -> DataFrame:
    """Group sets by row `key` and aggregate their line numbers into `numbers` with `agg_expr`."""
    grouped = sets.groupBy("line.key.id", "line.key.variant").agg(
        agg_expr.alias("numbers")
    )
    return grouped.select(F.struct("id", "variant").alias("key"), "numbers")


def _get_retained_line_numbers(
    sets: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return the line `numbers` to retain. A per-row array difference avoids joining all sets."""
    flagged_lines = sets.select("line", F.lit(None).alias("gone")).union(
        near_duplicates.select("line", "line.number")
    )
    retained_numbers = F.array_except(
        F.collect_list("line.number"), F.collect_set("gone")
    )
    return _aggregate_line_numbers(flagged_lines, retained_numbers)


def _low_bits(word_hash: Column, bits: int) -> Column:
    return word_hash.bitwiseAND(2**bits - 1)


def _get_first_occurrences(docs: DataFrame) -> DataFrame:
    """Deduplicate lines by word `hashes`, with their fingerprint, first `line` and `copies`."""
    hashed_lines = _explode_lines(docs).select(
        "line", _word_hashes(F.col("content")).alias("hashes")
    )
    # Referencing `hashes` twice keeps it in its own projection, where it gets code generation.
    return (
        hashed_lines.withColumn("fingerprint", F.xxhash64("hashes"))
        .groupBy("fingerprint", "hashes")
        .agg(F.min("line").alias("line"), F.count("*").alias("copies"))
    )


def _build_frequency_bins(first_occurrences: DataFrame, bits: int) -> Column:
    """Build a lookup array of the log-scaled token count of each hash bucket."""
    # This no-op filter prevents column pruning so the count can reuse the ranking's shuffle.
    # A pruned plan would split and hash the whole corpus a second time.
    unpruned = first_occurrences.where(
        F.col("line").isNotNull() & (F.col("copies") > 0)
    )
    tokens = unpruned.select(F.explode_outer("hashes").alias("hash"))
    frequency_bin = F.floor(F.log2(F.count("*")) * _FREQUENCY_BINS_PER_DOUBLING).alias(
        "value"
    )
    buckets = tokens.groupBy(_low_bits(F.col("hash"), bits).alias("id"))
    return dense_array(buckets.agg(frequency_bin), 2**bits, "tinyint")


def _build_distinct_sets(
    docs: DataFrame, threshold: JaccardThreshold, bits: int
) -> DataFrame:
    """Return each distinct line with its occurrence count and the columns the filters need."""

    def encode_token(word_hash: Column) -> Column:
        frequency_bin = F.get("grades", _low_bits(word_hash, bits).cast("int")).cast(
            "bigint"
        )
        token = F.shiftleft(frequency_bin, _HASH_BITS).bitwiseOR(
            _low_bits(word_hash, _HASH_BITS)
        )
        # Spark sorts an array much faster if its element type is non-nullable.
        return F.coalesce(token, F.lit(0))

    # `grades` is referenced once, so it is inlined into the lambda instead of copied to every row.
    first_occurrences = _get_first_occurrences(docs)
    tokenized = first_occurrences.withColumn(
        "grades", _build_frequency_bins(first_occurrences, bits)
    ).select(
        *_SET_KEY_COLUMNS,
        "copies",
        F.size("hashes").cast("bigint").alias("size"),
        F.sort_array(F.transform("hashes", encode_token)).alias("tokens"),
    )
    tokens, size = F.col("tokens"), F.col("size")
    upper_half = F.filter(tokens, lambda token: token.bitwiseAND(64) > 0)
    return tokenized.select(
        *_SET_KEY_COLUMNS,
        "copies",
        size,
        _bitmap(tokens).alias("bitmap"),
        F.when(size >= _WIDE_BITMAP_SIZE, _bitmap(upper_half))
        .otherwise(0)
        .alias("upper_bitmap"),
        F.slice(tokens, 1, threshold.prefix_length(size)).alias("prefix"),
    )


def _bitmap(tokens: Column) -> Column:
    """Build a 64-bit XOR bitmap of the tokens (Sandes, Teodoro and Melo, Information Systems 2020).

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """

    def flip_bit(bits: Column, token: Column) -> Column:
        bit_index = token.bitwiseAND(63).cast("int")
        return bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )

    return F.aggregate(tokens, F.lit(0).cast("bigint"), flip_bit)


def _find_near_duplicates(
    docs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the distinct sets that are near duplicates of an earlier set."""
    candidate_sets = materialize(_find_candidates(sets, threshold), "suspect-sets")
    word_sets = materialize(_load_word_sets(docs, candidate_sets), "suspect-words")
    postings = _build_postings(candidate_sets, *_SET_KEY_COLUMNS, "copies")

    def find_matches(pairs: DataFrame) -> DataFrame:
        candidates = pairs.where(
            _passes_candidate_filters(threshold) & (F.col("other_line") < F.col("line"))
        )
        return _verify_candidates(candidates, word_sets, threshold)

    frequent_tokens = (
        postings.groupBy("token")
        .count()
        .where(F.col("count") > _FEW_CANDIDATES_THRESHOLD)
    )
    frequent_tokens = materialize(frequent_tokens, "crowded-tokens")
    frequent_postings = materialize(
        postings.join(frequent_tokens, "token", "left_semi"), "crowded-postings"
    )
    leader_pairs = lookup_join(
        frequent_postings,
        _select_leader_postings(frequent_postings),
        ["token"],
        "inner",
        spread_by=["line"],
        key_counts=frequent_tokens,
    )
    leader_matches = materialize(find_matches(leader_pairs), "settled-sets")
    unmatched_postings = _build_postings(
        candidate_sets.join(leader_matches, _SET_KEY_COLUMNS, "left_anti"),
        *_SET_KEY_COLUMNS,
    )
    pairs = lookup_join(
        _with_other_prefix(postings),
        unmatched_postings,
        ["token"],
        "inner",
        spread_by=["other_line"],
    )
    return leader_matches.union(find_matches(pairs))


def _build_postings(sets: DataFrame, *extra_columns: str) -> DataFrame:
    token = F.posexplode("prefix").alias("position", "token")
    return sets.select(*extra_columns, "size", "bitmap", "upper_bitmap", token)


def _build_banded_postings(sets: DataFrame) -> DataFrame:
    """Build postings with a `slot` join key combining the token and a power-of-two overlap band.

    A set's overlap with a match is at least `size - prefix length + 1`, and at most the number of
    tokens from their first common token onward. The set is posted to every band in that range,
    usually just one. Sets of very different sizes are therefore never paired, while similar sets
    are paired in the band of their actual overlap.
    """
    size, band = F.col("size"), F.col("band")
    min_band, max_band = (
        F.length(F.bin(n)) - 1 for n in (size - F.size("prefix") + 1, size)
    )
    prefix_length = size - F.call_function("shiftleft", F.lit(1), band) + 1
    banded = sets.withColumn(
        "band", F.explode(F.sequence(min_band, max_band))
    ).withColumn("prefix", F.slice("prefix", 1, prefix_length.cast("int")))
    return _build_postings(banded, "fingerprint", "band").withColumn(
        "slot", F.col("token") + band
    )


def _with_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.toDF(
        *(c if c == "token" else f"other_{c}" for c in postings.columns)
    )


def _passes_candidate_filters(
    threshold: JaccardThreshold, left_prefix: str = "", right_prefix: str = "other_"
) -> Column:
    """Apply the length, positional and bitmap filters to two postings, given by column prefix."""
    (size, other_size), (position, other_position), bitmaps, upper_bitmaps = (
        (F.col(left_prefix + name), F.col(right_prefix + name))
        for name in ("size", "position", "bitmap", "upper_bitmap")
    )
    bitmap_diff = bitmaps[0].bitwiseXOR(bitmaps[1])
    # This runs for every pair of postings of a token, so the most selective filter goes first
    # and is branch-free: the shift yields an all-ones mask if both bitmaps are wide.
    both_wide = (_WIDE_BITMAP_SIZE - 1 - size).bitwiseAND(
        _WIDE_BITMAP_SIZE - 1 - other_size
    )
    upper_diff = (
        upper_bitmaps[0]
        .bitwiseXOR(upper_bitmaps[1])
        .bitwiseAND(F.shiftright(both_wide, 63))
    )
    distance = F.bit_count(upper_diff) + F.bit_count(bitmap_diff.bitwiseXOR(upper_diff))
    return (
        threshold.distance_fits(distance, size, other_size)
        & threshold.sizes_fit(size, other_size)
        & threshold.positions_fit(size, position, other_size, other_position)
    )


def _find_candidates(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return sets that pass all filters against another set, trimmed to the required prefix.

    The semi-join stops at a posting's first match and emits no pairs. A hot token's postings would
    all land in one task, so their sets skip the join and are always treated as candidates.
    """
    postings = _build_banded_postings(sets)
    hot_hashes = collect_hot_key_hashes(
        _build_postings(sets).where(F.col("token") >= _FIRST_COMMON_TOKEN), ["token"]
    )
    is_hot = F.xxhash64("token").isin(hot_hashes) if hot_hashes else F.lit(False)
    # Aliasing instead of renaming columns lets both sides of the join reuse one shuffle.
    left, right = (postings.where(~is_hot).alias(side) for side in ("own", "other"))
    join_condition = (
        (F.col("own.slot") == F.col("other.slot"))
        & _passes_candidate_filters(threshold, "own.", "other.")
        & (F.col("own.fingerprint") != F.col("other.fingerprint"))
    )
    candidate_postings = left.join(right, join_condition, "left_semi").union(
        postings.where(is_hot)
    )
    prefix_lengths = candidate_postings.groupBy("fingerprint").agg(
        (F.max("position") + 1).alias("reach")
    )
    prefix_lengths = materialize(prefix_lengths, "suspected")
    return (
        sets.where(might_contain(F.col("fingerprint"), prefix_lengths, "fingerprint"))
        .join(prefix_lengths, "fingerprint")
        .withColumn("prefix", F.slice("prefix", 1, F.col("reach")))
    )


def _load_word_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Re-read each `line` in `sets` from its document and return all its word hashes as `words`."""

    def select_lines(contents: Column) -> Column:
        """Select the requested lines. As a lambda argument, the text is split only once."""
        return F.transform(
            "numbers",
            lambda n: F.struct(n.alias("number"), contents[n].alias("content")),
        )

    requested_lines = materialize(
        _aggregate_line_numbers(sets, F.collect_list("line.number")), "wanted-lines"
    )
    texts = docs.select("doc_id", "text").where(
        might_contain(row_key()["id"], requested_lines, "key.id")
    )
    return (
        join_by_row_key(texts, requested_lines, "inner")
        .select(
            "key",
            F.inline(
                F.flatten(F.transform(F.array(F.split("row.text", "\n")), select_lines))
            ),
        )
        .withColumn("words", _word_hashes(_normalize_text(F.col("content"))))
        .select(F.struct("key", "number").alias("line"), "words")
        .distinct()
    )


def _select_leader_postings(postings: DataFrame) -> DataFrame:
    """Select the postings most likely to match per token: the earliest and the most duplicated."""
    posting = F.struct(*postings.columns)
    earliest = F.min_by(posting, "line")
    most_duplicated = F.min_by(posting, F.struct(-F.col("copies"), "line"))
    leaders = postings.groupBy("token").agg(
        F.array(earliest, most_duplicated).alias("leaders")
    )
    return _with_other_prefix(leaders.select(F.inline(F.array_distinct("leaders"))))


def _verify_candidates(
    candidates: DataFrame, word_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return keys of sets whose exact Jaccard similarity to an `other_line` meets the threshold."""
    pairs = materialize(
        candidates.select(*_SET_KEY_COLUMNS, "other_line").distinct(), "line-pairs"
    )
    pairs = pairs.join(word_sets, "line").join(
        _with_other_prefix(word_sets), "other_line"
    )
    overlap = F.size(F.array_intersect("words", "other_words"))
    sizes = (F.size(side).cast("bigint") for side in ("words", "other_words"))
    return pairs.where(threshold.is_reached(overlap, *sizes)).select(_SET_KEY_COLUMNS)


def _rebuild_texts(df: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in `numbers`."""
    original_text = F.coalesce("row.text", F.lit(""))
    contents = F.col("contents")
    line_numbers = F.transform(contents, lambda _, number: number)
    retained_numbers = F.coalesce("numbers", F.array().cast("array<int>"))
    blank_or_removed = F.array_except(line_numbers, retained_numbers)
    output_numbers = F.array_except(line_numbers, "removed_lines")
    n_removed = F.size("removed_lines")
    deduplicated_text = F.array_join(
        F.transform(output_numbers, lambda number: contents[number]), "\n"
    )
    return (
        df.withColumn("contents", F.split(original_text, "\n"))
        .withColumn(
            "removed_lines",
            F.filter(blank_or_removed, lambda number: _has_word(contents[number])),
        )
        .select(
            "row",
            F.when(n_removed > 0, deduplicated_text)
            .otherwise(F.col("row.text"))
            .alias("text"),
            (F.size(retained_numbers) + n_removed).alias("n_lines"),
            "removed_lines",
            ((F.size(retained_numbers) == 0) & _has_word(original_text)).alias(
                "emptied"
            ),
        )
    )


def _has_word(text: Column) -> Column:
    return text.rlike(r"[^ \t\r\n]")
