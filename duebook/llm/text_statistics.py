"""Compute per-document text counts and ratios using built-in Spark functions, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.documents import has_word, words

_REPEAT_WINDOW = 3

# Ratio name -> (numerator, denominator). A ratio is 0 when its denominator is 0.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}

FEATURES = ("n_words", *_RATIOS)


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Return the `doc_id`, counts and `FEATURES` of each row. Null or empty text yields zeros.

    Words are delimited by ASCII whitespace. The counts include:

    - `word_chars`: code points in words.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_lines`: lines containing a word; `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once.
    """
    text = F.coalesce("text", F.lit(""))
    # Each array has its own projection and is referenced more than once, so Spark computes it once.
    tokenized_df = docs_df.select(
        "doc_id",
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(text, F.lit("[0-9]")).alias("n_digits"),
    )
    base_counts_df = tokenized_df.withColumns(
        {
            "n_words": F.size("words"),
            "word_chars": F.length(F.array_join("words", "")),
            "n_lines": F.size("lines"),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "hashes": F.transform("words", lambda word: F.xxhash64(word)),
        }
    ).drop("words", "lines")
    counts_df = (
        base_counts_df.withColumns(
            {
                "n_distinct_words": F.size(F.array_distinct("hashes")),
                "windows": _sorted_windows(F.col("hashes")),
            }
        )
        .withColumn("starts", _repeated_starts(F.col("windows")))
        .withColumn("n_repeat_words", _count_covered_words(F.col("starts")))
        .drop("hashes", "windows", "starts")
    )
    bigint_casts = {name: F.col(name).cast("bigint") for name in counts_df.columns[1:]}
    ratios = {
        name: F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return counts_df.withColumns(bigint_casts | ratios)


def _sorted_windows(hashes: Column) -> Column:
    """Return the hash and start index of each word window, sorted so duplicates are adjacent."""

    def build_window(first_hash: Column, start: Column) -> Column:
        remaining_hashes = [
            hashes[start + offset] for offset in range(1, _REPEAT_WINDOW)
        ]
        return F.struct(
            F.xxhash64(first_hash, *remaining_hashes).alias("hash"),
            start.alias("start"),
        )

    n_windows = F.greatest(F.size(hashes) - _REPEAT_WINDOW + 1, F.lit(0))
    return F.sort_array(F.transform(F.slice(hashes, 1, n_windows), build_window))


def _repeated_starts(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        previous_hash, next_hash = (
            F.get(windows, index + offset)["hash"] for offset in (-1, 1)
        )
        return (window["hash"] == previous_hash) | (window["hash"] == next_hash)

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given sorted start indices."""
    gaps = F.transform(starts, lambda start, index: F.get(starts, index + 1) - start)
    window_size = F.lit(_REPEAT_WINDOW)
    return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, window_size))
