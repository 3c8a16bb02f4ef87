"""Language identification with word-to-character-n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known character 4-grams, backing off to 3-grams if it has none, and so
on. Training counts all input documents in one aggregation, and prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import (
    Columns,
    to_ragged_bytes,
    to_numpy_mask,
    hash_strings,
    hash_windows,
    map_slices,
    map_texts,
    broadcast_with_code,
    split_words,
    get_texts,
)
from duebook.llm.ragged import Ragged
from duebook.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Character n-gram lengths in backoff order; 0 means whole words.
_NGRAM_ORDERS = (0, 4, 3, 2, 1)

# A feature unseen in a language is treated as this many times rarer than the `min_share` cutoff.
_UNSEEN_PENALTY = 10


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of hashed features, stored as a sparse matrix.

    Attributes:
        languages: The training languages by descending word count. Ties go to the earlier one.
        features: The sorted hashes of all known features.
        entry_starts: The offset of each feature's entries in the next two arrays.
        entry_languages: The language index of each entry.
        entry_gains: Each entry's log frequency minus that of an unseen feature.
    """

    languages: list[str]
    features: np.ndarray
    entry_starts: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def predict(self, texts: pa.StringArray) -> Columns:
        """Return each text's most likely language and its probability among the known languages."""
        if not len(self.features):
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        word_ids, vocab = _split_letter_words(texts)
        word_gains = self._word_gains(vocab)
        scores = np.stack([word_ids.looked_up(gains).sums() for gains in word_gains])
        has_word = word_ids.sizes > 0
        best_lang = np.where(has_word, scores.argmax(axis=0), len(self.languages))
        probability = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return [
            pa.array([*self.languages, UNDETERMINED]).take(best_lang),
            probability * has_word,
        ]

    def _word_gains(self, vocab: pa.Array) -> np.ndarray:
        """Compute the mean gain of each word's longest known features, by language and word."""
        gains = np.zeros((len(self.languages), len(vocab)), np.float32)
        unscored = np.arange(len(vocab))
        for order in _NGRAM_ORDERS:
            features = _extract_features(vocab.take(unscored), order)
            encoded = pa.array(features.values).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            feature_ids = np.searchsorted(self.features, distinct).clip(
                max=len(self.features) - 1
            )
            is_known = self.features[feature_ids] == distinct
            known = Ragged(feature_ids[indices], features.offsets).where(
                is_known[indices]
            )

            starts = self.entry_starts[known.values]
            entries = Ragged.ranges(
                starts, self.entry_starts[known.values + 1] - starts
            )
            word_idx = known.owners[entries.owners]
            flat_idx = (
                self.entry_languages[entries.values] * len(vocab) + unscored[word_idx]
            )
            scaled = (self.entry_gains[entries.values] / known.sizes[word_idx]).astype(
                np.float32
            )
            np.add.at(gains.reshape(-1), flat_idx, scaled)
            unscored = unscored[known.sizes == 0]
        return gains


def train_language_model(
    docs: DataFrame, *, min_share: float = 1e-5, max_entries: int = 20_000_000
) -> LanguageModel:
    """Train on the `text` of every row with a non-null `lang`. Rows are not deduplicated.

    Args:
        min_share: Minimum relative frequency of a feature within its language and n-gram order.
            This caps the model at `5 / min_share` entries per language, regardless of corpus size.
        max_entries: Size limit for the model, which is broadcast. Exceeding it raises `ValueError`.
    """
    labelled = docs.select("lang", "text").where(F.col("lang").isNotNull())
    partial = map_slices(
        labelled, _counts, "lang string, order int, feature bigint, count bigint"
    )
    aggregated = partial.groupBy("lang", "order", "feature").agg(
        F.sum("count").alias("count")
    )
    with scratch_scope(docs.sparkSession):
        counts = materialize(aggregated, "language-counts")
        totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
        totals = materialize(totals, "language-totals")
        frequent = counts.join(totals, ["lang", "order"]).where(
            F.col("count") >= F.col("total") * min_share
        )
        gain = F.log(
            F.col("count") / F.col("total") / min_share * _UNSEEN_PENALTY
        ).alias("gain")
        model_df = materialize(
            frequent.select("feature", "lang", gain), "language-model"
        )
        if model_df.count() > max_entries:
            raise ValueError(
                f"the model exceeds {max_entries} entries; raise min_share"
            )
        entries = model_df.toArrow().sort_by("feature")
        word_totals = (
            totals.where(F.col("order") == 0)
            .join(model_df, "lang", "left_semi")
            .collect()
        )

    languages = [
        row.lang for row in sorted(word_totals, key=lambda row: (-row.total, row.lang))
    ]
    features, starts = np.unique(entries["feature"].to_numpy(), return_index=True)
    return LanguageModel(
        languages,
        features,
        np.append(starts, len(entries)),
        pc.index_in(entries["lang"], pa.array(languages, pa.string()))
        .to_numpy()
        .astype(np.int64),
        entries["gain"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (0 to 1) for each row, based only on its full text.

    Returns `und` with score 0 if the text is null or has no letters, or if the model is empty.
    Text with only unknown letters gets the language with the most training words and a
    chance-level score.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def _split_letter_words(texts: pa.StringArray) -> tuple[Ragged, pa.Array]:
    """Tokenize texts into lowercase runs of letters and their combining marks."""
    word_ids, vocab = split_words(texts, r"[^\pL\pM]+")
    has_letter = to_numpy_mask(pc.match_substring_regex(vocab, r"\pL"))
    return word_ids.where(has_letter[word_ids.values]), vocab


def _extract_features(words: pa.Array, order: int) -> Ragged:
    """Extract each word's hashed features of one order. Words are space-padded if `order` > 1."""
    if order == 0:
        return Ragged(hash_strings(words).view(np.int64), np.arange(len(words) + 1))
    if order > 1:
        words = pc.binary_join_element_wise(" ", words, " ", "")
    utf32_bytes = to_ragged_bytes(words).values.tobytes().decode().encode("utf-32-le")
    hashes = hash_windows(np.frombuffer(utf32_bytes, "<u4"), order).view(np.int64)
    lengths = pc.utf8_length(words).to_numpy()
    starts = np.cumsum(lengths) - lengths
    return Ragged.ranges(starts, np.maximum(lengths - order + 1, 0)).looked_up(hashes)


def _counts(batch: pa.RecordBatch) -> Columns:
    """Pre-aggregate feature counts per language within a batch to reduce the shuffle size."""

    def iter_partial_counts() -> Iterator[Columns]:
        texts, languages = get_texts(batch), batch["lang"]
        for language in languages.unique():
            word_ids, vocab = _split_letter_words(
                texts.filter(pc.equal(languages, language))
            )
            word_counts = np.bincount(word_ids.values, minlength=len(vocab))
            used_ids = np.flatnonzero(word_counts)
            for order in _NGRAM_ORDERS:
                features = _extract_features(vocab.take(used_ids), order)
                encoded = pa.array(features.values).dictionary_encode()
                weights = np.repeat(word_counts[used_ids], features.sizes)
                counts = np.bincount(encoded.indices.to_numpy(), weights).astype(
                    np.int64
                )
                key_cols = [
                    pa.repeat(value, len(counts)) for value in (language, order)
                ]
                yield [*key_cols, encoded.dictionary, pa.array(counts)]

    return [pa.concat_arrays(column) for column in zip(*iter_partial_counts())]
