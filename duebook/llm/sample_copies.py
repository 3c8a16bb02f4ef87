"""Remove exact and near duplicates from a training sample of bounded size.

Each text is reduced to a 512-byte MinHash signature regardless of length, so the whole sample can
be compared in memory after one pass. The exact join in `jaccard_join` would take dozens of jobs.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import (
    Columns,
    hash_strings,
    map_texts,
    mix_hashes,
    split_words,
)
from duebook.llm.ragged import Ragged
from duebook.llm.shingles import shingle_sets

_SHINGLE_WORDS = 3
_NUM_HASHES = 128

# Lower than a corpus deduplication threshold, because texts this similar are not independent
# evidence for the words they contain.
_SIMILARITY_THRESHOLD = 0.5


def deduplicate_sample(sample_df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Drop near duplicates of any retained row with a lower id and the same `label_cols` values.

    `sample_df` must be materialized and unique on `doc_id`. Jaccard similarity of word shingles is
    estimated with a standard error under 0.05. Texts without words are duplicates of each other.
    """
    label_hash = F.xxhash64(F.struct(*label_cols).cast("string")).alias("kind")
    signatures_df = map_texts(
        sample_df.select("doc_id", label_hash, "text"),
        _compute_minhash_signatures,
        "signature array<int>",
    )
    table = signatures_df.toArrow().sort_by("doc_id")
    if not len(table):
        return sample_df
    signatures = pc.list_flatten(table["signature"]).to_numpy().reshape(-1, _NUM_HASHES)
    retained_ids = table.select(["doc_id"]).take(
        list(_select_representatives(signatures, table["kind"].to_numpy()))
    )
    return sample_df.join(
        F.broadcast(sample_df.sparkSession.createDataFrame(retained_ids)),
        "doc_id",
        "semi",
    )


def _compute_minhash_signatures(texts: pa.StringArray) -> Columns:
    word_ids, vocabulary = split_words(pc.utf8_lower(texts))
    doc_shingles = shingle_sets(
        word_ids.looked_up(hash_strings(vocabulary)), _SHINGLE_WORDS
    )
    hashes = doc_shingles.values.view(np.uint64)
    nonempty_rows = np.flatnonzero(doc_shingles.sizes)
    signatures = np.zeros((len(doc_shingles), _NUM_HASHES), np.uint64)
    for i in range(_NUM_HASHES):
        hashes = mix_hashes(hashes)
        signatures[nonempty_rows, i] = np.minimum.reduceat(
            hashes, doc_shingles.offsets[nonempty_rows]
        )
    return [list(signatures.astype(np.int32))]


def _select_representatives(
    signatures: np.ndarray, label_hashes: np.ndarray
) -> Iterator[int]:
    """Yield the indices of the rows to retain.

    Each row is compared with the retained rows that share its labels and a two-hash LSH band.
    """
    bands = signatures.view(np.int64) ^ label_hashes[:, None]
    _, buckets, bucket_sizes = np.unique(
        bands.ravel(), return_inverse=True, return_counts=True
    )
    shared_buckets = Ragged.from_sizes(buckets, [_NUM_HASHES // 2] * len(bands)).where(
        bucket_sizes[buckets] > 1
    )
    retained_by_bucket = defaultdict(list)
    for row, row_buckets in enumerate(shared_buckets):
        candidate_lists = [
            retained_by_bucket[bucket] for bucket in row_buckets.tolist()
        ]
        matches = signatures[list(set().union(*candidate_lists))] == signatures[row]
        if not (matches.sum(axis=1) >= _SIMILARITY_THRESHOLD * _NUM_HASHES).any():
            for bucket_rows in candidate_lists:
                bucket_rows.append(row)
            yield row
