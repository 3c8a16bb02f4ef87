"""Compute word shingles and their exact document frequencies.

A corpus has about as many shingles as words, so they are packed before each shuffle: one row holds
everything a batch of documents sends to one bucket. Shingles are 56-bit hashes. The high byte
stores the frequency bin once it is known, so rare shingles sort first.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import (
    Columns,
    hash_strings,
    hash_windows,
    map_slices,
    map_texts,
    mix_hashes,
    broadcast_with_code,
    split_words,
    get_texts,
)
from duebook.llm.ragged import Ragged
from duebook.operators.skew import get_shuffle_partitions

HASH_BITS = 56
_FREQUENCY_BINS_PER_DOUBLING = 2

# Approximate number of shingles a task counts at a time.
_BUCKET_SHINGLES = 1_000_000

# Maximum number and minimum document frequency of the shingles binned before the full count.
_MAX_COMMON_SHINGLES = 2**20
_MIN_COMMON_DOCUMENTS = 500

_PACKET_SCHEMA = "bucket int, owners binary, shingles binary"


def shingle_sets(word_hashes: Ragged, width: int) -> Ragged:
    """Return each row's sorted, distinct shingles of `width` words.

    A non-empty row with fewer than `width` words produces a single shingle.
    """
    sizes = word_hashes.sizes
    starts = word_hashes.offsets[:-1] + np.arange(len(sizes)) * (width - 1)
    padded = np.zeros(len(word_hashes.values) + len(sizes) * (width - 1), np.uint64)
    padded[Ragged.ranges(starts, sizes).values] = word_hashes.values
    hashes = (hash_windows(padded, width) >> np.uint64(64 - HASH_BITS)).view(np.int64)
    shingle_counts = np.maximum(sizes - width + 1, sizes > 0)
    return Ragged.ranges(starts, shingle_counts).looked_up(hashes).as_sets()


def summarize_shingle_sets(df: DataFrame, width: int) -> DataFrame:
    """Replace `text` with the `size` and a 128-bit `fingerprint` of its shingle set.

    In the first row of each batch, `repeats` lists the shingles found in more than two of the
    batch's documents. `shared_shingles` uses these to detect hot shingles without another pass.
    """

    def summarize_batch(texts: pa.StringArray) -> Columns:
        doc_shingles = _build_shingle_sets(texts, width)
        shingles, counts = np.unique(doc_shingles.values, return_counts=True)
        is_repeated = counts > 2
        repeats = pa.StructArray.from_arrays(
            [shingles[is_repeated], counts[is_repeated]], ["shingle", "documents"]
        )
        return [
            doc_shingles.sizes,
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in doc_shingles],
            pa.ListArray.from_arrays([0] + [len(repeats)] * len(doc_shingles), repeats),
        ]

    repeats_type = "array<struct<shingle:bigint,documents:bigint>>"
    return map_texts(
        df, summarize_batch, f"size bigint, fingerprint binary, repeats {repeats_type}"
    )


def shared_shingles(texts: DataFrame, summary_df: DataFrame, width: int) -> DataFrame:
    """Return the bin-prefixed shingles each `member` shares with any other, rarest first.

    Members with no shared shingles are omitted. `summary_df` is the output of
    `summarize_shingle_sets` for the same texts.

    Shingles are partitioned by hash for counting, then repartitioned by member. To avoid skew, hot
    shingles are assigned a frequency bin up front and partitioned by member in both shuffles.
    """
    total = summary_df.agg(F.sum("size")).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts)
    n_buckets = n_partitions * max(
        1, math.ceil(total / _BUCKET_SHINGLES / n_partitions)
    )
    common_shingles = broadcast_with_code(
        texts.sparkSession, _CommonShingles.of(summary_df, total)
    )

    def bucket_shingles(batch: pa.RecordBatch) -> Columns:
        doc_shingles = _build_shingle_sets(get_texts(batch), width)
        owners = batch["member"].to_numpy()[doc_shingles.owners]
        shingles = common_shingles.value.graded(doc_shingles.values)
        partition_keys = np.where(shingles >> HASH_BITS, owners, shingles)
        return _pack_shingles(owners, shingles, partition_keys, n_buckets).columns

    def count_shingles(packets: pa.Table) -> pa.Table:
        owners, shingles = _unpack_shingles(packets)
        order = np.argsort(shingles)
        run_lengths = np.diff(_run_offsets(shingles[order]))
        doc_counts = np.empty(len(order), np.int32)
        doc_counts[order] = np.repeat(run_lengths, run_lengths)
        shared_indices = np.flatnonzero((doc_counts > 1) | (shingles >> HASH_BITS > 0))
        owners = owners[shared_indices]
        shingles = shingles[shared_indices]
        shingles = np.where(
            shingles >> HASH_BITS,
            shingles,
            _prefix_with_frequency_bin(shingles, doc_counts[shared_indices]),
        )
        return pa.table(_pack_shingles(owners, shingles, owners, n_buckets))

    def group_by_member(packets: pa.Table) -> pa.Table:
        owners, shingles = _unpack_shingles(packets)
        order = np.argsort(owners, kind="stable")
        offsets = _run_offsets(owners[order])
        doc_shingles = Ragged(shingles[order], offsets).as_sets()
        return pa.table(
            {"member": owners[order[offsets[:-1]]], "shared": doc_shingles.to_arrow()}
        )

    def apply_per_bucket(
        packets_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return (
            packets_df.repartitionById(n_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    binned_df = apply_per_bucket(
        map_slices(texts, bucket_shingles, _PACKET_SCHEMA),
        count_shingles,
        _PACKET_SCHEMA,
    )
    return apply_per_bucket(
        binned_df, group_by_member, "member bigint, shared array<bigint>"
    )


@dataclass(frozen=True)
class _CommonShingles:
    """Lookup table from the most frequent shingle hashes to their bin-prefixed values."""

    plain: np.ndarray
    with_grade: np.ndarray

    @classmethod
    def of(cls, summary_df: DataFrame, total: int) -> "_CommonShingles":
        """Collect frequent shingles, scaling the threshold with `total` to bound their number."""
        frequent = (
            summary_df.select(F.inline("repeats"))
            .groupBy("shingle")
            .agg(F.sum("documents").alias("documents"))
            .where(
                F.col("documents")
                >= max(_MIN_COMMON_DOCUMENTS, total / _MAX_COMMON_SHINGLES)
            )
            .toArrow()
        )
        hashes = frequent["shingle"].to_numpy()
        return cls(
            hashes, _prefix_with_frequency_bin(hashes, frequent["documents"].to_numpy())
        )

    def graded(self, shingles: np.ndarray) -> np.ndarray:
        """Prefix common shingles with their frequency bin and leave the rest unchanged."""
        indices = pc.index_in(shingles, pa.array(self.plain))
        return pc.coalesce(
            pa.array(self.with_grade).take(indices), pa.array(shingles)
        ).to_numpy()


def _build_shingle_sets(texts: pa.StringArray, width: int) -> Ragged:
    word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    return shingle_sets(word_ids.looked_up(hash_strings(vocabulary)), width)


def _prefix_with_frequency_bin(
    shingles: np.ndarray, documents: np.ndarray
) -> np.ndarray:
    frequency_bins = (np.log2(documents) * _FREQUENCY_BINS_PER_DOUBLING).astype(
        np.int64
    )
    return frequency_bins << HASH_BITS | shingles


def _run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def _pack_shingles(
    owners: np.ndarray, shingles: np.ndarray, partition_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition the shingles by `partition_keys` and pack each non-empty bucket into one row.

    Values use byte stream split encoding (all first bytes, then all second bytes, and so on), which
    lets shuffle compression eliminate most of the `owners` bytes.
    """
    buckets = (mix_hashes(partition_keys.view(np.uint64)) >> 32) * n_buckets >> 32
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    offsets = _run_offsets(buckets[order])

    def pack_column(values: np.ndarray) -> pa.Array:
        byte_planes = values[order].view(np.uint8).reshape(-1, 8).T
        return pa.array(
            [byte_planes[:, start:end].tobytes() for start, end in pairwise(offsets)],
            pa.binary(),
        )

    bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
    columns = {
        "bucket": bucket_ids,
        "owners": pack_column(owners),
        "shingles": pack_column(shingles),
    }
    return pa.record_batch(columns)


def _unpack_shingles(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    def unpack_column(column: str) -> np.ndarray:
        chunks = [
            np.frombuffer(chunk.as_buffer(), np.uint8) for chunk in packets[column]
        ]
        byte_planes = np.concatenate([chunk.reshape(8, -1) for chunk in chunks], axis=1)
        return byte_planes.T.copy().view(np.int64).ravel()

    return unpack_column("owners"), unpack_column("shingles")
