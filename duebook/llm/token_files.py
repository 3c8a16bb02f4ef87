"""Store a corpus as one compressed sequence of token ids, ordered by document id.

The output folder holds two Parquet tables, so Spark's commit protocol and file systems apply:

- `blocks`: one file per shard and one row per block of whole documents. A row has the documents'
  ids and lengths, its offset in the shard, and the bytes from `range_coder.encode_block`.
- `shards`: each shard's start offset in the sequence. Written last, it marks the output complete.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duebook.llm.batches import (
    to_binary_array,
    to_list,
    slice_batches,
    to_ragged_bytes,
    broadcast_with_code,
    get_texts,
)
from duebook.llm.chunks import ChunkEncoder, find_split_points
from duebook.llm.ragged import Ragged
from duebook.llm.range_coder import MAX_VOCABULARY, decode_block, encode_block
from duebook.operators.skew import get_shuffle_partitions

_BLOCK_SCHEMA = (
    "shard int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block binary"
)
_SHARD_SCHEMA = "shard int, start bigint, n_ids bigint"

# Each slice of text searches the whole chunk cache once, so slices are larger than elsewhere.
_SLICE_BYTES = 2**23
_CHUNKS_PER_TEXT = 64

# Blocks are large and already compressed, so row groups must be allowed to close after any row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class TextTokenizer:
    """A tokenizer loaded from a `tokenizers` file, with padding and truncation disabled.

    Args:
        match_special_tokens: Whether a special token that appears in a text is encoded as its id
            (the library's default) or treated as ordinary text.
    """

    def __init__(self, path: str | Path, *, match_special_tokens: bool = True):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._match_special_tokens = match_special_tokens
        self._loaded: Tokenizer | None = None
        vocabulary = self._load().get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._by_chunks = None
        if _supports_chunking(json.loads(self._definition)):
            # A byte-level vocabulary represents each byte as one character.
            self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._by_chunks = ChunkEncoder(self._encode_chunks)

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Return the token ids of each text."""
        if self._by_chunks:
            return self._by_chunks.encode(texts)
        return Ragged.from_lists([self._ids_of([text]) for text in to_list(texts)])

    def _encode_chunks(self, chunks: pa.StringArray) -> Ragged:
        """Tokenize chunks, concatenating them where safe: the library is faster on longer texts."""
        chunk_bytes = to_ragged_bytes(chunks)
        keep_boundary = ~find_split_points(chunk_bytes.values)[chunk_bytes.offsets]
        keep_boundary[::_CHUNKS_PER_TEXT] = True
        merged_chunks = to_binary_array(
            Ragged(chunk_bytes.values, chunk_bytes.offsets[keep_boundary])
        ).view(pa.string())
        ids = np.array(self._ids_of(to_list(merged_chunks)), np.int32)
        token_ends = np.cumsum(self._token_bytes[ids])
        return Ragged(
            ids, np.searchsorted(token_ends, chunk_bytes.offsets, side="right")
        )

    def _ids_of(self, texts: list[str]) -> list[int]:
        """Encode the texts as one pretokenized input, which keeps the library single-threaded."""
        self._loaded = self._loaded or self._load()
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._loaded.encode_batch_fast([texts], **options)[0].ids

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = not self._match_special_tokens
        return tokenizer


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TextTokenizer,
    end_id: int,
    *,
    shards: int | None = None,
    block_ids: int = 2**21,
) -> None:
    """Write each text's token ids, followed by `end_id`, to a folder that must be new.

    A null text is treated as empty, so it yields only the end id. Null document ids sort first,
    ties on id are broken by the hash of the text, and duplicate rows are preserved.

    Args:
        shards: The number of files and tasks. Defaults to the number of shuffle partitions.
        block_ids: Target token count per block. A block ends with the document that reaches it.
    """
    spark = docs.sparkSession
    vocabulary_size = max(tokenizer.vocabulary_size, end_id + 1)
    if end_id < 0 or vocabulary_size > MAX_VOCABULARY:
        raise ValueError(f"token ids must lie between 0 and {MAX_VOCABULARY}")
    broadcast_tokenizer = broadcast_with_code(spark, tokenizer)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for doc_ids, ids in _group_into_blocks(
            _tokenize_batches(batches, broadcast_tokenizer.value, end_id), block_ids
        ):
            row = {
                "shard": pa.array([shard], pa.int32()),
                "offset": [offset],
                "n_ids": [len(ids.values)],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": [ids.sizes],
                "block": [encode_block(ids.values, vocabulary_size)],
            }
            yield pa.record_batch(row)
            offset += len(ids.values)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sort_keys = "doc_id", F.xxhash64("text")
    partitioned = texts.repartitionByRange(
        shards or get_shuffle_partitions(docs), *sort_keys
    )
    blocks = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_shard, _BLOCK_SCHEMA
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/blocks")

    shard_sizes = sorted(
        _read_blocks(spark, folder).groupBy("shard").sum("n_ids").collect()
    )
    shard_starts = accumulate((n_ids for _, n_ids in shard_sizes), initial=0)
    index_rows = [
        {"shard": shard, "start": start, "n_ids": n_ids}
        for (shard, n_ids), start in zip(shard_sizes, shard_starts)
    ]
    index_schema = pa.schema(
        {"shard": pa.int32(), "start": pa.int64(), "n_ids": pa.int64()}
    )
    shard_index = spark.createDataFrame(pa.Table.from_pylist(index_rows, index_schema))
    shard_index.coalesce(1).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder written by `write_token_files`. A corrupt block fails the job.

    Returns:
        One row per document: `doc_id`; `start`, its token offset in the corpus; `n_tokens`,
        including the end id; and `ids`, its token ids packed as little-endian uint32 bytes.
    """
    shard_index = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    shard_starts = dict(shard_index.select("shard", "start").collect())

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, offset, _, doc_ids, lengths, block in zip(*batch.columns):
                values = decode_block(block.as_py()).astype("<i4", copy=False)
                ids = Ragged.from_sizes(values, lengths.values.to_numpy())
                documents = {
                    "doc_id": doc_ids.values,
                    "start": shard_starts[shard.as_py()]
                    + offset.as_py()
                    + ids.offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary_array(ids),
                }
                yield pa.record_batch(documents)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_blocks(spark, folder).mapInArrow(decode_batches, schema)


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _supports_chunking(definition: dict) -> bool:
    """Check that a tokenizer uses plain byte-level splitting and no added token would be split."""

    def is_chunk_safe(token: dict) -> bool:
        content = token["content"]
        is_plain = not (token["lstrip"] or token["rstrip"] or token["single_word"])
        has_split_point = find_split_points(
            np.frombuffer(content.encode(), np.uint8)
        ).any()
        return is_plain and content.isascii() and not has_split_point

    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(is_chunk_safe, definition.get("added_tokens", [])))
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: TextTokenizer, end_id: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids = tokenizer.encode(get_texts(batch))
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        yield batch["doc_id"], Ragged.from_sizes(terminated_ids, ids.sizes + 1)


def _group_into_blocks(
    batches: Iterable[tuple[pa.Array, Ragged]], block_ids: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Regroup document batches into blocks whose boundaries do not depend on the batching."""
    doc_ids = pa.array([], pa.int64())
    ids = Ragged.from_lists([])
    for batch_doc_ids, batch_token_ids in batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        ids = ids.followed_by(batch_token_ids)
        while len(ids.values) >= block_ids:
            split_index = np.searchsorted(ids.offsets, block_ids)
            yield doc_ids[:split_index], ids.between(0, split_index)
            doc_ids = doc_ids[split_index:]
            ids = ids.between(split_index, len(ids))
    if len(ids):
        yield doc_ids, ids
