"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens match a vocabulary entry exactly and are resolved in bulk by a minimal perfect hash.
The rest are merged from individual bytes using a doubly linked list and a heap of candidate
merges. Encoding and decoding are map-only: the vocabulary is broadcast and there is no shuffle.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from duebook.llm.batches import (
    Columns,
    to_binary_array,
    to_list,
    to_ragged_bytes,
    map_texts,
    broadcast_with_code,
)
from duebook.llm.chunks import ChunkEncoder
from duebook.llm.perfect_hash import PerfectHash
from duebook.llm.ragged import Ragged

# GPT-2's pre-tokenization pattern, which the rank files assume. Each match is a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limit the vocabulary size because it is broadcast.
_MAX_TOKENS = 2**21


class Vocabulary:
    """Maps byte strings to ranks. A token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        if len(ranks) > _MAX_TOKENS or not all(
            0 <= rank < _MAX_TOKENS for rank in ranks.values()
        ):
            raise ValueError(f"ranks must lie between 0 and {_MAX_TOKENS}")
        self._ranks = dict(ranks)
        self._whole = PerfectHash(list(ranks), list(ranks.values()))
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file in which each line is a base64-encoded token, a space and its rank."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Encode each text as token IDs."""
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        pretokens = pa.array(
            [pretokenize(text) for text in to_list(texts)], pa.list_(pa.string())
        )
        encoded = pretokens.flatten().dictionary_encode()
        unique_pretokens = encoded.dictionary.view(pa.binary())

        lookup_ids = self._whole.find(unique_pretokens)
        misses = np.flatnonzero(lookup_ids < 0)
        merged_ids = Ragged.from_lists(
            list(map(self._merge, to_list(unique_pretokens.take(misses))))
        )
        ids = Ragged(lookup_ids, np.arange(len(lookup_ids) + 1)).followed_by(merged_ids)
        row_indices = np.arange(len(lookup_ids))
        row_indices[misses] = len(lookup_ids) + np.arange(len(misses))
        return Ragged.from_arrow(
            pretokens, row_indices[encoded.indices.to_numpy()]
        ).expanded(ids)

    def decode(self, ids: Ragged) -> pa.BinaryArray:
        """Decode each row of token IDs to bytes."""
        in_range = ((ids.values >= 0) & (ids.values < len(self._tokens))).all()
        if not in_range or (tokens := self._tokens.take(ids.values)).null_count:
            raise ValueError("some token ids are not in the vocabulary")
        token_bytes = to_ragged_bytes(tokens)
        return to_binary_array(
            Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        )

    def _merge(self, pretoken: bytes) -> list[int]:
        """Merge adjacent pairs in O(n log n), lowest rank first with ties broken left to right.

        Each segment is indexed by its start offset. `ends` points to the next segment, or is 0 once
        the segment is merged into its predecessor. `prev` points to the previous segment.
        """
        get_rank, size = self._ranks.get, len(pretoken)
        ends = list(range(1, size + 1))
        prev = list(range(-1, size - 1))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = ends[start]
            if not start < middle < stop or ends[middle] != stop:
                continue
            ends[start], ends[middle] = stop, 0
            if stop < size:
                prev[stop] = start
                if (rank := get_rank(pretoken[start : ends[stop]])) is not None:
                    heappush(heap, (rank, start, ends[stop]))
            if start and (rank := get_rank(pretoken[prev[start] : stop])) is not None:
                heappush(heap, (rank, prev[start], stop))
        return [
            get_rank(pretoken[start:stop]) for start, stop in enumerate(ends) if stop
        ]


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, *, decode: bool = False
) -> DataFrame:
    """Tokenize each row and return its `doc_id` and token `ids`.

    Null text is treated as empty. Special tokens are not supported and are encoded as plain text.

    Args:
        decode: Also return the `decoded` bytes, to verify the round trip in a single pass.
    """
    tokenizer_bc = broadcast_with_code(
        docs.sparkSession, (vocabulary, ChunkEncoder(vocabulary.encode))
    )

    def encode_batch(texts: pa.StringArray) -> Columns:
        vocab, encoder = tokenizer_bc.value
        ids = encoder.encode(texts)
        return [ids.to_arrow(), vocab.decode(ids)] if decode else [ids.to_arrow()]

    added_ddl = "ids array<int>, decoded binary" if decode else "ids array<int>"
    return map_texts(docs.select("doc_id", "text"), encode_batch, added_ddl)


def decode_ids(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` and return its `doc_id` and `decoded` bytes.

    Null `ids` decode to empty bytes, and an out-of-vocabulary ID fails the job. The output is valid
    UTF-8 only if the IDs encode complete characters.
    """
    vocabulary_bc = broadcast_with_code(encoded_docs.sparkSession, vocabulary)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = vocabulary_bc.value.decode(Ragged.from_arrow(batch["ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    schema = StructType(
        [encoded_docs.schema["doc_id"], StructField("decoded", BinaryType())]
    )
    return encoded_docs.select("doc_id", "ids").mapInArrow(decode_partition, schema)
