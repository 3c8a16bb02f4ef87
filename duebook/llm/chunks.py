"""Cached tokenization that encodes each distinct word once instead of at every occurrence.

With the byte-level BPE split pattern, a token never extends from a visible character into
whitespace, or from a letter into punctuation. Text can therefore be split at these boundaries into
*chunks*, such as " word" and ",", that are encoded independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.batches import to_binary_array, to_ragged_bytes, to_numpy_mask
from duebook.llm.ragged import Ragged

# Number of chunks cached per worker, at about 40 bytes each. The cache is cleared when full.
_CACHE_CAPACITY = 1_500_000


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of known-safe split points over all UTF-8 byte offsets, including the end."""
    # Whitespace and the most common punctuation precede the digits in ASCII.
    candidates = np.flatnonzero(data[1:] < ord("0")) + 1
    byte = data.take(candidates)
    prev_byte = data.take(candidates - 1)
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    after_visible = prev_byte > ord(" ")
    # All non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    non_ascii = np.flatnonzero(prev_byte >= 0x80)
    prev2, prev3 = (
        data.take(candidates[non_ascii] - offset, mode="clip") for offset in (2, 3)
    )
    after_visible[non_ascii] = (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))

    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = after_letter | (
        after_visible & ((byte == ord(" ")) | (byte == ord("\n")))
    )
    return is_split


def split_chunks(texts: pa.StringArray) -> tuple[Ragged, pa.Array]:
    """Split texts into dictionary-encoded chunks, returning per-text indices and the dictionary."""
    text_bytes = to_ragged_bytes(texts)
    is_split = find_split_points(text_bytes.values)
    is_split[text_bytes.offsets] = True
    splits = np.flatnonzero(is_split)
    encoded = (
        to_binary_array(Ragged(text_bytes.values, splits))
        .view(pa.string())
        .dictionary_encode()
    )
    row_offsets = np.searchsorted(splits, text_bytes.offsets)
    return Ragged(encoded.indices.to_numpy(), row_offsets), encoded.dictionary


class ChunkEncoder:
    """Encodes texts with a chunk-level encoding function, memoizing results in a bounded cache."""

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], Ragged],
        capacity: int = _CACHE_CAPACITY,
    ):
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        self._forget()

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Encode each text as token IDs."""
        if len(self._chunks) > self._capacity:
            self._forget()
        chunk_indices, chunks = split_chunks(texts)
        # It is cheaper to build the hash table on the small batch and probe with the large cache.
        positions = pc.index_in(self._chunks, chunks)
        cache_rows = np.full(len(chunks), -1)
        cache_rows[positions.drop_null().to_numpy()] = np.flatnonzero(
            to_numpy_mask(positions.is_valid())
        )

        cache_misses = np.flatnonzero(cache_rows < 0)
        cache_rows[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        new_chunks = chunks.take(cache_misses)
        self._ids = self._ids.followed_by(self._encode_chunks(new_chunks))
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return chunk_indices.expanded(self._ids.take(cache_rows))

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.string())
        self._ids = Ragged.from_lists([])
