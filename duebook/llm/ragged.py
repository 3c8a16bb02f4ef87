"""Ragged arrays: variable-length numeric rows stored as flat value and offset arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Row `i` is `values[offsets[i]:offsets[i + 1]]`. The offsets cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> "Ragged":
        """Split `values` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]]) -> "Ragged":
        """Build an int32 ragged array from nested sequences."""
        values = np.fromiter(chain.from_iterable(rows), np.int32)
        return cls.from_sizes(values, list(map(len, rows)))

    @classmethod
    def from_arrow(
        cls, list_array: pa.Array, values: np.ndarray | None = None
    ) -> "Ragged":
        """Convert an Arrow list array, optionally substituting `values`. Null rows become empty."""
        if values is None:
            values = list_array.flatten().to_numpy()
        return cls.from_sizes(
            values, list_array.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers with the given `starts` and `sizes`."""
        ends = np.cumsum(sizes, dtype=np.int64)
        values = np.repeat(starts - (ends - sizes), sizes)
        values += np.arange(len(values))
        return cls(values, np.concatenate([[0], ends]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def looked_up(self, table: np.ndarray) -> "Ragged":
        """Replace each value with its entry in `table`."""
        return Ragged(table[self.values], self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows in the given order. Arrow copies whole rows, which is faster than indexing."""
        values = np.ascontiguousarray(self.values)
        itemsize = self.values.itemsize
        buffers = [None, pa.py_buffer(self.offsets * itemsize), pa.py_buffer(values)]
        selected = pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )
        _, byte_offsets, data = selected.buffers()
        offsets = np.frombuffer(byte_offsets, np.int64, len(indices) + 1) // itemsize
        return Ragged(np.frombuffer(data, self.values.dtype, offsets[-1]), offsets)

    def between(self, start: int, stop: int) -> "Ragged":
        """Slice rows from `start` (inclusive) to `stop` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def expanded(self, table: "Ragged") -> "Ragged":
        """Replace each value with all values of the row it indexes in `table`."""
        expansions = table.take(self.values)
        return Ragged(expansions.values, expansions.offsets[self.offsets])

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate these rows with the rows of `other`."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def sums(self) -> np.ndarray:
        """Return the sum of each row as float64."""
        return np.bincount(self.owners, self.values, len(self)).astype(np.float64)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
