"""Executor-side helpers for corpus operators: bounded Arrow batches, word splitting and hashing."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.ragged import Ragged

# Approximate bytes of text a task processes at a time. A single longer text is not split.
_SLICE_BYTES = 2**21

Columns = Sequence[pa.Array | np.ndarray | list]


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each contain about `slice_bytes` bytes of `text`."""
    for batch in batches:
        cum_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cum_bytes // slice_bytes, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def get_texts(batch: pa.RecordBatch) -> pa.StringArray:
    """Return the `text` column with nulls replaced by empty strings."""
    return batch["text"].cast(pa.string()).fill_null("")


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Map each bounded slice of `df` to any number of rows; `func` returns the schema's columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.StringArray], Columns], added_ddl: str
) -> DataFrame:
    """Replace `text` with the columns in `added_ddl`, computed by `func` per slice of texts."""
    passthrough_schema = df.drop("text").schema
    names = passthrough_schema.names
    schema = StructType(
        [*passthrough_schema.fields, *StructType.fromDDL(added_ddl).fields]
    )
    return map_slices(
        df, lambda batch: [*batch.select(names), *func(get_texts(batch))], schema
    )


def broadcast_with_code(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def split_words(
    texts: pa.StringArray, separator: str | None = None
) -> tuple[Ragged, pa.Array]:
    """Split texts into dictionary-encoded words, returning per-text indices and the dictionary.

    Texts are split on ASCII whitespace. If a `separator` regex is given, words are also lowercased
    and split on its matches. This slower step runs only once per distinct word.
    """
    word_indices, dictionary = _dictionary_encode(pc.ascii_split_whitespace(texts))
    if separator is None:
        return word_indices, dictionary
    parts, dictionary = _dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(dictionary), separator)
    )
    return word_indices.expanded(parts), dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string's bytes."""
    byte_strings = to_list(strings.cast(pa.binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values, zero-padding at the end."""
    padded = np.concatenate([values.astype(np.uint64), np.zeros(width - 1, np.uint64)])
    hashes = np.full(len(values), width, np.uint64)
    for offset in range(width):
        hashes = mix_hashes(hashes) ^ padded[offset : offset + len(values)]
    return mix_hashes(hashes)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively using Fibonacci hashing and an xorshift."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def to_ragged_bytes(strings: pa.Array) -> Ragged:
    """Return a zero-copy view of each value's bytes in a string or binary array with no nulls."""
    _, offsets, data = strings.buffers()
    if not len(strings):
        return Ragged.from_sizes(np.empty(0, np.uint8), [])
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(rows: Ragged) -> pa.BinaryArray:
    """Return each row's raw bytes as an Arrow binary array. Inverse of `to_ragged_bytes`."""
    offsets = pa.array(rows.offsets * rows.values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(rows.values))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, data])


def to_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list. Several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_numpy_mask(condition: pa.BooleanArray) -> np.ndarray:
    """Convert an Arrow boolean array with no nulls to a NumPy mask."""
    return condition.to_numpy(zero_copy_only=False)


def _dictionary_encode(lists: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode the strings in a list array, dropping empty strings from each row."""
    encoded = lists.flatten().dictionary_encode()
    indices = Ragged.from_arrow(lists, encoded.indices.to_numpy())
    return (
        indices.where(indices.values != encoded.dictionary.index("").as_py()),
        encoded.dictionary,
    )


class _PickleByValue:
    """Unpickles as the wrapped object. Spark's pickler would serialize its classes by reference."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
