"""A minimal perfect hash using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.batches import to_numpy_mask, hash_strings, mix_hashes
from duebook.llm.ragged import Ragged

_SEEDS_PER_ATTEMPT = 16


class PerfectHash:
    """A single-probe lookup table that stores n distinct byte strings in exactly n slots.

    Keys are hashed into buckets. A multi-key bucket stores a seed that maps all its keys to free
    slots, and a single-key bucket directly stores one of the remaining slots.
    """

    def __init__(self, keys: Sequence[bytes], values: Sequence[int]):
        key_array = pa.array(keys, pa.binary())
        hashes = hash_strings(key_array)
        if not 0 < len(np.unique(hashes)) == len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = np.uint64(len(keys))
        self._displacements = np.zeros(len(keys), np.int64)

        bucket_ids = (hashes % self._size).astype(np.int64)
        sizes = np.bincount(bucket_ids, minlength=len(keys))
        buckets = list(Ragged.from_sizes(hashes[np.argsort(bucket_ids)], sizes))
        is_free = np.ones(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            self._displacements[bucket], slots = self._first_fit(
                buckets[bucket], is_free
            )
            is_free[slots] = False
        self._displacements[sizes == 1] = ~np.flatnonzero(is_free)

        slot_order = np.argsort(self.slots(key_array))
        self._keys = key_array.take(slot_order)
        self._values = np.asarray(values, np.int32)[slot_order]

    def slots(self, keys: pa.BinaryArray) -> np.ndarray:
        """Return the slot index each key maps to, without checking membership."""
        hashes = hash_strings(keys)
        displacements = self._displacements[hashes % self._size]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def find(self, keys: pa.BinaryArray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is not in the table."""
        slots = self.slots(keys)
        return np.where(
            to_numpy_mask(pc.equal(self._keys.take(slots), keys)),
            self._values[slots],
            -1,
        )

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (
            mix_hashes(hashes ^ mix_hashes(seeds.view(np.uint64))) % self._size
        ).astype(np.int64)

    def _first_fit(
        self, hashes: np.ndarray, is_free: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return the smallest seed that maps the hashes to distinct free slots, and those slots."""
        for start_seed in count(0, _SEEDS_PER_ATTEMPT):
            seeds = np.arange(start_seed, start_seed + _SEEDS_PER_ATTEMPT)
            slots = np.sort(self._displaced(hashes, seeds[:, None]))
            is_valid = is_free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(
                axis=1
            )
            if is_valid.any():
                return seeds[is_valid.argmax()], slots[is_valid.argmax()]
