"""A fixed-size hash table for short keys, with vectorized lookups."""

import numpy as np

from cohortwatch.llm.arrays import GOLDEN_GAMMA


class SlotTable:
    """A direct-mapped hash table. Each slot is a uint64 row holding the key's limbs followed by its value.

    Keys are passed as an array with one row per limb and must not be all zero. Lookups compare the full key, so
    there are no false positives. Inserting into an occupied slot evicts the existing entry.
    """

    def __init__(self, rows: np.ndarray):
        self.rows = rows

    @classmethod
    def empty(cls, bits: int, n_limbs: int) -> "SlotTable":
        return cls(np.zeros((1 << bits, n_limbs + 1), np.uint64))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[0] * GOLDEN_GAMMA
        for limb in keys[1:]:
            hashes ^= limb
            hashes *= GOLDEN_GAMMA
        hashes >>= np.uint64(65 - len(self.rows).bit_length())
        return hashes.view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one value per key and the indices of missing keys. Values for missing keys are undefined."""
        entries = self.rows.take(self._slots(keys), axis=0).T
        is_miss = entries[0] != keys[0]
        for stored_limb, limb in zip(entries[1:], keys[1:]):
            is_miss |= stored_limb != limb
        return entries[-1].copy(), np.flatnonzero(is_miss)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert the key-value pairs in order, overwriting earlier entries on collision."""
        self.rows[self._slots(keys)] = np.column_stack(
            [*keys, values.astype(np.uint64)]
        )
