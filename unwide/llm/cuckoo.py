"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over arrays of 64-bit keys."""

from __future__ import annotations

import numpy as np

from unwide.llm.arrays import mix_hash64

SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 64
MAX_EVICTIONS = 200

# Above this load factor, evictions rarely find an empty slot.
MAX_LOAD_FACTOR = 0.95


class CuckooFilter:
    """Approximate set that stores each key as a 16-bit fingerprint in one of two buckets.

    Zero marks an empty slot. There are no false negatives, and the false positive rate is about
    1 in 8,000.
    """

    def __init__(self, n_buckets: int = INITIAL_BUCKETS) -> None:
        self.slots = np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2")

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        restored = cls(0)
        restored.slots = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        return restored

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        fingerprints, buckets = self._place(keys)
        return self._holding(buckets, fingerprints) | self._holding(
            self._other(buckets, fingerprints), fingerprints
        )

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys not already in the set. Return False on overflow, which needs a rebuild."""
        if np.count_nonzero(self.slots) + len(keys) > MAX_LOAD_FACTOR * self.slots.size:
            return False
        fingerprints, buckets = self._place(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket, evicting a random entry if the bucket is full.
            targets, indices = np.unique(buckets, return_index=True)
            is_empty = self.slots[targets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slot = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            fingerprints[indices], self.slots[targets, slot] = (
                self.slots[targets, slot],
                fingerprints[indices],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            buckets = self._other(buckets, fingerprints)
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys, which must be in the set. Colliding keys each clear a separate slot."""
        fingerprints, buckets = self._place(keys)
        for _ in range(2 * SLOTS_PER_BUCKET):
            matches = self.slots[buckets] == fingerprints[:, None]
            found = np.flatnonzero(matches.any(axis=1))
            slot_indices = buckets[found] * SLOTS_PER_BUCKET + matches[found].argmax(
                axis=1
            )
            slot_indices, deleted = np.unique(slot_indices, return_index=True)
            self.slots.flat[slot_indices] = 0
            fingerprints = np.delete(fingerprints, found[deleted])
            buckets = np.delete(buckets, found[deleted])
            buckets = self._other(buckets, fingerprints)

    def resized(self, keys: np.ndarray) -> CuckooFilter:
        """Build a larger filter containing exactly ``keys``.

        The original keys are required because fingerprints alone don't determine the new buckets.
        """
        new_filter = CuckooFilter(2 * len(self.slots))
        return new_filter if new_filter.insert(keys) else new_filter.resized(keys)

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix_hash64(keys)
        return np.maximum(hashes >> 48, 1).astype(np.uint16), self._bucket(hashes)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(mix_hash64(fingerprints))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self.slots) - 1)).astype(np.int64)

    def _holding(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self.slots[buckets] == fingerprints[:, None]).any(axis=1)
