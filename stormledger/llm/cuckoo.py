"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014): approximate set membership with deletion.

Keys are 64-bit hashes. Each is stored as a 16-bit fingerprint in one of two four-slot buckets, and either bucket
index can be derived from the other and the fingerprint. There are no false negatives, and the false positive rate
is about 1 in 10,000.
"""

import random

import numpy as np

SLOTS = 4
MAX_EVICTIONS = 500
INITIAL_LOAD = 0.7


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost a key and must be rebuilt with more capacity."""


class CuckooFilter:
    def __init__(self, stored: bytes):
        self._buckets = np.frombuffer(stored, "<u2").reshape(-1, SLOTS).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``keys``, with spare capacity for later inserts."""
        n_buckets = 1 << int(len(keys) / (SLOTS * INITIAL_LOAD)).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS * n_buckets))
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterFullError:
                n_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, i1, i2 = self._places(keys)
        return (
            (self._buckets[i1] == fingerprints[:, None])
            | (self._buckets[i2] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        rng = random.Random(0)
        for fingerprint, bucket, alt_bucket in zip(
            *(values.tolist() for values in self._places(keys)), strict=True
        ):
            if self._replace(alt_bucket, 0, fingerprint):
                continue
            for _ in range(MAX_EVICTIONS):
                if self._replace(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(SLOTS)
                fingerprint, self._buckets[bucket, slot] = (
                    int(self._buckets[bucket, slot]),
                    fingerprint,
                )
                bucket = self._other_bucket(bucket, fingerprint)
            else:
                raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Keys that share a fingerprint and bucket occupy separate slots."""
        for fingerprint, bucket, alt_bucket in zip(
            *(values.tolist() for values in self._places(keys)), strict=True
        ):
            if not (
                self._replace(bucket, fingerprint, 0)
                or self._replace(alt_bucket, fingerprint, 0)
            ):
                raise KeyError("the key was never inserted")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's fingerprint and two bucket indices. Fingerprints are nonzero, as zero marks a free slot."""
        fingerprints = (keys >> 32) % 0xFFFF + 1
        primary_buckets = keys % len(self._buckets)
        return (
            fingerprints,
            primary_buckets,
            self._other_bucket(primary_buckets, fingerprints),
        )

    def _other_bucket[T: (int, np.ndarray)](self, bucket: T, fingerprint: T) -> T:
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) % len(self._buckets)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots
