"""Hashed character n-gram features, with one matrix row per text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^32 divided by the golden ratio, the usual odd multiplier for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def extend_hash(state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Update each sequence's 32-bit hash with one more symbol. Only the high bits are well mixed."""
    return ((state ^ (state >> 15)) + symbols) * HASH_MULTIPLIER


class Characters(NamedTuple):
    """The concatenated code points of a batch of texts, padded with spaces so that no n-gram spans two texts."""

    symbols: np.ndarray
    lengths: np.ndarray
    longest: int

    @classmethod
    def of(cls, texts: pa.Array, longest: int) -> "Characters":
        padding = " " * (longest - 1)
        encoded = padding.join(["", *texts.to_pylist(), ""]).encode("utf-32-le")
        return cls(
            np.frombuffer(encoded, np.uint32),
            pc.utf8_length(texts).to_numpy() + len(padding),
            longest,
        )

    def _hashes(self) -> Iterator[np.ndarray]:
        state = np.zeros(self.lengths.sum(), np.uint32)
        for offset in range(self.longest):
            state = extend_hash(state, self.symbols[offset : offset + len(state)])
            yield state

    def _row_starts(self, bits: int) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)) << bits, self.lengths)

    def counts(self, bits: int) -> np.ndarray:
        """Count each text's n-grams of length ``longest`` in ``2 ** bits`` hash buckets."""
        *_, hashes = self._hashes()
        flat_indices = self._row_starts(bits) + (hashes >> (32 - bits))
        return (
            np.bincount(flat_indices, minlength=len(self.lengths) << bits)
            .reshape(-1, 1 << bits)
            .astype(np.float32)
        )

    def presence(self, bits: int) -> np.ndarray:
        """Flag, for each text, which of ``2 ** bits`` hash buckets contain an n-gram of length 1 to ``longest``."""
        is_present = np.zeros(len(self.lengths) << bits, bool)
        row_starts = self._row_starts(bits)
        for hashes in self._hashes():
            is_present[row_starts + (hashes >> (32 - bits))] = True
        return is_present.reshape(-1, 1 << bits)


def hellinger_normalize(counts: np.ndarray) -> np.ndarray:
    """Take the square root of each row's relative frequencies, giving unit vectors insensitive to text length."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
