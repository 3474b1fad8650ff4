"""Gap-weighted subsequence kernel (Lodhi et al., 2002) for word similarity.

Similarity is based on shared subsequences of two or three characters, with a decay factor for each skipped
character, which makes it robust to insertions. Signed feature hashing maps the subsequences to a short
vector, so evaluating the kernel against many landmarks takes a single matrix multiplication.
"""

from collections.abc import Iterator

import numpy as np

from stormledger.llm.grams import extend_hash
from stormledger.llm.texts import iter_chunk_slices

DECAY = 0.75
MAX_SKIPPED = 4
VECTOR_BITS = 10
CHUNK_CHARACTERS = 1 << 14
CHUNK_WORDS = 256

# Control characters used as boundary markers, so subsequences can be anchored to the start or end of a word.
_START, _END = "\x02", "\x03"


def subsequence_vectors(words: list[str]) -> np.ndarray:
    """Encode words as unit vectors whose dot products give the normalised kernel. Cost is linear in word length."""
    symbols = np.frombuffer(
        "".join(f"{_START}{word}{_END}" for word in words).encode("utf-32-le"),
        np.uint32,
    )
    lengths = np.array([len(word) + 2 for word in words], np.int64)
    row_offsets = np.repeat(np.arange(len(words)) << VECTOR_BITS, lengths)
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(symbols))
    padded = np.pad(symbols, (0, MAX_SKIPPED + 2))
    flat_vectors = np.zeros(len(words) << VECTOR_BITS, np.float32)

    def extend_and_accumulate(
        hashes: np.ndarray, offset: int, length: int
    ) -> np.ndarray:
        """Extend each subsequence with the character at ``offset`` from its start and add it to the word's vector."""
        hashes = extend_hash(hashes, padded[offset : offset + len(symbols)])
        sign = (hashes >> 16 & 2).astype(np.float32) - 1
        weights = sign * (remaining_chars > offset) * DECAY ** (offset + 1 - length)
        np.add.at(flat_vectors, row_offsets + (hashes >> (32 - VECTOR_BITS)), weights)
        return hashes

    char_hashes = extend_hash(np.zeros_like(symbols), symbols)
    for second_offset in range(1, MAX_SKIPPED + 2):
        pair_hashes = extend_and_accumulate(char_hashes, second_offset, length=2)
        for third_offset in range(second_offset + 1, MAX_SKIPPED + 3):
            extend_and_accumulate(pair_hashes, third_offset, length=3)
    vectors = flat_vectors.reshape(-1, 1 << VECTOR_BITS)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-12)[:, None]


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise kernel, raised to the fourth power to suppress weak matches such as one shared syllable."""
    return np.square(np.square(left @ right.T))


def iter_kernel_rows(words: list[str], landmarks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the word-by-landmark kernel matrix in chunks of rows."""
    for chunk in iter_chunk_slices(
        np.array([len(word) for word in words]), CHUNK_CHARACTERS, CHUNK_WORDS
    ):
        yield kernel(subsequence_vectors(words[chunk]), landmarks)


def kernel_product(
    words: list[str], landmarks: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Multiply the word-by-landmark kernel matrix by ``right`` without materialising the full matrix."""
    return np.concatenate(
        [right[:0], *(rows @ right for rows in iter_kernel_rows(words, landmarks))]
    )
