"""Utilities for applying vectorised functions to a text column in size-limited chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 256


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8. All operators read text this way."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def iter_chunk_slices(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[slice]:
    """Yield consecutive row slices within ``max_size`` and ``max_rows``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        max_stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, side="right")
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    return (
        texts[chunk]
        for chunk in iter_chunk_slices(
            pc.binary_length(texts).to_numpy(), max_bytes, max_rows
        )
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply ``func`` to ``text`` as a scalar Arrow UDF. It receives chunks of complete, non-null texts."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, max_bytes, max_rows)]
        )

    # The UDF is deterministic. asNondeterministic() only stops Spark from duplicating the call in filters on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(sanitize_text())


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, so ``lower``, ``strip`` and ``split`` only handle A-Z and ASCII whitespace."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class WordCache:
    """Caches one computed value per distinct word. Above ``max_bytes``, evicts the newest (typically rarer) words."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        self._values = pa.concat_arrays(
            [self._values, self._compute(encoded.dictionary[n_cached:])]
        )
        self._words = encoded.dictionary
        return self._values.take(encoded.indices[n_cached:])
