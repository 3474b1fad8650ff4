"""Find token runs (n-grams) shared across pages using a suffix array over their concatenated token streams.

Streams and runs are strings of tokens joined by ``TOKEN_SEPARATOR``. Any longer repeat consists of overlapping
minimum-length repeats, so only runs of that length are indexed and suffixes are sorted only to that depth.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_SEPARATOR = "\n"
_EMPTY_RUNS = pa.array([], pa.string())


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix offsets sorted by their first ``depth`` tokens, and a mask marking each new prefix.

    Uses prefix doubling (Manber and Myers, 1993) up to ``depth``. Ties keep their original order.
    """
    rank, prefix_length = tokens.astype(np.int64), 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_rank = np.pad(rank[step:] + 1, (0, min(step, len(rank))))
        rank = np.unique(rank << 32 | next_rank, return_inverse=True)[1]
        prefix_length = prefix_length + step
    sorted_keys = np.sort(rank << 32 | np.arange(len(rank)))
    return sorted_keys & 0xFFFFFFFF, np.diff(sorted_keys >> 32, prepend=-1) != 0


class RunIndex:
    """An index of all runs of ``length`` tokens in a batch of pages. Each run maps to one suffix array interval.

    ``query_runs`` are sorted together with the page suffixes, which locates all their occurrences at once.
    """

    def __init__(
        self, pages: pa.Array, length: int, query_runs: pa.Array = _EMPTY_RUNS
    ):
        streams = pc.split_pattern(
            pa.concat_arrays([pages.cast(pa.string()), query_runs.cast(pa.string())]),
            TOKEN_SEPARATOR,
        )
        encoded = streams.values.dictionary_encode()
        offsets = streams.offsets.to_numpy()
        self._length = length
        self._n_pages = len(pages)
        self._vocabulary = encoded.dictionary
        # Terminate each stream with a unique sentinel so repeats cannot cross stream boundaries.
        self._tokens = np.insert(
            encoded.indices.to_numpy(),
            offsets[1:],
            len(encoded.dictionary) + np.arange(len(streams)),
        )
        self._starts = offsets + np.arange(len(offsets))

        suffixes, is_new_prefix = build_suffix_array(self._tokens, length)
        interval_ids = np.cumsum(is_new_prefix) - 1
        stream_ids = np.repeat(np.arange(len(streams)), np.diff(self._starts))[suffixes]
        is_first_in_page = (is_new_prefix | (np.diff(stream_ids, prepend=-1) != 0)) & (
            stream_ids < len(pages)
        )
        self._examples = suffixes[is_new_prefix]
        self._holders = np.bincount(
            interval_ids[is_first_in_page], minlength=len(self._examples)
        )
        self._interval_at = np.empty(len(suffixes), np.int32)
        self._interval_at[suffixes] = interval_ids
        self._wanted = self._interval_at[self._starts[len(pages) : -1]]

    def repeated(self, min_pages: float) -> pa.Array:
        """Return the runs that occur in at least ``max(min_pages, 2)`` pages."""
        starts = self._examples[self._holders >= max(min_pages, 2)]
        tokens = (
            self._vocabulary.take(self._tokens[starts + shift])
            for shift in range(self._length)
        )
        return pc.binary_join_element_wise(*tokens, TOKEN_SEPARATOR)

    def holders(self) -> np.ndarray:
        """Return the number of pages containing each query run (its document frequency)."""
        return self._holders[self._wanted]

    def cover(self, counts: np.ndarray) -> list[np.ndarray]:
        """Return, per page, each token's maximum ``counts`` value over the query runs covering it, defaulting to 1."""
        interval_counts = np.ones(len(self._holders), np.int64)
        interval_counts[self._wanted] = counts
        start_counts = interval_counts[self._interval_at]
        max_counts = start_counts.copy()
        for shift in range(1, self._length):
            np.maximum(
                max_counts[shift:], start_counts[:-shift], out=max_counts[shift:]
            )
        return [
            page[:-1]
            for page in np.split(max_counts, self._starts[1 : self._n_pages + 1])[:-1]
        ]
