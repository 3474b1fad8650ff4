"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one shard of token ids.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many pairs at
once, resolving overlaps in favour of the more frequent pair, so a shard needs a few array passes instead of one
per rule. Each rule's expansion length is stored, so any range can be decoded without decoding the whole shard.
"""

from typing import NamedTuple

import numpy as np

from stormledger.llm.grams import HASH_MULTIPLIER

# A rule costs two symbols and a length, and saves one symbol each time it is used.
MIN_PAIR_COUNT = 4
MIN_GAIN = 0.02


class Grammar(NamedTuple):
    """A shard of token ids compressed as a Re-Pair grammar.

    Symbols below ``n_terminals`` are token ids. Symbol ``n_terminals + i`` represents the pair ``rules[i]`` and
    expands to ``lengths[i]`` ids. ``sequence`` expands to the whole shard.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap the range."""
        symbol_lengths = np.r_[
            np.ones(self.n_terminals, np.int32), self.lengths.astype(np.int32)
        ]
        offsets = np.r_[
            np.int32(0), np.cumsum(symbol_lengths.take(self.sequence), dtype=np.int32)
        ]
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, "<u4")
        first = np.searchsorted(offsets, start, side="right") - 1
        end = np.searchsorted(offsets, stop)
        ids = np.empty(offsets[end] - offsets[first], "<u4")
        symbols = self.sequence[first:end]
        positions = offsets[first:end] - offsets[first]
        while len(symbols):
            ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.n_terminals)
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - np.int64(self.n_terminals), axis=0
            ).T
            positions = positions.take(nonterminal_indices)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left)]
            )
        return ids[start - offsets[first] : stop - offsets[first]]


def compress(ids: np.ndarray) -> Grammar:
    """Compress ``ids`` into a grammar, stopping once a pass shortens the sequence by less than ``MIN_GAIN``."""
    sequence = ids.astype(np.uint32)
    n_terminals = int(sequence.max(initial=0)) + 1
    rules = np.empty((0, 2), np.uint32)
    symbol_lengths = np.ones(n_terminals, np.uint32)
    while len(sequence) > MIN_PAIR_COUNT:
        previous_length = len(sequence)
        sequence, pairs = _replace_frequent_pairs(
            sequence, n_symbols=len(symbol_lengths)
        )
        rules = np.concatenate([rules, pairs])
        symbol_lengths = np.r_[
            symbol_lengths, symbol_lengths[pairs[:, 0]] + symbol_lengths[pairs[:, 1]]
        ]
        if previous_length - len(sequence) < MIN_GAIN * previous_length:
            break
    return Grammar(n_terminals, rules, symbol_lengths[n_terminals:], sequence)


def _replace_frequent_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs with symbols numbered from ``n_symbols``; return the new sequence and those pairs."""
    pairs = (
        sequence[:-1].astype(np.uint32 if n_symbols <= 1 << 16 else np.uint64)
        * n_symbols
        + sequence[1:]
    )
    frequent_pairs = _find_frequent_pairs(pairs)
    ranks = _rank_pairs(pairs, frequent_pairs)
    positions = _select_non_overlapping_pairs(ranks, len(frequent_pairs))
    selected_ranks = ranks.take(positions)
    meets_min_count = (
        np.bincount(selected_ranks, minlength=len(frequent_pairs)) >= MIN_PAIR_COUNT
    )
    accepted_indices = np.flatnonzero(meets_min_count.take(selected_ranks))
    positions = positions.take(accepted_indices)
    new_symbols = (n_symbols - 1 + np.cumsum(meets_min_count)).astype(np.uint32)
    sequence[positions] = new_symbols.take(selected_ranks.take(accepted_indices))
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.compress(keep_mask), np.column_stack(
        np.divmod(frequent_pairs[meets_min_count], n_symbols)
    ).astype(np.uint32)


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, most frequent first.

    Ties are broken by hash. In natural order, ranks could increase throughout a repeated passage, so that only
    its first pair would outrank its neighbours.
    """
    sorted_pairs = np.sort(pairs)
    repeats = sorted_pairs[MIN_PAIR_COUNT - 1 :].compress(
        sorted_pairs[MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - MIN_PAIR_COUNT]
    )
    starts = np.flatnonzero(np.r_[len(repeats) > 0, repeats[1:] != repeats[:-1]])
    frequent_pairs = repeats[starts]
    counts = np.diff(starts, append=len(repeats))
    return frequent_pairs[
        np.argsort(
            -counts << 32 | frequent_pairs.astype(np.uint32) * HASH_MULTIPLIER,
            kind="stable",
        )
    ]


def _rank_pairs(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``frequent_pairs``, or ``len(frequent_pairs)`` if it is not found.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    bits = len(frequent_pairs).bit_length() + 3
    rank_table = np.full(1 << bits, len(frequent_pairs), np.int32)
    np.minimum.at(
        rank_table,
        frequent_pairs.astype(np.uint32) * HASH_MULTIPLIER >> (32 - bits),
        np.arange(len(frequent_pairs), dtype=np.int32),
    )
    candidate_ranks = rank_table.take(
        pairs.astype(np.uint32, copy=False) * HASH_MULTIPLIER >> (32 - bits)
    )
    is_mismatch = np.pad(frequent_pairs, (0, 1)).take(candidate_ranks) != pairs
    return np.maximum(candidate_ranks, is_mismatch * np.int32(len(frequent_pairs)))


def _select_non_overlapping_pairs(ranks: np.ndarray, sentinel_rank: int) -> np.ndarray:
    """Return the positions of pairs that outrank both neighbours, taking every other pair in a run of one symbol."""
    is_selected = ranks < sentinel_rank
    is_selected[1:] &= ranks[1:] <= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] <= ranks[1:]
    overlap_positions = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(overlap_positions, prepend=-1) > 1, overlap_positions, 0)
    )
    is_selected[overlap_positions[(overlap_positions - run_starts) % 2 == 0]] = False
    return np.flatnonzero(is_selected)
