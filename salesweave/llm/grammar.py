"""Re-Pair grammar compression for token id sequences. Each rule replaces a frequent pair of symbols."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from salesweave.llm.arrays import lengths_to_offsets, find_runs


@dataclass(frozen=True)
class Grammar:
    """Symbols below `terminals` are token ids. Symbol `terminals + r` expands to `left[r]` followed by `right[r]`."""

    terminals: int
    left: np.ndarray
    right: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.terminals, np.int64), self.expansion_lengths]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths[self.sequence])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only the rules that overlap that range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        needs_trimming = self._offsets[first] < start or self._offsets[last] > stop
        token_ids = np.empty(stop - start, "<u4")
        while len(symbols):
            if needs_trimming:
                in_range = (positions < len(token_ids)) & (
                    positions + self._symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            terminal_idx = np.flatnonzero(symbols < self.terminals)
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            token_ids[positions[terminal_idx]] = symbols[terminal_idx]
            rules = symbols[nonterminal_idx] - self.terminals
            positions = positions[nonterminal_idx]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[left]]
            )
        return token_ids


def _sort_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded pairs starting at `positions` and their positions, sorted by (pair, position)."""
    pairs = sequence[positions].astype(np.int64) * num_symbols + sequence[1:][positions]
    position_bits = len(sequence).bit_length()
    if (num_symbols * num_symbols).bit_length() + position_bits > 63:
        order = np.argsort(pairs, kind="stable")
        return pairs[order], positions[order]
    # Sorting packed integers is several times faster than argsort.
    packed = pairs << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & (1 << position_bits) - 1


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping pairs to replace. In a run of tied ranks, every other pair is selected."""
    padded = np.pad(ranks, 1)
    selected = (ranks > padded[:-2]) & (ranks >= padded[2:])
    tied = np.flatnonzero((ranks == padded[:-2]) & (ranks > 0))
    run_starts, run_lengths = find_runs(tied - np.arange(len(tied)))
    tied = tied[(np.arange(len(tied)) - np.repeat(run_starts, run_lengths)) % 2 == 1]
    selected[tied] = ranks[tied] >= padded[2:][tied]
    return selected


def compress(
    token_ids: np.ndarray, min_count: int = 4, min_gain: float = 0.005
) -> Grammar:
    """Repeatedly replace frequent pairs with new symbols until a pass saves at most `min_gain` of the sequence.

    Classic Re-Pair replaces only the most frequent pair per pass. This variant replaces every occurrence that is
    more frequent than both overlapping pairs, which Re-Pair would also process first, so it needs a few passes
    instead of thousands. A rule must be used at least `min_count` times to offset its storage cost.
    """
    sequence = token_ids.astype(np.int32)
    num_terminals = int(sequence.max(initial=0)) + 1
    lengths = np.ones(num_terminals, np.int64)
    left_symbols = [sequence[:0]]
    right_symbols = [sequence[:0]]
    # An infrequent pair stays infrequent until one of its symbols is replaced, so skip recounting it.
    is_candidate = np.ones(len(sequence), bool)
    while True:
        pairs, positions = _sort_pairs(
            sequence, np.flatnonzero(is_candidate[:-1]), len(lengths)
        )
        starts, counts = find_runs(pairs)
        frequent = np.flatnonzero(counts >= min_count)
        if not len(frequent):
            break
        pair_ranks = np.zeros(len(counts), np.int32)
        ranks = np.zeros(len(sequence), np.int32)
        pair_ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = (
            np.arange(len(frequent)) + 1
        )
        ranks[positions] = np.repeat(pair_ranks, counts)

        selected = np.flatnonzero(_select_non_overlapping_pairs(ranks)[positions])
        starts, use_counts = find_runs(pairs[selected])
        meets_min_count = use_counts >= min_count
        rule_positions = positions[selected[starts[meets_min_count]]]
        replaced = positions[selected[np.repeat(meets_min_count, use_counts)]]
        left_symbols.append(sequence[rule_positions])
        right_symbols.append(sequence[rule_positions + 1])
        sequence[replaced] = np.repeat(
            len(lengths) + np.arange(len(rule_positions), dtype=np.int32),
            use_counts[meets_min_count],
        )
        is_new = sequence >= len(lengths)
        lengths = np.concatenate(
            [lengths, lengths[left_symbols[-1]] + lengths[right_symbols[-1]]]
        )

        is_candidate = ranks > 0
        is_candidate[:-1] |= is_new[1:]
        retained_idx = np.flatnonzero(~np.roll(is_new, 1))
        sequence = sequence[retained_idx]
        is_candidate = is_candidate[retained_idx]
        if len(replaced) <= min_gain * len(sequence):
            break
    return Grammar(
        num_terminals,
        np.concatenate(left_symbols),
        np.concatenate(right_symbols),
        lengths[num_terminals:],
        sequence,
    )
