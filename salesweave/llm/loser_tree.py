"""K-way merge of sorted runs using a loser tree (tournament tree), with one comparison per level."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")

_EXHAUSTED = object()


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Yield all items in sorted order. The merge is stable: ties go to the earlier run.

    Run r is leaf `len(runs) + r`, and each internal node stores the run that lost its comparison. After the winner's
    item is yielded, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs] or [iter(())]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(run_a: int, run_b: int) -> bool:
        if heads[run_a] is _EXHAUSTED or heads[run_b] is _EXHAUSTED:
            return heads[run_b] is _EXHAUSTED
        return (
            heads[run_a] <= heads[run_b]
            if run_a < run_b
            else heads[run_a] < heads[run_b]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
