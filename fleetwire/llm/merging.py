"""Merge sorted runs with a loser tree."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from fleetwire._workers import ship_by_value

_END = object()


def merge_runs(runs: list[Iterator[Any]]) -> Iterator[Any]:
    """Items of all sorted ``runs`` in order; equal items keep the order of their runs.

    Each inner node of the tree remembers the run that lost there, so the next item
    needs one comparison per level, against the losers on its way up.
    """
    k = len(runs)
    heads = [next(run, _END) for run in runs]

    def beats(a: int, b: int) -> bool:
        if heads[a] is _END or heads[b] is _END:
            return heads[b] is _END and (heads[a] is not _END or a < b)
        return heads[a] < heads[b] or (a < b and not heads[b] < heads[a])

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not _END:
        yield heads[best]
        heads[best] = next(runs[best], _END)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


ship_by_value(__name__)
