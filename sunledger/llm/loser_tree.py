"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator

_EXHAUSTED = object()


def merge_runs(runs: Iterable[Iterable]) -> Iterator:
    """Yield the items of all runs in sorted order. The merge is stable: ties go to the earlier run.

    Each internal node stores the run that lost the comparison there. Advancing the winner replays only its
    leaf-to-root path, so each item costs one comparison per level, and only one item per run is held in memory.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def precedes(run: int, other: int) -> bool:
        if heads[run] is _EXHAUSTED or heads[other] is _EXHAUSTED:
            return heads[other] is _EXHAUSTED
        return heads[run] <= heads[other] if run < other else heads[run] < heads[other]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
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
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
