"""Pack items into as few bins as possible, by bin completion with branch and bound.

Items of equal length are alike, so the search works on the number of items of
each length: its size depends on the capacity, not on the number of items. It
always completes the bin of the longest item left, with the fillings that waste
least, and repeats a filling as long as there are items for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Fillings of a bin, as pairs of length and number of items.
Filling = tuple[tuple[int, int], ...]

# Search steps after which the best packing found so far is taken, if it isn't proven to be the best.
STEPS = 6_000


@dataclass(frozen=True)
class Plan:
    """Fillings with the number of bins that get each, and a number of bins that no packing can go below."""

    fillings: list[tuple[Filling, int]]
    least: int

    @property
    def bins(self) -> int:
        return sum(times for _, times in self.fillings)


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``counts[length]`` items.

    Items over half a bin need one each. For every k, those longer than ``capacity - k`` have no room for items of k
    or more, so such items must fit beside the other large ones or into further bins.
    """
    lengths = np.arange(capacity + 1)
    items, volume = np.cumsum(counts), np.cumsum(counts * lengths)
    half = capacity // 2
    k = np.arange(half + 1)
    large = items[-1] - items[half]
    # Large items that leave at least k free, and the middle ones: from k to half a bin.
    beside, beside_volume = items[capacity - k] - items[half], volume[capacity - k] - volume[half]
    middle_volume = volume[half] - np.r_[0, volume[:half]]
    more = -((beside * capacity - beside_volume - middle_volume) // capacity)
    return int(max(large + np.maximum(more, 0).max(), -(-volume[-1] // capacity)))


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Longest items first, each into the fullest bin that has room for it."""
    # Open bins by free space: fillings and how many bins have each.
    free: dict[int, list[tuple[Filling, int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for space in sorted(s for s in free if s >= length):
            each = space // length
            fillings, kept = free.pop(space), []
            for filling, times in fillings:
                full = min(times, left // each)
                rest = min(left - full * each, each) if full < times else 0
                for number, bins in ((each, full), (rest, 1 if rest else 0)):
                    if bins:
                        free.setdefault(space - number * length, []).append((filling + ((length, number),), bins))
                        left -= number * bins
                        times -= bins
                if times:
                    kept.append((filling, times))
            if kept:
                free.setdefault(space, []).extend(kept)
            if not left:
                break
        each = capacity // length
        if left >= each:
            free.setdefault(capacity - each * length, []).append((((length, each),), left // each))
        if left % each:
            free.setdefault(capacity - left % each * length, []).append((((length, left % each),), 1))
    return [f for fillings in free.values() for f in fillings]


def fillings(counts: np.ndarray, space: int, most_waste: int) -> Iterator[tuple[int, Filling]]:
    """Fillings of ``space`` with their waste, least waste first and longer items before shorter ones."""
    lengths = np.flatnonzero(counts[: space + 1]).tolist()
    # sums[i]: the totals, as bits, that items of the i shortest lengths can have.
    everything, sums = (1 << space + 1) - 1, [1]
    for length in lengths:
        total, left, part = sums[-1], min(int(counts[length]), space // length), 1
        while left:
            part = min(part, left)
            total |= total << length * part & everything
            left, part = left - part, part * 2
        sums.append(total)

    def filled(i: int, total: int) -> Iterator[Filling]:
        if not total:
            yield ()
            return
        # The longest item: the only lengths tried are those from which the rest can be reached.
        for k in range(i, 0, -1):
            length = lengths[k - 1]
            if length > total:
                continue
            if not sums[k] >> total & 1:
                return
            for number in range(min(int(counts[length]), total // length), 0, -1):
                if sums[k - 1] >> total - number * length & 1:
                    for rest in filled(k - 1, total - number * length):
                        yield ((length, number), *rest)

    for waste in range(min(most_waste, space) + 1):
        if sums[-1] >> space - waste & 1:
            for filling in filled(len(lengths), space - waste):
                yield waste, filling
            if waste < space and counts[space - waste]:
                # A single item that fills as much as anything can is better than everything that wastes more.
                return


def _dominated(counts: np.ndarray, filling: Filling) -> bool:
    """Whether a single longer item that is there could take the place of several, at the same total length."""
    used = dict(filling)
    items = [length for length, number in filling for _ in range(min(number, 2))]
    pairs = {a + b for i, a in enumerate(items) for b in items[i + 1 :]} | {sum(a * n for a, n in filling)} if len(items) > 1 else set()
    return any(t < len(counts) and counts[t] > used.get(t, 0) for t in pairs)


def pack(counts: np.ndarray, capacity: int, steps: int = STEPS) -> Plan:
    """Bins for ``counts[length]`` items of each length from 1 to ``capacity``.

    The first packing is the best-fit one; the search replaces it whenever it finds one with fewer bins, and leaves a
    branch as soon as its waste so far and the least further waste allow no better one. It ends when no packing can be
    better, or after ``steps`` steps.
    """
    counts = np.asarray(counts, np.int64).copy()
    least = least_bins(counts, capacity)
    best = best_fit(counts, capacity)
    fewest = sum(times for _, times in best)
    done: list[tuple[Filling, int]] = []
    used = 0
    # One entry for each step taken: the choices that are left there.
    choices = [_choices(counts, capacity, used, fewest)]
    while choices and fewest > least and steps:
        steps -= 1
        choice = next(choices[-1], None)
        if choice and not choice[1]:
            continue
        if choice is None or used + least_bins(counts, capacity) >= fewest:
            choices.pop()
            if done:
                filling, times = done.pop()
                used -= times
                for length, number in filling:
                    counts[length] += number * times
            continue
        filling, times = choice
        done.append(choice)
        used += times
        for length, number in filling:
            counts[length] -= number * times
        if counts.any():
            choices.append(_choices(counts, capacity, used, fewest))
        else:
            if used < fewest:
                fewest, best = used, list(done)
            choices.append(iter(()))
    return Plan(best, least)


def _choices(counts: np.ndarray, capacity: int, used: int, fewest: int) -> Iterator[tuple[Filling, int]]:
    """Ways to complete the bin of the longest item: as many equal bins at once as there are items for, then a single one.

    A filling that another dominates is given with no bins, so that the search counts it as a step.
    """
    longest = int(np.flatnonzero(counts)[-1]) if counts.any() else 0
    if not longest:
        return
    others = counts.copy()
    others[longest] -= 1
    volume = int((counts * np.arange(len(counts))).sum())
    spare = (fewest - 1 - used) * capacity - volume
    for waste, rest in fillings(others, capacity - longest, max(spare, 0)):
        if _dominated(others, rest):
            yield rest, 0
            continue
        numbers = dict(rest)
        numbers[longest] = numbers.get(longest, 0) + 1
        filling = tuple(sorted(numbers.items(), reverse=True))
        times = min(int(counts[length]) // number for length, number in filling)
        if waste:
            times = max(min(times, spare // waste), 1)
        yield filling, times
        if times > 1:
            yield filling, 1
