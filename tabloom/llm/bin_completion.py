"""Bin packing for one pool of lengths, using bin completion (Korf, 2002 and 2003).

Sets of lengths are stored as integer bitsets with one bit per length, so finding the largest
length that fits and computing subset sums take only a few shifts.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bin = Sequence[int]


def pack_lengths(
    lengths: Sequence[int], capacity: int, max_steps: int
) -> list[list[int]]:
    """Pack every length exactly once and return bins of indices into ``lengths``, largest first.

    Best-fit decreasing gives the initial incumbent. Branch-and-bound then repeatedly searches for a
    packing with one bin fewer. The result is optimal unless the search exhausts ``max_steps``, in
    which case it is the best packing found so far.
    """
    best, min_bins = best_fit_decreasing(lengths, capacity), lower_bound(
        lengths, capacity
    )
    while len(best) > min_bins:
        search = _BinCompletionSearch(lengths, capacity, max_steps)
        improved = search.packing(len(best) - 1)
        if improved is None:
            break
        best, max_steps = improved, search.steps_left

    positions = defaultdict(list)
    for position in reversed(range(len(lengths))):
        positions[lengths[position]].append(position)
    return [[positions[length].pop() for length in items] for items in best]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, largest first, to the fullest bin with enough residual capacity."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible := residual_mask >> length:
            residual = length + (feasible & -feasible).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, items = capacity, []
            bins.append(items)
        items.append(length)
        bins_by_residual[residual - length].append(items)
        residual_mask |= 1 << (residual - length)
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    counts, waste, carry = Counter(lengths), 0, 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        if carry < 0:
            waste, carry = waste - carry, 0
    return -(-(sum(lengths) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search that completes one bin at a time, starting from its largest length."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(lengths)
        self.counts = Counter(lengths)
        self.available = sum(1 << length for length in self.counts)

    def packing(self, max_bins: int) -> list[Bin] | None:
        """Return a packing into at most ``max_bins``, or None if infeasible or out of steps."""
        bins = []
        branches = [self._completions(max_bins * self.capacity - self.total)]
        while branches and self.steps_left > 0:
            del bins[len(branches) - 1 :]
            items, allowed_waste = next(branches[-1], (None, 0))
            if items is None:
                branches.pop()
                continue
            bins.append(items)
            if not self.available:
                return bins
            branches.append(self._completions(allowed_waste))
        return None

    def _completions(self, allowed_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield undominated bins containing the largest available length, fullest first.

        Each bin is paired with the remaining waste budget. Its lengths are removed from the
        available pool until the generator resumes.
        """
        largest = self.available.bit_length() - 1
        underfilled = []
        self._take(largest)
        completions = self._fillings(
            (largest,), self.capacity - largest, largest, allowed_waste
        )
        for residual, items in completions:
            if residual:
                underfilled.append((residual, items))
            else:
                yield items, allowed_waste
        for residual, items in sorted(
            underfilled, key=lambda completion: completion[0]
        ):
            for length in items[1:]:
                self._take(length)
            yield items, allowed_waste - residual
            for length in items[1:]:
                self._put_back(length)
        self._put_back(largest)

    def _fillings(
        self, items: tuple, residual: int, max_length: int, allowed_waste: int
    ) -> Iterator[tuple[int, Bin]]:
        """Extend a bin with lengths up to ``max_length``, in descending order, until none fits."""
        self.steps_left -= 1
        feasible = self.available & ((2 << residual) - 1)
        if not feasible:
            if residual <= allowed_waste and not self._is_dominated(
                items[1:], residual
            ):
                yield residual, items
            return
        # A length that exactly fills the residual capacity dominates every other way to use it.
        candidates = (feasible & (1 << residual) or feasible) & ((2 << max_length) - 1)
        while candidates and self.steps_left > 0:
            length = candidates.bit_length() - 1
            candidates ^= 1 << length
            max_copies = min(self.counts[length], residual // length)
            self._take(length, max_copies)
            for copies in range(max_copies, 0, -1):
                next_items = items + (length,) * copies
                next_residual = residual - length * copies
                yield from self._fillings(
                    next_items, next_residual, length - 1, allowed_waste
                )
                self._put_back(length)

    def _is_dominated(self, added: Bin, residual: int) -> bool:
        """Return whether one available length can replace a subset of ``added``, adding no waste."""
        subset_sums = 1
        for length in added:
            subset_sums |= subset_sums << length
        multi_item_sums = subset_sums & ~sum(1 << length for length in set(added))
        larger_mask = subset_sums << 1 if residual else 0
        span = 1
        while span < residual:
            step = min(span, residual - span)
            larger_mask = larger_mask | larger_mask << step
            span = span + step
        return bool(self.available & (multi_item_sums | larger_mask))

    def _take(self, length: int, copies: int = 1) -> None:
        self.counts[length] -= copies
        if not self.counts[length]:
            self.available ^= 1 << length

    def _put_back(self, length: int) -> None:
        self.counts[length] += 1
        self.available |= 1 << length
