"""Bin packing by bin completion (Korf, "An improved algorithm for optimal bin packing", 2003).

The branch-and-bound search fills one bin at a time, always starting with the largest remaining
item, and tries only undominated completions. Using fewer bins than the incumbent implies a waste
budget, and a branch is pruned once it exceeds that budget. Best-fit decreasing provides the initial
incumbent, and completes the deepest branch if the search reaches its step limit.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

Bin = tuple[int, ...]

# Completions are sorted by waste in batches of this size, as there may be too many to enumerate.
_COMPLETION_SORT_BATCH_SIZE = 48


def pack(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into bins, each returned as a tuple of item sizes.

    The result never has more bins than best-fit decreasing, and is optimal if the search
    finishes within ``steps`` completions. It does not depend on the input order.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    if len(incumbent) == min_bins:
        return incumbent
    search = _SearchState(sizes, capacity, steps)
    total_size = sum(sizes)
    search.spare = (len(incumbent) - 1) * capacity - total_size
    deepest_branch: list[Bin] = []
    stack = [search.fillings()]
    while stack and len(incumbent) > min_bins:
        completion = next(stack[-1], None)
        if completion is None:
            if len(search.bins) > len(deepest_branch):
                deepest_branch = list(search.bins)
            stack.pop()
            search.reopen()
            continue
        search.close(completion)
        if search.present:
            stack.append(search.fillings())
        else:
            search.spare -= (len(incumbent) - len(search.bins)) * capacity
            incumbent = list(search.bins)
            search.reopen()
    remaining = Counter(sizes) - Counter(chain.from_iterable(deepest_branch))
    return min(
        incumbent,
        deepest_branch + best_fit_decreasing(remaining.elements(), capacity),
        key=len,
    )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        pos = bisect_left(open_bins, (size, 0))
        residual, bin_index = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        if residual > size:
            insort(open_bins, (residual - size, bin_index))
    return list(map(tuple, bins))


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return Martello and Toth's L2 lower bound on the number of bins.

    For any k up to half the capacity, an item larger than ``capacity - k`` cannot share a bin with
    an item of size k or more, so it counts as a full bin when items smaller than k are ignored.
    """
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_sizes = np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, (capacity + 1) // 2 + 1)
    bounds = (
        cum_counts[-1]
        - cum_counts[capacity - k]
        - (cum_sizes[k - 1] - cum_sizes[capacity - k]) // capacity
    )
    return int(max(bounds.max(), cum_counts[-1] - cum_counts[capacity // 2]))


class _SearchState:
    """The closed bins and remaining items of the current search branch.

    Attributes:
        present: bitmask of the sizes that have at least one item remaining.
        spare: remaining waste budget for the branch to improve on the incumbent.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.bins: list[Bin] = []
        self.present = self.spare = 0
        self._capacity = capacity
        self._steps = steps
        self._counts = [0] * (capacity + 1)
        self._put_back(sizes)

    def close(self, completion: Bin) -> None:
        self.bins.append(completion)
        self.spare -= self._capacity - sum(completion)

    def reopen(self) -> None:
        if self.bins:
            self.spare += self._capacity - sum(self.bins.pop())

    def fillings(self) -> Iterator[Bin]:
        """Yield completions that contain the largest item and fit the waste budget.

        A completion's items are removed from the remaining items until the generator resumes.
        """
        cursor: Bin | None = ()
        while cursor is not None and self.spare >= 0 and self._steps > 0:
            candidates, cursor = self._next_fillings(cursor)
            for waste, completion in sorted(
                candidates, key=lambda pair: (pair[0], len(pair[1]))
            ):
                if waste <= self.spare and self._steps > 0:
                    self._take(completion)
                    yield completion
                    self._put_back(completion)

    def _next_fillings(self, cursor: Bin) -> tuple[list[tuple[int, Bin]], Bin | None]:
        """Return the next undominated completions in descending order, and a resume cursor."""
        completion, candidates = list(cursor), []
        self._take(completion)
        residual = self._capacity - sum(completion)
        for _ in range(_COMPLETION_SORT_BATCH_SIZE):
            max_size = self._capacity
            if len(completion) == 1:
                break
            if completion:
                residual = residual + completion[-1]
                max_size = completion[-1] - 1
                self._put_back([completion.pop()])
            while size := self._largest_up_to(min(max_size, residual)):
                self._take([size])
                completion.append(size)
                residual -= size
            self._steps -= 1
            if residual <= self.spare and not self._is_dominated(completion, residual):
                candidates.append((residual, tuple(completion)))
                if residual == 0:
                    break
        self._put_back(completion)
        return candidates, tuple(completion) if len(completion) > 1 else None

    def _is_dominated(self, completion: list[int], residual: int) -> bool:
        """Return whether a remaining item fits or can replace a subset of no greater total size."""
        if self._any_between(1, residual):
            return True
        size_mask = subset_sums = 0
        for size in completion[1:]:
            if self._any_between(size + 1, size + residual):
                return True
            subset_sums |= (subset_sums | size_mask) << size
            size_mask |= 1 << size
        return any(
            self.present & (subset_sums << slack)
            for slack in range(residual + 1 if subset_sums else 0)
        )

    def _largest_up_to(self, max_size: int) -> int:
        return max((self.present & ((2 << max_size) - 1)).bit_length() - 1, 0)

    def _any_between(self, min_size: int, max_size: int) -> bool:
        return self._largest_up_to(max_size) >= min_size

    def _take(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self._counts[size] -= 1
            if not self._counts[size]:
                self.present ^= 1 << size

    def _put_back(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self._counts[size] += 1
            self.present |= 1 << size
