"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) over a histogram of item lengths.

Bins with identical contents are stored as one entry with a count, so time and memory depend only on the bin
capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

# Maps bin contents (a tuple of item lengths) to the number of bins with those contents.
type Bins = Counter[tuple[int, ...]]

_TOLERANCE = 1e-4
_PIVOTS_PER_SIZE = 20


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int = 512,
    small_share: float = 0.25,
) -> Bins:
    """Pack `histogram[length]` items of each length, approximately minimising the number of bins.

    Items larger than `small_share` of the capacity are sorted into `n_groups` groups of equal cardinality and
    rounded up to their group's maximum length. A linear program chooses how many bins use each configuration of
    the rounded sizes, and the slots are filled with the actual lengths. Small items, and the few large items left
    over after rounding the bin counts down, are then packed by best-fit decreasing.
    """
    remaining = Counter(histogram)
    large_lengths = sorted(
        length for length in remaining if capacity * small_share < length < capacity
    )
    bins = Counter()
    if large_lengths:
        groups = _build_linear_groups(
            large_lengths, [remaining[length] for length in large_lengths], n_groups
        )
        sizes = np.array([lengths[-1] for lengths in groups])
        demands = np.array(
            [sum(remaining[length] for length in lengths) for lengths in groups]
        )
        for configuration, n_bins in zip(
            *_solve_configuration_lp(sizes, demands, capacity)
        ):
            slots = [
                groups[group]
                for group in np.repeat(np.arange(len(sizes)), configuration)[::-1]
            ]
            bins.update(_fill_configuration_slots(slots, int(n_bins), remaining))
    for length in sorted(+remaining, reverse=True):
        _pack_best_fit(bins, length, remaining[length], capacity)
    return bins


def _build_linear_groups(
    lengths: list[int], counts: list[int], n_groups: int
) -> list[list[int]]:
    """Split ascending lengths into groups with roughly equal item counts. Items of equal length share a group."""
    cumulative_counts = np.cumsum(counts)
    last_indices = np.unique(
        np.searchsorted(
            cumulative_counts * n_groups,
            cumulative_counts[-1] * np.arange(1, n_groups + 1),
        )
    )
    return [
        group.tolist() for group in np.split(np.array(lengths), last_indices[:-1] + 1)
    ]


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (item counts per size) and fractional bin counts that meet demand with the fewest bins.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Every iterate is feasible, so
    stopping early only costs extra bins. Demands are perturbed slightly to avoid stalling on degenerate pivots.
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    basis_inverse = np.eye(len(sizes))
    bin_counts = demands + np.random.default_rng(0).uniform(0.01, 0.02, len(sizes))
    lower_bound = (sizes * bin_counts).sum() / capacity

    def pivot(entering: np.ndarray, may_leave: np.ndarray | bool = True) -> int:
        nonzero = np.flatnonzero(entering)
        direction = (basis_inverse[:, nonzero] * entering[nonzero]).sum(axis=1)
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=(direction > 1e-7) & may_leave,
        )
        leaving = ratios.argmin()
        affected = np.flatnonzero(np.abs(direction) > 1e-12)
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse[affected] -= direction[affected, None] * pivot_row
        bin_counts[:] = np.maximum(bin_counts - ratios[leaving] * direction, 0)
        basis_inverse[leaving], bin_counts[leaving], basis[leaving] = (
            pivot_row,
            ratios[leaving],
            entering,
        )
        return leaving

    # Warm start: replace the initial one-item-per-bin basis with greedy packings of the largest remaining sizes.
    is_remaining = np.ones(len(sizes), bool)
    while is_remaining.any():
        is_remaining[
            pivot(_pack_largest_first(sizes, is_remaining, capacity), is_remaining)
        ] = False

    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, bin_counts.sum() / max((dual_prices * entering).sum(), 1)
        )
        if bin_counts.sum() - lower_bound <= max(_TOLERANCE * lower_bound, 0.5):
            break
        pivot(entering)
    return basis, bin_counts


def _pack_largest_first(
    sizes: np.ndarray, is_remaining: np.ndarray, capacity: int
) -> np.ndarray:
    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while len(candidates := np.flatnonzero(is_remaining & (sizes <= free_space))):
        configuration[candidates[-1]], free_space = divmod(
            free_space, sizes[candidates[-1]]
        )
    return configuration


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Find the configuration with the highest total price (an unbounded knapsack, vectorised over capacities)."""
    # Negative indices represent overfull bins and wrap around to the -inf padding in the second half.
    best_values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        n_candidates = np.searchsorted(sizes, capacities[-1], side="right")
        best_values[capacities] = (
            best_values[capacities[:, None] - sizes[:n_candidates]]
            + prices[:n_candidates]
        ).max(axis=1, initial=0)
    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_values[free_space] > 0:
        group = np.argmax(best_values[free_space - sizes] + prices)
        configuration[group] += 1
        free_space -= sizes[group]
    return configuration


def _fill_configuration_slots(
    slots: list[list[int]], n_bins: int, remaining: Counter[int]
) -> Bins:
    """Fill each slot of `n_bins` bins with the longest available item in its group, updating `remaining` in place."""
    bins = Counter({(): n_bins})
    for lengths in slots:
        next_bins = Counter()
        for contents, count in bins.items():
            for length in reversed(lengths):
                n_assigned = min(count, remaining[length])
                next_bins[(*contents, length)] += n_assigned
                remaining[length] -= n_assigned
                count -= n_assigned
            next_bins[contents] += count
        bins = +next_bins
    del bins[()]
    return bins


def _pack_best_fit(bins: Bins, length: int, count: int, capacity: int) -> None:
    """Add `count` items of equal length to `bins`, placing each in the fullest bin it fits in, or in a new bin."""
    candidates = sorted(
        (contents for contents in bins if sum(contents) + length <= capacity), key=sum
    )
    while count:
        contents = candidates.pop() if candidates else ()
        n_available = bins.pop(contents) if contents else count
        items_per_bin = (capacity - sum(contents)) // length
        while count and n_available:
            items_per_bin = min(items_per_bin, count)
            n_filled = min(n_available, count // items_per_bin)
            bins[contents + (length,) * items_per_bin] += n_filled
            n_available = n_available - n_filled
            count = count - n_filled * items_per_bin
        if contents and n_available:
            bins[contents] = n_available
