"""Find the maximal periodic runs in an integer sequence using its Lyndon arrays.

A Lyndon word is smaller than all its rotations. Under one of two opposite symbol orders, some
rotation of a run's period is the longest Lyndon word at each position where it occurs in the run
(Bannai et al. 2017). Every run can therefore be found by extending such a root in both directions.
"""

from array import array
from collections import defaultdict
from itertools import count, pairwise

import numpy as np

from starsift.llm.arrays import CHUNK_ITEMS, run_offsets
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)


def lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest Lyndon word's length at each position, and a group id shared by equal words.

    This is the first phase of Baier's suffix sorting algorithm (Baier 2016). Each position has a
    context, initially its symbol, and positions with equal contexts form a group. Groups are
    processed in descending order, since the contexts of the highest remaining group are complete.
    Each is appended to the preceding context, whose position then moves to a new group directly
    above its old one.
    """
    order = np.argsort(symbols, kind="stable").astype(np.intc)
    offsets = run_offsets(symbols[order])
    groups = np.empty(len(symbols), np.intc)
    lengths = np.ones(len(symbols), np.intc)
    groups[order] = np.arange(len(offsets) - 1, dtype=np.intc).repeat(np.diff(offsets))
    group_of = groups.data
    length_of = lengths.data
    positions = order.data
    previous = np.arange(-1, len(symbols), dtype=np.intc).data

    stack = [
        (group, positions[start:end])
        for group, (start, end) in enumerate(pairwise(offsets.tolist()))
    ]
    new_group_ids = count(len(stack))
    splits_by_group = defaultdict(list)
    while stack:
        if stack[-1][0] in splits_by_group:
            # Groups split off earlier were extended by a greater context, so process them first.
            stack += reversed(splits_by_group.pop(stack[-1][0]))
            continue
        group, members = stack.pop()
        extended, last_extended = array("i"), -1
        for pos in members:
            if group_of[pos] == group:
                prev_pos = previous[pos + length_of[pos]] = previous[pos]
                if prev_pos >= 0:
                    length_of[prev_pos] += length_of[pos]
                    if prev_pos != last_extended:
                        extended.append(last_extended := prev_pos)
        positions_by_context = defaultdict(lambda: array("i"))
        for pos in extended:
            positions_by_context[group_of[pos], length_of[pos]].append(pos)
        for (old_group, _), moved in sorted(positions_by_context.items(), reverse=True):
            splits_by_group[old_group].append((new_group := next(new_group_ids), moved))
            for pos in moved:
                group_of[pos] = new_group
    return lengths, groups


def longest_common_extensions(
    symbols: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count the consecutive matching symbols from each pair of positions in `direction` (1 or -1)."""
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    window_size = 2
    while len(active):
        window_size = min(2 * window_size, max(1, CHUNK_ITEMS // len(active)))
        steps = direction * (lengths[active, None] + np.arange(window_size))
        left = left_starts[active, None] + steps
        right = right_starts[active, None] + steps
        is_match = symbols.take(left, mode="clip") == symbols.take(right, mode="clip")
        is_match &= (np.minimum(left, right) >= 0) & (
            np.maximum(left, right) < len(symbols)
        )
        all_match = is_match.all(axis=1)
        lengths[active] += np.where(all_match, window_size, is_match.argmin(axis=1))
        active = active[all_match]
    return lengths


def maximal_runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Return a sorted ``(start, period, length)`` row for each sufficiently long maximal run.

    A run must span at least `min_length` symbols and `min_exponent` periods. `min_exponent` must
    be at least 2.
    """
    runs = []
    for sequence in (symbols, ~symbols):
        roots, periods = _find_first_lyndon_roots(
            *lyndon_groups(sequence), in_pairs=min_exponent > 2
        )
        forward_lce = longest_common_extensions(symbols, roots, roots + periods, 1)
        backward_lce = longest_common_extensions(
            symbols, roots - 1, roots + periods - 1, -1
        )
        lengths = backward_lce + periods + forward_lce
        is_long_enough = lengths >= np.maximum(min_length, min_exponent * periods)
        runs.append(
            np.stack([roots - backward_lce, periods, lengths], axis=1)[is_long_enough]
        )
    return np.unique(np.concatenate(runs), axis=0)


def _find_first_lyndon_roots(
    lengths: np.ndarray, groups: np.ndarray, in_pairs: bool
) -> tuple[np.ndarray, ...]:
    """Return the positions and lengths of the Lyndon words not directly preceded by an equal word.

    With `in_pairs`, return only those directly followed by an equal word. This is enough for runs
    of three or more periods, which always contain two consecutive complete roots.
    """
    next_positions = np.arange(len(lengths), dtype=lengths.dtype) + lengths
    is_paired = np.append(groups, np.intc(-1))[next_positions] == groups
    is_root = is_paired | (not in_pairs)
    is_root[next_positions[is_paired]] = False
    return np.flatnonzero(is_root), lengths[is_root].astype(np.int64)
