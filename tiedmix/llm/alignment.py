"""Banded alignment of two sequences by diagonal transitions (Ukkonen, 1985)."""

import numpy as np

_INITIAL_STRIDE = 64
_MAX_CELLS_PER_BATCH = 1 << 20


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    For each edit count, track the furthest position in ``a`` reached on every diagonal. The band
    covers only diagonals that are reachable with the edits so far and can still reach the final
    cell with the remaining edits, so memory is ``O(max_edits)`` and near-duplicates exit early.
    """
    target_diagonal = len(b) - len(a)
    if abs(target_diagonal) > max_edits:
        return False
    if max(len(a), len(b)) <= max_edits:
        return True
    centre = max_edits + 1
    diagonals = np.arange(-centre, centre + 1)
    ends = np.minimum(len(a), len(b) - diagonals)
    furthest = np.full(len(diagonals), -1)
    for edits in range(max_edits + 1):
        low = centre + max(-edits, target_diagonal - (max_edits - edits), -len(a))
        high = centre + min(edits, target_diagonal + (max_edits - edits), len(b)) + 1
        band = slice(low, high)
        advanced = np.maximum(furthest[band], furthest[low + 1 : high + 1]) + 1
        furthest[band] = np.minimum(
            np.maximum(advanced, furthest[low - 1 : high - 1]), ends[band]
        )
        _extend_diagonals(a, b, furthest[band], diagonals[band], ends[band])
        if furthest[centre + target_diagonal] == len(a):
            return True
    return False


def _extend_diagonals(
    a: np.ndarray,
    b: np.ndarray,
    furthest: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Advance ``furthest`` in place along each diagonal while the sequences match."""
    active = (
        a.take(furthest, mode="clip") == b.take(furthest + diagonals, mode="clip")
    ).nonzero()[0]
    stride = _INITIAL_STRIDE
    while len(active):
        stride = max(min(stride, _MAX_CELLS_PER_BATCH // len(active)), 1)
        rows = furthest[active, None] + np.arange(stride)
        stop_mask = a.take(rows, mode="clip") != b.take(
            rows + diagonals[active, None], mode="clip"
        )
        stop_mask |= rows >= ends[active, None]
        stopped = stop_mask.any(axis=1)
        furthest[active] += np.where(stopped, stop_mask.argmax(axis=1), stride)
        active, stride = active[~stopped], stride * 8
