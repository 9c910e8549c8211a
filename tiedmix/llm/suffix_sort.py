"""Sort a subset of a text's suffixes using a difference-cover sample (Kärkkäinen, 2007)."""

import numpy as np

from tiedmix.llm.arrays import expand_ranges, run_offsets

# Every residue modulo the period is the difference of two members of the cover. For any two
# positions there is therefore an offset, smaller than the period, that puts both in the cover.
COVER_PERIOD = 16
DIFFERENCE_COVER = (0, 1, 2, 5, 8)

_IS_COVERED = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
_IS_COVERED_AT_OFFSET = _IS_COVERED[
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD
]
_COVER_OFFSETS = (
    _IS_COVERED_AT_OFFSET[:, None, :] & _IS_COVERED_AT_OFFSET[None, :, :]
).argmax(axis=2)


class SuffixSorter:
    """Ranks a text's sampled suffixes once, then sorts any bucket of suffixes independently.

    Comparing two suffixes takes one period of bytes and two ranks, regardless of the length of their
    common prefix. Ranks and positions are stored only for the sample and the current buckets.
    """

    def __init__(self, text: bytes):
        n_periods = len(text) // COVER_PERIOD + 3
        padded = text.ljust((n_periods + 2) * COVER_PERIOD, b"\0")
        self._eight_bytes = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
        sample = np.add.outer(
            np.arange(n_periods) * COVER_PERIOD, DIFFERENCE_COVER
        ).ravel()
        self._ranks = self._rank_sample(sample).astype(np.int32)
        self._slot = np.cumsum(_IS_COVERED) - 1

    def order(self, positions: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return the permutation that sorts distinct positions by bucket number, then by suffix."""
        keys = buckets * len(positions) + self._rank_heads(positions)
        order = np.argsort(keys)
        bounds = run_offsets(keys[order])
        starts, sizes = bounds[:-1], np.diff(bounds)
        # Run a vectorised quicksort over all groups of suffixes that tie on their first period.
        while (is_tied := sizes > 1).any():
            starts, sizes = starts[is_tied], sizes[is_tied]
            indices = expand_ranges(starts, sizes)
            members = order[indices]
            pivots = np.repeat(positions[order[starts + sizes // 2]], sizes)
            partition_keys = np.repeat(3 * starts, sizes) + self._compare_tied(
                positions[members], pivots
            )
            partition_order = np.argsort(partition_keys, kind="stable")
            order[indices] = members[partition_order]
            bounds = run_offsets(partition_keys[partition_order])
            starts = indices[bounds[:-1]]
            sizes = np.diff(bounds)
        return order

    def _compare_tied(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first periods are equal, returning -1, 0 or 1."""
        offset = _COVER_OFFSETS[a % COVER_PERIOD, b % COVER_PERIOD]
        return np.sign(self._rank_at(a + offset) - self._rank_at(b + offset))

    def _rank_at(self, sample_positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            sample_positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + self._slot[sample_positions % COVER_PERIOD]
        ]

    def _rank_heads(self, positions: np.ndarray) -> np.ndarray:
        """Rank suffixes by their first period, read as two 64-bit integers."""
        high, low = (
            self._eight_bytes[positions + offset].astype(np.uint64) for offset in (0, 8)
        )
        return _compute_dense_ranks(
            _compute_dense_ranks(high) * len(positions) + _compute_dense_ranks(low)
        )

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, in steps of whole periods."""
        ranks = self._rank_heads(sample) + len(DIFFERENCE_COVER)
        # The last period is padding. Rank it lowest, in reverse, so shorter suffixes sort first.
        ranks[-len(DIFFERENCE_COVER) :] = np.arange(len(DIFFERENCE_COVER))[::-1]
        step = len(DIFFERENCE_COVER)
        while True:
            keys = ranks * (len(sample) + len(DIFFERENCE_COVER))
            keys[:-step] += ranks[step:]
            ranks = _compute_dense_ranks(keys)
            if ranks.max() == len(sample) - 1:
                return ranks
            step *= 2


def _compute_dense_ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    ranks = np.zeros(len(values), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_values[1:] != sorted_values[:-1])
    return ranks
