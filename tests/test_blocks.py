"""Tests for packing tagged points into blocks: completeness, block size and memory usage."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tiedmix.plans import blocks
from tiedmix.plans.arrow import to_arrow

MB = 1 << 20


def make_tagged_batches(n_rows: int, d: int, tags: list, batch_rows: int = 4000):
    """Yield batches with round-robin tags. Row ``n`` has ``d`` consecutive values from ``n * d``."""
    for start in range(0, n_rows, batch_rows):
        row_ids = np.arange(start, min(start + batch_rows, n_rows))
        points = row_ids * d + np.arange(d, dtype=float)[:, None]
        yield pa.record_batch(
            {
                "tag": pa.array(tags).take(row_ids % len(tags)),
                "points": to_arrow(points),
            }
        )


def measure_peak_bytes(n_rows: int, tags: list) -> int:
    """Return the peak bytes allocated by Python, NumPy and Arrow while packing a partition."""
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        block_iter = blocks._blocks_from_tagged_batches(
            make_tagged_batches(n_rows, 13, tags), 13
        )
        peak_arrow_bytes = (
            max(pa.total_allocated_bytes() for _ in block_iter) - baseline_bytes
        )
        return peak_arrow_bytes + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("tags", [[7], [0, 1, 2, 3, 4, None]])
def test_peak_memory_does_not_grow_with_partition_size(tags):
    small_peak = measure_peak_bytes(80_000, tags)
    large_peak = measure_peak_bytes(800_000, tags)
    assert large_peak < small_peak + 2 * MB
    assert large_peak < 20 * MB


def test_memory_is_bounded_when_no_tag_fills_a_block():
    assert measure_peak_bytes(800_000, list(range(500))) < 60 * MB


@pytest.mark.parametrize(
    ("n_rows", "d", "tags"),
    [
        (0, 13, [0]),
        (2 * 16384, 1, [True]),
        (100_001, 13, ["a", None, ""]),
        (400_000, 13, list(range(500))),
        (5, 70_000, [0, None]),
    ],
)
def test_each_point_is_in_exactly_one_block_with_matching_tag(n_rows, d, tags):
    seen_ids = []
    for tag, points in blocks._blocks_from_tagged_batches(
        make_tagged_batches(n_rows, d, tags), d
    ):
        row_ids = points[0] // d
        assert (points == row_ids * d + np.arange(d)[:, None]).all()
        assert (row_ids % len(tags) == tags.index(tag)).all()
        assert 0 < len(row_ids) <= blocks._BLOCK_ROWS and points.flags.c_contiguous
        assert points.nbytes <= blocks._BLOCK_BYTES or len(row_ids) == 1
        seen_ids.extend(row_ids.tolist())
    assert sorted(seen_ids) == list(range(n_rows))


def test_rare_tag_is_packed_into_a_single_block():
    batches = make_tagged_batches(800_000, 13, ["rare", *[None] * 999])
    assert (
        Counter(tag for tag, _ in blocks._blocks_from_tagged_batches(batches, 13))[
            "rare"
        ]
        == 1
    )
