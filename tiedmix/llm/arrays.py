"""NumPy building blocks for work inside a task: ragged arrays, runs and rolling hashes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from tiedmix.hashing import GOLDEN_GAMMA, mix64


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length, of which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype) -> "Ragged":
        """Pack lists of numbers."""
        bounds = sizes_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, bounds[-1]), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        ]

    def keyed_by_row(self) -> np.ndarray:
        """Return 64-bit hashes so altered that only those of the same row can be equal."""
        return self.values ^ np.repeat(
            mix64(np.arange(len(self), dtype=np.uint64)), self.sizes
        )


class HashIndex:
    """Finds 64-bit hashes in a list. A table of their top bits turns most absent ones away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = sorted_distinct(hashes)
        bits = min(max(len(self.hashes).bit_length() + 5, 10), 25)
        self._shift = np.uint64(64 - bits)
        self._present = np.zeros(1 << bits, bool)
        self._present[self.hashes >> self._shift] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return which of the wanted hashes are listed, and their places in the list."""
        likely = np.flatnonzero(self._present[(wanted >> self._shift).view(np.int64)])
        places = np.searchsorted(self.hashes, wanted[likely]).clip(
            max=len(self.hashes) - 1
        )
        listed = self.hashes[places] == wanted[likely]
        return likely[listed], places[listed]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where rows of these sizes start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Return ragged rows as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return ragged rows of fixed-size records as an Arrow array of their bytes."""
    buffers = [
        None,
        pa.py_buffer(bounds * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Return equally long arrays as an Arrow array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return ``start, start + 1, ...`` for each range, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    positions = np.repeat(starts - bounds[:-1], sizes)
    positions += np.arange(bounds[-1])
    return positions


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into stretches whose sizes add up to ``limit`` at most, or that hold one item."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs over which every column keeps its value."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def index_within_run(values: np.ndarray) -> np.ndarray:
    """Number the elements of each run of equal values from 0."""
    bounds = run_offsets(values)
    return np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return each value once, in order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def repeated(values: np.ndarray) -> np.ndarray:
    """Return the positions, ascending, of the values that occur more than once."""
    order = np.argsort(values)
    ordered = values[order]
    twins = np.flatnonzero(ordered[1:] == ordered[:-1])
    return sorted_distinct(order[np.concatenate([twins, twins + 1])])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of half-open ranges, in order. Ranges that only touch stay apart."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.concatenate([starts[:1], starts[apart + 1]]), np.concatenate(
        [ends[apart], ends[-1:]]
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every ``width`` consecutive values, in ``O(log width)`` passes."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    single = values.astype(np.uint64, copy=False)
    hashes, covered = single, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(GOLDEN_GAMMA, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_GAMMA) + single[covered:]
            covered += 1
    return mix64(hashes)


def shingles(rows: Ragged, width: int) -> Ragged:
    """Hash each row's windows of ``width`` values. A shorter row, unless empty, is one window."""
    missing = np.where(rows.sizes > 0, np.maximum(width - rows.sizes, 0), 0)
    padded = np.insert(rows.values, np.repeat(rows.bounds[1:], missing), 0)
    sizes = rows.sizes + missing
    inside = np.ones(len(padded), bool)
    inside[sizes_to_offsets(sizes)[1:][sizes > 0, None] - np.arange(1, width)] = False
    hashes = window_hashes(padded, width)
    return Ragged(
        hashes[inside[: len(hashes)]],
        sizes_to_offsets(np.maximum(sizes - width + 1, 0)),
    )
