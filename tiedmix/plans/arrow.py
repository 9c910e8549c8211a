"""Conversions between the Arrow batches that Spark hands to a task and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_points(vectors: pa.Array | pa.ChunkedArray, d: int) -> np.ndarray:
    """Return vectors of length ``d`` as a ``d x n`` array. Null elements become NaN."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(-1, d).T, dtype=float)


def extract_valid_points(
    vectors: pa.Array, d: int, allow_missing: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return which vectors are ``d`` finite numbers, and those vectors as a ``d x n`` array."""
    lengths = pc.list_value_length(vectors).fill_null(-1).to_numpy()
    usable = lengths == d
    points = to_points(vectors if usable.all() else vectors.filter(usable), d)
    finite = np.isfinite(points).all(axis=0)
    if allow_missing or finite.all():
        return usable, points
    usable[usable] = finite
    return usable, points.compress(finite, axis=1)


def to_arrow(values: np.ndarray | dict) -> pa.Array:
    """Convert per-point results: ``n`` to scalars, ``k x n`` to arrays and a dict to structs."""
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [to_arrow(v) for v in values.values()], list(values)
        )
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(0, values.size + 1, len(values), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.T.ravel())


def scatter_with_nulls(results: pa.Array, usable: np.ndarray) -> pa.Array:
    """Put the results of the usable rows back in place, with null for all other rows."""
    if usable.all():
        return results
    return results.take(pa.array(np.cumsum(usable) - 1, mask=~usable))


def vector_udf(
    kernel: Callable[[np.ndarray], np.ndarray | dict],
    d: int,
    return_type: str,
    allow_missing: bool = False,
) -> Callable[..., Column]:
    """Wrap a function of a ``d x n`` batch as an Arrow UDF that is null for unusable vectors."""

    def apply(vectors: pa.Array) -> pa.Array:
        usable, points = extract_valid_points(vectors, d, allow_missing)
        return scatter_with_nulls(to_arrow(kernel(points)), usable)

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, return_type)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Join consecutive batches into tables of at least ``min_bytes``, the last one excepted."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if held and size >= min_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def factorize_keys(keys: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct keys in order of appearance, null included, and each row's index."""
    distinct = pc.unique(keys)
    return distinct, pc.index_in(keys, distinct).to_numpy()


def group_indices_by_key(
    keys: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each distinct key, null included, with the positions of its rows."""
    distinct, codes = factorize_keys(keys)
    ends = np.cumsum(np.bincount(codes))
    return zip(
        distinct.to_pylist(), np.split(np.argsort(codes, kind="stable"), ends[:-1])
    )
