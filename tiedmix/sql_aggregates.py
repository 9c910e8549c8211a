"""Model-independent SQL aggregate functions for any table and vector length.

A Python UDAF receives its entire group in one task. To keep that input small, a UDTF first
pre-aggregates each task's rows into one row of partial sums per group, and the UDAFs merge those.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf, arrow_udtf

from tiedmix.errors import ArgumentError
from tiedmix.mixture import Formulas, Mixture
from tiedmix.moments import AnchoredSums
from tiedmix.plans.arrow import group_indices_by_key, extract_valid_points
from tiedmix.plans.frames import arrow_schema

_MATRIX_TYPE = "array<array<double>>"
_NUM_SHARDS = 1024
# Maximum number of groups a task buffers before flushing their partial sums.
_MAX_BUFFERED_GROUPS = 1024


def register_aggregates(spark: SparkSession, key_type: str) -> None:
    """Register the aggregate functions and the table functions that pre-aggregate their input.

    Both table functions skip rows with a vector that is null, empty or has a non-finite element.
    The remaining vectors must have the same length within a group. Keys are cast to ``key_type``.

    * ``vector_sums(TABLE(SELECT key, x ...))`` returns ``(group_key, shard, sums)`` rows, and
      ``vector_avg(sums)`` returns the element-wise average and ``n_rows``.
    * ``mixture_sums(TABLE(SELECT key, x, z ...))`` returns the same schema for points and
      memberships. ``mixture_weights(sums)`` returns ``n_rows``, ``weight_vector`` and
      ``mean_matrix``. ``mixture_covariance(sums, weights, means)`` and
      ``mixture_log_likelihood(sums, weights, means, covariance)`` accept arbitrary parameters,
      including unnormalized weights, and both have a ``_literal`` variant. On a very large table,
      first apply ``mixture_merge(sums)`` grouped by key and ``shard``, which leaves at most 1024
      rows per group.
    * ``array_concat_agg(position, x)`` concatenates a group's non-null arrays into a vector, and
      ``array_stack_agg(position, x)`` stacks them into a matrix. Both order by position.
    * ``matrix_densify(col_no, val, width)`` converts the sparse entries of a matrix row to a dense
      array. Entries with a null are ignored, so an outer join to the row numbers also produces the
      all-zero rows.

    The last three are for matrices that fit in a single column value; see
    `tiedmix.operators.matrices` for larger ones.
    """
    spark.udtf.register(
        "vector_sums", _make_partial_sums_udtf(_accumulate_vectors, key_type)
    )
    spark.udtf.register(
        "mixture_sums", _make_partial_sums_udtf(_accumulate_weighted_vectors, key_type)
    )
    weights_type = (
        f"n_rows bigint, weight_vector array<double>, mean_matrix {_MATRIX_TYPE}"
    )
    aggregates = {
        "vector_avg": (_vector_avg, "n_rows bigint, mean array<double>"),
        "mixture_merge": (_mixture_merge, "array<double>"),
        "mixture_weights": (_mixture_weights, weights_type),
        "array_concat_agg": (_array_concat_agg, "array<double>"),
        "array_stack_agg": (_array_stack_agg, _MATRIX_TYPE),
        "matrix_densify": (_matrix_densify, "array<double>"),
    }
    for suffix, formulas in (("", Formulas.STANDARD), ("_literal", Formulas.LITERAL)):
        aggregates[f"mixture_covariance{suffix}"] = (
            _make_covariance_aggregate(formulas),
            _MATRIX_TYPE,
        )
        aggregates[f"mixture_log_likelihood{suffix}"] = (
            _make_log_likelihood_aggregate(formulas),
            "double",
        )
    for name, (function, return_type) in aggregates.items():
        spark.udf.register(name, arrow_udf(function, return_type))


def _make_partial_sums_udtf(accumulate: Callable[..., np.ndarray], key_type: str):
    """Return a UDTF that pre-aggregates a task's ``(key, *vectors)`` rows with ``accumulate``."""
    schema = f"group_key {key_type}, shard int, sums array<double>"
    batch_schema = arrow_schema(schema)

    class PartialSums:
        def __init__(self):
            self.totals = {}

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            keys, *vectors = batch.columns
            for key, indices in group_indices_by_key(keys.cast(batch_schema[0].type)):
                if valid_arrays := _filter_valid_rows(
                    [column.take(indices) for column in vectors]
                ):
                    self.totals[key] = accumulate(self.totals.get(key), *valid_arrays)
                if len(self.totals) >= _MAX_BUFFERED_GROUPS:
                    yield from self.terminate()

        def terminate(self) -> Iterator[pa.RecordBatch]:
            totals, self.totals = self.totals, {}
            shards = [TaskContext.get().partitionId() % _NUM_SHARDS] * len(totals)
            yield pa.record_batch(
                [[*totals], shards, [*totals.values()]], schema=batch_schema
            )

    return arrow_udtf(PartialSums, returnType=schema)


def _accumulate_vectors(total: np.ndarray | None, points: np.ndarray) -> np.ndarray:
    """Add a batch of points to an accumulator laid out as ``[count, *sum]``."""
    batch_sums = np.r_[points.shape[1], points.sum(axis=1)]
    return (
        batch_sums
        if total is None
        else _stack_equal_length([total, batch_sums]).sum(axis=0)
    )


def _accumulate_weighted_vectors(
    total: np.ndarray | None, points: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Add a batch of points and their memberships to a flattened `AnchoredSums` accumulator."""
    batch_sums = AnchoredSums.of(points, shares).flat()
    return (
        batch_sums if total is None else _merge_partial_sums([total, batch_sums]).flat()
    )


def _filter_valid_rows(columns: list[pa.Array]) -> list[np.ndarray]:
    """Return the rows whose vectors are all non-empty and finite, as one NumPy array per column."""
    lengths = np.array(
        [pc.list_value_length(column).fill_null(0) for column in columns]
    )
    valid = lengths.all(axis=0)
    for column, sizes in zip(columns, lengths):
        finite = np.isfinite(pc.list_flatten(column).to_numpy(zero_copy_only=False))
        valid[np.repeat(np.arange(len(sizes)), sizes)[~finite]] = False
    if not valid.any():
        return []
    if np.ptp(lengths[:, valid], axis=1).any():
        raise ArgumentError("the vectors of a group differ in length")
    return [
        extract_valid_points(c.filter(valid), n[valid][0])[1]
        for c, n in zip(columns, lengths)
    ]


def _stack_equal_length(arrays) -> np.ndarray:
    if len(set(map(len, arrays))) > 1:
        raise ArgumentError("the vectors of a group differ in length")
    return np.stack(arrays)


def _merge_partial_sums(partials) -> AnchoredSums:
    if isinstance(partials, pa.Array):
        partials = partials.to_numpy(zero_copy_only=False)
    return reduce(
        AnchoredSums.merged, map(AnchoredSums.from_flat, _stack_equal_length(partials))
    )


def _get_constant_array(column: pa.Array) -> np.ndarray:
    return np.array(column[0].as_py(), float)


def _vector_avg(sums: pa.Array) -> dict:
    n_rows, *total = _stack_equal_length(sums.to_numpy(zero_copy_only=False)).sum(
        axis=0
    )
    return {"n_rows": int(n_rows), "mean": (total / n_rows).tolist()}


def _mixture_merge(sums: pa.Array) -> list:
    return _merge_partial_sums(sums).flat().tolist()


def _mixture_weights(sums: pa.Array) -> dict:
    return _merge_partial_sums(sums).weights_and_means()


def _make_covariance_aggregate(formulas: Formulas):
    def covariance(sums: pa.Array, weights: pa.Array, means: pa.Array) -> list:
        centered_sums = _merge_partial_sums(sums).moved_to(_get_constant_array(means))
        return centered_sums.covariance(_get_constant_array(weights), formulas).tolist()

    return covariance


def _make_log_likelihood_aggregate(formulas: Formulas):
    def log_likelihood(
        sums: pa.Array, weights: pa.Array, means: pa.Array, covariance: pa.Array
    ) -> float:
        weights = _get_constant_array(weights)
        model = Mixture.rescaled(
            weights, _get_constant_array(means), _get_constant_array(covariance)
        )
        return (
            _merge_partial_sums(sums)
            .moved_to(model.means)
            .log_likelihood(weights, model, formulas)
        )

    return log_likelihood


def _sort_by_position(positions: pa.Array, arrays: pa.Array) -> pa.Array:
    return arrays.take(pc.sort_indices(positions)).drop_null()


def _array_concat_agg(positions: pa.Array, arrays: pa.Array) -> list:
    return _sort_by_position(positions, arrays).flatten().to_pylist()


def _array_stack_agg(positions: pa.Array, arrays: pa.Array) -> list:
    return _sort_by_position(positions, arrays).to_pylist()


def _matrix_densify(columns: pa.Array, values: pa.Array, widths: pa.Array) -> list:
    row = np.full(widths[0].as_py(), np.nan)
    columns = columns.fill_null(0).to_numpy()
    values = values.to_numpy(zero_copy_only=False)
    np.fmax.at(row, columns[columns >= 1] - 1, values[columns >= 1])
    return np.where(np.isnan(row), 0.0, row).tolist()
