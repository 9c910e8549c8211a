"""Per-group model fitting that handles high-cardinality keys and skewed group sizes."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tiedmix.errors import TrainingError
from tiedmix.mixture import Mixture, normalize_log_scores
from tiedmix.moments import Sums
from tiedmix.operators.em import TRAINED_SCHEMA, EmSettings, Fit, em
from tiedmix.plans.arrow import factorize_keys, to_arrow, to_points
from tiedmix.plans.blocks import Block, Procedure
from tiedmix.plans.frames import arrow_schema
from tiedmix.plans.groups import iterate_groups, run_in_task


def fit_by_group(
    rows: DataFrame,
    key: str,
    column: str,
    initial_model: Mixture,
    settings: EmSettings = EmSettings(),
    *,
    min_rows: int = 100,
    task_rows: int | None = None,
) -> DataFrame:
    """Train one mixture per non-null ``key`` that has at least ``min_rows`` valid rows.

    Returns the key, the trained model's columns and ``n_rows``. Each group stops independently, and
    groups that fail to fit are omitted. Groups above ``task_rows`` rows use distributed training.
    """

    def fit_group() -> Procedure:
        fit = yield from em(Fit(initial_model), settings)
        return [fit.as_row()] if fit.n_rows >= min_rows else []

    def fit_small_groups(small_groups_df: DataFrame, schema: StructType) -> DataFrame:
        result_schema = arrow_schema(schema)

        def fit_in_task(group: pa.Table) -> pa.Table:
            model_rows = []
            if group.num_rows >= min_rows:
                result = run_in_task(
                    fit_group(), to_points(group["points"], initial_model.d)
                )
                if not isinstance(result, TrainingError):
                    model_rows = [
                        {"key": group["key"][0].as_py(), **row} for row in result
                    ]
            return pa.Table.from_pylist(model_rows, result_schema)

        return small_groups_df.groupBy("key").applyInArrow(fit_in_task, schema)

    return iterate_groups(
        rows,
        key,
        column,
        initial_model,
        schema=f"{TRAINED_SCHEMA}, n_rows bigint",
        small_groups=fit_small_groups,
        large_group=fit_group,
        task_rows=task_rows,
    )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group is split across two tables."""
    buffered_batches = []
    for batch in batches:
        _, codes = factorize_keys(batch["key"])
        last_group_start = int(codes.argmax())
        if last_group_start:
            yield pa.Table.from_batches(
                [*buffered_batches, batch.slice(0, last_group_start)]
            )
            buffered_batches = []
        buffered_batches.append(batch.slice(last_group_start))
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _compute_relative_densities(model: Mixture, points: np.ndarray) -> np.ndarray:
    return normalize_log_scores(-0.5 * model.fast_distances(points)).memberships


def _compute_posteriors(densities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    joint = densities * weights
    joint /= joint.sum(axis=0)
    return joint


def _sum_posterior_mass(model: Mixture, weights: np.ndarray, block: Block) -> Sums:
    posteriors = _compute_posteriors(
        _compute_relative_densities(model, block.points), weights[:, None]
    )
    return {"n_rows": posteriors.shape[1], "mass": posteriors.sum(axis=1)}


def fit_weights_by_group(
    rows: DataFrame,
    key: str,
    column: str,
    model: Mixture,
    iterations: int = 20,
    *,
    task_rows: int | None = None,
) -> DataFrame:
    """Re-estimate only the mixing weights per non-null ``key``, for a fixed number of iterations.

    Returns ``(key, n_rows, weight_vector)``. For small groups, densities are computed once per row
    and updates are vectorized across thousands of groups, so there is no per-group overhead.
    """

    def fit_large_group_weights() -> Procedure:
        weights = model.weights
        for _ in range(iterations):
            sums = yield partial(_sum_posterior_mass, model, weights)
            weights = sums["mass"] / sums["n_rows"]
        return [{"n_rows": int(sums["n_rows"]), "weight_vector": weights}]

    def fit_partition_weights(batches):
        for table in _rebatch_by_group(batches):
            keys, codes = factorize_keys(table["key"])
            sizes = np.bincount(codes)
            densities = _compute_relative_densities(
                model, to_points(table["points"], model.d)
            )
            weights = np.tile(model.weights[:, None], len(keys))
            for _ in range(iterations):
                posteriors = _compute_posteriors(
                    densities, weights.repeat(sizes, axis=1)
                )
                weights = (
                    np.add.reduceat(posteriors, sizes.cumsum() - sizes, axis=1) / sizes
                )
            yield pa.record_batch(
                {"key": keys, "n_rows": sizes, "weight_vector": to_arrow(weights)}
            )

    def fit_small_group_weights(
        small_groups_df: DataFrame, schema: StructType
    ) -> DataFrame:
        return (
            small_groups_df.repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(fit_partition_weights, schema)
        )

    return iterate_groups(
        rows,
        key,
        column,
        model,
        schema="n_rows bigint, weight_vector array<double>",
        small_groups=fit_small_group_weights,
        large_group=fit_large_group_weights,
        task_rows=task_rows,
    )
