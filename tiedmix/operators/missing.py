"""Imputation and training for points with missing values.

An element is missing if it is null, NaN or infinite, and is assumed to be missing at random
(Ghahramani and Jordan, 1994). Conditioning uses the precision matrix, so a point with ``m`` missing
values needs one ``m x m`` inverse, and points with the same ``m`` are vectorized together.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, get, lit, sequence, size, when

from tiedmix.functions.vectors import as_vector, is_finite, is_valid_vector, to_column
from tiedmix.mixture import Mixture, normalize_log_scores
from tiedmix.moments import Sums, add_sums
from tiedmix.operators.em import EmSettings, Fit, em, standard_expectation
from tiedmix.plans.arrow import vector_udf
from tiedmix.plans.blocks import Block, PointBlocks

# Maximum number of elements in an intermediate array.
_MAX_WORKING_ELEMENTS = 2_000_000


class _ConditionalBatch(NamedTuple):
    """``n`` points with ``m`` missing values each, conditioned on their observed elements."""

    positions: np.ndarray  # n: indices of the points in the input batch
    gaps: np.ndarray  # n x m: the missing dimensions
    gap_covariance: (
        np.ndarray
    )  # n x m x m: the conditional covariance of those dimensions
    residuals: (
        np.ndarray
    )  # k x n x d: from each mean, with conditional means for missing values
    memberships: np.ndarray  # k x n
    log_density: np.ndarray  # n: marginal log-density of the observed elements


def _condition_on_observed(
    model: Mixture, points: np.ndarray
) -> Iterator[_ConditionalBatch]:
    """Condition a model on each incomplete point of a ``d x n`` batch."""
    missing_mask = ~np.isfinite(points.T)
    missing_counts = missing_mask.sum(axis=1)
    for m in np.unique(missing_counts[missing_counts > 0]):
        indices = np.flatnonzero(missing_counts == m)
        batch_size = max(1, _MAX_WORKING_ELEMENTS // max(m * m, model.k * model.d))
        for positions in np.split(indices, range(batch_size, len(indices), batch_size)):
            batch_mask = missing_mask[positions]
            point_idx, missing_dims = (
                index.reshape(-1, m) for index in np.nonzero(batch_mask)
            )
            cond_precision = model.precision[
                missing_dims[:, :, None], missing_dims[:, None, :]
            ]
            cond_covariance = np.linalg.inv(cond_precision)

            residuals = np.where(
                batch_mask, 0.0, points.T[positions] - model.means[:, None, :]
            )
            cross_term = (residuals @ model.precision)[:, point_idx, missing_dims]
            residuals[:, point_idx, missing_dims] = -np.einsum(
                "nab,knb->kna", cond_covariance, cross_term
            )

            # This factor converts an imputed point's density to its observed marginal density.
            log_factor = (
                m * np.log(2 * np.pi) - np.linalg.slogdet(cond_precision)[1]
            ) / 2
            distances = np.square(residuals @ model.whitener.T).sum(axis=2)
            posterior = normalize_log_scores(model.log_joint(distances) + log_factor)
            yield _ConditionalBatch(
                positions, missing_dims, cond_covariance, residuals, *posterior
            )


def impute(vector: str | Column, model: Mixture) -> Column:
    """Impute a vector's missing elements with their expectation given the observed ones.

    Finite elements are unchanged. The result is null unless the vector has ``model.d`` elements.
    Complete vectors are not sent to the Python worker.
    """

    def impute_batch(points):
        imputed_points = points.copy()
        for batch in _condition_on_observed(model, points):
            conditional_means = batch.residuals + model.means[:, None, :]
            expected = np.einsum("kn,kna->na", batch.memberships, conditional_means)
            imputed_values = np.take_along_axis(expected, batch.gaps, axis=1)
            imputed_points[batch.gaps, batch.positions[:, None]] = imputed_values
        return imputed_points

    impute_udf = vector_udf(impute_batch, model.d, "array<double>", allow_missing=True)
    imputed_col = impute_udf(when(~is_valid_vector(vector, model.d), to_column(vector)))
    return coalesce(imputed_col, when(size(vector) == model.d, as_vector(vector)))


def impute_vectors(df: DataFrame, column: str, model: Mixture) -> DataFrame:
    """Filter to vectors of length ``model.d``, `impute` them, and add ``imputed_dims``."""
    dims = sequence(lit(0), lit(model.d - 1))
    missing_dims = F.filter(dims, lambda dim: ~is_finite(get(column, dim)))
    imputed_dims = when(
        is_valid_vector(column, model.d), array().cast("array<int>")
    ).otherwise(missing_dims)
    return (
        df.where(size(column) == model.d)
        .withColumn("imputed_dims", imputed_dims)
        .withColumn(column, impute(column, model))
    )


def _incomplete_expectation(
    model: Mixture, anchors: np.ndarray, block: Block
) -> Sums | None:
    """Compute a block's E-step statistics. Its tag is true if its points are complete."""
    if block.tag:
        return standard_expectation(model, anchors, block)
    totals = None
    for batch in _condition_on_observed(
        model, block.points[:, np.isfinite(block.points).any(axis=0)]
    ):
        residuals = batch.residuals + (model.means - anchors)[:, None, :]
        weighted = batch.memberships[:, :, None] * residuals
        scatter = weighted.reshape(-1, model.d).T @ residuals.reshape(-1, model.d)
        np.add.at(
            scatter,
            (batch.gaps[:, :, None], batch.gaps[:, None, :]),
            batch.gap_covariance,
        )
        sums = {
            "n_rows": len(batch.positions),
            "mass": batch.memberships.sum(axis=1),
            "shift": weighted.sum(axis=1),
            "spread": scatter,
            "log_likelihood": batch.log_density.sum(),
        }
        totals = add_sums(totals, sums)
    return totals


def fit_with_missing(
    df: DataFrame,
    column: str | Column,
    initial_model: Mixture,
    settings: EmSettings = EmSettings(),
) -> Fit:
    """Train on every vector of length ``initial_model.d`` that has at least one finite element.

    The objective is the log-likelihood of the observed elements.
    """
    settings.require_standard("training with missing values")
    is_complete = is_valid_vector(column, initial_model.d)
    with PointBlocks.of(
        df, column, initial_model.d, tag=is_complete, allow_missing=True
    ).cached() as blocks:
        return blocks.run(em(Fit(initial_model), settings, _incomplete_expectation))
