"""Model initialization for EM, from labelled or unlabelled points."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, lit, raise_error, size, when

from tiedmix.errors import TrainingError
from tiedmix.functions.centroids import closest_centroid
from tiedmix.functions.matrices import collect_ordered, identity_matrix, uniform_weights
from tiedmix.functions.vectors import is_valid_vector
from tiedmix.mixture import Formulas, Mixture
from tiedmix.moments import Moments, Sums, compute_pooled_sums
from tiedmix.operators.aggregates import compute_mean_vectors
from tiedmix.operators.em import EmSettings, Fit, em
from tiedmix.operators.kmeans import (
    KMeansSettings,
    sample_kmeans_pp_seeds,
    kmeans,
    run_lloyd,
)
from tiedmix.plans.blocks import Block, PointBlocks, Procedure, raise_if_error
from tiedmix.sources.models import count_model_parameters
from tiedmix.sources.tables import infer_dimension, most_common_length
from tiedmix.sources.workspace import materialize

# Default size limit for a model built from labels, since the model is sent to every task. A label
# column that exceeds it is probably an ID column.
MAX_MODEL_BYTES = 256 << 20
_TRIAL_ITERATIONS = 5
_NO_LABELLED_ROWS_MESSAGE = "no usable rows: no labelled vector is complete and finite"


class Initialization(NamedTuple):
    """An initial model, its k-means++ seeds, and the input rows with a ``cluster_id`` column."""

    model: Mixture
    seeds: np.ndarray
    labelled: DataFrame


def start_from_points(
    rows: DataFrame,
    column: str | Column,
    k: int,
    *,
    d: int | None = None,
    seed: int = 0,
) -> Initialization:
    """Initialize a model with k-means++ cluster means, equal weights and identity covariance."""
    kmeans_result = kmeans(rows, column, k, d=d, seed=seed)
    if not kmeans_result.n_members.all():
        raise TrainingError(
            f"empty component: cluster {kmeans_result.n_members.argmin()} has no rows"
        )
    labels = closest_centroid(column, kmeans_result.centroids)["cluster_id"]
    model = Mixture.around(kmeans_result.member_means)
    return Initialization(
        model, kmeans_result.seeds, rows.withColumn("cluster_id", labels)
    )


def _check_model_size(k: int, d: int, max_model_bytes: int) -> None:
    if 8 * count_model_parameters(k, d) > max_model_bytes:
        raise TrainingError(
            f"a model of {k} labels exceeds max_model_bytes={max_model_bytes}"
        )


def collect_components(components_df: DataFrame, d: int, max_model_bytes: int) -> list:
    """Collect a DataFrame with one row per component to the driver, sorted by its first column."""
    components_df = materialize(components_df)
    if not (k := components_df.count()):
        raise TrainingError(_NO_LABELLED_ROWS_MESSAGE)
    _check_model_size(k, d, max_model_bytes)
    return components_df.orderBy(components_df.columns[0]).take(k)


def start_from_labels(
    rows: DataFrame,
    column: str,
    label: str,
    d: int,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> tuple[Mixture, list]:
    """Initialize a model from per-label means and return it with the labels in ascending order."""
    means_df = compute_mean_vectors(rows.dropna(subset=label), column, label, d)
    labels, means = zip(*collect_components(means_df, d, max_model_bytes))
    return Mixture.around(means), list(labels)


def compute_initial_means(
    rows: DataFrame,
    column: str,
    label: str,
    d: int,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Return one row whose ``mean_matrix`` holds each label's mean, in ascending label order.

    The model size is checked before the means are aggregated into a single value.
    """
    means_df = materialize(
        compute_mean_vectors(rows.dropna(subset=label), column, label, d)
    )
    _check_model_size(means_df.count(), d, max_model_bytes)
    return means_df.agg(collect_ordered("mean", label).alias("mean_matrix"))


def initial_model(
    rows: DataFrame,
    column: str,
    label: str,
    d: int,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Build the `start_from_labels` model as a DataFrame, without collecting it to the driver."""
    k = size("mean_matrix")
    weights = when(k > 0, uniform_weights(k)).otherwise(
        raise_error(_NO_LABELLED_ROWS_MESSAGE)
    )
    return compute_initial_means(rows, column, label, d, max_model_bytes).select(
        weights.alias("weight_vector"),
        "mean_matrix",
        identity_matrix(lit(d)).alias("covariance_matrix"),
    )


def compute_initial_weights(
    rows: DataFrame, column: str, label: str, d: int
) -> DataFrame:
    """Return one row whose ``weight_vector`` is uniform over the labels with valid vectors."""
    label_count_df = rows.where(is_valid_vector(column, d)).agg(
        count_distinct(label).alias("k")
    )
    return label_count_df.select(uniform_weights("k").alias("weight_vector"))


def compute_initial_covariance(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with an identity ``covariance_matrix`` of the most common vector length."""
    return most_common_length(rows, column).select(
        identity_matrix("d").alias("covariance_matrix")
    )


def compute_two_pass_moments(
    compute_sums: Callable[[np.ndarray, Block], Sums], k: int, d: int
) -> Procedure:
    """Compute `Moments` for fixed memberships in two scans: first the means, then the scatter."""
    origin = np.zeros((k, d))
    means = Moments.from_sums((yield partial(compute_sums, origin)), origin).means
    return Moments.from_sums((yield partial(compute_sums, means)), means)


def _compute_global_sums(anchor: np.ndarray, block: Block) -> Sums:
    return compute_pooled_sums(
        block.points, np.ones((1, block.points.shape[1])), anchor
    )


def _compute_stddevs(d: int) -> Procedure:
    """Return each dimension's standard deviation, or 1 where it is constant."""
    moments = yield from compute_two_pass_moments(_compute_global_sums, 1, d)
    variances = moments.scatter.diagonal() / moments.mass
    return np.sqrt(np.where(variances > 0, variances, 1.0))


def _run_trial_fit(
    seeds: np.ndarray, stddevs: np.ndarray, settings: EmSettings
) -> Procedure:
    kmeans_result = yield from run_lloyd(
        seeds, KMeansSettings(_TRIAL_ITERATIONS), stddevs
    )
    weights = np.full(len(seeds), 1 / len(seeds))
    trial_model = Mixture(weights, kmeans_result.member_means, np.diag(stddevs**2))
    trial_settings = replace(
        settings, max_iterations=_TRIAL_ITERATIONS, formulas=Formulas.STANDARD
    )
    return (yield from em(Fit(trial_model), trial_settings))


def fit_from_scratch(
    rows: DataFrame,
    column: str | Column,
    k: int,
    settings: EmSettings = EmSettings(),
    *,
    d: int | None = None,
    n_starts: int = 8,
    seed: int = 0,
) -> Fit:
    """Fit a mixture given only the points and ``k``.

    Samples ``n_starts`` k-means++ initializations in standardized units and runs a few k-means and
    EM iterations on each, in shared scans. The one with the highest likelihood is then trained in
    full (Biernacki, Celeux and Govaert, 2003).
    """
    d = d or infer_dimension(rows, column)
    with PointBlocks.of(rows, column, d).cached() as blocks:
        stddevs = blocks.run(_compute_stddevs(d))
        seed_sets = sample_kmeans_pp_seeds(
            blocks, k, seed, n_sets=n_starts, divisors=stddevs
        )
        trials = blocks.run_each(
            {
                trial_idx: _run_trial_fit(seeds, stddevs, settings)
                for trial_idx, seeds in enumerate(seed_sets)
            }
        )
        fits = [
            fit for fit in trials.values() if isinstance(fit, Fit)
        ] or raise_if_error(trials[0])
        best_fit = max(fits, key=lambda fit: fit.log_likelihood)
        return blocks.run(em(Fit(best_fit.model), settings))
