"""k-means: k-means++ seeding (Arthur and Vassilvitskii, 2007) and Lloyd's algorithm.

Each step is one scan that returns per-cluster sums. Labels are never stored: the rows that changed
cluster are counted by assigning every point to both the current and the previous centroids.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tiedmix.errors import ArgumentError, TrainingError
from tiedmix.geometry import exact_squared_distances, nearest_centre, squared_norms
from tiedmix.mixture import Mixture
from tiedmix.moments import Sums
from tiedmix.plans.blocks import Block, Kernel, PointBlocks, Procedure, raise_if_error
from tiedmix.plans.draws import sample_weighted_points
from tiedmix.plans.frames import create_local_dataframe
from tiedmix.sources.tables import infer_dimension

_CLUSTER_SCHEMA = (
    "cluster_id int, seed_point array<double>, centroid array<double>, n_members bigint, "
    "squared_error double, num_rounds int, n_rows bigint"
)
_ELBOW_SCHEMA = "model_name string, k int, num_rounds int, squared_error double, smallest_cluster bigint"


@dataclass(frozen=True)
class KMeansSettings:
    """Stop after ``max_rounds`` or when the reassigned fraction drops below ``min_reassigned``."""

    max_rounds: int = 20
    min_reassigned: float = 0.001

    def __post_init__(self):
        if self.max_rounds < 1:
            raise ArgumentError(f"max_rounds must be at least 1, not {self.max_rounds}")
        if not 0 <= self.min_reassigned <= 1:
            raise ArgumentError(
                f"min_reassigned must be a fraction, not {self.min_reassigned}"
            )


class KMeansResult(NamedTuple):
    """Final centroids with the count, mean and squared error of the rows assigned to each."""

    seeds: np.ndarray
    centroids: np.ndarray
    n_members: np.ndarray
    member_means: np.ndarray
    squared_error: np.ndarray
    num_rounds: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per cluster."""
        rows = (
            {
                "cluster_id": cluster_id,
                "seed_point": self.seeds[cluster_id],
                "centroid": self.centroids[cluster_id],
                "n_members": int(self.n_members[cluster_id]),
                "squared_error": self.squared_error[cluster_id],
                "num_rounds": self.num_rounds,
                "n_rows": int(self.n_members.sum()),
            }
            for cluster_id in range(len(self.seeds))
        )
        return create_local_dataframe(spark, rows, _CLUSTER_SCHEMA)


def _assign_to_nearest_centroid(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = nearest_centre(points, centroids)
    nearest = centroids.T.take(labels, axis=1)
    return labels, np.subtract(points, nearest, out=nearest)


def _scale_points(points: np.ndarray, divisors: np.ndarray | None) -> np.ndarray:
    return points if divisors is None else points / divisors[:, None]


def make_assignment_kernel(
    centroids: np.ndarray,
    prev_centroids: np.ndarray | None = None,
    divisors: np.ndarray | None = None,
) -> Kernel:
    """Return a kernel that computes each cluster's point count, residual sum and squared error.

    It also counts the points that ``prev_centroids`` would assign to a different cluster.
    """
    k = len(centroids)

    def aggregate_block(block: Block) -> Sums:
        points = _scale_points(block.points, divisors)
        labels, residuals = _assign_to_nearest_centroid(points, centroids)
        prev_labels = (
            labels if prev_centroids is None else nearest_centre(points, prev_centroids)
        )
        return {
            "n_members": np.bincount(labels, minlength=k),
            "shift": np.array(
                [np.bincount(labels, dim_residuals, k) for dim_residuals in residuals]
            ).T,
            "squared_error": np.bincount(labels, squared_norms(residuals), k),
            "n_reassigned": np.count_nonzero(labels != prev_labels),
        }

    return aggregate_block


def _update_centroids(centroids: np.ndarray, sums: Sums) -> np.ndarray:
    """Return each cluster's mean as its new centroid; empty clusters keep their centroid."""
    return centroids + sums["shift"] / np.maximum(sums["n_members"], 1)[:, None]


def _build_kmeans_result(
    seeds, centroids, sums: Sums, num_rounds: int, scale=1.0
) -> KMeansResult:
    sizes = sums["n_members"].astype(int)
    means = _update_centroids(centroids, sums) * scale
    return KMeansResult(
        seeds, centroids * scale, sizes, means, sums["squared_error"], num_rounds
    )


def run_lloyd(
    seeds: np.ndarray,
    settings: KMeansSettings = KMeansSettings(),
    divisors: np.ndarray | None = None,
) -> Procedure:
    """Run Lloyd's algorithm from ``seeds`` and return a `KMeansResult`.

    With ``divisors``, distances are computed after dividing each dimension by its divisor; seeds
    and centroids stay in the original units.
    """
    scale = 1.0 if divisors is None else divisors
    centroids, prev_centroids = seeds / scale, None
    for num_rounds in range(1, settings.max_rounds + 1):
        sums = yield make_assignment_kernel(centroids, prev_centroids, divisors)
        centroids, prev_centroids = _update_centroids(centroids, sums), centroids
        reassigned_fraction = sums["n_reassigned"] / sums["n_members"].sum()
        if num_rounds > 1 and reassigned_fraction < settings.min_reassigned:
            break
    sums = yield make_assignment_kernel(centroids, divisors=divisors)
    return _build_kmeans_result(seeds, centroids, sums, num_rounds, scale)


def _compute_seed_weights(
    seeds: np.ndarray, divisors: np.ndarray | None, points: np.ndarray
) -> np.ndarray:
    if not len(seeds):
        return np.ones(points.shape[1])
    _, residuals = _assign_to_nearest_centroid(
        _scale_points(points, divisors), _scale_points(seeds.T, divisors).T
    )
    return np.fmin(squared_norms(residuals), np.finfo(float).max)


def sample_kmeans_pp_seeds(
    blocks: PointBlocks,
    k: int,
    seed: int = 0,
    *,
    n_sets: int = 1,
    per_scan: int = 1,
    divisors: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Sample ``n_sets`` independent sets of ``k`` distinct points by k-means++, in shared scans.

    The first seed is sampled uniformly, and each later one with probability proportional to a row's
    squared distance from its nearest existing seed. ``per_scan`` above 1 samples several seeds from
    the same distances, which saves scans when ``k`` is large. Results are deterministic for a given
    ``seed``, regardless of partitioning or row order.
    """
    if k is None or k < 1:
        raise ArgumentError(f"k must be at least 1, not {k}")
    seed_sets = [np.empty((0, blocks.d))] * n_sets
    while (n_sampled := min(map(len, seed_sets))) < k:
        weight_fns = [
            partial(_compute_seed_weights, seeds, divisors) for seeds in seed_sets
        ]
        for set_idx, samples in enumerate(
            sample_weighted_points(blocks, weight_fns, per_scan, (seed, n_sampled))
        ):
            if not len(samples) and len(seed_sets[set_idx]) < k:
                raise TrainingError(
                    f"k is {k}, but there are {n_sampled} distinct usable points"
                )
            unique_indices = np.sort(np.unique(samples, axis=0, return_index=True)[1])
            seed_sets[set_idx] = np.concatenate(
                [seed_sets[set_idx], samples[unique_indices]]
            )[:k]
    return seed_sets


def kmeans(
    rows: DataFrame,
    column: str | Column,
    k: int,
    max_rounds: int = KMeansSettings.max_rounds,
    min_reassigned: float = KMeansSettings.min_reassigned,
    *,
    d: int | None = None,
    seed: int = 0,
) -> KMeansResult:
    """Cluster the vectors of ``d`` finite values; ``d`` defaults to the most common length."""
    settings = KMeansSettings(max_rounds, min_reassigned)
    with PointBlocks.of(
        rows, column, d or infer_dimension(rows, column)
    ).cached() as blocks:
        (seeds,) = sample_kmeans_pp_seeds(blocks, k, seed)
        return blocks.run(run_lloyd(seeds, settings))


def refine_centroids(
    rows: DataFrame,
    column: str | Column,
    centroids: np.ndarray,
    settings: KMeansSettings = KMeansSettings(),
    divisors: np.ndarray | None = None,
) -> KMeansResult:
    """Refine the given centroids with `run_lloyd`."""
    centroids = np.asarray(centroids, float)
    with PointBlocks.of(rows, column, centroids.shape[1]).cached() as blocks:
        return blocks.run(run_lloyd(centroids, settings, divisors))


def learn_codebook(
    rows: DataFrame,
    column: str | Column,
    k: int,
    *,
    d: int | None = None,
    seeding_scans: int = 8,
    min_gain: float = 0.005,
    max_rounds: int = KMeansSettings.max_rounds,
    seed: int = 0,
) -> KMeansResult:
    """Learn a large set of centroids in a number of scans that does not grow with ``k``.

    Seeds are sampled in about ``seeding_scans`` batches, and refinement stops once a round reduces
    the squared error by less than the fraction ``min_gain``. Every scan reads all rows.
    """

    def refine(seeds):
        centroids, prev_error = seeds, np.inf
        for num_rounds in range(max_rounds + 1):
            sums = yield make_assignment_kernel(centroids)
            error = sums["squared_error"].sum()
            if num_rounds == max_rounds or error >= (1 - min_gain) * prev_error:
                return _build_kmeans_result(seeds, centroids, sums, num_rounds)
            centroids = _update_centroids(centroids, sums)
            prev_error = error

    with PointBlocks.of(
        rows, column, d or infer_dimension(rows, column)
    ).cached() as blocks:
        (seeds,) = sample_kmeans_pp_seeds(
            blocks, k, seed, per_scan=k // seeding_scans + 1
        )
        return blocks.run(refine(seeds))


def compute_elbow_curve(
    rows: DataFrame,
    column: str | Column,
    d: int,
    model_batches: Iterable[Mapping[str, Mixture]],
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Run k-means from each model's means and return the squared errors for the elbow method.

    ``model_batches`` has the format yielded by `iter_valid_model_batches`. Runs in the same batch
    share their scans.
    """
    curve_rows = []
    with PointBlocks.of(rows, column, d).cached() as blocks:
        for batch in model_batches:
            runs = {
                name: run_lloyd(model.means, settings) for name, model in batch.items()
            }
            for name, result in blocks.run_each(runs).items():
                kmeans_result = raise_if_error(result)
                curve_rows.append(
                    {
                        "model_name": name,
                        "k": len(kmeans_result.seeds),
                        "num_rounds": kmeans_result.num_rounds,
                        "squared_error": kmeans_result.squared_error.sum(),
                        "smallest_cluster": int(kmeans_result.n_members.min()),
                    }
                )
    return create_local_dataframe(rows.sparkSession, curve_rows, _ELBOW_SCHEMA)


def _compute_silhouette_sums(
    centroids: np.ndarray, clusters: Sums, block: Block
) -> Sums:
    sizes = clusters["n_members"]
    means = _update_centroids(centroids, clusters)
    variances = clusters["squared_error"] / np.maximum(sizes, 1)
    variances = np.maximum(variances - squared_norms((means - centroids).T), 0)
    avg_distances = (
        exact_squared_distances(block.points, means)
        + np.where(sizes, variances, np.inf)[:, None]
    )

    labels = nearest_centre(block.points, centroids)
    own_cluster_idx = (labels, np.arange(len(labels)))
    n_other_members = sizes[labels] - 1
    intra_distance = (
        avg_distances[own_cluster_idx] * sizes[labels] / np.maximum(n_other_members, 1)
    )
    avg_distances[own_cluster_idx] = np.inf
    inter_distance = avg_distances.min(axis=0)
    denominator = np.maximum(intra_distance, inter_distance)
    is_defined = (n_other_members > 0) & (denominator > 0) & np.isfinite(denominator)
    scores = np.divide(
        inter_distance - intra_distance,
        denominator,
        out=np.zeros(len(labels)),
        where=is_defined,
    )
    return {"silhouette": np.bincount(labels, scores, len(centroids))}


def silhouette(
    rows: DataFrame, column: str | Column, centroids: np.ndarray
) -> DataFrame:
    """Return each non-empty cluster's size and mean silhouette score, using squared distances.

    A point's average squared distance to a cluster is its squared distance to the cluster's mean
    plus the cluster's variance. Two scans therefore give the exact value without computing pairwise
    distances.
    """
    centroids = np.asarray(centroids, float)
    result_rows = []
    with PointBlocks.of(rows, column, centroids.shape[1]).cached(
        balance=False
    ) as blocks:
        clusters = blocks.sum(make_assignment_kernel(centroids))
        if clusters:
            totals = blocks.sum(partial(_compute_silhouette_sums, centroids, clusters))[
                "silhouette"
            ]
            result_rows = [
                {
                    "cluster_id": cluster_id,
                    "n_members": int(size),
                    "silhouette": total / size,
                }
                for cluster_id, (size, total) in enumerate(
                    zip(clusters["n_members"], totals)
                )
                if size
            ]
    schema = "cluster_id int, n_members bigint, silhouette double"
    return create_local_dataframe(rows.sparkSession, result_rows, schema)
