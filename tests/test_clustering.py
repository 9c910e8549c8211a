"""Tests for k-means and model initialization on small DataFrames."""

import numpy as np
import pytest

from tests import brute_force as brute
from tests.builders import (
    INVALID_VECTORS,
    SIX_POINTS,
    frame,
    to_reference_model,
    make_points_df,
)
from tests.compare import assert_rows_equal
from tiedmix import (
    ArgumentError,
    TrainingError,
    kmeans,
    start_from_labels,
    start_from_points,
)
from tiedmix.operators.initialize import initial_model
from tiedmix.operators.kmeans import learn_codebook, refine_centroids, silhouette
from tiedmix.operators.profiling import profile_dimensions, compute_standard_deviations
from tiedmix.plans.blocks import PointBlocks
from tiedmix.plans.draws import sample_weighted_points


def test_start_from_points_finds_well_separated_clusters(spark):
    vectors = [[0.0, 0.0], [2.0, 0.0], [1000.0, 4.0], [1000.0, 8.0]]
    result = start_from_points(
        make_points_df(spark, vectors + INVALID_VECTORS), "points", 2
    )
    assert_rows_equal(result.model.means, [[1.0, 0.0], [1000.0, 6.0]])
    left_id = int(result.model.means[:, 0].argmin())
    labels = [row.cluster_id for row in result.labelled.orderBy("pid").collect()]
    assert labels == [left_id, left_id, 1 - left_id, 1 - left_id] + [None] * len(
        INVALID_VECTORS
    )


def test_start_from_labels_assigns_consecutive_component_ids(spark):
    labelled_rows = [
        (70, [4.0, 0.0]),
        (-3, [1.0, 1.0]),
        (70, [6.0, 2.0]),
        (None, [9.0, 9.0]),
        (5, None),
    ]
    df = frame(spark, labelled_rows, "label int, points array<double>")
    model, labels = start_from_labels(df, "points", "label", 2)
    assert labels == [-3, 70]
    assert_rows_equal(
        [to_reference_model(model)], [([0.5, 0.5], [[1, 1], [5, 1]], np.eye(2))]
    )
    assert_rows_equal(
        initial_model(df, "points", "label", 2), [to_reference_model(model)]
    )


def test_label_count_is_limited_only_by_max_model_bytes(spark):
    df = spark.range(12_000).selectExpr("id AS label", "array(double(id)) AS points")
    assert start_from_labels(df, "points", "label", 1)[0].k == 12_000
    for init_fn in (start_from_labels, initial_model):
        with pytest.raises(TrainingError, match="max_model_bytes"):
            init_fn(df, "points", "label", 1, max_model_bytes=100_000)


@pytest.mark.parametrize("partitions", [3, 40])
def test_sampling_is_proportional_to_weights_and_counts_duplicates(spark, partitions):
    df = make_points_df(spark, [[1.0]] * 6 + [[3.0], [0.0], [11.0]]).repartition(
        partitions
    )
    blocks = PointBlocks.of(df, "points", 1)
    weighted_sample, zero_weight_sample = sample_weighted_points(
        blocks, [lambda x: x[0], lambda x: 0 * x[0]], 4000, seed=[1]
    )
    values, counts = np.unique(weighted_sample, return_counts=True)
    assert values.tolist() == [1, 3, 11] and not len(zero_weight_sample)
    np.testing.assert_allclose(counts / 4000, [0.3, 0.15, 0.55], atol=0.03)


def test_initial_centroids_are_deterministic_for_a_given_seed(spark):
    df = make_points_df(spark, np.random.default_rng(0).normal(size=(200, 2)))
    first, same_seed, different_seed = (
        kmeans(df, "points", 3, 2, seed=seed).seeds for seed in (5, 5, -6)
    )
    assert (first == same_seed).all() and (first != different_seed).any()


def test_initial_centroids_are_independent_of_partitioning_and_row_order(spark):
    x = np.random.default_rng(0).normal(size=(9000, 2)).round(1)
    repartitioned_dfs = [
        make_points_df(spark, x[::step]).repartition(n)
        for step, n in ((1, 1), (-1, 3), (1, 16), (-1, 33))
    ]
    first, *others = (
        kmeans(df, "points", 3, 1, d=2).seeds.tolist() for df in repartitioned_dfs
    )
    assert others == [first] * 3


@pytest.mark.parametrize("cluster", [kmeans, learn_codebook])
def test_finds_rare_points_among_many_duplicates(spark, cluster):
    df = make_points_df(
        spark, [[0.1, 0.7]] * 3000 + [[0.1, 0.7000001], [-0.0, 5.0], [0.0, 5.0]]
    )
    assert sorted(cluster(df, "points", 3).n_members) == [1, 2, 3000]
    with pytest.raises(TrainingError, match="3 distinct"):
        cluster(df, "points", 20)


@pytest.mark.parametrize(
    "call",
    [
        ("points", 0),
        ("points", 2, 0),
        ("points", 2, 20, -0.1),
        ("pid", 2),
        ("absent", 2),
    ],
)
def test_kmeans_rejects_invalid_arguments(spark, call):
    with pytest.raises(ArgumentError):
        kmeans(make_points_df(spark, SIX_POINTS), *call)


def test_empty_cluster_keeps_its_centroid(spark):
    result = refine_centroids(
        make_points_df(spark, SIX_POINTS), "points", [[1, 1], [99, 99]]
    )
    assert_rows_equal(
        [result[1:3] + result[4:]], [([[1.5, 1.5], [99, 99]], [6, 0], [23, 0], 2)]
    )


def test_constant_dimension_is_not_rescaled(spark):
    df = make_points_df(
        spark, [[0.1, value] for value in (-3.0, 3.0) * 7] + INVALID_VECTORS
    )
    assert compute_standard_deviations(df, "points", 2).tolist() == [
        1.0,
        pytest.approx(3.0),
    ]


@pytest.mark.parametrize("n_parts", [1, 2, 3, 5, 8])
def test_constant_dimensions_have_zero_variance_across_partitions(spark, n_parts):
    constants = [0.375, 1.0, 0.1, -7.3, 1e9 + 0.1]
    constants_sql = ", ".join(f"{constant}D" for constant in constants)
    df = spark.range(0, 11_789, 1, n_parts).selectExpr(
        f"array({constants_sql}, id % 2) AS points"
    )
    assert compute_standard_deviations(df, "points", 6).tolist() == [1.0] * 5 + [
        pytest.approx(0.5)
    ]
    assert [
        row.variance for row in sorted(profile_dimensions(df, "points", 6).collect())
    ][:5] == [0] * 5


@pytest.mark.parametrize(
    "centroids",
    [[[0, 0], [3, 3], [4, 3], [50, 50]], [[0, 0], [50, 50]]],
    ids=["lone", "single"],
)
def test_silhouette_handles_degenerate_clusters(spark, centroids):
    df = make_points_df(spark, SIX_POINTS + INVALID_VECTORS)
    centroids = np.array(centroids, float)
    expected = brute.silhouettes(np.array(SIX_POINTS), centroids)
    assert_rows_equal(silhouette(df, "points", centroids), expected)
    assert silhouette(df.limit(0), "points", centroids).isEmpty()
