"""End-to-end tests for the CLI and the Spark ML pipeline integration."""

import json

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from tests import brute_force as brute
from tests.builders import (
    INVALID_VECTORS,
    TWO_COMPONENT_MODEL,
    SIX_POINTS,
    sample_points,
    frame,
    to_reference_model,
    make_points_df,
)
from tests.compare import assert_rows_equal
from tiedmix import Mixture, load_model, load_text
from tiedmix.cli import main
from tiedmix.functions.centroids import closest_centroid
from tiedmix.ml import TiedMixture
from tiedmix.operators.initialize import (
    compute_initial_covariance,
    compute_initial_means,
    compute_initial_weights,
)
from tiedmix.operators.kmeans import refine_centroids

# Ten wine samples with 13 chemical measurements each, and their optimal clustering for k=2.
WINES = """\
1 | {14.23,1.71,2.43,15.6,127,2.8,3.06,0.28,2.29,5.64,1.04,3.92,1065}
2 | {13.2,1.78,2.14,11.2,1,2.65,2.76,0.26,1.28,4.38,1.05,3.49,1050}
3 | {13.16,2.36,2.67,18.6,101,2.8,3.24,0.3,2.81,5.6799,1.03,3.17,1185}
4 | {14.37,1.95,2.5,16.8,113,3.85,3.49,0.24,2.18,7.8,0.86,3.45,1480}
5 | {13.24,2.59,2.87,21,118,2.8,2.69,0.39,1.82,4.32,1.04,2.93,735}
6 | {14.2,1.76,2.45,15.2,112,3.27,3.39,0.34,1.97,6.75,1.05,2.85,1450}
7 | {14.39,1.87,2.45,14.6,96,2.5,2.52,0.3,1.98,5.25,1.02,3.58,1290}
8 | {14.06,2.15,2.61,17.6,121,2.6,2.51,0.31,1.25,5.05,1.06,3.58,1295}
9 | {14.83,1.64,2.17,14,97,2.8,2.98,0.29,1.98,5.2,1.08,2.85,1045}
10 | {13.86,1.35,2.27,16,98,2.98,3.15,0.22,1.85,7.2199,1.01,3.55,1045}
"""
WINE_CLUSTERS = [0, 0, 1, 1, 0, 1, 1, 1, 0, 0]
WINE_MEANS = [
    [
        13.872,
        1.814,
        2.376,
        15.56,
        88.2,
        2.806,
        2.928,
        0.288,
        1.844,
        5.35198,
        1.044,
        3.348,
        988,
    ],
    [
        14.036,
        2.018,
        2.536,
        16.56,
        108.6,
        3.004,
        3.03,
        0.298,
        2.038,
        6.10598,
        1.004,
        3.326,
        1340,
    ],
]


@pytest.fixture
def wine_file(tmp_path) -> str:
    (tmp_path / "wines.txt").write_text(WINES)
    return str(tmp_path / "wines.txt")


def test_initialization_steps_on_wine_dataset(spark, wine_file, out):
    wines_df = load_text(spark, wine_file, f"{out}/wines", f"{out}/bad")
    initial_centroids = [
        row.points for row in wines_df.where("pid IN (1, 7)").orderBy("pid").collect()
    ]
    centroids = refine_centroids(wines_df, "points", initial_centroids).centroids
    labelled_df = wines_df.withColumn(
        "cluster_id", closest_centroid("points", centroids).cluster_id
    )
    assert_rows_equal(
        labelled_df.select("pid", "cluster_id"), enumerate(WINE_CLUSTERS, 1)
    )
    assert_rows_equal(
        compute_initial_means(labelled_df, "points", "cluster_id", 13), [[WINE_MEANS]]
    )
    assert_rows_equal(
        compute_initial_weights(labelled_df, "points", "cluster_id", 13), [[[0.5, 0.5]]]
    )
    assert_rows_equal(compute_initial_covariance(wines_df, "points"), [[np.eye(13)]])


def test_cli_end_to_end(spark, wine_file, out, capsys):
    def run_cli(*args):
        exit_code = main(args)
        captured = capsys.readouterr()
        return captured.err if exit_code else json.loads(captured.out)

    wines_path = f"{out}/wines"
    init_path = f"{out}/start"
    model_path = f"{out}/model"
    scored_path = f"{out}/scored"
    assert run_cli("load", wine_file, wines_path, f"{out}/bad") == {
        "points": 10,
        "bad_lines": 0,
    }
    assert "do not exist" in run_cli("load", f"{out}/absent", wines_path, f"{out}/bad")
    assert run_cli("init", wines_path, init_path, "-k", "2") == {"k": 2, "d": 13}
    assert run_cli("score", wines_path, init_path, scored_path) == {
        "rows": 10,
        "scored": 10,
    }
    assert all(
        sum(row.memberships) == 1 for row in spark.read.parquet(scored_path).collect()
    )
    # With only 10 points in 13 dimensions, the covariance is singular unless regularized.
    assert "singular covariance" in run_cli(
        "train", wines_path, model_path, "-k", "2", "--start", init_path
    )
    train_output = run_cli(
        "train",
        wines_path,
        model_path,
        "-k",
        "2",
        "--start",
        init_path,
        "--ridge",
        "0.01",
    )
    assert (
        train_output["weight_vector"] == load_model(spark, model_path).weights.tolist()
    )


def test_ml_pipeline_fit_save_and_load(spark, out):
    df = frame(spark, SIX_POINTS, "a double, b double")
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    Pipeline(
        stages=[assembler, TiedMixture(initialModel=TWO_COMPONENT_MODEL.as_row())]
    ).fit(df).save(f"{out}/m")
    x = np.array(SIX_POINTS)
    z = brute.memberships(
        x, brute.train(x, to_reference_model(TWO_COMPONENT_MODEL)).model
    )
    result_df = PipelineModel.load(f"{out}/m").transform(df).drop("features")
    assert_rows_equal(
        result_df,
        [
            (*point, memberships, memberships.argmax())
            for point, memberships in zip(x, z)
        ],
    )


def test_estimator_without_initial_model_predicts_held_out_points(spark):
    true_model = Mixture.around([[0, 0], [9, 0], [0, 9]])
    estimator = TiedMixture(k=3, featuresCol="points", predictionCol="component")
    model = estimator.fit(
        make_points_df(spark, [*sample_points(true_model, 300), *INVALID_VECTORS])
    )
    held_out = sample_points(true_model, 200, seed=1)
    predicted = [
        row.component
        for row in model.transform(make_points_df(spark, held_out)).collect()
    ]
    assert (
        brute.adjusted_rand(
            predicted, brute.squared_euclidean(held_out, true_model.means).argmin(1)
        )
        > 0.98
    )
