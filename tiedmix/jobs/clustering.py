"""Jobs for k-means clustering and mixture model initialization."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, posexplode

from tiedmix.errors import NO_VALID_ROWS_MESSAGE, TrainingError
from tiedmix.functions.matrices import array_literal
from tiedmix.jobs.inputs import (
    N_FEATURES,
    N_GROUPS,
    model_group,
    load_catalog_model,
    table,
)
from tiedmix.operators import initialize, kmeans
from tiedmix.operators.aggregates import compute_group_means
from tiedmix.operators.profiling import compute_standard_deviations
from tiedmix.sources.models import explode_model_parameters, replace_model, save_model
from tiedmix.sources.tables import replace_table
from tiedmix.sources.workspace import materialize, resolve_output_folder
from tiedmix.sql import register_functions

CODEBOOK_SIZE = 256

_INIT_MODEL_SQL = """
WITH labelled AS (
    SELECT closest_centroid(from_json({centroids}, 'array<array<double>>'), points) AS label, points
    FROM {samples}
    WHERE is_usable_vector(points, {d})
), clusters AS (
    SELECT group_key AS label, vector_avg(sums) AS average
    FROM vector_sums(TABLE(labelled))
    GROUP BY group_key
), gathered AS (
    SELECT array_concat_agg(label, average.mean) AS means,
           array_concat_agg(label, array(double(average.n_rows))) AS sizes
    FROM clusters
), identity_rows AS (
    SELECT row_no, matrix_densify(col_no, val, {d}) AS val
    FROM matrix_diag(array_repeat(1D, {d}))
    GROUP BY row_no
)
SELECT uniform_weights(size(sizes)) AS weight_vector,
       array_to_2d(concat(array(double(size(sizes)), double({d})), means)) AS mean_matrix,
       (SELECT array_stack_agg(row_no, val) FROM identity_rows) AS covariance_matrix,
       aggregate(sizes, 0L, (total, n) -> total + bigint(n)) AS n_rows
FROM gathered
"""


def _explode_centroids(clusters_df: DataFrame, *metric_cols: str) -> DataFrame:
    coordinates = posexplode("centroid").alias("dim", "centroid")
    return clusters_df.select("cluster_id", coordinates, *metric_cols)


def label_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise mean of the points for each ground-truth label."""
    return compute_group_means(
        table(spark, data_dir, "labelled_samples"), "points", "cluster_id", N_FEATURES
    )


def seeded_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the samples using k-means with k-means++ initialization."""
    samples_df = table(spark, data_dir, "samples")
    return kmeans.kmeans(samples_df, "points", N_GROUPS, d=N_FEATURES).to_frame(spark)


def refined_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the initial model's means with k-means."""
    samples_df = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    clusters_df = kmeans.refine_centroids(
        samples_df, "points", initial_model.means
    ).to_frame(spark)
    return _explode_centroids(clusters_df, "n_members", "squared_error", "num_rounds")


def standardized_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster with every feature scaled to unit variance; centroids stay in original units."""
    samples_df = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    std_devs = compute_standard_deviations(samples_df, "points", N_FEATURES)
    clustering = kmeans.refine_centroids(
        samples_df, "points", initial_model.means, divisors=std_devs
    )
    divisor = get(array_literal(std_devs), "dim").alias("divisor")
    return _explode_centroids(
        clustering.to_frame(spark), "n_members", "num_rounds"
    ).select("cluster_id", "dim", "centroid", divisor, "n_members", "num_rounds")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from each model in the ``sweep`` group and report the error for each ``k``."""
    model_batches = model_group(spark, data_dir, "sweep")
    return kmeans.compute_elbow_curve(
        table(spark, data_dir, "samples"), "points", N_FEATURES, model_batches
    )


def silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster silhouette scores, using the live model's means as centroids."""
    centroids = load_catalog_model(spark, data_dir, "live").means
    return kmeans.silhouette(table(spark, data_dir, "samples"), "points", centroids)


def large_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a codebook of ``CODEBOOK_SIZE`` centroids from the samples."""
    samples_df = table(spark, data_dir, "samples")
    clustering = kmeans.learn_codebook(
        samples_df, "points", CODEBOOK_SIZE, d=N_FEATURES
    )
    return clustering.to_frame(spark).drop("seed_point", "num_rounds")


def start_from_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a two-component model with k-means++ and save it with the labelled samples."""
    output_dir = resolve_output_folder(spark, out_dir)
    init_result = initialize.start_from_points(
        table(spark, data_dir, "samples"), "points", 2, d=N_FEATURES
    )
    replace_table(init_result.labelled, f"{output_dir}/labelled")
    saved_df = save_model(spark, init_result.model, f"{output_dir}/initial_model")
    return saved_df.withColumn("seed_matrix", array_literal(init_result.seeds))


def start_from_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save an initial model with one component per ground-truth label."""
    labelled_df = table(spark, data_dir, "labelled_samples")
    model_df = initialize.initial_model(labelled_df, "points", "cluster_id", N_FEATURES)
    return explode_model_parameters(
        replace_table(
            model_df, f"{resolve_output_folder(spark, out_dir)}/initial_model"
        )
    )


def start_by_script(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save an initial model from given centroids using the registered SQL functions."""
    register_functions(spark)
    centroids_json = json.dumps(
        load_catalog_model(spark, data_dir, "start").means.tolist()
    )
    samples_df = table(spark, data_dir, "samples")
    model_df = materialize(
        spark.sql(
            _INIT_MODEL_SQL, samples=samples_df, centroids=centroids_json, d=N_FEATURES
        )
    )
    if not (n_rows := model_df.agg(F.max("n_rows")).first()[0]):
        raise TrainingError(NO_VALID_ROWS_MESSAGE)
    saved_df = replace_model(
        model_df.drop("n_rows"),
        f"{resolve_output_folder(spark, out_dir)}/initial_model",
    )
    return explode_model_parameters(saved_df).withColumn(
        "n_rows", lit(n_rows).cast("bigint")
    )


def starting_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the per-label means, ordered by label, into an initial mean matrix."""
    labelled_df = table(spark, data_dir, "labelled_samples")
    return initialize.compute_initial_means(
        labelled_df, "points", "cluster_id", N_FEATURES
    )


def starting_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uniform initial weights, one per ground-truth label present in the data."""
    labelled_df = table(spark, data_dir, "labelled_samples")
    return initialize.compute_initial_weights(
        labelled_df, "points", "cluster_id", N_FEATURES
    )


def starting_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an identity covariance matrix sized to the samples' most common vector length."""
    return initialize.compute_initial_covariance(
        table(spark, data_dir, "samples"), "points"
    )
