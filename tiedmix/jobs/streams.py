"""Structured Streaming jobs that read the samples from a file source.

Each job processes all available files and returns its output table. Rerunning a job with the same
``out_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode

from tiedmix.errors import TrainingError
from tiedmix.jobs.inputs import (
    N_FEATURES,
    OUTLIER_DISTANCE_THRESHOLD,
    load_catalog_model,
    table_path,
)
from tiedmix.mixture import MODEL_COLUMNS
from tiedmix.sources.models import explode_model_parameters
from tiedmix.sources.tables import read_stream
from tiedmix.sources.workspace import resolve_output_folder
from tiedmix.streaming import learning, monitoring
from tiedmix.streaming.runner import get_batch_limit_options


def _read_samples_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "samples"), **get_batch_limit_options(spark)
    )


def hourly_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly row counts, outlier counts and mean log-density for each component."""
    output_dir = resolve_output_folder(spark, out_dir)
    model = load_catalog_model(spark, data_dir, "live")
    samples_df = _read_samples_stream(spark, data_dir)
    query = monitoring.monitor_hourly(
        samples_df,
        "points",
        "measured_at",
        model,
        OUTLIER_DISTANCE_THRESHOLD,
        output_dir,
    )
    query.awaitTermination()
    return monitoring.get_hourly_metrics_table(spark, output_dir).read()


def outlier_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each burst of outliers from a single source."""
    output_dir = resolve_output_folder(spark, out_dir)
    model = load_catalog_model(spark, data_dir, "live")
    samples_df = _read_samples_stream(spark, data_dir)
    monitoring.monitor_outliers(
        samples_df, "points", model, OUTLIER_DISTANCE_THRESHOLD, output_dir
    ).awaitTermination()
    return monitoring.get_outlier_alerts_table(spark, output_dir).read()


def running_em_step(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally compute one EM step from the live model, deduplicating redelivered rows."""
    output_dir = resolve_output_folder(spark, out_dir)
    model = load_catalog_model(spark, data_dir, "live")
    samples_df = _read_samples_stream(spark, data_dir)
    learning.start_em_step_stream(
        samples_df, "points", model, output_dir
    ).awaitTermination()
    models_table = learning.get_learned_models_table(spark, output_dir)
    if models_table.latest() is None:
        raise TrainingError(
            "no usable rows have arrived, or some component is still empty"
        )
    return explode_model_parameters(models_table.read())


def _run_daily_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    learner: learning.DailyLearner,
) -> DataFrame:
    output_dir = resolve_output_folder(spark, out_dir)
    samples_df = _read_samples_stream(spark, data_dir)
    query = learning.start_daily_learning_stream(
        samples_df, "points", N_FEATURES, "received_at", learner, output_dir
    )
    query.awaitTermination()
    return learning.get_learned_models_table(spark, output_dir).read()


def drifting_mixture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the initial model once per day with online EM, down-weighting older days."""
    learner = learning.OnlineEm(load_catalog_model(spark, data_dir, "start"))
    latest_model_df = _run_daily_updates(spark, data_dir, out_dir, learner)
    return explode_model_parameters(
        latest_model_df.select(*MODEL_COLUMNS, col("n_days").cast("int"))
    )


def running_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the centroids daily with sequential k-means, processing each point once."""
    learner = learning.SequentialKMeans(
        load_catalog_model(spark, data_dir, "start").means
    )
    return (
        _run_daily_updates(spark, data_dir, out_dir, learner)
        .select("n_members", posexplode("centroids").alias("cluster_id", "coordinates"))
        .select(
            "cluster_id",
            posexplode("coordinates").alias("dim", "centroid"),
            get("n_members", "cluster_id").alias("n_members"),
        )
    )
