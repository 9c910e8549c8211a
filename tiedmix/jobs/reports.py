"""Jobs that report on how well the live model fits the samples."""

from pyspark.sql import DataFrame, SparkSession

from tiedmix.jobs.inputs import load_catalog_model, table
from tiedmix.mixture import Mixture
from tiedmix.operators import reports


def _load_samples_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, Mixture]:
    return (
        table(spark, data_dir, "samples"),
        "points",
        load_catalog_model(spark, data_dir, "live"),
    )


def component_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each component's size and assignment confidence."""
    return reports.profile_components(*_load_samples_and_model(spark, data_dir))


def component_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise membership overlap between components to find merge candidates."""
    return reports.compute_component_overlap(*_load_samples_and_model(spark, data_dir))


def typical_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most representative points (exemplars) of each component."""
    return reports.find_exemplars(
        *_load_samples_and_model(spark, data_dir), item="pid", count=20
    )


def unlikely_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 points with the lowest log-density for each source."""
    inputs = _load_samples_and_model(spark, data_dir)
    return reports.find_outliers(*inputs, group="source_id", item="pid", count=10)


def outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower quantiles and median of the log-density for each component."""
    inputs = _load_samples_and_model(spark, data_dir)
    return reports.estimate_density_quantiles(*inputs, per_mille=(1, 10, 50, 500))


def source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift relative to the live model, per source and week."""
    inputs = _load_samples_and_model(spark, data_dir)
    return reports.compute_weekly_drift(*inputs, key="source_id", time="measured_at")


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's hard assignments with the ground-truth labels."""
    labelled_df = table(spark, data_dir, "labelled_samples")
    model = load_catalog_model(spark, data_dir, "live")
    return reports.compute_label_agreement(labelled_df, "points", model, "cluster_id")
