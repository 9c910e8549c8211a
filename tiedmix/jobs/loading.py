"""Jobs that load and validate vectors and models."""

from pyspark.sql import DataFrame, SparkSession

from tiedmix.jobs.inputs import N_CHANNELS, N_FEATURES, N_GROUPS, table, table_path
from tiedmix.operators.profiling import profile_dimensions, quarantine_invalid_rows
from tiedmix.sources.models import check_models
from tiedmix.sources.tables import scan_vectors
from tiedmix.sources.workspace import resolve_output_folder


def embedding_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings and cast them to double precision."""
    return scan_vectors(
        spark, table_path(data_dir, "embeddings"), "embedding", keep=("vec_id",)
    )


def soft_label_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the valid soft-label rows, quarantine the rest and return each row's status."""
    output_dir = resolve_output_folder(spark, out_dir)
    expected_lengths = {"data_point": N_FEATURES, "cluster_membership": N_GROUPS}
    soft_labels_df = table(spark, data_dir, "soft_labels")
    status_df = quarantine_invalid_rows(
        soft_labels_df,
        expected_lengths,
        f"{output_dir}/usable",
        f"{output_dir}/quarantine",
    )
    return status_df.select("row_id", "status")


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each channel of the wide samples, flagging constant and duplicate channels."""
    return profile_dimensions(
        table(spark, data_dir, "wide_samples"), "channels", N_CHANNELS
    )


def catalog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each catalog model."""
    status_df = check_models(table(spark, data_dir, "mixture_models"))
    return status_df.select("model_name", "status", "k", "d")
