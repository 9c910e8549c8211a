"""Readers for the jobs' input tables, each stored as one Parquet file or directory."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiedmix.mixture import Mixture
from tiedmix.sources.models import load_model, iter_valid_model_batches
from tiedmix.sources.tables import read_table

N_FEATURES = 13
N_GROUPS = 5
N_CHANNELS = 96
EMBEDDING_DIM = 64
# The 99.9th percentile of the squared Mahalanobis distance for a 13-dimensional Gaussian.
OUTLIER_DISTANCE_THRESHOLD = 34.53


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return read_table(spark, table_path(data_dir, table_name))


def read_model_row(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    """Return the named catalog model as a single-row DataFrame."""
    return table(spark, data_dir, "mixture_models").where(
        col("model_name") == model_name
    )


def load_catalog_model(spark: SparkSession, data_dir: str, model_name: str) -> Mixture:
    """Load and validate the named catalog model."""
    return load_model(spark, read_model_row(spark, data_dir, model_name))


def model_group(
    spark: SparkSession, data_dir: str, group_name: str
) -> Iterator[dict[str, Mixture]]:
    """Yield batches of the valid models in a catalog group that have ``N_FEATURES`` dimensions."""
    catalog_df = table(spark, data_dir, "mixture_models")
    return iter_valid_model_batches(
        catalog_df.where(col("model_group") == group_name), N_FEATURES
    )
