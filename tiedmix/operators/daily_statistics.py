"""Mergeable daily statistics for estimating a model of any period without rereading raw data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    get,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from tiedmix.functions.dates import utc_day
from tiedmix.functions.matrices import array_literal
from tiedmix.mixture import Mixture
from tiedmix.operators.aggregates import merge_group_sums, compute_group_sums
from tiedmix.sources.models import get_model_folder
from tiedmix.sources.versions import Versions

# Below this weight a component has too little data for a reliable mean, so the mean is null.
MIN_WEIGHT = 1e-9


class DailyStatistics:
    """A versioned table of `compute_group_sums` per UTC day, using one model's posteriors."""

    def __init__(self, spark: SparkSession, folder: str, model: Mixture):
        self.model = model
        self._snapshots = Versions(spark, get_model_folder(folder, model))

    def add_load(
        self, load_id: int, df: DataFrame, column: str, timestamp_col: str
    ) -> None:
        """Merge an incremental load into the daily statistics, including late-arriving rows.

        Load IDs must be ascending. Idempotent: a load that was already applied is skipped.
        """
        if self._snapshots.has(load_id):
            return
        previous_version = self._snapshots.latest_before(load_id)
        dated_df = df.dropna(subset=timestamp_col).withColumn(
            "measured_day", utc_day(timestamp_col)
        )
        daily_df = compute_group_sums(dated_df, "measured_day", column, self.model)
        if previous_version is not None:
            daily_df = merge_group_sums(
                daily_df.unionByName(self._snapshots.read(previous_version)),
                "measured_day",
            )
        self._snapshots.write(load_id, daily_df)

    def read(self) -> DataFrame:
        """Return the stored statistics."""
        return self._snapshots.read()

    def _windows(self, daily_df: DataFrame, n_days: int, min_rows: int) -> DataFrame:
        """Sum the trailing ``n_days`` window for each stored day and compute its covariance."""
        day_offset = explode(sequence(lit(0), lit(n_days - 1))).alias("ahead")
        exploded_df = daily_df.select("*", day_offset).withColumn(
            "measured_day", date_add("measured_day", "ahead")
        )
        mean_correction = try_divide(col("shift_i") * col("shift_j"), "mass")
        scatter = col("spread") - coalesce(mean_correction, lit(0.0))
        cell_window = Window.partitionBy("measured_day", "i", "j")
        return (
            merge_group_sums(exploded_df, "measured_day")
            .where(col("n_rows") >= min_rows)
            .join(
                daily_df.where("component = 0 AND i = 0 AND j = 0"),
                "measured_day",
                "left_semi",
            )
            .withColumn("covariance", F.sum(scatter).over(cell_window) / col("n_rows"))
        )

    def rolling_covariance(self, n_days: int = 7, min_rows: int = 100) -> DataFrame:
        """Return ``(measured_day, i, j, covariance)`` for the ``n_days`` ending on each day."""
        rolling_df = self._windows(self.read(), n_days, min_rows)
        return rolling_df.where("component = 0").select(
            "measured_day", "i", "j", "covariance"
        )

    def rolling_summary(self, n_days: int = 7, min_rows: int = 100) -> DataFrame:
        """Return weights, means and shared variances for the ``n_days`` ending on each day."""
        weight = col("mass") / col("n_rows")
        anchor = get(get(array_literal(self.model.means), "component"), "i")
        return self._windows(self.read().where("i = j"), n_days, min_rows).select(
            "measured_day",
            "component",
            col("i").alias("dim"),
            "n_rows",
            weight.alias("weight"),
            when(weight >= MIN_WEIGHT, anchor + col("shift_i") / col("mass")).alias(
                "mean"
            ),
            greatest("covariance", lit(0.0)).alias("variance"),
        )
