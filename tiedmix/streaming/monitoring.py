"""Event-time stream monitoring: hourly metrics and alerts on bursts of outliers.

Neither job sets a watermark, because late rows must always be counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiedmix.functions.dates import epoch_day, utc_hour
from tiedmix.mixture import Mixture
from tiedmix.operators.scoring import score_valid_rows
from tiedmix.plans.frames import collect_distinct_values
from tiedmix.sources.partitions import PartitionedLog, PartitionedTable
from tiedmix.sources.workspace import materialize
from tiedmix.streaming.runner import start_stream

_HOURLY_METRICS_SCHEMA = "hour_start timestamp, component int, n_rows bigint, n_outliers bigint, mean_log_density double"
_OUTLIER_SCHEMA = "source_id bigint, pid bigint, measured_at timestamp, distance double"
_EPISODE_SCHEMA = "source_id bigint, first_at timestamp, last_at timestamp, n_points bigint, max_distance double"


def get_hourly_metrics_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the metrics table written by `monitor_hourly`, partitioned by day."""
    return PartitionedTable(spark, f"{output_dir}/hourly", _HOURLY_METRICS_SCHEMA)


def monitor_hourly(
    df: DataFrame,
    column: str,
    timestamp_column: str,
    model: Mixture,
    outlier_distance: float,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the row count, outlier count and mean log-density per UTC hour and component.

    A row is an outlier if its squared Mahalanobis distance to every mean exceeds
    ``outlier_distance``. The streaming state is one small row per hour and component regardless of
    input volume, and each micro-batch rewrites only the day partitions it changes.
    """
    table = get_hourly_metrics_table(df.sparkSession, output_dir)
    fields = ("component", "log_density", "nearest_distance")
    metrics_df = (
        score_valid_rows(df.dropna(subset=timestamp_column), column, model, fields)
        .groupBy(utc_hour(timestamp_column).alias("hour_start"), "component")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("nearest_distance") > outlier_distance).alias("n_outliers"),
            avg("log_density").alias("mean_log_density"),
        )
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(updates_df)
        day = epoch_day("hour_start")
        existing_df = table.read(collect_distinct_values(updates_df, day))
        unchanged_df = existing_df.join(
            updates_df, ["hour_start", "component"], "left_anti"
        )
        table.replace(batch_id, unchanged_df.unionByName(updates_df), day)

    return start_stream(
        metrics_df, upsert_batch, output_dir, interval, output_mode="update"
    )


def sessionize_outliers(outliers_df: DataFrame, gap: timedelta) -> DataFrame:
    """Group each source's outliers into episodes in which consecutive rows are within ``gap``.

    The input has columns ``(source_id, pid, measured_at, distance)``. Rows are pre-aggregated into
    time slots of length ``gap``, which cannot contain an episode boundary. The window function
    therefore processes one row per slot, even for a high-volume source.
    """
    gap_micros = gap // timedelta(microseconds=1)
    slot = floor(unix_micros("measured_at") / gap_micros)
    slotted_df = outliers_df.withColumn("slot", slot)
    source_window = Window.partitionBy("source_id").orderBy("slot")
    idle_micros = unix_micros("earliest") - unix_micros(
        lag("latest").over(source_window)
    )
    episode_start = when(idle_micros <= gap_micros, None).otherwise(col("earliest"))
    slot_episodes_df = (
        slotted_df.groupBy("source_id", "slot")
        .agg(
            F.min("measured_at").alias("earliest"), F.max("measured_at").alias("latest")
        )
        .withColumn("opening", episode_start)
        .select(
            "source_id", "slot", F.max("opening").over(source_window).alias("first_at")
        )
    )
    return (
        slotted_df.groupBy("source_id", "slot", "pid")
        .agg(F.max("measured_at").alias("latest"), F.max("distance").alias("distance"))
        .join(slot_episodes_df, ["source_id", "slot"])
        .groupBy("source_id", "first_at")
        .agg(
            F.max("latest").alias("last_at"),
            count_distinct("pid").alias("n_points"),
            F.max("distance").alias("max_distance"),
        )
    )


def _recompute_affected_episodes(
    episodes_table: PartitionedTable,
    new_outliers_df: DataFrame,
    outlier_log: PartitionedLog,
    gap: timedelta,
) -> tuple[DataFrame, list[int]]:
    """Recompute the episodes that the outliers in ``new_outliers_df`` could affect.

    Returns all episodes in the affected day partitions, and the list of those days. The list covers
    every day on which an affected episode ends or previously ended.
    """
    bounds_df = materialize(
        new_outliers_df.groupBy("source_id").agg(
            (F.min("measured_at") - gap).alias("since"),
            (F.max("measured_at") + gap).alias("until"),
        )
    )
    first_day = bounds_df.agg(F.min(epoch_day("since"))).first()[0]
    overlaps = "last_at >= since AND first_at <= until"
    recent_df = episodes_table.read(
        day for day in episodes_table.parts() if day >= first_day
    )
    overlapping_df = recent_df.join(bounds_df, "source_id").where(overlaps)
    spans_df = materialize(
        bounds_df.union(overlapping_df.select("source_id", "first_at", "last_at"))
        .groupBy("source_id")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    day_ranges = collect_distinct_values(
        spans_df, array(epoch_day("since"), epoch_day("until"))
    )
    days = [
        day
        for day in outlier_log.parts()
        if any(first <= day <= last for first, last in day_ranges)
    ]
    candidates_df = outlier_log.read(days).join(spans_df, "source_id")
    affected_df = candidates_df.where("measured_at BETWEEN since AND until")
    unchanged_df = (
        episodes_table.read(days)
        .join(spans_df, "source_id", "left")
        .where(f"({overlaps}) IS NOT TRUE")
    )
    return (
        unchanged_df.drop("since", "until").unionByName(
            sessionize_outliers(affected_df, gap)
        ),
        days,
    )


def get_outlier_alerts_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the alerts table written by `monitor_outliers`, partitioned by episode end day."""
    return PartitionedTable(spark, f"{output_dir}/alerts", _EPISODE_SCHEMA)


def monitor_outliers(
    df: DataFrame,
    column: str,
    model: Mixture,
    outlier_distance: float,
    output_dir: str,
    interval: str | None = None,
    gap: timedelta = timedelta(minutes=10),
    min_points: int = 3,
) -> StreamingQuery:
    """Maintain an alerts table of per-source episodes with ``min_points`` or more distinct outliers.

    ``df`` must have ``source_id``, ``pid`` and ``measured_at`` columns. Outliers are stored in a
    table rather than in streaming state, because a late one may merge two episodes of any age and
    size. All tables are partitioned by day, and each micro-batch rewrites only the partitions near
    its outliers.
    """
    spark = df.sparkSession
    outlier_log = PartitionedLog(spark, f"{output_dir}/outliers", _OUTLIER_SCHEMA)
    episodes_table = PartitionedTable(spark, f"{output_dir}/episodes", _EPISODE_SCHEMA)
    alerts_table = get_outlier_alerts_table(spark, output_dir)
    non_null_df = df.dropna(subset=["source_id", "measured_at"])
    outliers_df = (
        score_valid_rows(non_null_df, column, model, ("nearest_distance",))
        .select(
            "source_id", "pid", "measured_at", col("nearest_distance").alias("distance")
        )
        .where(col("distance") > outlier_distance)
        .to(StructType.fromDDL(_OUTLIER_SCHEMA))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_days := outlier_log.add(batch_id, batch_df, epoch_day("measured_at")):
            new_outliers_df = outlier_log.read(batch_days, batch=batch_id)
            end_day = epoch_day("last_at")
            episodes_df, days = _recompute_affected_episodes(
                episodes_table, new_outliers_df, outlier_log, gap
            )
            episodes_table.replace(batch_id, episodes_df, end_day, emptied=days)
            alerts_df = episodes_table.read(days).where(col("n_points") >= min_points)
            alerts_table.replace(batch_id, alerts_df, end_day, emptied=days)

    return start_stream(outliers_df, process_batch, output_dir, interval)
