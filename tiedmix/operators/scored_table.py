"""A table with one score row per point, updated incrementally without rescoring unchanged rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tiedmix.errors import ArgumentError
from tiedmix.mixture import Mixture
from tiedmix.operators.scoring import ASSIGNMENT_FIELDS, with_scores
from tiedmix.plans.frames import collect_distinct_values
from tiedmix.plans.top_k import first_per_key
from tiedmix.sources.models import get_model_folder
from tiedmix.sources.partitions import PartitionedTable
from tiedmix.sources.versions import Versions
from tiedmix.sources.workspace import materialize

_SCHEMA = "pid bigint, component int, log_density double, change_id bigint, changed_at timestamp"
_MIN_BUCKETS = 8


class ScoredTable:
    """``(pid, component, log_density, change_id)`` rows for one model, bucketed by pid.

    Each row records its latest change, and deleted pids leave a tombstone in a separate partition
    per bucket. Late-arriving older changes are therefore ignored without keeping a change log.
    Applying changes rewrites only the affected buckets, and a read is a plain scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, model: Mixture):
        self.model = model
        self._table = PartitionedTable(
            spark, get_model_folder(base_dir, model), _SCHEMA
        )
        self._layout = Versions(spark, f"{get_model_folder(base_dir, model)}/layout")

    def create(self, points_df: DataFrame, n_buckets: int | None = None) -> None:
        """Create the table by scoring ``(pid, points, received_at)`` rows, unless it exists.

        Rows are deduplicated to the latest per pid, with ties broken by higher log-density, then
        lower component. By default there is one bucket for every eight input partitions.
        """
        n_buckets = n_buckets or max(
            _MIN_BUCKETS, points_df.rdd.getNumPartitions() // 8
        )
        self._layout.write_row(0, {"n_buckets": n_buckets})
        scored_df = with_scores(points_df, "points", self.model, ASSIGNMENT_FIELDS)
        latest_df = first_per_key(
            scored_df,
            "pid",
            desc("received_at"),
            desc_nulls_last("log_density"),
            "component",
        )
        self._table.replace(
            0,
            self._as_stored(latest_df.select("pid", *ASSIGNMENT_FIELDS)),
            self._bucket(),
        )

    def apply(self, changes_df: DataFrame) -> None:
        """Merge ``(change_id, pid, points, withdrawn, changed_at)`` rows into the table.

        The latest change per pid wins, ordered by ``changed_at`` and then ``change_id``, so the
        merge is idempotent and independent of arrival order. Superseded changes are not scored.
        """
        bucket = self._bucket()
        version = struct("changed_at", "change_id")
        applied_df = self._rows_in(collect_distinct_values(changes_df, bucket)).where(
            "change_id IS NOT NULL"
        )
        newer_changes_df = (
            first_per_key(changes_df, "pid", desc("changed_at"), desc("change_id"))
            .join(applied_df.select("pid", version.alias("applied")), "pid", "left")
            .where(isnull("applied") | (version > col("applied")))
        )
        scored_df = with_scores(
            newer_changes_df, "points", self.model, ASSIGNMENT_FIELDS
        )
        updates_df = materialize(self._as_stored(scored_df, ", withdrawn boolean"))
        if affected_buckets := collect_distinct_values(updates_df, bucket):
            merged_df = (
                self._rows_in(affected_buckets)
                .join(updates_df, "pid", "left_anti")
                .unionByName(updates_df)
            )
            partition_col = when(
                col("withdrawn"), _tombstone_partition(bucket)
            ).otherwise(bucket)
            replaced_partitions = [
                *affected_buckets,
                *map(_tombstone_partition, affected_buckets),
            ]
            self._table.replace(
                self._table.next_revision(),
                merged_df,
                partition_col,
                replaced_partitions,
            )

    def read(self) -> DataFrame:
        """Return the stored scores."""
        return self._table.read(range(self._n_buckets())).drop("changed_at")

    def _n_buckets(self) -> int:
        if (layout := self._layout.read_row()) is None:
            raise ArgumentError("the scored table has not been created")
        return layout["n_buckets"]

    def _bucket(self) -> Column:
        return pmod(xxhash64(col("pid").cast("bigint")), self._n_buckets())

    def _rows_in(self, buckets: list[int]) -> DataFrame:
        active_df = self._table.read(buckets)
        tombstones_df = self._table.read(map(_tombstone_partition, buckets))
        return active_df.withColumn("withdrawn", lit(False)).union(
            tombstones_df.select("*", lit(True))
        )

    @staticmethod
    def _as_stored(df: DataFrame, extra_columns_ddl: str = "") -> DataFrame:
        return df.to(StructType.fromDDL(_SCHEMA + extra_columns_ddl))


def _tombstone_partition(bucket: int | Column) -> int | Column:
    """Return the partition that holds a bucket's tombstones."""
    return -1 - bucket
