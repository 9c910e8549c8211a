"""Helpers for running ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiedmix.session import default_settings

ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}
"""Settings for queries whose state grows with the input and cannot be kept on the JVM heap."""

_BATCH_BYTES_PER_CORE = 1 << 30


def get_batch_limit_options(spark: SparkSession) -> dict:
    """Return file source options that cap micro-batch size, so a backlog commits incrementally."""
    return {
        "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
    output_mode: str = "append",
    settings: dict | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    The checkpoint is stored under ``output_dir``. With a trigger ``interval`` such as
    ``"1 minute"`` the query runs until stopped; without one it processes the available data and
    terminates. ``settings`` apply to the query unless the session already sets them.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
    )
    # Streaming queries cannot coalesce shuffle partitions, and each state partition has a fixed cost.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    shuffle_settings = {"spark.sql.shuffle.partitions": num_cores}
    with default_settings(df.sparkSession, shuffle_settings | (settings or {})):
        return writer.start()


def replay_batch_for_state(batch_df: DataFrame) -> None:
    """Write an already stored micro-batch to the noop sink, since Spark must still commit its state."""
    batch_df.write.format("noop").mode("append").save()
