"""Iterative per-group computation over heavily skewed groups.

A small group is shuffled once and processed within a single task. A large group is never gathered
into one task: its points stay distributed and each iteration is a table scan, shared by a bounded
number of large groups. Both strategies use every row and produce the same result.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tiedmix.errors import TrainingError
from tiedmix.functions.vectors import as_vector, is_valid_vector
from tiedmix.mixture import Mixture
from tiedmix.moments import add_sums
from tiedmix.plans.blocks import PointBlocks, Procedure, own_tag, split_into_blocks
from tiedmix.plans.frames import broadcast_if_small, create_local_dataframe
from tiedmix.sources.models import max_models_per_scan
from tiedmix.sources.workspace import materialize, resolve_output_folder

# Maximum bytes of point data from one group that a single task processes.
TASK_BYTES = 32 << 20


def run_in_task(procedure: Procedure, points: np.ndarray) -> Any:
    """Run a procedure on one small group and return its result or the `TrainingError` it raised."""
    blocks = list(split_into_blocks(None, points))
    totals = None
    try:
        while True:
            kernel, totals = procedure.send(totals), None
            for block in blocks:
                totals = add_sums(totals, kernel(block))
    except StopIteration as stop:
        return stop.value
    except TrainingError as error:
        return error


def iterate_groups(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    model: Mixture,
    *,
    schema: str,
    small_groups: Callable[[DataFrame, StructType], DataFrame],
    large_group: Callable[[], Procedure],
    task_rows: int | None = None,
) -> DataFrame:
    """Compute rows of ``schema`` for each non-null key, choosing the strategy by group size.

    ``small_groups`` receives the valid ``(key, points)`` rows of all groups with at most
    ``task_rows`` rows, and the result schema. ``large_group`` creates the procedure for one larger
    group, which returns that group's result rows. A group whose procedure fails produces no rows.
    """
    task_rows = task_rows or TASK_BYTES // (8 * model.d)
    keyed_df = df.where(col(key_col).isNotNull()).select(
        col(key_col).alias("key"), col(vector_col).alias("points")
    )
    result_schema = StructType([keyed_df.schema["key"], *StructType.fromDDL(schema)])
    # Counting before filtering out invalid vectors reads only the key and can only overestimate.
    group_sizes_df = keyed_df.groupBy("key").agg(
        ceil(count("*") / task_rows).alias("n_tasks")
    )
    large_groups_df = materialize(
        group_sizes_df.where("n_tasks > 1").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    n_large_groups = large_groups_df.count()

    valid_df = keyed_df.where(is_valid_vector("points", model.d)).withColumn(
        "points", as_vector("points")
    )
    if not n_large_groups:
        return small_groups(valid_df, result_schema).withColumnRenamed("key", key_col)

    spark = df.sparkSession
    schema_with_id = f"number bigint, {schema}"
    results_path = resolve_output_folder(spark)
    page_size = max_models_per_scan(model.k, model.d)
    for page_df, group_ids in _paginate_large_groups(
        valid_df, large_groups_df, n_large_groups, page_size
    ):
        with PointBlocks.of(
            page_df, "points", model.d, tag=col("number")
        ).cached() as blocks:
            results = blocks.run_each(
                {group_id: large_group() for group_id in group_ids}, own_tag
            )
        results_df = create_local_dataframe(
            spark, _iter_result_rows(results), schema_with_id
        )
        results_df.write.parquet(results_path, "append")

    large_groups_df = broadcast_if_small(large_groups_df, n_large_groups)
    large_results_df = (
        spark.read.schema(schema_with_id)
        .parquet(results_path)
        .join(large_groups_df, "number")
    )
    small_results_df = small_groups(
        valid_df.join(large_groups_df, "key", "left_anti"), result_schema
    )
    return small_results_df.union(
        large_results_df.select(result_schema.names)
    ).withColumnRenamed("key", key_col)


def _paginate_large_groups(
    valid_df: DataFrame, large_groups_df: DataFrame, n_large_groups: int, page_size: int
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Yield the rows and IDs of the large groups, at most ``page_size`` groups at a time.

    If several pages are needed, the rows are first written to partitions of about half a page, with
    each group salted across as many tasks as its size requires. Each page then reads only its own
    partition instead of the whole table.
    """
    n_partitions = 1 if n_large_groups <= page_size else 2 * n_large_groups // page_size
    large_groups_df = large_groups_df.withColumn(
        "part", pmod(F.hash("number"), lit(n_partitions))
    )
    points_df = valid_df.withColumn("split", spark_partition_id()).join(
        broadcast_if_small(large_groups_df, n_large_groups), "key"
    )
    if n_partitions > 1:
        staging_path = resolve_output_folder(valid_df.sparkSession)
        salted_df = points_df.repartition("number", pmod("split", "n_tasks"))
        salted_df = salted_df.select("number", "points", "part")
        salted_df.write.partitionBy("part").parquet(staging_path)
        points_df = valid_df.sparkSession.read.schema(salted_df.schema).parquet(
            staging_path
        )
    for partition in range(n_partitions):
        in_partition = col("part") == partition
        group_ids = [
            row.number
            for row in large_groups_df.where(in_partition).select("number").collect()
        ]
        for offset in range(0, len(group_ids), page_size):
            page_ids = group_ids[offset : offset + page_size]
            yield points_df.where(in_partition & col("number").isin(page_ids)), page_ids


def _iter_result_rows(results: dict) -> Iterable[dict]:
    for group_id, result in results.items():
        if not isinstance(result, TrainingError):
            yield from ({"number": group_id, **row} for row in result)
