"""Approximate quantiles for a small number of very large groups."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    percentile_approx,
    spark_partition_id,
    when,
)

from tiedmix.functions.matrices import array_literal

TASKS_PER_SHARD = 1024


def quantiles_per_group(
    rows: DataFrame,
    group: str,
    value_col: str,
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return ``(group, n_rows, quantiles)``, with a rank error of at most ``n_rows / accuracy``.

    With ``percentile_approx`` alone, one task would merge a group's sketches from all partitions.
    Instead, each shard of partitions merges its sketches into evenly spaced quantiles, which are
    then ranked, weighted by the shard's row count. Each stage gets half of the error budget.
    """
    n_shard_quantiles = 2 * accuracy
    shard_probabilities = array_literal(
        np.arange(1, n_shard_quantiles + 1) / n_shard_quantiles
    )
    cumulative_window = (
        Window.partitionBy(group)
        .orderBy("mark")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_weight = F.sum("shard_rows").over(Window.partitionBy(group))
    quantile_exprs = (
        F.min(when(col("reached") >= p, col("mark"))) for p in probabilities
    )
    return (
        rows.withColumn("shard", floor(spark_partition_id() / TASKS_PER_SHARD))
        .groupBy(group, "shard")
        .agg(
            count(value_col).alias("shard_rows"),
            percentile_approx(value_col, shard_probabilities, n_shard_quantiles).alias(
                "marks"
            ),
        )
        .select(group, "shard_rows", explode("marks").alias("mark"))
        .withColumn(
            "reached", F.sum("shard_rows").over(cumulative_window) / total_weight
        )
        .groupBy(group)
        .agg(
            expr(f"sum(shard_rows) div {n_shard_quantiles}").alias("n_rows"),
            array(*quantile_exprs).alias("quantiles"),
        )
    )
