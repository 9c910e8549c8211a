"""Top-k selection per group that is robust to data skew."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiedmix.plans.arrow import coalesce_batches, factorize_keys

_CHUNK_BYTES = 8 << 20


def first_per_key(df: DataFrame, key_col: str, *order_by: str | Column) -> DataFrame:
    """Keep the first row per key. Spark also applies the limit per task, so hot keys stay small."""
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def bottom_k_per_group(
    df: DataFrame,
    group_col: str,
    item_col: str,
    value_col: str,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the ``limit`` items with the lowest values in each group, ranked from 1.

    Items are deduplicated within a group, keeping the lowest value; ties go to the lower item.
    Catalyst cannot push the limit below that deduplication, so each task first prunes to its local
    bottom k. This is exact: an item outranked by ``limit`` others within one chunk is also
    outranked by them globally.
    """

    def select_local_bottom_k(batches):
        for chunk in coalesce_batches(batches, _CHUNK_BYTES):
            deduplicated = chunk.group_by(
                [group_col, item_col], use_threads=False
            ).aggregate([(value_col, "min")])
            deduplicated = deduplicated.rename_columns(
                {f"{value_col}_min": value_col}
            ).select(chunk.column_names)
            sorted_chunk = deduplicated.sort_by(
                [(name, "ascending") for name in (group_col, value_col, item_col)],
                null_placement="at_start",
            )
            _, group_codes = factorize_keys(sorted_chunk[group_col])
            local_ranks = np.arange(len(group_codes)) - group_codes.searchsorted(
                group_codes
            )
            yield from sorted_chunk.filter(local_ranks < limit).to_batches()

    candidates_df = df.select(group_col, item_col, value_col)
    return (
        candidates_df.mapInArrow(select_local_bottom_k, candidates_df.schema)
        .groupBy(group_col, item_col)
        .agg(F.min(value_col).alias(value_col))
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(group_col).orderBy(value_col, item_col)
            ),
        )
        .where(col(rank_col) <= limit)
        .select(group_col, rank_col, item_col, value_col)
    )
