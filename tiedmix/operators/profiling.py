"""Profile a vector column before training to find invalid rows and redundant dimensions."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tiedmix.errors import NO_VALID_ROWS_MESSAGE, TrainingError
from tiedmix.functions.vectors import is_valid_vector, vector_status
from tiedmix.plans.frames import create_local_dataframe
from tiedmix.sources.tables import replace_table

_PROFILE_SCHEMA = (
    "dim int, n_rows bigint, min_val double, max_val double, mean double, variance double, "
    "is_constant boolean, copy_of int"
)


def quarantine_invalid_rows(
    df: DataFrame,
    expected_lengths: Mapping[str, int],
    valid_table: str,
    quarantine_table: str,
) -> DataFrame:
    """Write valid rows unchanged, and quarantine invalid rows with their `vector_status`.

    ``expected_lengths`` maps each vector column to its required length. Returns all written rows
    with a ``status`` column.
    """
    status_df = df.withColumn("status", vector_status(expected_lengths))
    valid_df = replace_table(
        status_df.where("status = 'ok'").drop("status"), valid_table
    )
    quarantined_df = replace_table(status_df.where("status != 'ok'"), quarantine_table)
    return valid_df.withColumn("status", lit("ok")).unionByName(quarantined_df)


def _explode_elements(
    df: DataFrame, column: str, d: int, *extra_cols: Column
) -> DataFrame:
    return (
        df.where(is_valid_vector(column, d))
        .select(col(column).alias("vector"), *extra_cols)
        .select("*", posexplode("vector").alias("dim", "element"))
        .withColumn("element", col("element").cast("double"))
    )


def _population_variance() -> Column:
    """Aggregate the population variance, returning exactly 0 for a constant dimension.

    Rounding error from merging partitions would otherwise leave it slightly above 0.
    """
    return when(F.min("element") == F.max("element"), 0.0).otherwise(var_pop("element"))


def compute_standard_deviations(df: DataFrame, column: str, d: int) -> np.ndarray:
    """Return each dimension's population standard deviation, or 1 where it is constant."""
    stddev_rows = (
        _explode_elements(df, column, d)
        .groupBy("dim")
        .agg(sqrt(_population_variance()))
        .collect()
    )
    if not stddev_rows:
        raise TrainingError(NO_VALID_ROWS_MESSAGE)
    return np.array([stddev or 1.0 for _, stddev in sorted(stddev_rows)])


def _verify_duplicate_dimensions(
    df: DataFrame, column: str, d: int, candidate_groups: list[list[int]]
) -> dict:
    """Map each duplicate dimension to the first in its group that it equals in every row."""
    duplicate_of = {}
    while candidates := {
        dim: group[0] for group in candidate_groups for dim in group[1:]
    }:
        pairs = explode(
            map_from_arrays(lit(list(candidates)), lit(list(candidates.values())))
        )
        mismatches_df = (
            df.where(is_valid_vector(column, d))
            .select(col(column).alias("vector"), pairs.alias("dim", "original"))
            .where("vector[dim] != vector[original]")
        )
        mismatched_dims = {
            row.dim for row in mismatches_df.select("dim").distinct().collect()
        }
        duplicate_of |= {
            dim: original
            for dim, original in candidates.items()
            if dim not in mismatched_dims
        }
        candidate_groups = [
            [dim for dim in group if dim in mismatched_dims]
            for group in candidate_groups
        ]
    return duplicate_of


def profile_dimensions(df: DataFrame, column: str, d: int) -> DataFrame:
    """Compute summary statistics per dimension, and flag constant and duplicate dimensions.

    Either kind makes the covariance singular. To avoid comparing all pairs, the summary includes a
    fingerprint of each dimension, and only dimensions with equal fingerprints are compared row by
    row.
    """
    element_hash = xxhash64("row_mark", col("element") + 0.0)
    summary = sorted(
        _explode_elements(df, column, d, xxhash64(column).alias("row_mark"))
        .groupBy("dim")
        .agg(
            count("*").alias("n_rows"),
            F.min("element").alias("min_val"),
            F.max("element").alias("max_val"),
            avg("element").alias("mean"),
            _population_variance().alias("variance"),
            struct(bit_xor(element_hash), F.max(element_hash)).alias("fingerprint"),
        )
        .collect()
    )
    dims_by_fingerprint = defaultdict(list)
    for row in summary:
        dims_by_fingerprint[row.min_val, row.max_val, row.fingerprint].append(row.dim)
    duplicate_of = _verify_duplicate_dimensions(
        df, column, d, list(dims_by_fingerprint.values())
    )
    profile_rows = (
        {
            **row.asDict(),
            "is_constant": row.min_val == row.max_val,
            "copy_of": duplicate_of.get(row.dim),
        }
        for row in summary
    )
    return create_local_dataframe(df.sparkSession, profile_rows, _PROFILE_SCHEMA)
