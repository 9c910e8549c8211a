"""Jobs that convert matrices from one layout to another."""

from pyspark.sql import DataFrame, SparkSession

from tiedmix.functions.matrices import array_to_2d
from tiedmix.jobs.inputs import table
from tiedmix.operators.matrices import (
    concat_arrays,
    densify,
    to_diagonal_cells,
    stack_arrays,
)
from tiedmix.sources.tables import replace_table
from tiedmix.sources.workspace import resolve_output_folder


def diagonal_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each diagonal as a sparse matrix in coordinate (COO) format."""
    cells_df = to_diagonal_cells(
        table(spark, data_dir, "flat_arrays"), "diagonal", ["array_id"]
    )
    return replace_table(
        cells_df, f"{resolve_output_folder(spark, out_dir)}/sparse_matrices"
    )


def dense_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each sparse matrix in dense format, with one zero-filled array per row."""
    dense_df = densify(
        table(spark, data_dir, "sparse_cells"), "row_no", "col_no", "val", ["matrix_id"]
    )
    return replace_table(
        dense_df, f"{resolve_output_folder(spark, out_dir)}/dense_matrices"
    )


def concatenated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the rows of each matrix, in order, into one flat array."""
    return concat_arrays(
        table(spark, data_dir, "dense_rows"), "val", "row_no", ["matrix_id"]
    )


def stacked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the rows of each matrix, in order, into one nested array."""
    return stack_arrays(
        table(spark, data_dir, "dense_rows"), "val", "row_no", ["matrix_id"]
    )


def reshaped_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each packed array into a matrix, using its first two elements as the shape."""
    arrays_df = table(spark, data_dir, "flat_arrays")
    return arrays_df.select("array_id", array_to_2d("packed").alias("matrix"))
