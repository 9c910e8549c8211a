"""Model tables, which store one mixture per row in the three `MODEL_COLUMNS`.

A *catalog* is a model table with many rows and a ``model_name`` column.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode, size, when

from tiedmix.errors import ArgumentError, InvalidModelError
from tiedmix.mixture import MODEL_COLUMNS, MODEL_SCHEMA, Mixture, diagnose_model
from tiedmix.plans.frames import create_local_dataframe
from tiedmix.sources.files import (
    SINGLE_FILE_NAME,
    Folder,
    to_parquet_bytes,
    from_parquet_bytes,
)
from tiedmix.sources.tables import (
    Table,
    validate_output_path,
    read_table,
    replace_table,
)

# Maximum number of model parameters (4 MB) sent to the tasks of one scan. Models beyond this limit
# are processed in additional scans.
NUMBERS_PER_SCAN = 500_000


def count_model_parameters(k: int, d: int) -> int:
    """Return the parameter count of a model with ``k`` components and ``d`` dimensions."""
    return k + k * d + d * d


def max_models_per_scan(k: int, d: int) -> int:
    """Return the maximum number of models of this shape that can share a scan."""
    return max(1, NUMBERS_PER_SCAN // count_model_parameters(k, d))


def _require_model_columns(models: DataFrame) -> None:
    missing_columns = [name for name in MODEL_COLUMNS if name not in models.columns]
    if missing_columns:
        raise ArgumentError(f"the model table lacks the columns {missing_columns}")


def _list_data_files(spark: SparkSession, path: str) -> set[str]:
    return {
        name for name in Folder(spark, path).names() if not name.startswith(("_", "."))
    }


def load_model(spark: SparkSession, table: Table) -> Mixture:
    """Read and validate a table that contains exactly one model. Extra columns are ignored."""
    if (
        isinstance(table, str)
        and "/" in table
        and _list_data_files(spark, table) == {SINGLE_FILE_NAME}
    ):
        # Read the file once: Spark opens it several times, which could race with `replace_model`.
        table = spark.createDataFrame(
            from_parquet_bytes(Folder(spark, table).read(SINGLE_FILE_NAME))
        )
    models = read_table(spark, table)
    _require_model_columns(models)
    rows = models.select(*MODEL_COLUMNS).take(2)
    if len(rows) != 1:
        found = "several" if rows else "none"
        raise InvalidModelError(f"expected exactly one model row, found {found}")
    return Mixture(*rows[0])


def model_to_dataframe(spark: SparkSession, model: Mixture) -> DataFrame:
    """Convert a model to a single-row model table."""
    return create_local_dataframe(spark, [model.as_row()], MODEL_SCHEMA)


def replace_model(row: DataFrame, table: str) -> DataFrame:
    """Replace a single-row model table without partial writes, and return the stored table.

    A path-based table is a single file that is swapped atomically, so `load_model` always sees
    either the complete old model or the complete new one. Tables in the Spark catalog and tables
    created by other writers fall back to `replace_table`.
    """
    spark = row.sparkSession
    validate_output_path(spark, table)
    if "/" not in table or _list_data_files(spark, table) - {SINGLE_FILE_NAME}:
        return replace_table(row, table)
    Folder(spark, table).replace(SINGLE_FILE_NAME, to_parquet_bytes(row.toArrow()))
    spark.catalog.refreshByPath(table)
    return spark.read.schema(row.schema).parquet(table)


def save_model(spark: SparkSession, model: Mixture, table: str) -> DataFrame:
    """Overwrite a table with a single model, in the format that `load_model` reads."""
    return replace_model(model_to_dataframe(spark, model), table)


def get_model_folder(base_path: str, model: Mixture) -> str:
    """Return a model's own sub-folder, for results that must not be mixed with another model's."""
    return f"{base_path}/model-{model.digest[:16]}"


def model_status() -> Column:
    """Return a column with the result of `diagnose_model` for the model in each row."""

    def diagnose_models(
        weights: pa.Array, means: pa.Array, covariances: pa.Array
    ) -> pa.Array:
        models = zip(weights, means, covariances)
        return pa.array(
            [diagnose_model(*(param.as_py() for param in row)) for row in models],
            pa.string(),
        )

    return arrow_udf(diagnose_models, "string")(*MODEL_COLUMNS)


def check_models(models: DataFrame) -> DataFrame:
    """Add a ``status`` column, plus ``k`` and ``d`` for models whose status is ``ok``."""
    _require_model_columns(models)
    is_valid = col("status") == "ok"
    return models.withColumn("status", model_status()).withColumns(
        {
            "k": when(is_valid, size("weight_vector")),
            "d": when(is_valid, size("covariance_matrix")),
        }
    )


def iter_valid_model_batches(
    catalog_df: DataFrame, d: int
) -> Iterator[dict[str, Mixture]]:
    """Yield a catalog's valid ``d``-dimensional models by name, in batches that fit one scan."""
    _require_model_columns(catalog_df)
    candidates_df = catalog_df.where(size("covariance_matrix") == d)
    batch, n_parameters = {}, 0
    for name, *parameters in candidates_df.select(
        "model_name", *MODEL_COLUMNS
    ).toLocalIterator():
        if diagnose_model(*parameters) != "ok":
            continue
        model = Mixture(*parameters)
        if (
            batch
            and n_parameters + count_model_parameters(model.k, d) > NUMBERS_PER_SCAN
        ):
            yield batch
            batch, n_parameters = {}, 0
        batch[name] = model
        n_parameters += count_model_parameters(model.k, d)
    if batch:
        yield batch


def _get_extra_columns(models: DataFrame) -> list[str]:
    return [name for name in models.columns if name not in MODEL_COLUMNS]


def explode_model_parameters(
    models: DataFrame, more_matrices: Sequence[str] = ()
) -> DataFrame:
    """Explode each model into one ``(param, i, j, val)`` row per value, plus any extra columns.

    ``param`` is ``weight``, ``mean``, ``covariance`` or the name of one of ``more_matrices``.
    Weights are treated as a column vector, with ``j = 0``.
    """
    extra_columns = [
        name for name in _get_extra_columns(models) if name not in more_matrices
    ]
    extra_map_entries = "".join(f", '{name}', {name}" for name in more_matrices)
    explode_expr = f"""explode(map(
        'weight', transform(weight_vector, weight -> array(weight)),
        'mean', mean_matrix,
        'covariance', covariance_matrix{extra_map_entries})) AS (param, matrix)"""
    return (
        models.selectExpr(explode_expr, *extra_columns)
        .select("param", posexplode("matrix").alias("i", "matrix_row"), *extra_columns)
        .select(
            "param", "i", posexplode("matrix_row").alias("j", "val"), *extra_columns
        )
    )


def explode_component_weights(models: DataFrame) -> DataFrame:
    """Explode each model into ``(component, weight)`` rows, plus any extra columns."""
    weights = posexplode("weight_vector").alias("component", "weight")
    return models.select(weights, *_get_extra_columns(models))


def summarize_components(models: DataFrame) -> DataFrame:
    """Return ``(component, dim, weight, mean, variance)`` rows per model, plus any extra columns."""
    return (
        models.select("*", posexplode("mean_matrix").alias("component", "centre"))
        .select("*", posexplode("centre").alias("dim", "mean"))
        .selectExpr(
            "component",
            "dim",
            "weight_vector[component] AS weight",
            "mean",
            "covariance_matrix[dim][dim] AS variance",
            *_get_extra_columns(models),
        )
    )
