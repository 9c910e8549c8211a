"""Process a queue of training requests, reporting bad requests without blocking the others."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from tiedmix.mixture import MODEL_COLUMNS, Mixture
from tiedmix.operators.em import (
    DEFAULT_ITERATIONS,
    DEFAULT_TOLERANCE,
    EmSettings,
    Fit,
    em,
)
from tiedmix.plans.blocks import PointBlocks
from tiedmix.plans.frames import create_local_dataframe, pages
from tiedmix.sources.models import check_models, replace_model
from tiedmix.sources.tables import resolve_vector_column, list_vector_columns
from tiedmix.sources.workspace import materialize

_REQUEST_BATCH_SIZE = 32
_INPUT_BATCH_SIZE = 4
_OUTCOME_SCHEMA = "request_id bigint, status string, n_rows bigint, num_iterations int, log_likelihood double"


def resolve_output_path(output_dir: str, name: str) -> str:
    """Return the path for a user-supplied name, hashing unsafe names to prevent path traversal."""
    if not re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,99}", name):
        name = "named." + hashlib.sha256(name.encode()).hexdigest()
    return f"{output_dir}/{name}"


def validate_requests(
    requests_df: DataFrame, tables: Mapping[str, DataFrame], catalog_df: DataFrame
) -> DataFrame:
    """Apply defaults, join each request to its model and set ``status`` to its first error."""
    models_df = check_models(catalog_df).select(
        col("model_name").alias("initial_model"),
        col("status").alias("model_status"),
        col("k").alias("model_k"),
        *MODEL_COLUMNS,
    )
    table = col("data_table")
    tolerance = col("tolerance")
    column_exists = lit(False)
    for name, df in tables.items():
        column_exists |= (table == name) & col("data_col_name").isin(
            list_vector_columns(df)
        )
    validation_rules = {
        "bad_iterations": col("max_num_iterations") >= 1,
        "bad_tolerance": (tolerance > 0) & ~isnan(tolerance),
        "bad_k": col("k") >= 1,
        "no_table": table.isin(list(tables)),
        "no_model": col("model_status").isNotNull(),
        "no_column": column_exists,
        "bad_output": ~col("output_model_table").isin("", "null"),
        "bad_model": col("model_k") == col("k"),
    }
    errors = (
        when(is_valid, None).otherwise(code)
        for code, is_valid in validation_rules.items()
    )
    defaults = {
        "max_num_iterations": coalesce("max_num_iterations", lit(DEFAULT_ITERATIONS)),
        "tolerance": coalesce(tolerance, lit(DEFAULT_TOLERANCE)),
    }
    return (
        requests_df.withColumns(defaults)
        .join(models_df, "initial_model", "left")
        .withColumn("status", coalesce(*errors))
    )


def _train_request_batch(
    spark: SparkSession, requests: list[Row], tables: Mapping[str, DataFrame]
) -> dict:
    """Train a batch of requests concurrently. Requests with the same input share scans."""
    runs_by_source = defaultdict(dict)
    for request in requests:
        initial_model = Mixture.from_row(request)
        settings = EmSettings(request.max_num_iterations, request.tolerance)
        source = (request.data_table, request.data_col_name, initial_model.d)
        runs_by_source[source][request.request_id] = em(Fit(initial_model), settings)

    def train_on_source(source: tuple) -> dict:
        table, column, d = source
        df = tables[table]
        with PointBlocks.of(
            df, resolve_vector_column(df, column), d
        ).cached() as blocks:
            return blocks.run_each(runs_by_source[source])

    with ThreadPoolExecutor(_INPUT_BATCH_SIZE) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(train_on_source), key)
            for key in runs_by_source
        ]
        return {
            request_id: outcome
            for future in futures
            for request_id, outcome in future.result().items()
        }


def run_requests(
    requests_df: DataFrame,
    tables: Mapping[str, DataFrame],
    catalog_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Run every request against the named ``tables`` and return one status row for each.

    A successful request overwrites its output table in ``output_dir``. Outputs are written in
    ``request_id`` order, so the last write to a name wins. Other requests write nothing.
    """
    spark = requests_df.sparkSession
    validated_df = materialize(validate_requests(requests_df, tables, catalog_df))
    rejected_df = validated_df.where(col("status").isNotNull()).select(
        "request_id", "status"
    )
    report_df = create_local_dataframe(spark, [], _OUTCOME_SCHEMA).unionByName(
        rejected_df, allowMissingColumns=True
    )
    accepted_df = validated_df.where(col("status").isNull()).orderBy("request_id")
    for batch in pages(accepted_df, _REQUEST_BATCH_SIZE):
        outcomes = _train_request_batch(spark, batch, tables)
        status_rows = []
        for request in batch:
            fit = outcomes[request.request_id]
            outcome = {"status": "failed"}
            if isinstance(fit, Fit):
                output_path = resolve_output_path(
                    output_dir, request.output_model_table
                )
                replace_model(fit.to_frame(spark), output_path)
                outcome = {"status": "trained", **fit.as_row()}
            status_rows.append({"request_id": request.request_id, **outcome})
        report_df = report_df.unionByName(
            create_local_dataframe(spark, status_rows, _OUTCOME_SCHEMA)
        )
    return report_df
