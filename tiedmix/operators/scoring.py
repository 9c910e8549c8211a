"""Score every row of a table with a model. Rows with invalid vectors are kept, with null scores."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode,
    when,
)

from tiedmix.errors import InvalidModelError
from tiedmix.functions.gaussian import DEFAULT_SCORES, score, score_points, score_type
from tiedmix.functions.matrices import array_literal
from tiedmix.functions.vectors import is_valid_vector, squared_distance
from tiedmix.mixture import Mixture
from tiedmix.plans.arrow import (
    group_indices_by_key,
    to_arrow,
    extract_valid_points,
    scatter_with_nulls,
)
from tiedmix.plans.frames import broadcast_if_small, create_local_dataframe
from tiedmix.sources.models import iter_valid_model_batches

ASSIGNMENT_FIELDS = ("component", "log_density")


def with_scores(
    df: DataFrame,
    column: str | Column,
    model: Mixture,
    fields: Sequence[str] = DEFAULT_SCORES,
) -> DataFrame:
    """Add the given fields of `score` as columns. Supports streaming DataFrames."""
    scored_df = df.withColumn("_score", score(column, model, fields))
    return scored_df.withColumns(
        {field: col("_score")[field] for field in fields}
    ).drop("_score")


def score_valid_rows(
    df: DataFrame, column: str, model: Mixture, fields: Sequence[str]
) -> DataFrame:
    """Filter to rows with valid vectors, and add the given fields of `score`."""
    return with_scores(
        df.where(is_valid_vector(column, model.d)), column, model, fields
    )


def explode_by_component(
    df: DataFrame, key: str, values: Column, k: int, output_col: str
) -> DataFrame:
    """Explode ``k`` scores to ``(key, component, output_col)``; a null array gives ``k`` nulls."""
    padded_values = coalesce(values, array_repeat(lit(None).cast("double"), k))
    return df.select(key, posexplode(padded_values).alias("component", output_col))


def compute_centroid_distances(
    df: DataFrame, key: str, column: str, centroids: np.ndarray
) -> DataFrame:
    """Return ``(key, cluster_id, squared_distance)`` from every row to every centroid."""
    d = centroids.shape[1]
    exploded_centroids = posexplode(array_literal(centroids)).alias(
        "cluster_id", "centroid"
    )
    distance = squared_distance("point", "centroid", d).alias("squared_distance")
    return (
        df.select(key, when(is_valid_vector(column, d), col(column)).alias("point"))
        .select("*", exploded_centroids)
        .select(key, "cluster_id", distance)
    )


def _make_assignment_udf(
    d: int, models: Mapping[str, Mixture]
) -> Callable[..., Column]:
    """Return a UDF that takes a model name and a vector, and scores the vector with that model."""

    def assign_components(model_names: pa.Array, vectors: pa.Array) -> pa.Array:
        valid_mask, points = extract_valid_points(vectors, d)
        component = np.empty(valid_mask.sum(), np.int32)
        log_density = np.empty(valid_mask.sum())
        for name, indices in group_indices_by_key(model_names.filter(valid_mask)):
            scores = score_points(
                points.take(indices, axis=1), models[name], ASSIGNMENT_FIELDS
            )
            component[indices], log_density[indices] = scores.values()
        return scatter_with_nulls(
            to_arrow({"component": component, "log_density": log_density}), valid_mask
        )

    return arrow_udf(assign_components, score_type(ASSIGNMENT_FIELDS))


def score_by_chosen_model(
    df: DataFrame,
    column: str,
    d: int,
    key: str,
    routes_df: DataFrame,
    catalog_df: DataFrame,
    fallback: str,
) -> DataFrame:
    """Score each row with the catalog model that ``routes_df`` maps its ``key`` to.

    ``routes_df`` has one ``model_name`` per key. Rows with no route, or whose model is missing,
    invalid or not ``d``-dimensional, use the ``fallback`` model. Adds ``model_name``,
    ``component`` and ``log_density``.

    Only referenced models are loaded, and they are serialized in the task closure. Rows are joined
    to just the model name, using a broadcast join if ``routes_df`` is small enough. Each batch from
    `iter_valid_model_batches` costs one scan of ``df``.
    """
    routes_df = routes_df.select(key, "model_name")
    name_col = col("model_name")
    used_models_df = catalog_df.where(
        name_col.isin(routes_df.select(name_col)) | (name_col == fallback)
    )
    model_batches = list(iter_valid_model_batches(used_models_df, d))
    if not any(fallback in batch for batch in model_batches):
        raise InvalidModelError(f"the fallback model {fallback!r} is absent or invalid")

    name_rows = ({"model_name": name} for batch in model_batches for name in batch)
    valid_names_df = create_local_dataframe(
        df.sparkSession, name_rows, "model_name string"
    )
    valid_routes_df = broadcast_if_small(
        routes_df.join(valid_names_df, "model_name", "left_semi"), routes_df.count()
    )
    routed_df = df.join(valid_routes_df, key, "left").fillna({"model_name": fallback})
    scored_dfs = (
        routed_df.where(name_col.isin(*batch)).withColumn(
            "_score", _make_assignment_udf(d, batch)(name_col, column)
        )
        for batch in model_batches
    )
    return reduce(DataFrame.union, scored_dfs).select(
        *df.columns, "model_name", "_score.*"
    )
