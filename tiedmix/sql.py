"""Register the library's functions as session-scoped Spark SQL functions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf, arrow_udtf

from tiedmix.functions.gaussian import (
    zero_small_probabilities,
    memberships_udf,
    score_udf,
)
from tiedmix.mixture import Formulas, Mixture
from tiedmix.moments import AnchoredSums, Sums
from tiedmix.operators.aggregates import GroupAccumulator
from tiedmix.plans.arrow import (
    group_indices_by_key,
    to_arrow,
    extract_valid_points,
    scatter_with_nulls,
)
from tiedmix.plans.frames import arrow_schema
from tiedmix.sql_aggregates import register_aggregates

# Spark inlines these into the calling query, so they cost the same as built-in expressions.
_SQL_FUNCTIONS = {
    "is_usable_vector(x ARRAY<DOUBLE>, d INT) RETURNS BOOLEAN": """
        coalesce(size(x) = d AND array_max(x) < double('inf')
                 AND NOT array_contains(x, double('-inf')), false)""",
    "squared_distance(x ARRAY<DOUBLE>, y ARRAY<DOUBLE>) RETURNS DOUBLE": """
        aggregate(zip_with(x, y, (a, b) -> (a - b) * (a - b)),
                  0D, (total, term) -> total + term)""",
    "closest_centroid(centroids ARRAY<ARRAY<DOUBLE>>, x ARRAY<DOUBLE>) RETURNS INT": """
        array_min(filter(
            transform(centroids, (centroid, position) -> named_struct(
                'distance', aggregate(zip_with(x, centroid, (a, b) -> (a - b) * (a - b)),
                                      0D, (total, term) -> total + term),
                'cluster_id', position)),
            candidate -> candidate.distance < double('inf'))).cluster_id""",
    "array_to_2d(packed ARRAY<DOUBLE>) RETURNS ARRAY<ARRAY<DOUBLE>>": """
        CASE WHEN forall(slice(packed, 1, 2), n -> n >= 1 AND n = rint(n))
                  AND get(packed, 0) * get(packed, 1) = size(packed) - 2
        THEN transform(sequence(3, size(packed), int(packed[1])),
                       first -> slice(packed, first, int(packed[1]))) END""",
    "matrix_diag(x ARRAY<DOUBLE>) RETURNS TABLE (row_no INT, col_no INT, val DOUBLE)": """
        SELECT pos + 1, pos + 1, col FROM posexplode(x)""",
    "uniform_weights(k INT) RETURNS ARRAY<DOUBLE>": "array_repeat(try_divide(1D, k), k)",
    "identity_matrix(d INT) RETURNS ARRAY<ARRAY<DOUBLE>>": """
        CASE WHEN d >= 1
        THEN transform(sequence(1, d), i -> transform(sequence(1, d), j -> double(i = j))) END""",
}

_E_STEP_FORMULAS = {
    "gmm_e_step": Formulas.STANDARD,
    "gmm_e_step_literal": Formulas.LITERAL,
}
_E_STEP_SQL_TEMPLATE = """
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(
        x ARRAY<DOUBLE>, weights ARRAY<DOUBLE>, means ARRAY<ARRAY<DOUBLE>>,
        covariance ARRAY<ARRAY<DOUBLE>>
    ) RETURNS ARRAY<DOUBLE>
    RETURN {name}_by_key(x, xxhash64(weights, means, covariance), weights, means, covariance)"""


def _make_e_step_udf(formulas: Formulas):
    """Return an E-step UDF that takes a vector, a hash of the model, and the model's columns."""

    def e_step(vectors: pa.Array, keys: pa.Array, *model_columns: pa.Array) -> pa.Array:
        results, row_indices = [], []
        for _, indices in group_indices_by_key(keys):
            model = Mixture(*(column[indices[0]].as_py() for column in model_columns))
            valid_mask, points = extract_valid_points(vectors.take(indices), model.d)
            memberships = zero_small_probabilities(
                model.memberships(model.distances(points), formulas)
            )
            results.append(scatter_with_nulls(to_arrow(memberships), valid_mask))
            row_indices.append(indices)
        return pa.concat_arrays(results).take(np.concatenate(row_indices).argsort())

    return arrow_udf(e_step, "array<double>")


def register_functions(spark: SparkSession, key_type: str = "bigint") -> None:
    """Register the SQL functions that are not bound to a model.

    The scalar functions are ``is_usable_vector(x, d)``, ``squared_distance(x, y)``,
    ``closest_centroid(centroids, x)``, ``array_to_2d(packed)``, ``uniform_weights(k)``,
    ``identity_matrix(d)``, and ``gmm_e_step(x, weights, means, covariance)`` with its variant
    ``gmm_e_step_literal``. The last two serialize the model with every row; for a single model and
    a large table, `register_mixture` is much faster. The table function ``matrix_diag(x)`` returns
    the entries of a diagonal matrix. See `register_aggregates` for the aggregate functions.
    """
    register_aggregates(spark, key_type)
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    for name, formulas in _E_STEP_FORMULAS.items():
        spark.udf.register(f"{name}_by_key", _make_e_step_udf(formulas))
        spark.sql(_E_STEP_SQL_TEMPLATE.format(name=name))


def _get_term_shapes(model: Mixture) -> dict[str, tuple]:
    """Return the shape of each sufficient statistic, in the order they are flattened into terms."""
    k, d = model.k, model.d
    return {"n_rows": (), "mass": (k,), "shift": (k, d), "spread": (k, d, d)}


def _make_terms_udtf(model: Mixture, key_type: str):
    schema = f"group_key {key_type}, term int, value double"
    batch_schema = arrow_schema(schema)

    def to_term_batch(key, sums: Sums) -> pa.RecordBatch:
        values = np.concatenate(
            [np.ravel(sums[name]) for name in _get_term_shapes(model)]
        )
        keys = pa.repeat(pa.scalar(key, batch_schema[0].type), len(values))
        return pa.record_batch(
            [keys, np.arange(len(values)), values], schema=batch_schema
        )

    class MixtureTerms:
        def __init__(self):
            self.totals = GroupAccumulator(model)

        def eval(self, batch: pa.RecordBatch):
            valid = (
                extract_valid_points(batch[1], model.d)[0]
                & extract_valid_points(batch[2], model.k)[0]
            )
            yield from (
                to_term_batch(*group)
                for group in self.totals.add(*batch.filter(valid).columns)
            )

        def terminate(self):
            yield from (to_term_batch(*group) for group in self.totals.drain())

    return arrow_udtf(MixtureTerms, returnType=schema)


def _make_aggregate_udf(model: Mixture, finalize, return_type: str):
    shapes = _get_term_shapes(model)
    end_offsets = np.cumsum([np.prod(shape, dtype=int) for shape in shapes.values()])

    def aggregate_terms(terms: pa.Array, values: pa.Array) -> object:
        chunks = np.split(
            np.bincount(terms, values, minlength=end_offsets[-1]), end_offsets[:-1]
        )
        sums = {
            name: chunk.reshape(shapes[name]) for name, chunk in zip(shapes, chunks)
        }
        return finalize(AnchoredSums(model.means, **sums))

    return arrow_udf(aggregate_terms, return_type)


def register_mixture(
    spark: SparkSession,
    model: Mixture,
    prefix: str = "gmm",
    formulas: Formulas = Formulas.STANDARD,
    key_type: str = "string",
) -> None:
    """Register SQL functions bound to ``model``, with names that start with ``prefix``.

    * ``gmm_memberships(x)`` and ``gmm_score(x)`` score a row.
    * ``gmm_terms(TABLE(SELECT key, x, z ...))`` pre-aggregates each task's valid rows into
      ``(group_key, term, value)`` rows. Values with the same key and term are additive, so they
      can be combined with ``sum`` at any stage.
    * ``gmm_update_weight(term, value)``, ``gmm_update_covariance(term, value)`` and
      ``gmm_log_likelihood(term, value)`` aggregate those rows. They return, respectively, the
      weights and means, the covariance about the model's means, and the membership-weighted
      log-likelihood under the model.

    The aggregates take terms rather than points because a Python UDAF receives its entire group in
    one task. After ``sum``, each group has a small, fixed number of terms regardless of its size.
    """

    def covariance(sums: AnchoredSums) -> list:
        return sums.covariance(model.weights, formulas).tolist()

    def log_likelihood(sums: AnchoredSums) -> float:
        return sums.log_likelihood(model.weights, model, formulas)

    matrix_type = "array<array<double>>"
    weights_type = f"struct<n_rows: bigint, weight_vector: array<double>, mean_matrix: {matrix_type}>"
    functions = {
        "memberships": memberships_udf(model, formulas),
        "score": score_udf(model),
        "update_weight": _make_aggregate_udf(
            model, AnchoredSums.weights_and_means, weights_type
        ),
        "update_covariance": _make_aggregate_udf(model, covariance, matrix_type),
        "log_likelihood": _make_aggregate_udf(model, log_likelihood, "double"),
    }
    for name, function in functions.items():
        spark.udf.register(f"{prefix}_{name}", function)
    spark.udtf.register(f"{prefix}_terms", _make_terms_udtf(model, key_type))
