"""Shared SQL fragments for the DuckDB reference queries. DuckDB lists are 1-indexed."""


def is_valid_vector_sql(vector_expr: str, d: int = 13) -> str:
    """Return a SQL predicate checking that a vector has exactly ``d`` elements, all finite."""
    finite_values = f"list_filter({vector_expr}, lambda v: isfinite(v))"
    return f"coalesce(len({vector_expr}) = {d} AND len({finite_values}) = {d}, false)"


def utc_day(timestamp_expr: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def validated_models_cte(condition: str = "true") -> str:
    """Return a ``WITH`` clause that validates the catalog models matching ``condition``.

    The ``checked`` CTE holds each model's status, inverse covariance and log-determinant.
    The covariance is inverted by the sweep operator, whose pivots are the conditional variances.
    """
    return f"""
WITH RECURSIVE screened AS (
    SELECT model_name, weight_vector, mean_matrix, covariance_matrix AS s,
           len(weight_vector) AS k, len(s) AS d,
           CASE
               WHEN mean_matrix IS NULL OR s IS NULL OR len(list_filter(
                   [weight_vector] || mean_matrix || s,
                   lambda r: r IS NULL OR len(list_filter(r, lambda v: isfinite(v))) < len(r))) > 0
                   THEN 'missing_value'
               WHEN least(k, d) < 1 OR len(mean_matrix) <> k
                   OR len(list_filter(mean_matrix || s, lambda r: len(r) <> d)) > 0
                   THEN 'bad_shape'
               WHEN list_min(weight_vector) <= 0 OR abs(list_sum(weight_vector) - 1) > 1e-9
                   THEN 'bad_weights'
               WHEN list_max(flatten(list_transform(s, lambda r, i:
                        list_transform(r, lambda v, j: abs(v - s[j][i])))))
                    > 1e-9 * list_max(list_transform(flatten(s), lambda v: abs(v)))
                   THEN 'asymmetric'
           END AS fault
    FROM mixture_models WHERE {condition}
), swept AS (
    SELECT model_name, 1 AS p, s AS m, []::DOUBLE[] AS pivots FROM screened WHERE fault IS NULL
    UNION ALL
    SELECT model_name, p + 1,
           list_transform(m, lambda r, i: list_transform(r, lambda v, j:
               CASE WHEN i = p AND j = p THEN -1 / v
                    WHEN i = p OR j = p THEN v / m[p][p]
                    ELSE v - r[p] * m[p][j] / m[p][p] END)),
           list_append(pivots, m[p][p])
    FROM swept JOIN screened USING (model_name)
    WHERE p <= d AND s[p][p] > 0 AND m[p][p] >= 1e-12 * s[p][p]
), checked AS MATERIALIZED (
    SELECT screened.model_name, weight_vector, mean_matrix, k, d,
           coalesce(fault, if(m IS NULL, 'not_positive_definite', 'ok')) AS status,
           list_transform(m, lambda r: list_transform(r, lambda v: -v)) AS inverse,
           list_sum(list_transform(pivots, lambda v: ln(v))) AS log_det
    FROM screened LEFT JOIN swept ON swept.model_name = screened.model_name AND p = d + 1
), components AS MATERIALIZED (
    SELECT model_name, k, inverse, unnest(range(k))::INTEGER AS component,
           unnest(weight_vector) AS w, unnest(mean_matrix) AS centre,
           -(d * ln(2 * pi()) + log_det) / 2 AS log_constant,
           -d * (ln(2 * pi()) + log_det) / 2 AS literal_constant
    FROM checked WHERE status = 'ok' AND d = 13
)"""


SCORING_CTES = f"""
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS n, if({is_valid_vector_sql("points")}, points, NULL) AS x FROM input
), deviations AS (
    SELECT *, list_transform(x, lambda v, a: v - centre[a]) AS r
    FROM numbered JOIN components USING (model_name)
), distances AS MATERIALIZED (
    SELECT * EXCLUDE (inverse),
           list_sum(list_transform(r, lambda v, a: v * list_dot_product(inverse[a], r))) AS q
    FROM deviations
), shifted AS (
    SELECT *, ln(w) - q / 2 + log_constant AS log_joint,
           max(ln(w) - q / 2 + log_constant) OVER point AS best, min(q * w) OVER point AS least_qw
    FROM distances WINDOW point AS (PARTITION BY n)
), terms AS MATERIALIZED (
    SELECT *, exp(log_joint - best) / sum(exp(log_joint - best)) OVER point AS z,
           exp((least_qw - q * w) / 2) / sum(exp((least_qw - q * w) / 2)) OVER point AS literal_z,
           best + ln(sum(exp(log_joint - best)) OVER point) AS log_density,
           min(q) OVER point AS nearest_q
    FROM shifted WINDOW point AS (PARTITION BY n)
), assigned AS (
    SELECT * REPLACE (if(x IS NULL, NULL, component) AS component)
    FROM (SELECT * FROM terms
          QUALIFY row_number() OVER (PARTITION BY n ORDER BY log_joint DESC, component) = 1)
)"""
"""CTEs that score each ``input`` row with the model given by its ``model_name``. ``terms`` has one
row per input row and component, and ``assigned`` keeps the most probable component."""


def scored(model_name: str, input_query: str = "SELECT * FROM samples") -> str:
    """Return a ``WITH`` clause that scores a query's ``points`` column with one catalog model."""
    model_filter = f"model_name = '{model_name}'"
    return f"""{validated_models_cte(model_filter)},
input AS (SELECT *, '{model_name}' AS model_name FROM ({input_query})), {SCORING_CTES}"""


VALID_SAMPLES = f"SELECT * FROM samples WHERE {is_valid_vector_sql('points')}"

UNNEST_DIMS = "unnest(range(13))::INTEGER AS dim"


def em_step_sql(model_name: str, input_query: str, literal: bool = False) -> str:
    """Return a query for the model parameters after one EM step. Input rows must be valid."""
    membership_col = "literal_z" if literal else "z"
    covariance_weight = "z / mass / k" if literal else "z / n_rows"
    return f"""{scored(model_name, input_query)},
elements AS MATERIALIZED (
    SELECT n, component, k, {membership_col} AS z, {UNNEST_DIMS}, unnest(x) AS v FROM terms
), means AS MATERIALIZED (
    SELECT component, dim, count(*) AS n_rows, sum(z) AS mass, sum(z * v) / sum(z) AS mean
    FROM elements GROUP BY ALL
), residuals AS MATERIALIZED (
    SELECT n, component, dim, n_rows, {covariance_weight} AS share, v - mean AS r
    FROM elements JOIN means USING (component, dim)
)
SELECT 'weight' AS param, component AS i, dim AS j, mass / n_rows AS val, n_rows
FROM means WHERE dim = 0
UNION ALL
SELECT 'mean', component, dim, mean, n_rows FROM means
UNION ALL
SELECT 'covariance', a.dim, b.dim, sum(a.share * a.r * b.r), max(a.n_rows)
FROM residuals a JOIN residuals b USING (n, component) GROUP BY a.dim, b.dim"""
