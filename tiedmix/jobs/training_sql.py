"""DuckDB SQL equivalents of the basic training jobs."""

from tiedmix.jobs.common_sql import VALID_SAMPLES

# Sweeping ``s`` on every pivot yields its negated inverse. An extra last row accumulates the
# log-determinant.
_SWEEP_OPERATOR_SQL = """list_reduce(
    list_transform(s, lambda r, p: [[p::DOUBLE]]),
    lambda m, step: list_transform([step[1][1]::INTEGER], lambda p:
        list_transform(m, lambda r, i: list_transform(r, lambda v, j:
            CASE WHEN i = len(m) THEN v + ln(m[p][p])
                 WHEN i = p AND j = p THEN -1 / v
                 WHEN i = p OR j = p THEN v / m[p][p]
                 ELSE v - r[p] * m[p][j] / m[p][p] END)))[1],
    s || [[0::DOUBLE]])"""


def _training_sql(
    points_sql: str, initial_model_sql: str, max_iterations: int = 20
) -> str:
    """Build a query that trains a mixture on ``points_sql`` and returns its parameters.

    Training starts from ``initial_model_sql``. Row ``t`` of ``models`` is the model after ``t``
    iterations, with the log-likelihood of the previous model. Points and means are centred on the
    data's mean while iterating.
    """
    return f"""
WITH RECURSIVE raw AS MATERIALIZED (
    SELECT n, generate_subscripts(points, 1) AS a, unnest(points) AS v
    FROM (SELECT row_number() OVER () AS n, points FROM ({points_sql}))
), elements AS MATERIALIZED (
    SELECT n, a, v - avg(v) OVER (PARTITION BY a) AS v FROM raw
), centred AS MATERIALIZED (
    SELECT n, list(v ORDER BY a) AS x FROM elements GROUP BY n
), overall AS MATERIALIZED (
    SELECT (SELECT count(*) FROM centred) AS n_rows,
           (SELECT list(v ORDER BY a) FROM (SELECT a, avg(v) AS v FROM raw GROUP BY a)) AS centre,
           list(r ORDER BY a) AS total
    FROM (SELECT a, list(v ORDER BY b) AS r
          FROM (SELECT e.a, f.a AS b, avg(e.v * f.v) AS v
                FROM elements e JOIN elements f USING (n) GROUP BY ALL)
          GROUP BY a)
), models AS (
    SELECT 0 AS t, weight_vector AS w,
           list_transform(mean_matrix, lambda r:
               list_transform(r, lambda v, a: v - centre[a])) AS mu,
           covariance_matrix AS s, 0::DOUBLE AS likelihood_before
    FROM ({initial_model_sql}), overall
    UNION ALL (
        WITH components AS MATERIALIZED (
            SELECT t, c, list_transform(m[:-2], lambda r: -list_dot_product(r, mean)) AS slope,
                   ln(weight) - (list_dot_product(slope, mean) + m[-1][1] + len(mean) * ln(2 * pi())
                                 - list_dot_product(flatten(m[:-2]), flatten(total))) / 2 AS level
            FROM (SELECT t, m, generate_subscripts(w, 1) AS c, unnest(w) AS weight,
                         unnest(mu) AS mean
                  FROM (SELECT *, {_SWEEP_OPERATOR_SQL} AS m FROM models WHERE t <= {max_iterations})), overall
        ), shares AS (
            SELECT *, best + ln(sum(exp(score - best)) OVER (PARTITION BY n)) AS log_total,
                   exp(score - log_total) AS z
            FROM (SELECT t, c, n, x, level + list_dot_product(slope, x) AS score,
                         max(level + list_dot_product(slope, x)) OVER (PARTITION BY n) AS best
                  FROM centred, components)
        ), updated AS (
            SELECT t, c, max(weight) AS weight, list(mean ORDER BY a) AS mean, max(fit) AS fit
            FROM (SELECT t, c, a, avg(z) AS weight, sum(z * v) / sum(z) AS mean,
                         sum(log_total) AS fit
                  FROM (SELECT *, generate_subscripts(x, 1) AS a, unnest(x) AS v FROM shares)
                  GROUP BY t, c, a)
            GROUP BY t, c
        )
        SELECT t + 1, w, mu,
               list_transform(total, lambda r, a: list_transform(r, lambda v, b:
                   v - list_sum(list_transform(mu, lambda mean, c: w[c] * mean[a] * mean[b])))), fit
        FROM (SELECT t, list(weight ORDER BY c) AS w, list(mean ORDER BY c) AS mu, max(fit) AS fit
              FROM updated GROUP BY t), overall
    )
), final AS (
    SELECT * FROM (
        SELECT *, lead(likelihood_before) OVER (ORDER BY t) AS log_likelihood FROM models
    ), overall
    WHERE t = {max_iterations} OR t >= 2 AND abs(log_likelihood - likelihood_before) < 0.01
    ORDER BY t LIMIT 1
), matrix_rows AS (
    SELECT *, generate_subscripts(matrix, 1) AS i, unnest(matrix) AS r
    FROM (SELECT *, unnest(['weight', 'mean', 'covariance']) AS param,
                 unnest([list_transform(w, lambda v: [v]), mu, s]) AS matrix FROM final)
)
SELECT param, (i - 1)::INTEGER AS i, (j - 1)::INTEGER AS j,
       v + if(param = 'mean', centre[j], 0) AS val,
       log_likelihood, t AS num_iterations
FROM (SELECT *, generate_subscripts(r, 1) AS j, unnest(r) AS v FROM matrix_rows)"""


TRAINED_MIXTURE = _training_sql(
    VALID_SAMPLES, "FROM mixture_models WHERE model_name = 'start'"
)

REFRESHED_IN_PLACE = _training_sql(
    VALID_SAMPLES, "FROM mixture_models WHERE model_name = 'live'", 1
)

RESUMED_MIXTURE = (
    f"SELECT *, least(num_iterations, 3) AS resumed_after FROM ({TRAINED_MIXTURE})"
)

LINE_ITEM_MIXTURE = _training_sql(
    """SELECT [l_quantity / 10, l_extendedprice / 20000, l_discount * 50, l_tax * 50] AS points
       FROM lineitem WHERE isfinite(l_quantity + l_extendedprice + l_discount + l_tax)""",
    """SELECT [0.5, 0.3, 0.2]::DOUBLE[] AS weight_vector,
              [[1, 1, 1, 1], [2, 2, 2, 2], [3, 3, 3, 3]]::DOUBLE[][] AS mean_matrix,
              [[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]]::DOUBLE[][]
                  AS covariance_matrix""",
)
