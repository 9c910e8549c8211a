"""DuckDB reference queries for the loading jobs."""

from tiedmix.jobs.common_sql import validated_models_cte, is_valid_vector_sql

EMBEDDING_VECTORS = "SELECT vec_id, embedding::DOUBLE[] AS points FROM embeddings"

SOFT_LABEL_STATUS = f"""
SELECT row_id,
       CASE WHEN data_point IS NULL OR cluster_membership IS NULL THEN 'null_array'
            WHEN len(data_point) <> 13 OR len(cluster_membership) <> 5 THEN 'wrong_length'
            WHEN list_count(data_point || cluster_membership) < 18 THEN 'null_element'
            WHEN NOT {is_valid_vector_sql("data_point || cluster_membership", 18)} THEN 'not_finite'
            ELSE 'ok' END AS status
FROM soft_labels"""

CHANNEL_PROFILE = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, channels FROM wide_samples WHERE {is_valid_vector_sql("channels", 96)}
), dims AS (
    SELECT dim, count(*) AS n_rows, min(v) AS min_val, max(v) AS max_val, avg(v) AS mean,
           var_pop(v) AS variance, list(v ORDER BY n) AS all_values
    FROM (SELECT n, unnest(range(96))::INTEGER AS dim, unnest(channels)::DOUBLE AS v FROM numbered)
    GROUP BY dim
)
SELECT dim, n_rows, min_val, max_val, mean, if(min_val = max_val, 0, variance) AS variance,
       min_val = max_val AS is_constant,
       nullif(min(dim) OVER (PARTITION BY all_values), dim) AS copy_of
FROM dims"""

CATALOG_STATUS = f"""{validated_models_cte()}
SELECT model_name, status, if(status = 'ok', k, NULL)::INTEGER AS k,
       if(status = 'ok', d, NULL)::INTEGER AS d
FROM checked"""
