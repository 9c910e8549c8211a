"""DuckDB reference queries for the scoring jobs."""

from tiedmix.jobs.common_sql import SCORING_CTES, validated_models_cte, scored

MEMBERSHIPS = f"""{scored("start")}
SELECT pid, component, if(z < 1e-300, 0, z) AS probability FROM terms"""

LITERAL_MEMBERSHIPS = f"""{scored("start")}
SELECT pid, component, if(literal_z < 1e-300, 0, literal_z) AS probability FROM terms"""

MAHALANOBIS_DISTANCES = f"""{scored("live")}
SELECT pid, component, q AS squared_distance FROM distances"""

LOG_DENSITIES = f"""{scored("live")}
SELECT pid, component, log_joint FROM terms"""

LITERAL_LOG_DENSITIES = f"""{scored("live")}
SELECT pid, component, ln(w) - q / 2 + literal_constant AS log_joint FROM distances"""

EUCLIDEAN_DISTANCES = f"""{scored("start")}
SELECT pid, component AS cluster_id, list_dot_product(r, r) AS squared_distance FROM deviations"""

CODEBOOK_LABELS = f"""{scored("codebook")}
SELECT pid, closest.component AS cluster_id, closest.distance AS squared_distance
FROM (SELECT n, pid, min({{'distance': list_dot_product(r, r), 'component': component}})
                         FILTER (x IS NOT NULL) AS closest
      FROM deviations GROUP BY n, pid)"""

SCORED_SAMPLES = f"""{scored("live")}
SELECT pid, component, z AS probability, log_density FROM assigned"""

SCORES_BY_SOURCE_MODEL = f"""{validated_models_cte("len(covariance_matrix) = 13")},
input AS (
    SELECT samples.*, coalesce(chosen.model_name, 'live') AS model_name
    FROM samples
    LEFT JOIN (SELECT * FROM sample_sources SEMI JOIN components USING (model_name)) chosen
    USING (source_id)
), {SCORING_CTES}
SELECT pid, model_name, component, log_density FROM assigned"""

_SAMPLES_AND_CHANGES = """
    SELECT pid, points, received_at AS known_at, NULL::BIGINT AS change_id, false AS withdrawn
    FROM samples
    UNION ALL
    SELECT pid, points, changed_at, change_id, coalesce(withdrawn, false) FROM sample_changes"""

CORRECTED_SCORES = f"""{scored("live", _SAMPLES_AND_CHANGES)}
SELECT pid, component, log_density, change_id FROM assigned
QUALIFY NOT withdrawn AND 1 = row_number() OVER (
    PARTITION BY pid
    ORDER BY change_id IS NULL, known_at DESC, change_id DESC, log_density DESC NULLS LAST,
             component
)"""
