"""Jobs that run individual EM steps, for callers that compose their own training loop."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiedmix.errors import TrainingError
from tiedmix.jobs.inputs import N_FEATURES, N_GROUPS, load_catalog_model, table
from tiedmix.mixture import Formulas
from tiedmix.operators import aggregates
from tiedmix.operators.daily_statistics import MIN_WEIGHT, DailyStatistics
from tiedmix.operators.em import EmSettings, em_step
from tiedmix.plans.frames import create_local_dataframe
from tiedmix.sources.models import explode_model_parameters
from tiedmix.sources.workspace import resolve_output_folder
from tiedmix.sql import register_functions, register_mixture

SECOND_LOAD_START = datetime(2025, 3, 17, tzinfo=timezone.utc)

_STEP_PER_SITE_SQL = """
WITH terms AS (
    SELECT group_key AS site, term, sum(value) AS value
    FROM live_terms(TABLE(
        SELECT site, points, live_memberships(points) AS memberships
        FROM {samples} LEFT JOIN {sources} USING (source_id)
    ))
    GROUP BY group_key, term
), steps AS (
    SELECT site,
           live_update_weight(term, value) AS updated,
           live_update_covariance(term, value) AS covariance,
           live_log_likelihood(term, value) AS expected_log_likelihood
    FROM terms
    GROUP BY site
)
SELECT site, component, dim, updated.n_rows, weight,
       CASE WHEN weight >= {min_weight} THEN updated.mean_matrix[component][dim] END AS mean,
       covariance_row[dim] AS variance, expected_log_likelihood
FROM steps
LATERAL VIEW posexplode(updated.weight_vector) weights AS component, weight
LATERAL VIEW posexplode(covariance) dims AS dim, covariance_row
"""

_CHAINED_M_STEP_SQL = """
WITH sums AS (
    SELECT mixture_merge(sums) AS sums
    FROM mixture_sums(TABLE(
        SELECT 0, data_point, cluster_membership FROM {rows}
        WHERE size(data_point) = {d} AND size(cluster_membership) = {k}
    ))
    GROUP BY shard
), weighted AS (
    SELECT mixture_weights(sums) AS step, mixture_merge(sums) AS sums FROM sums
), spread AS (
    SELECT step, mixture_merge(sums) AS sums,
           mixture_covariance(sums, step.weight_vector, step.mean_matrix) AS covariance_matrix,
           mixture_covariance_literal(sums, step.weight_vector, step.mean_matrix) AS literal
    FROM weighted GROUP BY step
)
SELECT step.weight_vector, step.mean_matrix, covariance_matrix, literal AS covariance_literal,
       step.n_rows,
       mixture_log_likelihood(sums, step.weight_vector, step.mean_matrix, covariance_matrix)
           AS expected_log_likelihood
FROM spread GROUP BY step, covariance_matrix, literal
"""


def _require_complete_model(params_df: DataFrame) -> DataFrame:
    """Materialize one model's parameters, raising `TrainingError` if empty or any value is null."""
    rows = [row.asDict() for row in params_df.collect()]
    if not rows:
        raise TrainingError(
            "no usable rows: no point and membership are both complete and finite"
        )
    if any(None in row.values() for row in rows):
        raise TrainingError("empty component: a component's memberships sum to 0")
    return create_local_dataframe(params_df.sparkSession, rows, params_df.schema)


def graded_weights_and_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mixing weights and component means from the soft labels."""
    df = table(spark, data_dir, "soft_labels")
    return _require_complete_model(
        aggregates.update_weight(
            df, "data_point", "cluster_membership", N_GROUPS, N_FEATURES
        )
    )


def graded_covariance(
    spark: SparkSession, data_dir: str, formulas: Formulas = Formulas.STANDARD
) -> DataFrame:
    """Compute the tied covariance from the soft labels, centred on the live model's means."""
    df = table(spark, data_dir, "soft_labels")
    model = load_catalog_model(spark, data_dir, "live")
    return _require_complete_model(
        aggregates.update_covariance(
            df, "data_point", "cluster_membership", model, formulas
        )
    )


def literal_graded_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `graded_covariance` with each component's scatter matrix divided by its weight."""
    return graded_covariance(spark, data_dir, Formulas.LITERAL)


def graded_log_likelihood(
    spark: SparkSession, data_dir: str, formulas: Formulas = Formulas.STANDARD
) -> DataFrame:
    """Sum the membership-weighted and marginal log-likelihoods of the soft-labelled rows."""
    df = table(spark, data_dir, "soft_labels")
    model = load_catalog_model(spark, data_dir, "live")
    return aggregates.log_likelihood(
        df, "data_point", "cluster_membership", model, formulas
    )


def literal_graded_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the membership-weighted log-likelihood using the literal normalizing constant."""
    return graded_log_likelihood(spark, data_dir, Formulas.LITERAL).drop(
        "log_likelihood"
    )


def chained_m_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all model parameters and the objective in SQL, using only the soft labels."""
    register_functions(spark)
    df = table(spark, data_dir, "soft_labels")
    model_df = spark.sql(_CHAINED_M_STEP_SQL, rows=df, d=N_FEATURES, k=N_GROUPS)
    return explode_model_parameters(
        _require_complete_model(model_df), more_matrices=["covariance_literal"]
    )


def one_em_step(
    spark: SparkSession, data_dir: str, formulas: Formulas = Formulas.STANDARD
) -> DataFrame:
    """Run a single EM iteration on the samples, starting from the initial model."""
    samples_df = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    return explode_model_parameters(
        em_step(samples_df, "points", initial_model, EmSettings(formulas=formulas))
    )


def one_literal_em_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `one_em_step` with `Formulas.LITERAL`."""
    return one_em_step(spark, data_dir, Formulas.LITERAL)


def step_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one EM step from the live model for each site, using the registered SQL functions."""
    register_mixture(spark, load_catalog_model(spark, data_dir, "live"), prefix="live")
    samples_df = table(spark, data_dir, "samples")
    sources_df = table(spark, data_dir, "sample_sources")
    return spark.sql(
        _STEP_PER_SITE_SQL,
        samples=samples_df,
        sources=sources_df,
        min_weight=MIN_WEIGHT,
    )


def rolling_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily statistics in two batches, then derive rolling 7-day models from them alone."""
    samples_df = table(spark, data_dir, "samples")
    model = load_catalog_model(spark, data_dir, "live")
    statistics = DailyStatistics(spark, resolve_output_folder(spark, out_dir), model)
    is_first_batch = col("received_at") < SECOND_LOAD_START
    for batch_id, batch_df in enumerate(
        [samples_df.where(is_first_batch), samples_df.where(~is_first_batch)]
    ):
        statistics.add_load(batch_id, batch_df, "points", "measured_at")
    return statistics.rolling_summary()
