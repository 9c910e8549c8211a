"""Jobs that train or compare multiple mixtures: per group, per week or per candidate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tiedmix.jobs.inputs import N_FEATURES, model_group, load_catalog_model, table
from tiedmix.operators import selection
from tiedmix.operators.grouped import fit_by_group, fit_weights_by_group
from tiedmix.operators.split_merge import split_merge_search, steps_to_dataframe
from tiedmix.operators.weekly import retrain_weekly
from tiedmix.sources.models import (
    explode_component_weights,
    replace_model,
    iter_valid_model_batches,
)
from tiedmix.sources.tables import replace_table
from tiedmix.sources.workspace import resolve_output_folder

# Per-batch mixing weights below this threshold are negligible and are reported as 0.
MIN_BATCH_WEIGHT = 1e-12

_FIT_COLUMNS = ("component", "weight", "n_rows", "log_likelihood", "num_iterations")


def mixture_per_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a separate mixture for every source with enough points."""
    samples_df = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    models_df = fit_by_group(samples_df, "source_id", "points", initial_model)
    saved_df = replace_table(
        models_df, f"{resolve_output_folder(spark, out_dir)}/models"
    )
    return explode_component_weights(saved_df).select("source_id", *_FIT_COLUMNS)


def weights_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch mixing weights, holding the live model's means and covariance fixed."""
    samples_df = table(spark, data_dir, "samples")
    model = load_catalog_model(spark, data_dir, "live")
    weights_df = explode_component_weights(
        fit_weights_by_group(samples_df, "batch_id", "points", model)
    )
    weight = when(col("weight") < MIN_BATCH_WEIGHT, 0.0).otherwise(col("weight"))
    return weights_df.select("batch_id", "component", "n_rows", weight.alias("weight"))


def mixture_per_week(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save one mixture per week, warm-starting from the previous week's model."""
    samples_df = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    models_path = f"{resolve_output_folder(spark, out_dir)}/models"
    saved_df = retrain_weekly(
        samples_df, "points", "measured_at", initial_model, models_path
    )
    return explode_component_weights(saved_df).select("week_start", *_FIT_COLUMNS)


def _select_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None, group_name: str, selector
):
    samples_df = table(spark, data_dir, "samples")
    model_batches = model_group(spark, data_dir, group_name)
    model_path = f"{resolve_output_folder(spark, out_dir)}/model"
    return selection.select_model(
        samples_df, "points", N_FEATURES, model_batches, model_path, selector
    )


def best_size(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train mixtures with different component counts and save the one with the lowest BIC."""
    return _select_best_model(
        spark, data_dir, out_dir, "sweep", selection.lowest_bic
    ).drop("min_weight")


def best_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train from several initializations and save the fit with the highest log-likelihood."""
    report_df = _select_best_model(
        spark, data_dir, out_dir, "restart", selection.likeliest
    )
    return report_df.drop("k", "aic", "bic")


def held_out_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fit on held-out data using five-fold cross-validation."""
    samples_df = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    return selection.cross_validate(samples_df, "points", "pid", initial_model)


def catalog_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid catalog models by how well they fit the samples."""
    model_batches = iter_valid_model_batches(
        table(spark, data_dir, "mixture_models"), N_FEATURES
    )
    return selection.rank_models(
        table(spark, data_dir, "samples"), "points", N_FEATURES, model_batches
    )


def restructured_mixture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run split-merge search on the worst restart model, save the result and return the steps."""
    samples_df = table(spark, data_dir, "samples")
    model_batches = model_group(spark, data_dir, "restart")
    ranking_df = selection.rank_models(samples_df, "points", N_FEATURES, model_batches)
    worst_row = ranking_df.orderBy("log_likelihood", "model_name").first()
    model = load_catalog_model(
        spark, data_dir, worst_row.model_name if worst_row else "start"
    )
    steps = split_merge_search(samples_df, "points", model)
    replace_model(
        steps[-1].fit.to_frame(spark), f"{resolve_output_folder(spark, out_dir)}/model"
    )
    return steps_to_dataframe(spark, steps)


def repaired_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair initial models with empty or duplicate components and return the split-merge steps."""
    samples_df = table(spark, data_dir, "samples")
    report_df = steps_to_dataframe(spark, []).select(lit("").alias("model_name"), "*")
    for model_batch in iter_valid_model_batches(
        table(spark, data_dir, "poor_starts"), N_FEATURES
    ):
        for model_name, initial_model in model_batch.items():
            steps_df = steps_to_dataframe(
                spark, split_merge_search(samples_df, "points", initial_model)
            )
            report_df = report_df.union(steps_df.select(lit(model_name), "*"))
    return report_df
