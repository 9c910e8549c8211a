"""Jobs that train a single mixture model on different kinds of input."""

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, get, lit, transform

from tiedmix.errors import InvalidModelError
from tiedmix.functions.vectors import as_vector
from tiedmix.jobs.inputs import (
    EMBEDDING_DIM,
    N_FEATURES,
    N_GROUPS,
    read_model_row,
    load_catalog_model,
    table,
    table_path,
)
from tiedmix.mixture import Formulas, Mixture
from tiedmix.operators import initialize, missing, supervised, training
from tiedmix.operators.em import EmSettings, trace_convergence, fit_mixture
from tiedmix.operators.promotion import promote_if_better
from tiedmix.operators.requests import run_requests
from tiedmix.operators.scoring import with_scores
from tiedmix.operators.simulation import generate_points
from tiedmix.sources.files import SINGLE_FILE_NAME, Folder
from tiedmix.sources.models import (
    summarize_components,
    load_model,
    explode_model_parameters,
    model_to_dataframe,
    replace_model,
    save_model,
)
from tiedmix.sources.tables import replace_table
from tiedmix.sources.workspace import resolve_output_folder

TRAINABLE_TABLES = ("samples", "labelled_samples", "soft_labels", "wide_samples")
# Embeddings have unit length, so this factor brings the variance of their 64 elements near 1.
EMBEDDING_SCALE = 8
CHANNEL_RIDGE = 0.001
HOLDOUT_START = datetime(2025, 3, 24, tzinfo=timezone.utc)


def _model_table_path(spark: SparkSession, out_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, out_dir)}/model"


def trained_mixture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formulas: Formulas = Formulas.STANDARD,
) -> DataFrame:
    """Train on the samples from the initial model, save the result and return its parameters."""
    samples_path = table_path(data_dir, "samples")
    initial_model = read_model_row(spark, data_dir, "start")
    model_path = _model_table_path(spark, out_dir)
    model_df = training.train(
        spark,
        samples_path,
        "points",
        initial_model,
        model_path,
        N_GROUPS,
        formulas=formulas,
    )
    return explode_model_parameters(model_df)


def literal_mixture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `trained_mixture` with `Formulas.LITERAL`."""
    return trained_mixture(spark, data_dir, out_dir, Formulas.LITERAL)


def refreshed_in_place(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the live model to its own table, then overwrite it after one EM iteration."""
    model_path = _model_table_path(spark, out_dir)
    replace_model(read_model_row(spark, data_dir, "live"), model_path)
    samples = table(spark, data_dir, "samples")
    return explode_model_parameters(
        training.train(spark, samples, "points", model_path, model_path, N_GROUPS, 1)
    )


def promoted_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain the live model on earlier samples and promote it if it fits the holdout better."""
    serving_path = _model_table_path(spark, out_dir)
    if not Folder(spark, serving_path).has(SINGLE_FILE_NAME):
        save_model(spark, load_catalog_model(spark, data_dir, "live"), serving_path)
    samples = table(spark, data_dir, "samples")
    is_train = col("received_at") < HOLDOUT_START
    outcome = promote_if_better(
        samples.where(is_train), samples.where(~is_train), "points", serving_path
    )
    dtypes = ("bigint", "bigint", "double", "double", "boolean")
    metric_cols = {
        name: lit(value).cast(dtype)
        for name, value, dtype in zip(outcome._fields, outcome, dtypes)
    }
    return explode_model_parameters(
        model_to_dataframe(spark, load_model(spark, serving_path))
    ).withColumns(metric_cols)


def simulated_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Fit a mixture to the samples and write a synthetic table of the same size drawn from it."""
    samples = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    if initial_model.k != N_GROUPS:
        raise InvalidModelError(
            f"the starting model has {initial_model.k} components, not {N_GROUPS}"
        )
    fit = fit_mixture(samples, "points", initial_model)
    simulated_df = generate_points(spark, fit.model, fit.n_rows, seed)
    return replace_table(
        simulated_df, f"{resolve_output_folder(spark, out_dir)}/simulated"
    )


def resumed_mixture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_budget: int = 3,
) -> DataFrame:
    """Train for up to ``first_budget`` iterations, then resume from the checkpoint and finish."""
    output_dir = resolve_output_folder(spark, out_dir)
    samples = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    checkpoint_path = f"{output_dir}/progress"
    first_fit = training.train_resumable(
        samples, "points", initial_model, checkpoint_path, EmSettings(first_budget)
    )
    final_fit = training.train_resumable(samples, "points", None, checkpoint_path)
    model_df = replace_model(final_fit.to_frame(spark), f"{output_dir}/model")
    return explode_model_parameters(model_df).withColumn(
        "resumed_after", lit(first_fit.num_iterations)
    )


def training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-iteration convergence trace of training from the initial model."""
    samples = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    return trace_convergence(samples, "points", initial_model)


def request_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the queued training requests and return the outcome of each."""
    requests = table(spark, data_dir, "train_requests")
    catalog = table(spark, data_dir, "mixture_models")
    tables = {name: table(spark, data_dir, name) for name in TRAINABLE_TABLES}
    return run_requests(
        requests, tables, catalog, resolve_output_folder(spark, out_dir)
    )


def regularized_mixture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a mixture of the wide samples, whose covariance is singular without a ridge."""
    df = table(spark, data_dir, "wide_samples")
    initial_model = load_catalog_model(spark, data_dir, "wide")
    fit = fit_mixture(df, "channels", initial_model, EmSettings(ridge=CHANNEL_RIDGE))
    return summarize_components(
        replace_model(fit.to_frame(spark), _model_table_path(spark, out_dir))
    )


def embedding_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-cluster the embeddings, initializing the components from the per-label means."""
    scaled_embedding = transform(
        as_vector("embedding"), lambda element: element * EMBEDDING_SCALE
    )
    df = table(spark, data_dir, "embeddings")
    unscaled_model, labels = initialize.start_from_labels(
        df, "embedding", "label", EMBEDDING_DIM
    )
    fit = fit_mixture(
        df, scaled_embedding, Mixture.around(unscaled_model.means * EMBEDDING_SCALE)
    )
    summary = summarize_components(fit.to_frame(spark))
    label = get(lit(labels), "component").alias("label")
    return summary.select(label, "*").drop("component")


def line_item_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three components to quantity, price, discount and tax, each scaled to about 0 to 5."""
    features = expr(
        "array(l_quantity / 10, l_extendedprice / 20000, l_discount * 50, l_tax * 50)"
    )
    initial_model = Mixture([0.5, 0.3, 0.2], [[1] * 4, [2] * 4, [3] * 4], np.eye(4))
    fit = fit_mixture(table(spark, data_dir, "lineitem"), features, initial_model)
    return explode_model_parameters(fit.to_frame(spark))


def mixture_from_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the soft-labelled points, using their memberships only for initialization."""
    df = table(spark, data_dir, "soft_labels")
    initial_model = supervised.initialize_from_memberships(
        df, "data_point", "cluster_membership", N_GROUPS, N_FEATURES
    )
    return explode_model_parameters(
        fit_mixture(df, "data_point", initial_model).to_frame(spark)
    )


def mixture_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the samples, including those with missing feature values."""
    samples = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    return explode_model_parameters(
        missing.fit_with_missing(samples, "points", initial_model).to_frame(spark)
    )


def imputed_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing features, write the completed samples and return the imputed values."""
    samples = table(spark, data_dir, "samples")
    model = load_catalog_model(spark, data_dir, "live")
    imputed_df = missing.impute_vectors(samples, "points", model)
    saved_df = replace_table(
        imputed_df, f"{resolve_output_folder(spark, out_dir)}/completed"
    )
    return saved_df.select(
        "pid", "points", explode("imputed_dims").alias("dim")
    ).select("pid", "dim", get("points", "dim").alias("imputed"))


def sampled_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a random 10% of the samples for speed, and evaluate the fit on the full table."""
    samples = table(spark, data_dir, "samples")
    initial_model = load_catalog_model(spark, data_dir, "start")
    return training.train_on_sample(samples, "points", initial_model)


def unsupervised_assignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a mixture without labels or an initial model, then score every point."""
    df = table(spark, data_dir, "labelled_samples")
    fit = initialize.fit_from_scratch(df, "points", N_GROUPS, d=N_FEATURES)
    model = load_model(
        spark, replace_model(fit.to_frame(spark), _model_table_path(spark, out_dir))
    )
    scored_df = with_scores(df, "points", model, ("component", "probability"))
    return scored_df.select("pid", "cluster_id", "component", "probability")


def classified_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save one Gaussian per label, then predict each sample's most likely label."""
    labelled_df = table(spark, data_dir, "labelled_samples")
    model, labels = supervised.fit_classifier(
        labelled_df, "points", "cluster_id", N_FEATURES
    )
    classifier = supervised.with_labels(model_to_dataframe(spark, model), labels)
    model_df = replace_model(classifier, _model_table_path(spark, out_dir))
    samples = table(spark, data_dir, "samples")
    classified_df = supervised.classify(samples, "points", model_df, "cluster_id")
    return classified_df.select("pid", "cluster_id", "probability")


def semi_supervised_mixture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a single mixture on the union of the labelled and unlabelled points."""
    labelled_df, samples = (
        table(spark, data_dir, name) for name in ("labelled_samples", "samples")
    )
    combined_df = labelled_df.unionByName(samples, allowMissingColumns=True)
    fit, labels = supervised.fit_semi_supervised(
        combined_df, "points", "cluster_id", N_FEATURES
    )
    model_df = supervised.with_labels(fit.to_frame(spark), labels)
    summary = summarize_components(
        replace_model(model_df, _model_table_path(spark, out_dir))
    )
    label = get("labels", "component").alias("cluster_id")
    return summary.select(label, "*").drop("component", "labels")
