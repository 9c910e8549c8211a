"""Jobs that score the samples with catalog models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, posexplode

from tiedmix.functions import gaussian
from tiedmix.functions.centroids import closest_centroid
from tiedmix.functions.matrices import array_literal
from tiedmix.jobs.inputs import N_FEATURES, load_catalog_model, table
from tiedmix.mixture import Formulas
from tiedmix.operators.projection import Projection, with_coordinates
from tiedmix.operators.scored_table import ScoredTable
from tiedmix.operators.scoring import (
    compute_centroid_distances,
    explode_by_component,
    score_by_chosen_model,
    with_scores,
)
from tiedmix.sources.tables import replace_table
from tiedmix.sources.workspace import resolve_output_folder


def memberships(
    spark: SparkSession, data_dir: str, formulas: Formulas = Formulas.STANDARD
) -> DataFrame:
    """Compute each point's membership probability for every component of the initial model."""
    model = load_catalog_model(spark, data_dir, "start")
    probabilities = gaussian.memberships("points", model, formulas)
    return explode_by_component(
        table(spark, data_dir, "samples"), "pid", probabilities, model.k, "probability"
    )


def literal_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `memberships` with `Formulas.LITERAL`, which puts the weight inside the exponent."""
    return memberships(spark, data_dir, Formulas.LITERAL)


def mahalanobis_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's squared Mahalanobis distance to every component of the live model."""
    model = load_catalog_model(spark, data_dir, "live")
    samples_df = table(spark, data_dir, "samples")
    distances = gaussian.mahalanobis("points", model)
    return explode_by_component(
        samples_df, "pid", distances, model.k, "squared_distance"
    )


def log_densities(
    spark: SparkSession, data_dir: str, formulas: Formulas = Formulas.STANDARD
) -> DataFrame:
    """Compute each point's weighted log-density under every component of the live model."""
    model = load_catalog_model(spark, data_dir, "live")
    log_joint = gaussian.log_joint("points", model, formulas)
    return explode_by_component(
        table(spark, data_dir, "samples"), "pid", log_joint, model.k, "log_joint"
    )


def literal_log_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `log_densities` with the `Formulas.LITERAL` normalizing constant."""
    return log_densities(spark, data_dir, Formulas.LITERAL)


def euclidean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's squared Euclidean distance to every mean of the initial model."""
    centroids = load_catalog_model(spark, data_dir, "start").means
    return compute_centroid_distances(
        table(spark, data_dir, "samples"), "pid", "points", centroids
    )


def codebook_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest codebook centroid."""
    closest = closest_centroid(
        "points", load_catalog_model(spark, data_dir, "codebook").means
    )
    samples_df = table(spark, data_dir, "samples")
    return samples_df.withColumn("closest", closest).select("pid", "closest.*")


def projected_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each point onto the discriminant axes of the live model."""
    projection = Projection.of(load_catalog_model(spark, data_dir, "live"))
    projected_df = with_coordinates(
        table(spark, data_dir, "samples"), "points", projection
    )
    exploded_axes = posexplode(array_literal(projection.separations)).alias(
        "axis", "separation"
    )
    return projected_df.select("pid", "coordinates", exploded_axes).select(
        "pid", "axis", "separation", get("coordinates", "axis").alias("coordinate")
    )


def scored_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the samples with their memberships and scores under the live model."""
    model = load_catalog_model(spark, data_dir, "live")
    score_fields = ("memberships", *gaussian.DEFAULT_SCORES)
    scored_df = with_scores(
        table(spark, data_dir, "samples"), "points", model, score_fields
    )
    saved_df = replace_table(
        scored_df, f"{resolve_output_folder(spark, out_dir)}/scored"
    )
    return saved_df.select("pid", *gaussian.DEFAULT_SCORES)


def scores_by_source_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point with the model assigned to its source, falling back to the live model."""
    samples_df, sources_df, catalog_df = (
        table(spark, data_dir, name)
        for name in ("samples", "sample_sources", "mixture_models")
    )
    scored_df = score_by_chosen_model(
        samples_df,
        "points",
        N_FEATURES,
        "source_id",
        sources_df,
        catalog_df,
        fallback="live",
    )
    return scored_df.select("pid", "model_name", "component", "log_density")


def corrected_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one score per point, applying the upserts and deletes in ``sample_changes``."""
    model = load_catalog_model(spark, data_dir, "live")
    scored_table = ScoredTable(spark, resolve_output_folder(spark, out_dir), model)
    scored_table.create(table(spark, data_dir, "samples"))
    scored_table.apply(table(spark, data_dir, "sample_changes"))
    return scored_table.read()
