"""Reports on how well a mixture fits a table. Rows with invalid vectors are excluded."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from tiedmix.functions.dates import utc_week
from tiedmix.functions.matrices import array_literal
from tiedmix.mixture import Mixture
from tiedmix.moments import Sums
from tiedmix.operators.scoring import score_valid_rows
from tiedmix.plans.blocks import Block, PointBlocks
from tiedmix.plans.frames import create_local_dataframe
from tiedmix.plans.quantiles import quantiles_per_group
from tiedmix.plans.top_k import bottom_k_per_group
from tiedmix.sources.workspace import materialize


def profile_components(
    df: DataFrame, column: str, model: Mixture, confidence_threshold: float = 0.8
) -> DataFrame:
    """Summarize each component's soft and hard assignment counts and assignment confidence.

    ``n_uncertain`` counts the assigned rows whose posterior is below ``confidence_threshold``.
    """
    scored_df = score_valid_rows(
        df, column, model, ("component", "memberships", "distance")
    )
    posteriors_df = scored_df.select(
        col("component").alias("assigned_to"),
        "distance",
        posexplode_outer("memberships").alias("component", "share"),
    )
    all_components_df = df.sparkSession.range(0, model.k, numPartitions=1).select(
        col("id").cast("int").alias("component"), lit(0.0).alias("share")
    )
    is_assigned = col("assigned_to") == col("component")
    posterior = col("share")
    return (
        posteriors_df.unionByName(all_components_df, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.sum(posterior).alias("soft_count"),
            count_if(is_assigned).alias("n_assigned"),
            count_if(is_assigned & (posterior < confidence_threshold)).alias(
                "n_uncertain"
            ),
            avg(when(is_assigned, posterior)).alias("mean_probability"),
            avg(when(is_assigned, col("distance"))).alias("mean_distance"),
        )
    )


def _sum_shared_mass(model: Mixture, block: Block) -> Sums:
    memberships = model.memberships(model.fast_distances(block.points))
    return {"shared_mass": memberships @ memberships.T}


def compute_component_overlap(df: DataFrame, column: str, model: Mixture) -> DataFrame:
    """Compute the overlap between each pair of components.

    ``overlap`` is the cosine similarity of their posteriors over all rows, from 0 to 1.
    """
    totals = PointBlocks.of(df, column, model.d).sum(partial(_sum_shared_mass, model))
    shared_mass = totals["shared_mass"] if totals else np.zeros((model.k, model.k))
    norm_products = np.sqrt(np.outer(shared_mass.diagonal(), shared_mass.diagonal()))
    report_rows = (
        {
            "component_a": a,
            "component_b": b,
            "shared_mass": shared_mass[a, b],
            "overlap": (
                min(shared_mass[a, b] / norm_products[a, b], 1.0)
                if norm_products[a, b]
                else None
            ),
        }
        for a, b in combinations(range(model.k), 2)
    )
    schema = "component_a int, component_b int, shared_mass double, overlap double"
    return create_local_dataframe(df.sparkSession, report_rows, schema)


def find_exemplars(
    df: DataFrame, column: str, model: Mixture, item: str, count: int
) -> DataFrame:
    """Return the ``count`` items in each component that are nearest to its mean."""
    scored_df = score_valid_rows(df, column, model, ("component", "distance"))
    nearest_df = bottom_k_per_group(
        scored_df, "component", item, "distance", count, "exemplar_rank"
    )
    return nearest_df.withColumnRenamed("distance", "squared_distance")


def find_outliers(
    df: DataFrame, column: str, model: Mixture, group: str, item: str, count: int
) -> DataFrame:
    """Return the ``count`` items with the lowest log-density in each group."""
    scored_df = score_valid_rows(df, column, model, ("log_density",))
    return bottom_k_per_group(
        scored_df, group, item, "log_density", count, "outlier_rank"
    )


def estimate_density_quantiles(
    df: DataFrame,
    column: str,
    model: Mixture,
    per_mille: Sequence[int],
    accuracy: int = 2500,
) -> DataFrame:
    """Estimate log-density quantiles per component, for use as outlier thresholds.

    Each threshold is an observed log-density, with a rank error of at most ``n_rows / accuracy``.
    """
    scored_df = score_valid_rows(df, column, model, ("component", "log_density"))
    probabilities = [level / 1000 for level in per_mille]
    return (
        quantiles_per_group(
            scored_df, "component", "log_density", probabilities, accuracy
        )
        .select("*", posexplode("quantiles").alias("position", "threshold"))
        .withColumn("per_mille", get(lit(list(per_mille)), "position"))
        .select("component", "per_mille", "n_rows", "threshold")
    )


def compute_weekly_drift(
    df: DataFrame, column: str, model: Mixture, key: str, time: str
) -> DataFrame:
    """Compute data drift relative to a model, per ``key`` and UTC week.

    ``weight_shift`` is the total variation distance between the week's average posteriors and the
    model's weights. ``previous_log_density`` comes from the key's most recent prior week with data.
    """
    with_week_df = df.dropna(subset=[key, time]).withColumn(
        "week_start", utc_week(time)
    )
    weight = get(array_literal(model.weights), "component")
    week_window = Window.partitionBy(key).orderBy("week_start")
    return (
        score_valid_rows(with_week_df, column, model, ("log_density", "memberships"))
        .select("*", posexplode_outer("memberships").alias("component", "share"))
        .groupBy(key, "week_start", "component")
        .agg(
            F.count("*").alias("n_rows"),
            avg("log_density").alias("log_density"),
            avg("share").alias("share"),
        )
        .groupBy(key, "week_start")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max("log_density").alias("mean_log_density"),
            (F.sum(F.abs(col("share") - weight)) / 2).alias("weight_shift"),
        )
        .withColumn("previous_log_density", lag("mean_log_density").over(week_window))
    )


def _adjusted_rand_index(
    joint_pairs: int, label_pairs: int, component_pairs: int, total_pairs: int
) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) from pair counts; 1 if undefined."""
    chance_term = label_pairs * component_pairs
    denominator = total_pairs * (label_pairs + component_pairs) - 2 * chance_term
    return (
        2 * (total_pairs * joint_pairs - chance_term) / denominator
        if denominator
        else 1.0
    )


def compute_label_agreement(
    df: DataFrame, column: str, model: Mixture, label_col: str
) -> DataFrame:
    """Build a contingency table of row counts by label and most probable component.

    Every row also includes the overall ``purity`` and ``adjusted_rand`` index. Both are derived
    from the counts, so the input is scanned once and no row pairs are generated.
    """
    scored_df = score_valid_rows(
        df.dropna(subset=label_col), column, model, ("component",)
    )
    counts_df = materialize(
        scored_df.groupBy(label_col, "component").agg(F.count("*").alias("n_rows"))
    )
    group_size = F.sum("n_rows").cast("decimal(18, 0)")
    # One row per grouping set: (label, component), label, component and the grand total.
    marginals = sorted(
        counts_df.cube(label_col, "component")
        .agg(
            grouping_id().alias("margin"),
            (group_size * (group_size - 1)).alias("pairs"),
            F.max("n_rows").alias("largest"),
            F.sum("n_rows").alias("n_rows"),
        )
        .groupBy("margin")
        .agg(*(F.sum(name).alias(name) for name in ("pairs", "largest", "n_rows")))
        .collect()
    )
    purity = adjusted_rand = 1.0
    if len(marginals) == 4:
        _, _, component_totals, grand_total = marginals
        purity = component_totals.largest / grand_total.n_rows
        adjusted_rand = _adjusted_rand_index(
            *(int(marginal.pairs) for marginal in marginals)
        )
    return counts_df.withColumns(
        {"purity": lit(purity), "adjusted_rand": lit(adjusted_rand)}
    )
