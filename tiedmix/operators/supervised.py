"""Supervised and semi-supervised mixture training from hard, partial or soft labels."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, concat, get, lit

from tiedmix.functions.vectors import as_vector, is_valid_vector
from tiedmix.mixture import Mixture
from tiedmix.moments import Moments, Sums, compute_pooled_sums
from tiedmix.operators.em import EmSettings, Fit, em, standard_expectation
from tiedmix.operators.initialize import (
    MAX_MODEL_BYTES,
    compute_two_pass_moments,
    collect_components,
)
from tiedmix.operators.scoring import with_scores
from tiedmix.plans.blocks import Block, PointBlocks
from tiedmix.sources.models import load_model


def _compute_label_sums(components: dict, anchors: np.ndarray, block: Block) -> Sums:
    """Compute sufficient statistics for a block whose tag is the label of all its points."""
    one_hot = np.arange(len(anchors)) == components[block.tag]
    sums = compute_pooled_sums(
        block.points, np.ones((1, block.points.shape[1])), anchors[one_hot]
    )
    return {
        **sums,
        "mass": one_hot * sums["mass"],
        "shift": one_hot[:, None] * sums["shift"],
    }


def _compute_class_moments(
    blocks: PointBlocks, max_model_bytes: int
) -> tuple[Moments, dict]:
    """Return the moments of the labelled blocks and a mapping from label to component index."""
    labels = collect_components(blocks.tags(), blocks.d, max_model_bytes)
    components = {row.tag: index for index, row in enumerate(labels)}
    procedure = compute_two_pass_moments(
        partial(_compute_label_sums, components), len(components), blocks.d
    )
    return blocks.where(col("tag").isNotNull()).run(procedure), components


def fit_classifier(
    df: DataFrame,
    column: str,
    label: str,
    d: int,
    ridge: float = 0.0,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> tuple[Mixture, list]:
    """Fit one Gaussian per label with a pooled covariance (linear discriminant analysis).

    Returns the mixture and its component labels, in ascending order.
    """
    labelled_df = df.dropna(subset=label)
    with PointBlocks.of(labelled_df, column, d, tag=col(label)).cached(
        balance=False
    ) as blocks:
        moments, components = _compute_class_moments(blocks, max_model_bytes)
    return moments.to_mixture(ridge=ridge), list(components)


def with_labels(model_table: DataFrame, labels: list) -> DataFrame:
    """Add a ``labels`` column, with one label per component, to a single-row model table."""
    return model_table.withColumn("labels", lit(labels))


def classify(
    df: DataFrame, column: str, model_table: DataFrame, label: str
) -> DataFrame:
    """Add the predicted ``label`` and its ``probability``, using a model from `with_labels`."""
    model = load_model(df.sparkSession, model_table)
    labels = model_table.select("labels").first().labels
    scored_df = with_scores(df, column, model, ("component", "probability"))
    return scored_df.withColumn(label, get(lit(labels), "component")).drop("component")


def _semi_supervised_expectation(
    components: dict, model: Mixture, anchors: np.ndarray, block: Block
) -> Sums:
    if block.tag is None:
        return standard_expectation(model, anchors, block)
    log_joint = model.log_joint(model.fast_distances(block.points))[
        components[block.tag]
    ]
    return {
        **_compute_label_sums(components, anchors, block),
        "log_likelihood": log_joint.sum(),
    }


def fit_semi_supervised(
    df: DataFrame,
    column: str,
    label: str,
    d: int,
    settings: EmSettings = EmSettings(),
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> tuple[Fit, list]:
    """Run EM with labelled rows fixed to their component and null labels treated as unknown.

    Initializes from a classifier fit on the labelled rows. Returns the fit and component labels.
    """
    settings.require_standard("semi-supervised training")
    with PointBlocks.of(df, column, d, tag=col(label)).cached() as blocks:
        moments, components = _compute_class_moments(blocks, max_model_bytes)
        initial_fit = Fit(moments.to_mixture(ridge=settings.ridge))
        fit = blocks.run(
            em(initial_fit, settings, partial(_semi_supervised_expectation, components))
        )
    return fit, list(components)


def _compute_soft_label_sums(anchors: np.ndarray, block: Block) -> Sums:
    """Compute sufficient statistics for a block of points concatenated with their memberships."""
    points, memberships = np.split(block.points, [anchors.shape[1]])
    return compute_pooled_sums(points, memberships / memberships.sum(axis=0), anchors)


def initialize_from_memberships(
    df: DataFrame, column: str, memberships: str, k: int, d: int, ridge: float = 0.0
) -> Mixture:
    """Return the maximum-likelihood mixture for the given memberships, normalized to sum to 1.

    Rows are skipped unless their memberships are ``k`` finite, non-negative numbers, not all 0.
    """
    valid_df = df.where(
        is_valid_vector(memberships, k)
        & (array_min(memberships) >= 0)
        & (array_max(memberships) > 0)
    )
    combined_col = concat(as_vector(column), as_vector(memberships))
    with PointBlocks.of(valid_df, combined_col, d + k).cached(balance=False) as blocks:
        return blocks.run(
            compute_two_pass_moments(_compute_soft_label_sums, k, d)
        ).to_mixture(ridge=ridge)
