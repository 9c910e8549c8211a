"""Split-and-merge search for escaping poor local optima (based on Ueda et al., 2000).

Each step proposes a few candidate models, trains them in shared scans, and accepts the best one if
it improves the fit. A split increases ``k``, a merge decreases it, and combining them relocates a
redundant component. If every component spans a line of clusters, the shared covariance stretches
along that direction and no single split helps, so the fallback is to split all components at once.
"""

from contextlib import suppress
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tiedmix.errors import InvalidModelError
from tiedmix.geometry import squared_norms
from tiedmix.mixture import Mixture
from tiedmix.moments import Moments, Sums, compute_component_sums
from tiedmix.operators.em import EmSettings, Fit, em
from tiedmix.plans.blocks import Block, PointBlocks, require_non_empty
from tiedmix.plans.frames import create_local_dataframe

# A component is considered empty if its total membership, in rows, is below this threshold.
_EMPTY_MASS_THRESHOLD = 1e-3
_NUM_SPLIT_CANDIDATES = 2
# Fraction of the variance along the split axis that a global split makes between-component.
_SPLIT_VARIANCE = 0.9


class SearchStep(NamedTuple):
    """An accepted move and the resulting fit."""

    move: str
    fit: Fit


def _compute_shape_sums(model: Mixture, block: Block) -> Sums:
    memberships = model.memberships(model.fast_distances(block.points))
    sums = compute_component_sums(block.points, memberships, model.means)
    residuals = model.whitener @ (
        block.points - model.means.T[:, memberships.argmax(axis=0)]
    )
    sq_norms = squared_norms(residuals)
    # Fourth moments, excluding extreme outliers that would dominate them.
    kurtosis = (
        residuals * np.where(sq_norms < 3 * model.d + 10, sq_norms, 0)
    ) @ residuals.T
    return {**sums, "shared_mass": memberships @ memberships.T, "peakedness": kurtosis}


def _compute_split_offsets(model: Mixture, sums: Sums) -> dict[int, np.ndarray]:
    """Map each non-empty component to the offset of its two halves, worst fitting first.

    A component fits badly if its own points spread wider in some direction than the shared
    covariance allows. Its halves are the means of the points on either side along that direction.
    """
    moments = Moments.from_sums(sums, model.means)
    candidates = []
    for component in np.flatnonzero(moments.mass >= _EMPTY_MASS_THRESHOLD):
        mass = moments.mass[component]
        whitened = model.whitener @ moments.scatter[component] @ model.whitener.T / mass
        variances, directions = np.linalg.eigh(whitened)
        max_var = max(variances[-1], 1.0)
        offset = np.linalg.solve(model.whitener, directions[:, -1]) * np.sqrt(
            2 * max_var / np.pi
        )
        candidates.append(
            (-mass * (max_var - 1 - np.log(max_var)), int(component), offset)
        )
    return {component: offset for _, component, offset in sorted(candidates)}


def _find_most_overlapping_pair(sums: Sums) -> tuple[int, int]:
    norms = np.sqrt(sums["shared_mass"].diagonal()) + _EMPTY_MASS_THRESHOLD
    similarity = sums["shared_mass"] / np.outer(norms, norms)
    first, second = np.triu_indices(len(similarity), 1)
    best = similarity[first, second].argmax()
    return int(first[best]), int(second[best])


def _apply_split_merge(
    model: Mixture, merge=(), split: dict | None = None, drop=()
) -> Mixture:
    """Return a model with the given components merged into one, split in two or dropped."""
    split = split or {}
    unchanged = [c for c in range(model.k) if c not in (*merge, *split, *drop)]
    components = list(zip(model.weights[unchanged], model.means[unchanged]))
    if merge:
        weights = model.weights[list(merge)]
        components.append(
            (weights.sum(), weights @ model.means[list(merge)] / weights.sum())
        )
    for c, offset in split.items():
        components += [
            (model.weights[c] / 2, model.means[c] + sign * offset) for sign in (-1, 1)
        ]
    weights, means = map(np.array, zip(*components))
    return Mixture(weights / weights.sum(), means, model.covariance)


def _replace_empty_components(model: Mixture, sums: Sums) -> Mixture:
    """Drop the empty components, and split as many of the worst fitting ones in their place."""
    empty = np.flatnonzero(sums["mass"] < _EMPTY_MASS_THRESHOLD).tolist()
    if not empty:
        return model
    split_offsets = dict(
        list(_compute_split_offsets(model, sums).items())[: len(empty)]
    )
    return _apply_split_merge(model, split=split_offsets, drop=empty)


def _propose_local_moves(model: Mixture, sums: Sums) -> dict[str, Mixture]:
    offsets = _compute_split_offsets(model, sums)
    proposals = {
        f"split {c}": _apply_split_merge(model, split={c: offsets[c]})
        for c in list(offsets)[:_NUM_SPLIT_CANDIDATES]
    }
    if model.k > 1:
        pair = _find_most_overlapping_pair(sums)
        merge_move = "merge {} and {}".format(*pair)
        proposals[merge_move] = _apply_split_merge(model, merge=pair)
        if (c := next((c for c in offsets if c not in pair), None)) is not None:
            proposals[f"{merge_move}, split {c}"] = _apply_split_merge(
                model, pair, {c: offsets[c]}
            )
    if (repaired_model := _replace_empty_components(model, sums)) is not model:
        proposals["replace empty"] = repaired_model
    return proposals


def _propose_global_splits(model: Mixture, sums: Sums) -> dict[str, Mixture]:
    """Propose two- and three-way splits of all components along the lowest-kurtosis direction."""
    direction = np.linalg.solve(
        model.whitener, np.linalg.eigh(sums["peakedness"])[1][:, 0]
    )
    reduced_covariance = model.covariance - _SPLIT_VARIANCE * np.outer(
        direction, direction
    )
    proposals = {}
    for n_parts in (2, 3):
        positions = np.arange(n_parts) - (n_parts - 1) / 2
        offsets = np.outer(
            positions / positions.std() * np.sqrt(_SPLIT_VARIANCE), direction
        )
        means = (model.means[:, None] + offsets).reshape(-1, model.d)
        with suppress(InvalidModelError):
            weights = np.repeat(model.weights / n_parts, n_parts)
            proposals[f"split all in {n_parts}"] = Mixture(
                weights, means, reduced_covariance
            )
    return proposals


def split_merge_search(
    df: DataFrame,
    column: str | Column,
    start: Mixture,
    settings: EmSettings = EmSettings(),
    min_gain: float = 0.01,
) -> list[SearchStep]:
    """Train from ``start``, then split and merge components until no move improves the fit.

    Returns the initial fit and every accepted step. The last step holds the best model, trained to
    the stopping criteria in ``settings``. Models are compared by BIC plus a per-component penalty
    of ``min_gain`` in log-density per row, because on a very large table BIC alone accepts nearly
    every split. Differences below a tenth of that penalty are ignored, so a trial fit also stops
    once an iteration improves it by less than that.
    """
    settings.require_standard("the split-and-merge search")

    def compute_cost(fit: Fit) -> float:
        return fit.bic / 2 + min_gain * fit.n_rows * fit.model.k

    def find_best_step(current: Fit) -> SearchStep | None:
        shape_sums = blocks.sum(partial(_compute_shape_sums, current.model))
        for propose in (_propose_local_moves, _propose_global_splits):
            proposals = propose(current.model, shape_sums)
            runs = {
                move: em(Fit(model), trial_settings)
                for move, model in proposals.items()
            }
            improvements = [
                SearchStep(move, fit)
                for move, fit in blocks.run_each(runs).items()
                if isinstance(fit, Fit)
                and compute_cost(fit) < compute_cost(current) - trial_settings.tolerance
            ]
            if improvements:
                return min(improvements, key=lambda step: compute_cost(step.fit))
        return None

    with PointBlocks.of(df, column, start.d).cached() as blocks:
        sums = require_non_empty(blocks.sum(partial(_compute_shape_sums, start)))
        min_tolerance = min_gain * float(sums["n_rows"]) / 10
        trial_settings = replace(
            settings, tolerance=max(settings.tolerance, min_tolerance)
        )
        steps = [
            SearchStep(
                "start",
                blocks.run(
                    em(Fit(_replace_empty_components(start, sums)), trial_settings)
                ),
            )
        ]
        while step := find_best_step(steps[-1].fit):
            steps.append(step)
        move, best_fit = steps.pop()
        return [*steps, SearchStep(move, blocks.run(em(Fit(best_fit.model), settings)))]


def steps_to_dataframe(spark: SparkSession, steps: list[SearchStep]) -> DataFrame:
    """Return a DataFrame with one row per search step."""
    rows = (
        {"step": index, "move": move, "k": fit.model.k, "bic": fit.bic, **fit.as_row()}
        for index, (move, fit) in enumerate(steps)
    )
    schema = (
        "step int, move string, k int, n_rows bigint, log_likelihood double, bic double"
    )
    return create_local_dataframe(spark, rows, schema)
