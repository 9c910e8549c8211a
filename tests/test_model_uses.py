"""Tests for model promotion, sampling and projection."""

from pathlib import Path

import numpy as np
import pytest

from tests import brute_force as brute
from tests.builders import (
    INVALID_VECTORS,
    TWO_COMPONENT_MODEL,
    sample_points,
    to_reference_model,
    make_points_df,
)
from tiedmix import Mixture, save_model
from tiedmix.operators.projection import Projection, with_coordinates
from tiedmix.operators.promotion import promote_if_better
from tiedmix.operators.simulation import generate_points


@pytest.mark.parametrize(
    ("training", "n_test", "has_figures"),
    [
        (sample_points(TWO_COMPONENT_MODEL, 50) + 9, 30, (True, True)),
        (np.ones((50, 2)), 30, (True, False)),
        (sample_points(TWO_COMPONENT_MODEL, 50), 0, (False, False)),
    ],
    ids=["worse", "untrainable", "untestable"],
)
def test_rejected_candidate_leaves_model_table_unchanged(
    spark, out, training, n_test, has_figures
):
    save_model(spark, TWO_COMPONENT_MODEL, out)
    mtimes_before = {path: path.stat().st_mtime_ns for path in Path(out).iterdir()}
    train_test_dfs = (
        make_points_df(spark, [*x, *INVALID_VECTORS])
        for x in (training, sample_points(TWO_COMPONENT_MODEL, n_test, 1))
    )
    outcome = promote_if_better(*train_test_dfs, "points", out)
    assert (outcome.n_train, outcome.n_test, outcome.promoted) == (50, n_test, False)
    assert (
        outcome.old_log_density is not None,
        outcome.new_log_density is not None,
    ) == has_figures
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in Path(out).iterdir()
    }


def test_same_seed_generates_same_points_regardless_of_sample_size(spark):
    small_sample, large_sample, other_seed_sample = (
        sorted(generate_points(spark, TWO_COMPONENT_MODEL, n, seed).collect())
        for n, seed in ((9000, -1), (30_000, -1), (9, 2))
    )
    assert small_sample == large_sample[:9000] and other_seed_sample != small_sample[:9]
    assert generate_points(spark, TWO_COMPONENT_MODEL, 0).isEmpty()


@pytest.mark.parametrize("k", [1, 3, 7])
def test_projection_preserves_posteriors(spark, k):
    rng = np.random.default_rng(k)
    covariance_factor = rng.normal(size=(4, 4))
    model = Mixture.rescaled(
        rng.random(k),
        rng.normal(size=(k, 4)),
        covariance_factor @ covariance_factor.T + np.eye(4),
    )
    x = sample_points(model, 20)
    projection = Projection.of(model)
    *projected_rows, invalid_row = with_coordinates(
        make_points_df(spark, [*x, None]), "points", projection
    ).collect()
    y = np.array([row.coordinates for row in projected_rows])
    assert invalid_row.coordinates is None and y.shape == (20, min(k - 1, 4))
    projected_model = brute.Model(
        model.weights, projection.coordinates(model.means.T).T, np.eye(y.shape[1])
    )
    np.testing.assert_allclose(
        brute.memberships(y, projected_model),
        brute.memberships(x, to_reference_model(model)),
    )
