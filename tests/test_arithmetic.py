"""Property-based tests for the per-batch numerical routines. No Spark session is required."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force as brute
from tests.builders import (
    INF,
    NAN,
    TWO_COMPONENT_MODEL,
    sample_points,
    to_reference_model,
)
from tiedmix import Formulas, InvalidModelError, Mixture
from tiedmix.geometry import nearest_centre
from tiedmix.mixture import diagnose_model
from tiedmix.moments import Moments, compute_component_sums, compute_pooled_sums
from tiedmix.operators.em import EmSettings, Fit, em
from tiedmix.plans.groups import run_in_task

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
IDENTITY = [[1, 0], [0, 1]]


@st.composite
def models_with_points(pick):
    k = pick(st.integers(1, 9))
    d = pick(st.integers(1, 10))
    seed = pick(st.integers(0, 10**6))
    rng = np.random.default_rng(seed)
    scales = 10.0 ** rng.uniform(-2, 2, d)
    cholesky = (np.eye(d) + np.tril(rng.normal(size=(d, d)), -1) / 2) * scales[:, None]
    means = (rng.normal(size=(k, d)) * 2 + 50) * scales
    model = Mixture(rng.dirichlet(np.full(k, 5)), means, cholesky @ cholesky.T)
    return model, sample_points(model, 300, seed)


@pytest.mark.parametrize(
    ("weights", "means", "covariance", "status"),
    [
        ([1], [[0, 0]], IDENTITY, "ok"),
        ([0.5, 0.5 + 5e-10], [[0, 0], [0, 0]], [[1, 5e-10], [0, 1]], "ok"),
        ([1], [[0, 0]], [[1e-200, 0], [0, 1e200]], "ok"),
        (None, [[0, 0]], IDENTITY, "missing_value"),
        ([1], [None], IDENTITY, "missing_value"),
        ([1], [[0, None, 0]], IDENTITY, "missing_value"),
        ([NAN], [[0, 0]], IDENTITY, "missing_value"),
        ([1], [[0, 0]], [[INF, 0], [0, 1]], "missing_value"),
        ([], [], [], "bad_shape"),
        ([1], [[]], [], "bad_shape"),
        ([0.5, 0.5], [[0, 0], [0]], IDENTITY, "bad_shape"),
        ([2], [[0, 0]], [[1, 0]], "bad_shape"),
        ([1, 0], [[0, 0], [1, 1]], IDENTITY, "bad_weights"),
        ([0.5, 0.501], [[0, 0], [1, 1]], IDENTITY, "bad_weights"),
        ([1], [[0, 0]], [[1, 1e-8], [0, 1]], "asymmetric"),
        ([1], [[0, 0]], [[0, 0], [0, 0]], "not_positive_definite"),
        ([1], [[0, 0]], [[1, 2], [2, 1]], "not_positive_definite"),
        ([1], [[0, 0]], [[1, 1], [1, 1 + 1e-13]], "not_positive_definite"),
    ],
)
def test_model_validation_status(weights, means, covariance, status):
    assert diagnose_model(weights, means, covariance) == status
    if status != "ok":
        with pytest.raises(InvalidModelError, match=status):
            Mixture(weights, means, covariance)


@fast_settings
@given(models_with_points())
def test_distances_and_fast_distances_match_brute_force(case):
    model, x = case
    expected = brute.mahalanobis(x, to_reference_model(model)).T
    np.testing.assert_allclose(model.distances(x.T), expected, rtol=1e-8, atol=1e-10)
    np.testing.assert_allclose(
        model.fast_distances(x.T), expected, rtol=1e-8, atol=1e-10
    )


@fast_settings
@given(models_with_points())
def test_scores_are_independent_of_batching(case):
    model, x = case
    batch_posterior = model.posterior(model.distances(np.ascontiguousarray(x.T)))
    for row in (0, 7, 299):
        row_posterior = model.posterior(model.distances(x[[row]].T))
        assert row_posterior.log_density[0] == batch_posterior.log_density[row]
        assert (
            row_posterior.memberships[:, 0] == batch_posterior.memberships[:, row]
        ).all()


@fast_settings
@given(st.floats(allow_nan=False, allow_infinity=False), st.sampled_from(Formulas))
def test_memberships_are_finite_and_sum_to_one_for_any_finite_point(
    coordinate, formulas
):
    distances = TWO_COMPONENT_MODEL.distances(np.array([[coordinate], [-coordinate]]))
    assert TWO_COMPONENT_MODEL.memberships(distances, formulas).sum() == pytest.approx(
        1
    )
    assert np.isfinite(TWO_COMPONENT_MODEL.posterior(distances).log_density).all()


@fast_settings
@given(models_with_points())
def test_pooled_sums_match_component_sums(case):
    model, x = case
    z = model.memberships(model.distances(x.T))
    pooled = compute_pooled_sums(x.T, z, model.means)
    per_component = compute_component_sums(x.T, z, model.means)
    np.testing.assert_allclose(
        pooled["shift"], per_component["shift"], rtol=1e-7, atol=1e-9
    )
    np.testing.assert_allclose(
        pooled["spread"], per_component["spread"].sum(axis=0), rtol=1e-7
    )


@fast_settings
@given(models_with_points(), st.integers(20, 280))
def test_merged_moments_match_full_dataset_moments(case, split_index):
    model, x = case

    def compute_moments(points):
        z = model.memberships(model.distances(points.T))
        return Moments.from_sums(
            compute_pooled_sums(points.T, z, model.means), model.means
        )

    merged = compute_moments(x[:split_index]).merged(compute_moments(x[split_index:]))
    expected = compute_moments(x)
    np.testing.assert_allclose(merged.means, expected.means, rtol=1e-9)
    np.testing.assert_allclose(merged.scatter, expected.scatter, rtol=1e-7)
    np.testing.assert_allclose(
        expected.overall().scatter / 300, np.cov(x.T, ddof=0), rtol=1e-7
    )


@fast_settings
@given(models_with_points())
def test_standard_em_log_likelihood_is_non_decreasing(case):
    (model, x), log_likelihoods = case, []
    em_run = em(
        Fit(model),
        EmSettings(8),
        on_iteration=lambda fit, _: log_likelihoods.append(fit[1]),
    )
    fit = run_in_task(em_run, x.T)
    assert (
        np.diff(
            [brute.log_density(x, to_reference_model(model)).sum(), *log_likelihoods]
        ).min()
        > -1e-7
    )
    assert fit.log_likelihood == pytest.approx(
        brute.log_density(x, to_reference_model(fit.model)).sum()
    )
    assert (fit.model.covariance == fit.model.covariance.T).all()


@fast_settings
@given(
    st.integers(0, 10**6), st.sampled_from([1, 2, 7, 300]), st.sampled_from([0, 1e9])
)
def test_nearest_centre_breaks_ties_by_lowest_index(seed, k, offset):
    rng = np.random.default_rng(seed)
    x, centres = (rng.integers(-3, 4, (n, 3)) + float(offset) for n in (1000, k))
    assert (
        nearest_centre(x.T, centres)
        == brute.squared_euclidean(x, centres).argmin(axis=1)
    ).all()


def test_nearest_centre_handles_extreme_magnitudes():
    centres = np.array([[1e15, 0.0], [0.0, 0.0], [0.001, 0.0]])
    points = np.array([[0.0004, 0.0006, 9e14, 1e300], [0, 0, 0, 0]])
    assert nearest_centre(points, centres).tolist() == [1, 2, 0, 0]
