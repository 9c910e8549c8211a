"""Expectation-maximization with a shared covariance (Dempster, Laird and Rubin, 1977).

Each iteration is one scan. Tasks compute memberships and aggregate them directly into the
sufficient statistics of `tiedmix.moments`, so memberships are never stored or shuffled. The same
scan computes the likelihood of its input model, which determines whether the previous iteration
converged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tiedmix.errors import ArgumentError
from tiedmix.mixture import MODEL_SCHEMA, Formulas, Mixture, normalize_log_scores
from tiedmix.moments import Moments, Sums, compute_component_sums, compute_pooled_sums
from tiedmix.plans.blocks import Block, PointBlocks, Procedure
from tiedmix.plans.frames import create_local_dataframe

DEFAULT_ITERATIONS = 20
DEFAULT_TOLERANCE = 0.01
# Subtracting terms up to this size per point keeps the log-density accurate to 11 decimal places.
_MAX_QUADRATIC_TERMS = 1e5

TRAINED_SCHEMA = f"{MODEL_SCHEMA}, log_likelihood double, num_iterations int"
_TRACE_SCHEMA = (
    "iteration int, log_likelihood double, expected_log_likelihood double, min_weight double, "
    "n_reassigned bigint"
)

ExpectationFn = Callable[[Mixture, np.ndarray, Block], Sums | None]
"""An E-step: computes one block's sufficient statistics under a model, centred on the anchors."""


@dataclass(frozen=True)
class EmSettings:
    """Stopping criteria, choice of formulas, and a ``ridge`` added to the covariance diagonal.

    ``tolerance`` applies to the change in the objective summed over all rows.
    """

    max_iterations: int = DEFAULT_ITERATIONS
    tolerance: float = DEFAULT_TOLERANCE
    formulas: Formulas = Formulas.STANDARD
    ridge: float = 0.0

    def __post_init__(self):
        if self.max_iterations < 1:
            raise ArgumentError(
                f"the iteration cap must be at least 1, not {self.max_iterations}"
            )
        if not self.tolerance > 0:
            raise ArgumentError(f"the tolerance must be positive, not {self.tolerance}")
        if not self.ridge >= 0:
            raise ArgumentError(f"the ridge must not be negative, not {self.ridge}")
        if self.formulas not in list(Formulas):
            raise ArgumentError(
                f"formulas must be 'standard' or 'literal', not {self.formulas!r}"
            )

    @property
    def literal(self) -> bool:
        """Whether the literal formulas are selected."""
        return self.formulas == Formulas.LITERAL

    def require_standard(self, purpose: str) -> None:
        """Raise if the literal formulas are used for an operation that needs a true likelihood."""
        if self.literal:
            raise ArgumentError(f"{purpose} needs the standard formulas")


class Fit(NamedTuple):
    """The state of a training run. ``Fit(model)`` is the state before the first iteration."""

    model: Mixture
    log_likelihood: float = 0.0
    num_iterations: int = 0
    n_rows: int = 0
    converged: bool = False

    def finished(self, settings: EmSettings) -> bool:
        """Return whether the run has converged or reached the iteration limit."""
        return self.converged or self.num_iterations >= settings.max_iterations

    @property
    def aic(self) -> float:
        """Akaike's information criterion; lower is better."""
        return 2 * self.model.free_parameters - 2 * self.log_likelihood

    @property
    def bic(self) -> float:
        """The Bayesian information criterion; lower is better."""
        return (
            self.model.free_parameters * float(np.log(self.n_rows))
            - 2 * self.log_likelihood
        )

    def as_row(self) -> dict:
        """Return the model's columns and the training metrics as a dict."""
        fields = self._asdict()
        return {**fields.pop("model").as_row(), **fields}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the trained model as a single-row DataFrame."""
        return create_local_dataframe(spark, [self.as_row()], TRAINED_SCHEMA)


def standard_expectation(model: Mixture, anchors: np.ndarray, block: Block) -> Sums:
    """Compute a block's posterior-weighted sufficient statistics and ``log_likelihood``."""
    memberships, log_density = model.posterior(model.fast_distances(block.points))
    return {
        **compute_pooled_sums(block.points, memberships, anchors),
        "log_likelihood": log_density.sum(),
    }


def literal_expectation(model: Mixture, anchors: np.ndarray, block: Block) -> Sums:
    """Compute a block's statistics from literal memberships, with per-component scatter."""
    memberships = model.memberships(
        model.fast_distances(block.points), Formulas.LITERAL
    )
    return compute_component_sums(block.points, memberships, anchors)


def likelihood_sums(model: Mixture, block: Block) -> Sums:
    """Count a block's points and sum their log mixture densities."""
    log_density = model.posterior(model.fast_distances(block.points)).log_density
    return {"n_rows": len(log_density), "log_likelihood": log_density.sum()}


def _linear_expectation(model: Mixture, centre: np.ndarray, block: Block) -> Sums:
    """Compute a block's statistics about one centre, omitting terms quadratic in the points."""
    centred_means = model.means - centre
    points = block.points - centre.T
    coefficients = centred_means @ model.precision
    scores = coefficients @ points
    scores += (np.log(model.weights) - (coefficients * centred_means).sum(axis=1) / 2)[
        :, None
    ]
    memberships, log_normalizers = normalize_log_scores(scores)
    return {
        "n_rows": len(log_normalizers),
        "mass": memberships.sum(axis=1),
        "shift": memberships @ points.T,
        "log_likelihood": log_normalizers.sum(),
    }


class _TrainingScans:
    """Runs the E-step scans of one training run, caching the global moments between them.

    With a shared covariance, membership scores are linear in the point, and the quadratic terms
    sum to the data's total scatter, which is constant across iterations. Once the first scan has
    computed it, each point costs ``k d`` operations instead of ``d^2``. This fast path subtracts
    large terms, so it is used only while they are small enough to avoid catastrophic cancellation.
    """

    def __init__(self, settings: EmSettings, expectation: ExpectationFn | None = None):
        default_expectation = (
            literal_expectation if settings.literal else standard_expectation
        )
        self._expectation = expectation or default_expectation
        self._ridge = settings.ridge
        self._overall: Moments | None = None
        self.n_rows = 0

    def measure(self, model: Mixture) -> Procedure:
        """Run an E-step and return the sufficient statistics and the anchors used to centre them."""
        global_moments = self._overall
        if global_moments:
            quadratic_terms = model.precision * global_moments.scatter
            if np.abs(quadratic_terms).sum() < _MAX_QUADRATIC_TERMS * self.n_rows:
                sums = yield partial(_linear_expectation, model, global_moments.means)
                sums["log_likelihood"] += (
                    self.n_rows * model.log_constant() - quadratic_terms.sum() / 2
                )
                if sums["n_rows"] == self.n_rows:
                    return {
                        **sums,
                        "spread": global_moments.scatter,
                    }, global_moments.means
                # A lost partition was recomputed with different rows, e.g. from a random sample.
                self._overall = None
        sums = yield partial(self._expectation, model, model.means)
        self.n_rows = int(sums["n_rows"])
        return sums, model.means

    def moments(self, model: Mixture, sums: Sums, anchors: np.ndarray) -> Procedure:
        """Convert sums to moments, rescanning if distant anchors caused a loss of precision."""
        moments = Moments.from_sums(sums, anchors)
        if moments.lost_precision(sums, self._ridge):
            sums = yield partial(self._expectation, model, moments.means)
            moments = Moments.from_sums(sums, moments.means)
        if self._overall is None and self._expectation is standard_expectation:
            self._overall = moments.overall()
        return moments


def em(
    fit: Fit,
    settings: EmSettings = EmSettings(),
    expectation: ExpectationFn | None = None,
    on_iteration: Callable[[Fit, Moments], None] | None = None,
) -> Procedure:
    """Run EM from ``fit`` until a stopping criterion is met, and return the final `Fit`.

    The standard objective is the updated model's log-likelihood, checked for convergence from the
    second iteration on. The literal objective is its membership-weighted log-likelihood, which is
    compared with 0 on the first iteration.
    """
    scans = _TrainingScans(settings, expectation)
    e_step_result = None
    while not fit.finished(settings):
        if e_step_result is None or settings.literal:
            e_step_result = yield from scans.measure(fit.model)
        moments = yield from scans.moments(fit.model, *e_step_result)
        model = moments.to_mixture(settings.formulas, settings.ridge)
        if settings.literal:
            objective = moments.expected_log_likelihood(model, settings.formulas)
        else:
            e_step_result = yield from scans.measure(model)
            objective = float(e_step_result[0]["log_likelihood"])
        has_baseline = settings.literal or fit.num_iterations > 0
        converged = (
            has_baseline and abs(objective - fit.log_likelihood) < settings.tolerance
        )
        fit = Fit(model, objective, fit.num_iterations + 1, scans.n_rows, converged)
        if on_iteration:
            on_iteration(fit, moments)
    return fit


def fit_mixture(
    rows: DataFrame,
    column: str | Column,
    initial_model: Mixture,
    settings: EmSettings = EmSettings(),
) -> Fit:
    """Train from ``initial_model`` on all vectors of exactly ``initial_model.d`` finite values."""
    with PointBlocks.of(rows, column, initial_model.d).cached() as blocks:
        return blocks.run(em(Fit(initial_model), settings))


def em_step(
    rows: DataFrame,
    column: str | Column,
    model: Mixture,
    settings: EmSettings = EmSettings(),
) -> DataFrame:
    """Run one EM iteration and return a single-row model DataFrame with ``n_rows``."""

    def run_iteration():
        scans = _TrainingScans(settings)
        e_step_result = yield from scans.measure(model)
        moments = yield from scans.moments(model, *e_step_result)
        updated_model = moments.to_mixture(settings.formulas, settings.ridge)
        return {**updated_model.as_row(), "n_rows": scans.n_rows}

    row = PointBlocks.of(rows, column, model.d).run(run_iteration())
    return create_local_dataframe(
        rows.sparkSession, [row], f"{MODEL_SCHEMA}, n_rows bigint"
    )


def _count_reassignments(models: list[Mixture], block: Block) -> Sums:
    log_joints = (
        model.log_joint(model.fast_distances(block.points)) for model in models
    )
    labels = [log_joint.argmax(axis=0) for log_joint in log_joints]
    return {"n_reassigned": np.count_nonzero(np.diff(labels, axis=0), axis=1)}


def trace_convergence(
    rows: DataFrame,
    column: str | Column,
    initial_model: Mixture,
    settings: EmSettings = EmSettings(),
) -> DataFrame:
    """Train a model and return per-iteration diagnostics for checking the stopping criteria.

    ``n_reassigned`` counts the rows whose most probable component changed in that iteration. One
    final scan computes it for all iterations, so no labels are stored between scans.
    """
    history = []
    with PointBlocks.of(rows, column, initial_model.d).cached() as blocks:
        blocks.run(
            em(
                Fit(initial_model),
                settings,
                on_iteration=lambda *step: history.append(step),
            )
        )
        models = [initial_model, *(fit.model for fit, _ in history)]
        reassigned_counts = blocks.sum(partial(_count_reassignments, models))[
            "n_reassigned"
        ]
    trace_rows = (
        {
            "iteration": fit.num_iterations,
            "log_likelihood": fit.log_likelihood,
            "expected_log_likelihood": moments.expected_log_likelihood(
                fit.model, settings.formulas
            ),
            "min_weight": fit.model.weights.min(),
            "n_reassigned": int(count),
        }
        for (fit, moments), count in zip(history, reassigned_counts)
    )
    return create_local_dataframe(rows.sparkSession, trace_rows, _TRACE_SCHEMA)
