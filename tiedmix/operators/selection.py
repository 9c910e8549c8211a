"""Model selection. Candidates share scans, so each additional one adds little cost."""

from collections.abc import Iterable, Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from tiedmix.mixture import Mixture
from tiedmix.operators.em import EmSettings, Fit, em, likelihood_sums
from tiedmix.plans.blocks import PointBlocks, own_tag, raise_if_error
from tiedmix.plans.frames import create_local_dataframe
from tiedmix.sources.models import replace_model

ModelPages = Iterable[Mapping[str, Mixture]]
"""Bounded batches of models keyed by name, as yielded by `iter_valid_model_batches`."""

_CANDIDATE_SCHEMA = (
    "model_name string, k int, num_iterations int, log_likelihood double, min_weight double, "
    "aic double, bic double, is_best boolean"
)
_FOLD_SCHEMA = (
    "fold int, n_train bigint, n_test bigint, num_iterations int, train_log_density double, "
    "test_log_density double"
)
_RANKING_SCHEMA = (
    "model_name string, k int, n_rows bigint, log_likelihood double, fit_rank int"
)


def fit_candidates(
    df: DataFrame,
    column: str | Column,
    d: int,
    initial_models: ModelPages,
    settings: EmSettings = EmSettings(),
) -> dict[str, Fit]:
    """Train from each initial model. Runs stop independently, and failed fits are omitted."""
    outcomes = {}
    with PointBlocks.of(df, column, d).cached() as blocks:
        for batch in initial_models:
            runs = {
                name: em(Fit(initial_model), settings)
                for name, initial_model in batch.items()
            }
            outcomes |= blocks.run_each(runs)
    return {name: fit for name, fit in outcomes.items() if isinstance(fit, Fit)}


def lowest_bic(fits: Mapping[str, Fit]) -> str | None:
    """Return the name of the fit with the lowest BIC, breaking ties by smaller ``k``, then name."""
    return min(
        fits, key=lambda name: (fits[name].bic, fits[name].model.k, name), default=None
    )


def likeliest(fits: Mapping[str, Fit], margin: float = 0.1) -> str | None:
    """Return the first name, in sort order, within ``margin`` of the highest log-likelihood.

    Runs that reach the same optimum differ by numerical noise; the margin keeps the choice stable.
    """
    max_log_likelihood = max((fit.log_likelihood for fit in fits.values()), default=0.0)
    near_best = (
        name
        for name, fit in fits.items()
        if max_log_likelihood - fit.log_likelihood <= margin
    )
    return min(near_best, default=None)


def select_model(
    df: DataFrame,
    column: str | Column,
    d: int,
    initial_models: ModelPages,
    output_table: str,
    selector=lowest_bic,
    settings: EmSettings = EmSettings(),
) -> DataFrame:
    """Train from each initial model, save the fit chosen by ``selector``, and report on all fits."""
    spark = df.sparkSession
    fits = fit_candidates(df, column, d, initial_models, settings)
    best_name = selector(fits)
    if best_name is not None:
        replace_model(fits[best_name].to_frame(spark), output_table)
    report_rows = (
        {
            "model_name": name,
            "k": fit.model.k,
            "num_iterations": fit.num_iterations,
            "log_likelihood": fit.log_likelihood,
            "min_weight": fit.model.weights.min(),
            "aic": fit.aic,
            "bic": fit.bic,
            "is_best": name == best_name,
        }
        for name, fit in fits.items()
    )
    return create_local_dataframe(spark, report_rows, _CANDIDATE_SCHEMA)


def cross_validate(
    df: DataFrame,
    column: str | Column,
    key: str | Column,
    initial_model: Mixture,
    n_folds: int = 5,
    settings: EmSettings = EmSettings(),
) -> DataFrame:
    """Run k-fold cross-validation and return the mean train and test log-density per fold.

    A row's fold is its integer ``key`` modulo ``n_folds``, so rows with the same key share a fold.
    """
    settings.require_standard("cross-validation")
    fold_col = pmod(key, lit(n_folds))
    with PointBlocks.of(df, column, initial_model.d, tag=fold_col).cached() as blocks:
        runs = {fold: em(Fit(initial_model), settings) for fold in range(n_folds)}
        outcomes = blocks.run_each(
            runs, route=lambda fold: set(range(n_folds)) - {fold}
        )
        fits = {fold: raise_if_error(outcome) for fold, outcome in outcomes.items()}
        test_kernels = {
            fold: partial(likelihood_sums, fit.model) for fold, fit in fits.items()
        }
        test_sums_by_fold = blocks.sum_each(test_kernels, own_tag)
    report_rows = []
    for fold, fit in fits.items():
        test_sums = test_sums_by_fold.get(fold)
        report_rows.append(
            {
                "fold": fold,
                "n_train": fit.n_rows,
                "n_test": int(test_sums["n_rows"]) if test_sums else 0,
                "num_iterations": fit.num_iterations,
                "train_log_density": fit.log_likelihood / fit.n_rows,
                "test_log_density": (
                    test_sums["log_likelihood"] / test_sums["n_rows"]
                    if test_sums
                    else None
                ),
            }
        )
    return create_local_dataframe(df.sparkSession, report_rows, _FOLD_SCHEMA)


def rank_models(
    df: DataFrame, column: str | Column, d: int, models: ModelPages
) -> DataFrame:
    """Rank models by their log-likelihood on ``df``, without training. Ties share a rank."""
    blocks = PointBlocks.of(df, column, d)
    # Deduplicate by digest so floating-point summation order cannot rank identical models apart.
    sums_by_digest, report_rows = {}, []
    for batch in models:
        new_models = {
            model.digest: model
            for model in batch.values()
            if model.digest not in sums_by_digest
        }
        sums_by_digest |= blocks.sum_each(
            {
                digest: partial(likelihood_sums, model)
                for digest, model in new_models.items()
            }
        )
        for name, model in batch.items():
            totals = sums_by_digest.get(
                model.digest, {"n_rows": 0, "log_likelihood": 0.0}
            )
            report_rows.append(
                {
                    "model_name": name,
                    "k": model.k,
                    "n_rows": int(totals["n_rows"]),
                    "log_likelihood": float(totals["log_likelihood"]),
                }
            )
    losses = np.sort([-row["log_likelihood"] for row in report_rows])
    for row in report_rows:
        row["fit_rank"] = 1 + int(losses.searchsorted(-row["log_likelihood"]))
    return create_local_dataframe(df.sparkSession, report_rows, _RANKING_SCHEMA)
