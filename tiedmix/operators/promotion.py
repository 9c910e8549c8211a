"""Model promotion: replace the serving model only if a candidate scores better on held-out data."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tiedmix.errors import TrainingError
from tiedmix.functions.vectors import is_valid_vector
from tiedmix.operators.em import EmSettings, fit_mixture, likelihood_sums
from tiedmix.plans.blocks import PointBlocks
from tiedmix.sources.models import load_model, replace_model

_log = logging.getLogger(__name__)


class PromotionResult(NamedTuple):
    """Row counts, mean held-out log-densities (None if unavailable) and the promotion decision."""

    n_train: int
    n_test: int
    old_log_density: float | None
    new_log_density: float | None
    promoted: bool


def promote_if_better(
    train_df: DataFrame,
    test_df: DataFrame,
    column: str | Column,
    serving_table: str,
    settings: EmSettings = EmSettings(),
) -> PromotionResult:
    """Retrain the serving model, and promote the result if it fits ``test_df`` strictly better.

    The table is unchanged if the candidate fails to train, cannot be evaluated or is no better.
    """
    spark = train_df.sparkSession
    serving_model = load_model(spark, serving_table)
    models = {"old": serving_model}
    try:
        candidate = fit_mixture(train_df, column, serving_model, settings)
        models["new"], n_train = candidate.model, candidate.n_rows
    except TrainingError as error:
        _log.warning("keeping the served model, because training failed: %s", error)
        n_train = train_df.where(is_valid_vector(column, serving_model.d)).count()

    kernels = {name: partial(likelihood_sums, model) for name, model in models.items()}
    totals = PointBlocks.of(test_df, column, serving_model.d).sum_each(kernels)
    scores = {
        name: float(sums["log_likelihood"] / sums["n_rows"])
        for name, sums in totals.items()
    }
    if promoted := "new" in scores and scores["new"] > scores["old"]:
        replace_model(candidate.to_frame(spark), serving_table)
    n_test = int(totals["old"]["n_rows"]) if totals else 0
    return PromotionResult(
        n_train, n_test, scores.get("old"), scores.get("new"), promoted
    )
