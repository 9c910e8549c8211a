"""Training entry points that validate arguments, run EM and save the result."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiedmix.errors import ArgumentError, InvalidModelError
from tiedmix.functions.matrices import array_literal
from tiedmix.functions.vectors import is_valid_vector
from tiedmix.mixture import MODEL_SCHEMA, Formulas, Mixture
from tiedmix.operators.em import (
    DEFAULT_ITERATIONS,
    DEFAULT_TOLERANCE,
    EmSettings,
    Fit,
    em,
    fit_mixture,
    likelihood_sums,
)
from tiedmix.operators.initialize import fit_from_scratch, start_from_points
from tiedmix.plans.blocks import PointBlocks
from tiedmix.plans.frames import create_local_dataframe
from tiedmix.sources.models import load_model, replace_model, save_model
from tiedmix.sources.tables import (
    Table,
    validate_output_path,
    read_table,
    resolve_vector_column,
)
from tiedmix.sources.text import load_text
from tiedmix.sources.versions import Versions


def train(
    spark: SparkSession,
    data_table: Table,
    column: str,
    initial_model_table: Table | None,
    output_table: str,
    k: int,
    max_iterations: int | None = None,
    tolerance: float | None = None,
    *,
    formulas: Formulas = Formulas.STANDARD,
    ridge: float = 0.0,
) -> DataFrame:
    """Fit a ``k``-component mixture to a vector column, save it and return the saved row.

    ``initial_model_table`` must contain exactly one valid model with ``k`` components; pass None to
    initialize from the data. Vectors with non-finite elements or the wrong dimension are skipped.
    ``output_table`` is overwritten only after training succeeds. It contains ``weight_vector``,
    ``mean_matrix``, ``covariance_matrix``, ``log_likelihood`` and ``num_iterations``, and can be
    reused as an initial model table. The stopping criteria default to 20 iterations and a
    tolerance of 0.01.
    """
    settings = EmSettings(
        DEFAULT_ITERATIONS if max_iterations is None else max_iterations,
        DEFAULT_TOLERANCE if tolerance is None else tolerance,
        formulas,
        ridge,
    )
    if k is None or k < 1:
        raise ArgumentError(f"k must be at least 1, not {k}")
    df = read_table(spark, data_table)
    vector_col = resolve_vector_column(df, column)
    validate_output_path(spark, output_table, df)
    if initial_model_table is None:
        fit = fit_from_scratch(df, vector_col, k, settings)
    else:
        initial_model = load_model(spark, initial_model_table)
        if initial_model.k != k:
            raise InvalidModelError(
                f"k is {k}, but the initial model has {initial_model.k} components"
            )
        fit = fit_mixture(df, vector_col, initial_model, settings)
    return replace_model(fit.to_frame(spark), output_table)


def train_from_text(
    spark: SparkSession,
    files: str | DataFrame,
    folder: str,
    k: int,
    settings: EmSettings = EmSettings(),
    *,
    d: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Load text files, fit a mixture with k-means++ initialization and save it.

    Overwrites the tables ``points``, ``quarantine``, ``initial_model`` and ``model`` in ``folder``.
    Returns the saved model with ``n_rows`` and the ``seed_matrix`` used for initialization.
    """
    points_df = load_text(spark, files, f"{folder}/points", f"{folder}/quarantine")
    init_result = start_from_points(points_df, "points", k, d=d, seed=seed)
    save_model(spark, init_result.model, f"{folder}/initial_model")
    fit = fit_mixture(points_df, "points", init_result.model, settings)
    return replace_model(fit.to_frame(spark), f"{folder}/model").withColumns(
        {
            "n_rows": lit(fit.n_rows).cast("bigint"),
            "seed_matrix": array_literal(init_result.seeds),
        }
    )


def train_resumable(
    df: DataFrame,
    column: str | Column,
    start: Mixture | None,
    progress_folder: str,
    settings: EmSettings = EmSettings(),
) -> Fit:
    """Train with a checkpoint after every iteration, resuming from the latest one if present.

    The iteration limit applies across runs, and the result equals that of an uninterrupted run. A
    completed run is returned without reading any points. Only the first run requires ``start``;
    resuming with a different initial model, formulas or ridge raises an error.
    """
    checkpoint_table = Versions(df.sparkSession, progress_folder)
    checkpoint = checkpoint_table.read_row()
    if checkpoint is None and start is None:
        raise ArgumentError(
            f"{progress_folder!r} holds no run to continue, and no start is given"
        )
    fit = Fit(start)
    if checkpoint:
        fit = Fit(
            Mixture.from_row(checkpoint),
            *(checkpoint[name] for name in Fit._fields[1:]),
        )
    run_config = {
        "start": start.digest if start else checkpoint.get("start"),
        "formulas": Formulas(settings.formulas).value,
        "ridge": float(settings.ridge),
    }
    if checkpoint and (
        changed := [
            name for name in run_config if checkpoint.get(name) != run_config[name]
        ]
    ):
        raise InvalidModelError(
            f"{progress_folder!r} holds another run: it differs in {changed}"
        )
    if fit.finished(settings):
        return fit

    def save_checkpoint(current_fit: Fit, _):
        checkpoint_table.write_row(
            current_fit.num_iterations, current_fit.as_row() | run_config
        )

    with PointBlocks.of(df, column, fit.model.d).cached() as blocks:
        return blocks.run(em(fit, settings, on_iteration=save_checkpoint))


def train_on_sample(
    df: DataFrame,
    column: str,
    start: Mixture,
    settings: EmSettings = EmSettings(),
    fraction: float = 0.1,
    min_rows: int = 5000,
    seed: int = 0,
) -> DataFrame:
    """Train on a random ``fraction`` of the rows, then evaluate the fit on the full dataset.

    The fraction is increased if needed to sample about ``min_rows`` rows. Returns a single row with
    the model, ``n_rows``, ``n_sampled`` and the ``mean_log_density`` over all rows.
    """
    valid_df = df.select(column).where(is_valid_vector(column, start.d))
    n_rows = valid_df.count()
    sample_fraction = min(1.0, max(fraction, min_rows / max(n_rows, 1)))
    fit = fit_mixture(
        valid_df.sample(fraction=sample_fraction, seed=seed), column, start, settings
    )
    totals = PointBlocks.of(df, column, start.d).sum(
        partial(likelihood_sums, fit.model)
    )
    row = {
        **fit.model.as_row(),
        "n_rows": n_rows,
        "n_sampled": fit.n_rows,
        "mean_log_density": totals["log_likelihood"] / n_rows,
    }
    schema = f"{MODEL_SCHEMA}, n_rows bigint, n_sampled bigint, mean_log_density double"
    return create_local_dataframe(df.sparkSession, [row], schema)
