"""Training tests on small tables: expected results, edge cases, invalid arguments and resuming."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force as brute
from tests.builders import (
    NAN,
    INVALID_VECTORS,
    TWO_COMPONENT_MODEL,
    SIX_POINTS,
    sample_points,
    to_reference_run,
    frame,
    to_reference_model,
    make_points_df,
)
from tests.compare import assert_rows_equal
from tiedmix import (
    ArgumentError,
    EmSettings,
    InvalidModelError,
    Mixture,
    TrainingError,
    em_step,
    fit_mixture,
    load_model,
    train,
    train_resumable,
)
from tiedmix.mixture import MODEL_SCHEMA
from tiedmix.operators.missing import impute_vectors, fit_with_missing
from tiedmix.operators.requests import resolve_output_path, run_requests
from tiedmix.operators.selection import cross_validate, rank_models, select_model
from tiedmix.operators.split_merge import split_merge_search
from tiedmix.operators.supervised import (
    classify,
    fit_classifier,
    initialize_from_memberships,
    with_labels,
)
from tiedmix.plans import blocks
from tiedmix.sources.models import model_to_dataframe
from tiedmix.sources.versions import Versions

# Weights, means, covariance, objective and iterations for SIX_POINTS, starting from
# TWO_COMPONENT_MODEL.
EXPECTED_FITS = {
    "standard": (
        [0.666664730, 0.333335270],
        [[0.499999209, 0.749996719], [3.499984154, 2.999993491]],
        [[0.250014264, 0.083338656], [0.083338656, 0.458333294]],
        -14.159414684,
        5,
    ),
    "literal": (
        [0.500383474, 0.499616526],
        [[1.482192446, 1.482896037], [1.517834889, 1.517130219]],
        [[2.249693999, 1.583034410], [1.583034410, 1.583040935]],
        -21.509433059,
        8,
    ),
}
EMPTY_COMPONENT_MODEL = Mixture([0.5, 0.5], [[0, 0], [1e4, 1e4]], np.eye(2))


@pytest.fixture(scope="module")
def six(spark):
    return make_points_df(spark, SIX_POINTS + INVALID_VECTORS)


@pytest.mark.parametrize("formulas", EXPECTED_FITS)
def test_train_matches_expected_fit(spark, six, out, formulas):
    model_df = train(
        spark,
        six,
        "points",
        model_to_dataframe(spark, TWO_COMPONENT_MODEL),
        out,
        2,
        formulas=formulas,
    )
    assert_rows_equal(model_df, [EXPECTED_FITS[formulas]])


@pytest.mark.parametrize(
    "partitions", [1, 9, 20], ids=["fetched", "merged", "merged twice"]
)
def test_result_does_not_depend_on_partitioning(six, monkeypatch, partitions):
    monkeypatch.setattr(blocks, "MAX_DIRECT_TASKS", 4)
    fit = fit_mixture(six.repartition(partitions), "points", TWO_COMPONENT_MODEL)
    assert_rows_equal(
        [(*to_reference_model(fit.model), *fit[1:3])], [EXPECTED_FITS["standard"]]
    )


def test_train_accepts_catalog_tables_and_integer_vectors(spark):
    make_points_df(spark, SIX_POINTS).select(
        col("points").cast("array<int>").alias("the.points")
    ).createOrReplaceTempView("six_points")
    model_to_dataframe(spark, TWO_COMPONENT_MODEL).withColumn(
        "note", lit("x")
    ).createOrReplaceTempView("pair")
    train(spark, "six_points", "the.points", "pair", "fitted_pair", 2, max_iterations=2)
    train(
        spark,
        "six_points",
        "the.points",
        "fitted_pair",
        "fitted_pair",
        2,
        max_iterations=3,
    )
    assert_rows_equal(spark.table("fitted_pair"), [(*EXPECTED_FITS["standard"][:4], 3)])


@pytest.mark.parametrize("formulas", EXPECTED_FITS)
def test_single_component_matches_sample_moments(six, formulas):
    result = em_step(
        six, "points", Mixture.around([[9, 9]]), EmSettings(formulas=formulas)
    )
    x = np.array(SIX_POINTS)
    assert_rows_equal(result, [([1.0], [x.mean(axis=0)], np.cov(x.T, ddof=0), 6)])


def test_train_initializes_from_data_without_initial_model(spark, out):
    true_model = Mixture(
        [0.5, 0.3, 0.2], [[0, 0], [0, 0.08], [800, 0]], np.diag([1e4, 1e-4])
    )
    train(
        spark,
        make_points_df(spark, [*sample_points(true_model, 900), *INVALID_VECTORS]),
        "points",
        None,
        out,
        3,
    )
    np.testing.assert_allclose(
        sorted(load_model(spark, out).weights), [0.2, 0.3, 0.5], atol=0.04
    )


@pytest.mark.parametrize(
    ("offsets", "start"),
    [
        pytest.param([[1e9, -1e9]], [[0, 0]], id="start far from the data"),
        pytest.param(
            [[1e9, 1e9], [1e9 + 3, 1e9]], [[1e9, 1e9], [1e9 + 2, 1e9]], id="offset"
        ),
        pytest.param(
            [[0, 0], [3, 0], [1e9, 1e9]], [[0, 0], [2, 0], [1e9, 1e9]], id="one remote"
        ),
    ],
)
def test_large_coordinates_avoid_catastrophic_cancellation(spark, offsets, start):
    x = sample_points(Mixture.around(offsets), 400)
    start = Mixture.around(start)
    fit = fit_mixture(make_points_df(spark, x), "points", start, EmSettings(4))
    assert_rows_equal(
        [to_reference_run(fit)],
        [brute.train(x, to_reference_model(start), 4)],
        tolerance=1e-4,
    )


@pytest.mark.parametrize(
    "second_dim", [lambda a: 0.1, lambda a: 1e6 / 3, lambda a: a, lambda a: 0.3 * a + 7]
)
@pytest.mark.parametrize("formulas", EXPECTED_FITS)
def test_redundant_dimension_requires_ridge_regularization(spark, second_dim, formulas):
    x = np.array(
        [[a, second_dim(a)] for a in sample_points(TWO_COMPONENT_MODEL, 50)[:, 0]]
    )
    df = make_points_df(spark, x)
    initial_model = Mixture.around(x[:2] + [[0, 0.5], [0, -0.25]])
    with pytest.raises(TrainingError, match="singular covariance"):
        fit_mixture(df, "points", initial_model, EmSettings(1, formulas=formulas))
    fit = fit_mixture(
        df, "points", initial_model, EmSettings(2, formulas=formulas, ridge=0.01)
    )
    expected = brute.train(
        x,
        to_reference_model(initial_model),
        2,
        literal=formulas == "literal",
        ridge=0.01,
    )
    assert_rows_equal([to_reference_run(fit)], [expected])


@pytest.mark.parametrize(
    ("change", "error", "message"),
    [
        ({"max_iterations": 0}, ArgumentError, "iteration cap"),
        ({"tolerance": 0.0}, ArgumentError, "tolerance"),
        ({"tolerance": NAN}, ArgumentError, "tolerance"),
        ({"formulas": "other"}, ArgumentError, "formulas"),
        ({"k": 0}, ArgumentError, "k must"),
        ({"k": 3}, InvalidModelError, "2 components"),
        ({"data_table": "absent"}, ArgumentError, "absent"),
        ({"column": "Points"}, ArgumentError, "Points"),
        ({"column": "pid"}, ArgumentError, "not an array of numbers"),
        ({"initial_model_table": "/absent/model"}, ArgumentError, "absent/model"),
        ({"output_table": None}, ArgumentError, "output table"),
        ({"output_table": ""}, ArgumentError, "output table"),
        ({"output_table": "null"}, ArgumentError, "output table"),
    ],
)
def test_train_rejects_invalid_arguments(spark, six, out, change, error, message):
    base_kwargs = {"data_table": six, "column": "points", "output_table": out, "k": 2}
    with pytest.raises(error, match=message):
        train(
            spark,
            **{
                **base_kwargs,
                "initial_model_table": model_to_dataframe(spark, TWO_COMPONENT_MODEL),
                **change,
            },
        )


def test_failed_training_reports_cause_and_preserves_existing_output(spark, six, out):
    train(spark, six, "points", model_to_dataframe(spark, TWO_COMPONENT_MODEL), out, 2)
    for df in (make_points_df(spark, INVALID_VECTORS), make_points_df(spark, [])):
        with pytest.raises(TrainingError, match="no usable rows"):
            train(
                spark,
                df,
                "points",
                model_to_dataframe(spark, TWO_COMPONENT_MODEL),
                out,
                2,
            )
    overflow_df = make_points_df(spark, [*SIX_POINTS, [1e200, 0.0]])
    with pytest.raises(TrainingError, match="overflow"):
        train(
            spark,
            overflow_df,
            "points",
            model_to_dataframe(spark, TWO_COMPONENT_MODEL),
            out,
            2,
        )
    with pytest.raises(TrainingError, match="empty component"):
        train(
            spark,
            six,
            "points",
            model_to_dataframe(spark, EMPTY_COMPONENT_MODEL),
            out,
            2,
        )
    assert_rows_equal(spark.read.parquet(out), [EXPECTED_FITS["standard"]])


def test_resume_recovers_from_partial_write(spark, six, out):
    train_resumable(six, "points", TWO_COMPONENT_MODEL, out, EmSettings(2))
    # Simulate the truncated file left by a crash while writing iteration 3.
    Path(out, "version=3").mkdir()
    Path(out, "version=3", "part-0.parquet").write_bytes(b"PAR1 cut off")
    fit = train_resumable(six, "points", TWO_COMPONENT_MODEL, out)
    assert_rows_equal(fit.to_frame(spark), [EXPECTED_FITS["standard"]])

    mtimes_before = {path: path.stat().st_mtime_ns for path in Path(out).rglob("*")}
    rerun_fit = train_resumable(six.limit(0), "points", TWO_COMPONENT_MODEL, out)
    assert rerun_fit.as_row() == fit.as_row()
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in Path(out).rglob("*")
    }


def test_resume_validates_checkpointed_model(spark, six, out):
    fit = train_resumable(six, "points", TWO_COMPONENT_MODEL, out, EmSettings(1))
    Versions(spark, out).write_row(2, {**fit.as_row(), "weight_vector": [0.9, 0.9]})
    with pytest.raises(InvalidModelError, match="bad_weights"):
        train_resumable(six, "points", TWO_COMPONENT_MODEL, out)


def test_resume_rejects_mismatched_initial_model_or_settings(six, out):
    train_resumable(six, "points", TWO_COMPONENT_MODEL, out, EmSettings(1))
    for initial_model, settings, message in [
        (Mixture.around(TWO_COMPONENT_MODEL.means), EmSettings(), "start"),
        (TWO_COMPONENT_MODEL, EmSettings(formulas="literal"), "formulas"),
        (None, EmSettings(ridge=0.1), "ridge"),
    ]:
        with pytest.raises(InvalidModelError, match=message):
            train_resumable(six, "points", initial_model, out, settings)


def test_run_requests_reports_statuses_and_writes_models(spark, six, out):
    models = {
        "pair": TWO_COMPONENT_MODEL.as_row(),
        "stranded": EMPTY_COMPONENT_MODEL.as_row(),
    }
    models["broken"] = {**TWO_COMPONENT_MODEL.as_row(), "weight_vector": None}
    catalog_df = frame(
        spark,
        [(n, *m.values()) for n, m in models.items()],
        f"model_name string, {MODEL_SCHEMA}",
    )
    cases = [
        ("bad_iterations", None, None, None, None, 0, 0, 0.0),
        ("bad_tolerance", None, None, None, None, 0, 1, NAN),
        ("bad_k", None, None, None, None, None, None, None),
        ("no_table", "SIX", None, None, None, 2, None, None),
        ("no_model", "six", None, None, None, 2, None, None),
        ("no_column", "six", "pid", "pair", None, 2, None, None),
        ("bad_output", "six", "points", "broken", "null", 2, None, None),
        ("bad_model", "six", "points", "broken", "a", 2, None, None),
        ("bad_model", "six", "points", "pair", "a", 3, None, None),
        ("trained", "six", "points", "pair", "shared", 2, 1, None),
        ("trained", "six", "points", "pair", "shared", 2, None, None),
        ("failed", "six", "points", "stranded", "shared", 2, None, None),
        ("trained", "six", "points", "pair", "../escape", 2, None, None),
    ]
    requests_df = frame(
        spark,
        reversed([(request_id, *case[1:]) for request_id, case in enumerate(cases)]),
        "request_id bigint, data_table string, data_col_name string, initial_model string, "
        "output_model_table string, k int, max_num_iterations int, tolerance double",
    )
    models_dir = f"{out}/models"
    report = sorted(
        run_requests(requests_df, {"six": six}, catalog_df, models_dir).collect()
    )
    assert [row.status for row in report] == [case[0] for case in cases]
    assert all((row.n_rows == 6) == (row.status == "trained") for row in report)
    assert (
        len(list(Path(out).iterdir())) == 1
        and len(list(Path(models_dir).iterdir())) == 2
    )
    for name in ("shared", "../escape"):
        assert_rows_equal(
            spark.read.parquet(resolve_output_path(models_dir, name)),
            [EXPECTED_FITS["standard"]],
        )


def test_model_selection_excludes_failed_fits_and_breaks_ties_by_name(six, out):
    model_batches = [
        {"b": TWO_COMPONENT_MODEL, "stranded": EMPTY_COMPONENT_MODEL},
        {"a": TWO_COMPONENT_MODEL},
    ]
    report_df = select_model(six, "points", 2, model_batches, out)
    assert_rows_equal(
        report_df.select("model_name", "is_best"), [("a", True), ("b", False)]
    )
    ranking_df = rank_models(six.repartition(40), "points", 2, model_batches).select(
        "model_name", "fit_rank"
    )
    assert_rows_equal(ranking_df, [("a", 1), ("b", 1), ("stranded", 3)])
    assert_rows_equal(
        rank_models(six.limit(0), "points", 2, model_batches[1:]), [("a", 2, 0, 0.0, 1)]
    )


def test_cross_validation_handles_negative_keys_and_empty_fold(spark):
    df = make_points_df(spark, sample_points(TWO_COMPONENT_MODEL, 60)).withColumn(
        "key", -(col("pid") % 2)
    )
    report = sorted(
        cross_validate(
            df, "points", "key", TWO_COMPONENT_MODEL, 3, EmSettings(2)
        ).collect()
    )
    assert [row[:3] for row in report] == [(0, 30, 30), (1, 60, 0), (2, 30, 30)]
    assert [row.test_log_density is None for row in report] == [False, True, False]


def test_imputation_and_fit_match_reference_with_many_missing_values(spark):
    model = Mixture(
        [0.6, 0.4], [[0, 0, 0, 0], [3, 1, -2, 2]], 0.5 + np.diag([1, 2, 0.5, 1])
    )
    x = sample_points(model, 300)
    x[np.random.default_rng(1).random(x.shape) < 0.4] = NAN
    df = make_points_df(spark, [*x, None, [1.0]])
    has_observed = np.isfinite(x).any(axis=1)
    assert not has_observed.all()

    z, conditional_means, _, _ = brute.run_e_step_with_missing(
        x, to_reference_model(model)
    )
    imputed_df = impute_vectors(df, "points", model).select("pid", "points")
    assert_rows_equal(
        imputed_df, enumerate(np.einsum("nk,kna->na", z, conditional_means))
    )
    fit = fit_with_missing(df, "points", model, EmSettings(3))
    assert_rows_equal(
        [to_reference_run(fit)],
        [brute.train_with_missing(x[has_observed], to_reference_model(model), 3)],
    )


def test_classifier_preserves_label_type(spark):
    labelled_points = zip(
        ["low"] * 4 + ["high"] * 2 + [None], [*SIX_POINTS, [50.0, 50.0]]
    )
    df = frame(spark, labelled_points, "kind string, points array<double>")
    model, labels = fit_classifier(df, "points", "kind", 2)
    model_df = with_labels(model_to_dataframe(spark, model), labels)
    result = classify(
        make_points_df(spark, [[0.0, 0.5], [5.0, 4.0], None]),
        "points",
        model_df,
        "kind",
    )
    assert_rows_equal(
        result.select("pid", "kind"), [(0, "low"), (1, "high"), (2, None)]
    )
    with pytest.raises(TrainingError, match="no usable rows"):
        fit_classifier(df.where("kind IS NULL"), "points", "kind", 2)


def test_initialize_from_memberships_normalizes_and_skips_invalid_rows(spark):
    z = np.array([[2, 0], [1, 0], [3, 1], [1, 1], [0, 5], [1, 9]], float)
    invalid_rows = [
        ([9.0, 9.0], memberships)
        for memberships in ([0.0, 0.0], [-1.0, 2.0], *INVALID_VECTORS)
    ]
    invalid_rows += [
        ([9.0], [1.0, 1.0, 1.0]),
        *((vector, [1.0, 0.0]) for vector in INVALID_VECTORS),
    ]
    df = frame(
        spark, [*zip(SIX_POINTS, z), *invalid_rows], "x array<double>, z array<double>"
    )
    expected = brute.run_m_step(np.array(SIX_POINTS), z / z.sum(axis=1, keepdims=True))
    assert_rows_equal(
        [to_reference_model(initialize_from_memberships(df, "x", "z", 2, 2))],
        [expected],
    )


@pytest.mark.parametrize(
    "start",
    [
        pytest.param([[0, 0], [10, 5]], id="too few"),
        pytest.param(
            [[-0.1, 0], [0.1, 0], [10, 0], [10, 10], [10, 10.1]], id="too many"
        ),
        pytest.param([[-0.1, 0], [0.1, 0], [10, 5]], id="misplaced"),
        pytest.param([[0, 0], [10, 5], [1e4, 1e4]], id="one empty"),
    ],
)
def test_split_merge_recovers_true_clusters(spark, start):
    true_model = Mixture.around([[0, 0], [10, 0], [10, 10]])
    df = make_points_df(spark, [*sample_points(true_model, 900), *INVALID_VECTORS])
    fitted_model = split_merge_search(df, "points", Mixture.around(start))[-1].fit.model
    held_out = sample_points(true_model, 2000, seed=1)
    log_ratio = brute.log_density(
        held_out, to_reference_model(true_model)
    ) - brute.log_density(held_out, to_reference_model(fitted_model))
    assert fitted_model.k == 3 and log_ratio.mean() < 0.03


@pytest.mark.parametrize(
    "centres",
    [
        [[15 * a, 15 * b] for a in range(3) for b in range(3)],
        [[n * n % 11 * 12, n * 13] for n in range(9)],
    ],
    ids=["grid", "scattered"],
)
def test_split_merge_grows_from_two_to_nine_components(spark, centres):
    true_model = Mixture.around(centres)
    df = make_points_df(spark, sample_points(true_model, 1800))
    fitted_model = split_merge_search(df, "points", Mixture.around(centres[:2]))[
        -1
    ].fit.model
    assert (
        fitted_model.k == 9
        and brute.squared_euclidean(true_model.means, fitted_model.means)
        .min(axis=1)
        .max()
        < 0.2
    )
