"""Tests for scoring, aggregates and reports on small tables, using the Python and SQL APIs."""

from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import brute_force as brute
from tests.builders import (
    INVALID_VECTORS,
    TWO_COMPONENT_MODEL,
    SIX_POINTS,
    sample_points,
    frame,
    to_reference_model,
    make_points_df,
)
from tests.compare import assert_rows_equal
from tiedmix import (
    EmSettings,
    InvalidModelError,
    Mixture,
    em_step,
    register_functions,
    register_mixture,
    with_scores,
)
from tiedmix.functions.centroids import closest_centroid
from tiedmix.functions.dates import utc_day, utc_hour, utc_week
from tiedmix.functions.gaussian import memberships
from tiedmix.mixture import MODEL_SCHEMA
from tiedmix.operators import aggregates, reports
from tiedmix.operators.scoring import score_by_chosen_model
from tiedmix.sources import models

# Expected component 0 memberships for SIX_POINTS under TWO_COMPONENT_MODEL.
FIRST_COMPONENT_MEMBERSHIPS = {
    "standard": [
        0.997502975,
        0.994135826,
        0.968284684,
        0.497538771,
        0.013445696,
        0.005750496,
    ],
    "literal": [
        0.823879686,
        0.763403140,
        0.632476811,
        0.257855837,
        0.026596994,
        0.013199542,
    ],
}
THREE_COMPONENT_MODEL = Mixture.around([[9, 9], [-1, 0], [1, 0]])


@pytest.fixture(scope="module")
def six(spark):
    register_functions(spark)
    return make_points_df(spark, SIX_POINTS + INVALID_VECTORS)


def make_catalog_df(spark, **models_by_name):
    rows = [(name, *model.as_row().values()) for name, model in models_by_name.items()]
    return frame(spark, rows, f"model_name string, {MODEL_SCHEMA}")


@pytest.mark.parametrize("formulas", FIRST_COMPONENT_MEMBERSHIPS)
def test_memberships_match_known_values(spark, six, formulas):
    register_mixture(spark, TWO_COMPONENT_MODEL, formulas=formulas)
    function_name = "gmm_e_step_literal" if formulas == "literal" else "gmm_e_step"
    model_sql = "array(0.7, 0.3), array(array(0, 0), array(3, 3)), array(array(2, .5), array(.5, 1))"
    expected = [[prob, 1 - prob] for prob in FIRST_COMPONENT_MEMBERSHIPS[formulas]] + [
        None
    ] * len(INVALID_VECTORS)
    for memberships_col in (
        memberships("points", TWO_COMPONENT_MODEL, formulas),
        expr("gmm_memberships(points)"),
        expr(f"{function_name}(points, {model_sql})"),
    ):
        assert_rows_equal(
            six.select("pid", memberships_col), enumerate(expected), tolerance=1e-6
        )


def test_sql_e_step_supports_per_row_models(spark, six):
    assigned_df = six.withColumn(
        "model_name", expr("if(pid IN (1, 2, 4), 'triple', 'pair')")
    )
    joined_df = assigned_df.join(
        make_catalog_df(spark, pair=TWO_COMPONENT_MODEL, triple=THREE_COMPONENT_MODEL),
        "model_name",
    ).coalesce(1)
    memberships_col = expr(
        "gmm_e_step(points, weight_vector, mean_matrix, covariance_matrix)"
    )
    expected = [
        (
            pid,
            brute.memberships(
                np.array([x]),
                to_reference_model(
                    THREE_COMPONENT_MODEL if pid in (1, 2, 4) else TWO_COMPONENT_MODEL
                ),
            )[0],
        )
        for pid, x in enumerate(SIX_POINTS)
    ]
    assert_rows_equal(joined_df.select("pid", memberships_col).dropna(), expected)


def test_ties_resolve_to_lowest_index(spark, six):
    scored_df = with_scores(
        make_points_df(spark, [[0.0, 0.5], None]),
        "points",
        THREE_COMPONENT_MODEL,
        ["component"],
    )
    sql_centroid_col = expr(
        "closest_centroid(array(array(9, 9), array(-1, 0), array(1, 0)), points)"
    )
    result_df = scored_df.select(
        "component",
        closest_centroid("points", THREE_COMPONENT_MODEL.means),
        sql_centroid_col,
    )
    assert_rows_equal(result_df, [(1, (1, 1.25), 1), (None, None, None)])


def test_handles_table_with_no_valid_rows(spark):
    invalid_df = make_points_df(spark, INVALID_VECTORS)
    scored_df = with_scores(
        invalid_df,
        "points",
        TWO_COMPONENT_MODEL,
        ["component", "memberships", "distance"],
    )
    assert_rows_equal(
        scored_df.drop("pid", "points"), [[None] * 3] * len(INVALID_VECTORS)
    )
    expected_profile = [(c, 0.0, 0, 0, None, None) for c in range(2)]
    assert_rows_equal(
        reports.profile_components(invalid_df, "points", TWO_COMPONENT_MODEL),
        expected_profile,
    )
    assert_rows_equal(
        reports.compute_component_overlap(invalid_df, "points", TWO_COMPONENT_MODEL),
        [(0, 1, 0.0, None)],
    )
    assert_rows_equal(
        aggregates.log_likelihood(invalid_df, "points", "points", TWO_COMPONENT_MODEL),
        [(0, 0.0, 0.0)],
    )
    assert reports.compute_label_agreement(
        invalid_df, "points", TWO_COMPONENT_MODEL, "pid"
    ).isEmpty()
    assert reports.find_exemplars(
        invalid_df, "points", TWO_COMPONENT_MODEL, "pid", 3
    ).isEmpty()


@pytest.mark.parametrize(
    "numbers_per_scan", [1, 1000], ids=["joined", "sent with the tasks"]
)
def test_score_by_chosen_model(spark, six, monkeypatch, numbers_per_scan):
    monkeypatch.setattr(models, "NUMBERS_PER_SCAN", numbers_per_scan)
    catalog_df = make_catalog_df(
        spark,
        pair=TWO_COMPONENT_MODEL,
        triple=THREE_COMPONENT_MODEL,
        narrow=Mixture.around([[0]]),
    )
    assignments = [
        (0, "triple"),
        (1, "Triple"),
        (2, "narrow"),
        (3, None),
        (6, "triple"),
    ]
    assignments = frame(spark, assignments, "pid bigint, model_name string")
    points_df = six.where("pid < 8")
    result_df = score_by_chosen_model(
        points_df, "points", 2, "pid", assignments, catalog_df, "pair"
    )
    expected = [(6, "triple", None, None), (7, "pair", None, None)]
    for pid, x in enumerate(SIX_POINTS):
        log_joint = brute.log_joint(
            np.array([x]),
            to_reference_model(TWO_COMPONENT_MODEL if pid else THREE_COMPONENT_MODEL),
        )[0]
        model_name = "pair" if pid else "triple"
        expected.append(
            (pid, model_name, log_joint.argmax(), np.logaddexp.reduce(log_joint))
        )
    assert_rows_equal(result_df.drop("points"), expected)
    with pytest.raises(InvalidModelError, match="narrow"):
        score_by_chosen_model(
            six, "points", 2, "pid", assignments, catalog_df, "narrow"
        )


@pytest.mark.parametrize("formulas", FIRST_COMPONENT_MEMBERSHIPS)
def test_grouped_aggregates_use_memberships_without_normalizing(spark, formulas):
    is_literal = formulas == "literal"
    rng = np.random.default_rng(0)
    groups = {
        key: (sample_points(TWO_COMPONENT_MODEL, 40, seed), rng.uniform(-1, 3, (40, 2)))
        for seed, key in enumerate([7, None])
    }
    rows = [(key, *row) for key, group in groups.items() for row in zip(*group)]
    rows += [(7, v, [1.0, 0.0]) for v in INVALID_VECTORS] + [
        (8, [1.0, 0.0], v) for v in INVALID_VECTORS
    ]
    rows = frame(spark, rows, "site int, x array<double>, z array<double>")

    expected_steps = []
    expected_means = []
    expected_covariances = []
    for key, (x, z) in groups.items():
        weights, means = z.mean(axis=0), z.T @ x / z.sum(axis=0)[:, None]
        residual_weights = z / (2 * TWO_COMPONENT_MODEL.weights) if is_literal else z
        residuals = x[:, None] - TWO_COMPONENT_MODEL.means
        covariance = (
            np.einsum("nk,nka,nkb->ab", residual_weights, residuals, residuals) / 40
        )
        log_likelihood = (
            z * brute.log_joint(x, to_reference_model(TWO_COMPONENT_MODEL), is_literal)
        ).sum()
        expected_steps.append((key, (40, weights, means), covariance, log_likelihood))
        expected_means += [
            (key, c, dim, weights[c], mean, 40)
            for (c, dim), mean in np.ndenumerate(means)
        ]
        expected_covariances += [
            (key, *index, value, 40) for index, value in np.ndenumerate(covariance)
        ]

    assert_rows_equal(
        aggregates.update_weight(rows, "x", "z", 2, 2, ["site"]), expected_means
    )
    covariance_df = aggregates.update_covariance(
        rows, "x", "z", TWO_COMPONENT_MODEL, formulas, "site"
    )
    assert_rows_equal(covariance_df, expected_covariances)
    likelihood_df = aggregates.log_likelihood(
        rows, "x", "z", TWO_COMPONENT_MODEL, formulas, ["site"]
    )
    assert_rows_equal(
        likelihood_df.select("site", "expected_log_likelihood"),
        [(s[0], s[3]) for s in expected_steps],
    )

    register_mixture(spark, TWO_COMPONENT_MODEL, "pair", formulas, key_type="int")
    query = """
        SELECT group_key, pair_update_weight(term, value), pair_update_covariance(term, value),
               pair_log_likelihood(term, value)
        FROM pair_terms(TABLE(SELECT site, x, z FROM {rows})) GROUP BY group_key"""
    assert_rows_equal(spark.sql(query, rows=rows), expected_steps)


@pytest.mark.parametrize(
    ("formulas", "objective"), [("standard", -16.842554796), ("literal", -17.612761733)]
)
def test_individual_updates_match_one_em_iteration(six, formulas, objective):
    memberships_df = six.withColumn(
        "z", memberships("points", TWO_COMPONENT_MODEL, formulas)
    )
    weight_rows = sorted(
        aggregates.update_weight(memberships_df, "points", "z", 2, 2).collect()
    )
    weights = [row.weight for row in weight_rows if row.dim == 0]
    means = np.reshape([row.mean for row in weight_rows], (2, 2))
    intermediate_model = Mixture(weights, means, TWO_COMPONENT_MODEL.covariance)
    cells = sorted(
        aggregates.update_covariance(
            memberships_df, "points", "z", intermediate_model, formulas
        ).collect()
    )
    model = Mixture(
        weights, means, np.reshape([cell.covariance for cell in cells], (2, 2))
    )

    assert_rows_equal(
        em_step(six, "points", TWO_COMPONENT_MODEL, EmSettings(formulas=formulas)),
        [(*to_reference_model(model), 6)],
    )
    likelihood_row = aggregates.log_likelihood(
        memberships_df, "points", "z", model, formulas
    ).first()
    assert likelihood_row.expected_log_likelihood == pytest.approx(objective, abs=1e-8)


def test_label_agreement_is_invariant_to_relabeling(six):
    for label_sql, expected_metrics in (
        ("if(pid < 3, 9, -4)", (1.0, 1.0)),
        ("5", (1.0, 0.0)),
    ):
        agreement_df = reports.compute_label_agreement(
            six.withColumn("l", expr(label_sql)), "points", TWO_COMPONENT_MODEL, "l"
        )
        assert_rows_equal(
            agreement_df.select("purity", "adjusted_rand").distinct(),
            [expected_metrics],
        )
    assert (
        reports.compute_label_agreement(
            six.limit(1), "points", TWO_COMPONENT_MODEL, "pid"
        )
        .first()
        .adjusted_rand
        == 1
    )


def test_utc_truncation_ignores_session_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamps = [
        datetime(2025, 3, 9, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    df = frame(
        non_utc_session,
        [[ts.replace(tzinfo=timezone.utc)] for ts in timestamps],
        "at timestamp",
    )
    assert_rows_equal(
        df.select(utc_hour("at"), utc_day("at"), utc_week("at")),
        [
            (datetime(2025, 3, 9, 23), date(2025, 3, 9), date(2025, 3, 3)),
            (datetime(1969, 12, 31, 23), date(1969, 12, 31), date(1969, 12, 29)),
        ],
    )
