"""Tests for incrementally updated tables: scores, daily statistics and weekly models."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest

from tests import brute_force as brute
from tests.builders import TWO_COMPONENT_MODEL, sample_points, frame, to_reference_model
from tests.compare import assert_rows_equal
from tiedmix import ArgumentError, EmSettings
from tiedmix.operators.daily_statistics import DailyStatistics
from tiedmix.operators.scored_table import ScoredTable
from tiedmix.operators.weekly import retrain_weekly

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
LOW = [0.0, 0.0]
HIGH = [3.0, 3.0]
FAR = [-9.0, 0.0]
POINTS_SCHEMA = "pid long, points array<double>, received_at timestamp"
CHANGES_SCHEMA = "change_id long, pid long, points array<double>, withdrawn boolean, changed_at timestamp"


def day(number: float) -> datetime:
    return MONDAY + timedelta(days=float(number))


def get_file_mtimes(directory: str) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def expected_score_row(pid, vector, change_id):
    if vector is None:
        return pid, None, None, change_id
    log_joint = brute.log_joint(
        np.array([vector]), to_reference_model(TWO_COMPONENT_MODEL)
    )[0]
    return pid, log_joint.argmax(), np.logaddexp.reduce(log_joint), change_id


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_applying_changes_is_order_independent_and_idempotent(spark, out, order):
    points = [(1, LOW, day(0)), (1, FAR, day(1)), (2, None, day(0)), (2, FAR, day(0))]
    points += [(2, HIGH, day(0)), (3, LOW, day(99)), (4, LOW, day(0)), (5, LOW, day(0))]
    batches = [
        [
            (1, 3, HIGH, None, day(1)),
            (2, 4, None, True, day(5)),
            (3, 5, None, True, day(1)),
        ],
        [
            (4, 3, None, False, day(1)),
            (5, 4, HIGH, False, day(4)),
            (6, 5, FAR, None, day(2)),
        ],
    ]
    batches[1] += [(7, 6, HIGH, False, day(1))] * 2 + [(8, 7, None, True, day(1))]
    expected = [
        (1, FAR, None),
        (2, HIGH, None),
        (3, None, 4),
        (5, FAR, 6),
        (6, HIGH, 7),
    ]

    table = ScoredTable(spark, out, TWO_COMPONENT_MODEL)
    table.create(frame(spark, points, POINTS_SCHEMA))
    table.apply(frame(spark, batches[order[0]], CHANGES_SCHEMA))
    table.apply(frame(spark, batches[order[1]], CHANGES_SCHEMA))
    assert_rows_equal(table.read(), [expected_score_row(*row) for row in expected])

    mtimes_before = get_file_mtimes(out)
    table.apply(frame(spark, batches[0] + batches[1], CHANGES_SCHEMA))
    assert get_file_mtimes(out) == mtimes_before
    stored_df = spark.read.parquet(*table.read().inputFiles()).select(
        table.read().columns
    )
    assert_rows_equal(stored_df, [expected_score_row(*row) for row in expected])


def test_small_batch_reads_and_rewrites_only_affected_bucket(spark, out):
    table = ScoredTable(spark, out, TWO_COMPONENT_MODEL)
    table.create(
        frame(spark, [(pid, LOW, day(0)) for pid in range(99)], POINTS_SCHEMA),
        n_buckets=5,
    )
    files_before = set(table.read().inputFiles())
    table.apply(frame(spark, [(1, 7, HIGH, False, day(1))], CHANGES_SCHEMA))
    unchanged_files = files_before & set(table.read().inputFiles())
    assert (len(files_before), len(unchanged_files), table.read().count()) == (5, 4, 99)
    for file in unchanged_files:
        # Deliberately corrupt the other buckets so that reading any of them fails.
        Path(urlsplit(file).path).write_bytes(b"")
    table.apply(frame(spark, [(2, 7, None, True, day(2))], CHANGES_SCHEMA))


def test_daily_statistics_merge_late_rows_exactly_once(spark, out):
    x = sample_points(TWO_COMPONENT_MODEL, 90)
    days = np.repeat([0, 1, 5], 30)
    df = frame(
        spark, zip(range(90), x, map(day, days)), "n int, x array<double>, at timestamp"
    )
    statistics = DailyStatistics(spark, out, TWO_COMPONENT_MODEL)
    for load_id, predicate in [
        (1, "n % 3 = 0"),
        (3, "n % 3 > 0"),
        (3, "n % 3 > 0"),
        (1, "true"),
    ]:
        statistics.add_load(load_id, df.where(predicate), "x", "at")
    with pytest.raises(ArgumentError, match="cannot follow"):
        statistics.add_load(2, df, "x", "at")

    weights, means, covariance = brute.run_m_step(
        x[:60], brute.memberships(x[:60], to_reference_model(TWO_COMPONENT_MODEL))
    )
    tuesday = date(2025, 3, 4)
    expected_summary = [
        (tuesday, component, dim, 60, weights[component], mean, covariance[dim, dim])
        for (component, dim), mean in np.ndenumerate(means)
    ]
    assert_rows_equal(statistics.rolling_summary(3, min_rows=31), expected_summary)
    expected_cells = [
        (tuesday, *index, value) for index, value in np.ndenumerate(covariance)
    ]
    assert_rows_equal(statistics.rolling_covariance(3, min_rows=31), expected_cells)


def test_weekly_training_resumes_after_last_stored_week(spark, out):
    x = sample_points(TWO_COMPONENT_MODEL, 105)
    days = [0] * 25 + [6.999] * 25 + [7] * 5 + [14] * 50
    df = frame(
        spark, [*zip(x, map(day, days)), (FAR, None)], "x array<double>, at timestamp"
    )

    def retrain(input_df, **options):
        models_df = retrain_weekly(
            input_df,
            "x",
            "at",
            TWO_COMPONENT_MODEL,
            out,
            EmSettings(3),
            min_rows=10,
            **options
        )
        return models_df.drop("revision")

    def expected_rows(n_week1_rows):
        week1_run = brute.train(
            x[:n_week1_rows], to_reference_model(TWO_COMPONENT_MODEL), 3
        )
        week3_run = brute.train(x[55:], week1_run.model, 3)
        weeks = [
            (MONDAY.date(), week1_run, n_week1_rows),
            (day(14).date(), week3_run, 50),
        ]
        return [(week, *run.model, *run[1:], n_rows) for week, run, n_rows in weeks]

    assert retrain(df.limit(5)).isEmpty()
    assert_rows_equal(retrain(df.where(df.at < day(1))), expected_rows(25)[:1])
    assert_rows_equal(retrain(df), expected_rows(25))
    mtimes_before = get_file_mtimes(out)
    assert retrain(df).count() == 2 and get_file_mtimes(out) == mtimes_before
    assert_rows_equal(retrain(df, refit_from=day(7).date()), expected_rows(25))
    assert_rows_equal(retrain(df, refit_from=MONDAY.date()), expected_rows(50))
