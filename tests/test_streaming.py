"""Tests for streaming queries across multiple micro-batches, restarts and batch replays."""

import threading
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force as brute
from tests.builders import (
    INVALID_VECTORS,
    TWO_COMPONENT_MODEL,
    sample_points,
    frame,
    to_reference_model,
)
from tests.compare import assert_rows_equal
from tiedmix import InvalidModelError, Mixture
from tiedmix.sources.text import read_lines
from tiedmix.streaming import learning, monitoring, serving
from tiedmix.streaming.refit import DriftMonitor

SCHEMA = "pid bigint, points array<double>, source_id bigint, measured_at timestamp"
NEAR = [0.0, 0.0]
FAR = [-20.0, 0.0]
FARTHER = [-30.0, 0.0]


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(minutes=float(minute))


class FileStreamHarness:
    """Manage a file stream's input directory and the query's output and checkpoint directory."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.inbox = root / "inbox"
        self.folder = str(root / "job")
        self.inbox.mkdir(parents=True)
        self.rows = spark.readStream.schema(SCHEMA).parquet(str(self.inbox))

    def deliver(self, rows) -> None:
        frame(self.spark, rows, SCHEMA).coalesce(1).write.mode("append").parquet(
            str(self.inbox)
        )

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just after writing the outputs."""
        commits_dir = Path(self.folder, "checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run(self, start_query, batches) -> None:
        """Restart the query for each input batch, and replay the second batch."""
        for batch_index, rows in enumerate(batches):
            self.deliver(rows)
            start_query().awaitTermination()
            if batch_index == 1:
                self.forget_last_commit()
                start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def log_density(vector, model=TWO_COMPONENT_MODEL):
    return brute.log_density(np.array([vector]), to_reference_model(model))[0]


def test_late_data_updates_hourly_metrics(spark, feed):
    batches = [
        [
            (1, NEAR, 1, timestamp_at_minute(5)),
            (2, [3.0, 3.0], 1, timestamp_at_minute(60 * 24 * 365)),
            (3, NEAR, 1, None),
        ],
        [(4, FAR, 1, timestamp_at_minute(59.9))]
        + [(5, vector, 1, timestamp_at_minute(5)) for vector in INVALID_VECTORS],
        [(1, NEAR, 1, timestamp_at_minute(5))],
    ]
    args = (feed.rows, "points", "measured_at", TWO_COMPONENT_MODEL, 30, feed.folder)
    feed.run(lambda: monitoring.monitor_hourly(*args), batches)
    expected = [
        (
            timestamp_at_minute(0),
            0,
            3,
            1,
            (2 * log_density(NEAR) + log_density(FAR)) / 3,
        ),
        (timestamp_at_minute(60 * 24 * 365), 1, 1, 0, log_density([3.0, 3.0])),
    ]
    assert_rows_equal(
        monitoring.get_hourly_metrics_table(spark, feed.folder).read(), expected
    )


def test_late_outlier_merges_two_episodes(spark, feed):
    def make_outliers(source_id, *minutes):
        return [
            (int(minute), FAR, source_id, timestamp_at_minute(minute))
            for minute in minutes
        ]

    batches = [
        make_outliers(1, 0, 1, 2, 100, 110, 120, 140, 141, 142)
        + make_outliers(2, 0, 1, 2)
        + make_outliers(3, 0, 5),
        [
            (110, FARTHER, 1, timestamp_at_minute(130)),
            (9, NEAR, 1, timestamp_at_minute(131)),
        ]
        + make_outliers(None, 0, 1, 2),
        [(9, NEAR, 1, timestamp_at_minute(0))],
        make_outliers(3, 15.001, 5, 0)
        + make_outliers(4, 0, 10)
        + make_outliers(1, 152),
        make_outliers(4, 20),
    ]
    args = (feed.rows, "points", TWO_COMPONENT_MODEL, 30, feed.folder)
    feed.run(lambda: monitoring.monitor_outliers(*args), batches)
    far_distance, farther_distance = brute.mahalanobis(
        np.array([FAR, FARTHER]), to_reference_model(TWO_COMPONENT_MODEL)
    ).min(axis=1)
    expected = [
        (1, timestamp_at_minute(0), timestamp_at_minute(2), 3, far_distance),
        (1, timestamp_at_minute(100), timestamp_at_minute(152), 7, farther_distance),
        (2, timestamp_at_minute(0), timestamp_at_minute(2), 3, far_distance),
        (4, timestamp_at_minute(0), timestamp_at_minute(20), 3, far_distance),
    ]
    assert_rows_equal(
        monitoring.get_outlier_alerts_table(spark, feed.folder).read(), expected
    )


def test_em_step_stream_deduplicates_redelivered_rows(spark, feed):
    x = np.vstack([[0.0, 1.0], sample_points(TWO_COMPONENT_MODEL, 29)])
    rows = [(pid, vector, None, None) for pid, vector in enumerate(x)]
    batches = [
        [(0, None, None, None)],
        rows[:20] + rows[:3],
        rows[10:] + [(0, [-0.0, 1.0], None, None), (1, x[1], 7, None)],
        rows[:5],
    ]
    feed.run(
        lambda: learning.start_em_step_stream(
            feed.rows, "points", TWO_COMPONENT_MODEL, feed.folder
        ),
        batches,
    )
    deduplicated_points = np.vstack([x, x[1]])
    expected = brute.run_m_step(
        deduplicated_points,
        brute.memberships(deduplicated_points, to_reference_model(TWO_COMPONENT_MODEL)),
    )
    assert_rows_equal(
        learning.get_learned_models_table(spark, feed.folder).read(), [(*expected, 31)]
    )
    with pytest.raises(InvalidModelError, match="another model"):
        learning.start_em_step_stream(
            feed.rows, "points", Mixture.around(TWO_COMPONENT_MODEL.means), feed.folder
        )


@pytest.mark.parametrize(
    "learner",
    [
        learning.OnlineEm(TWO_COMPONENT_MODEL),
        learning.SequentialKMeans(TWO_COMPONENT_MODEL.means),
    ],
    ids=["em", "means"],
)
def test_daily_learning_is_independent_of_batch_boundaries_and_order(
    spark, tmp_path, learner
):
    days = np.repeat([0, 1, 2, 7], 20)
    rows = [
        (0, vector, 1, timestamp_at_minute(1440 * day))
        for vector, day in zip(sample_points(TWO_COMPONENT_MODEL, 80), days)
    ]

    def run_daily_learning(name, batches):
        feed = FileStreamHarness(spark, tmp_path / name)
        args = (feed.rows, "points", 2, "measured_at", learner, feed.folder)
        feed.run(lambda: learning.start_daily_learning_stream(*args), batches)
        return learning.get_learned_models_table(spark, feed.folder)

    single_batch = run_daily_learning(
        "at_once", [rows[::-1] + [(0, None, 1, timestamp_at_minute(1440 * 4))]]
    )
    multi_batch = run_daily_learning(
        "in_pieces", [rows[:10], rows[10:50], rows[50:55], rows[55:]]
    )
    assert single_batch.read_row()["n_days"] == 4 and single_batch.numbers() == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert_rows_equal(
        multi_batch.read().drop("progress"), single_batch.read().drop("progress")
    )
    out_of_order = run_daily_learning(
        "out_of_order", [rows[50:], rows[5:20], rows[30:50], rows[:5] + rows[20:30]]
    )
    assert_rows_equal(
        out_of_order.read().drop("progress"), single_batch.read().drop("progress")
    )


def test_monitors_rewrite_only_affected_date_partitions(spark, feed):
    def ingest_and_list_files(rows):
        feed.deliver(rows)
        hourly_dir = f"{feed.folder}/a"
        alerts_dir = f"{feed.folder}/b"
        monitoring.monitor_hourly(
            feed.rows, "points", "measured_at", TWO_COMPONENT_MODEL, 30, hourly_dir
        ).awaitTermination()
        monitoring.monitor_outliers(
            feed.rows, "points", TWO_COMPONENT_MODEL, 30, alerts_dir
        ).awaitTermination()
        tables = monitoring.get_hourly_metrics_table(
            spark, hourly_dir
        ), monitoring.get_outlier_alerts_table(spark, alerts_dir)
        return [set(table.read().inputFiles()) for table in tables]

    files_before = ingest_and_list_files(
        [
            (n, FAR, 1, timestamp_at_minute(1440 * day + 600 + n))
            for day in range(4)
            for n in range(3)
        ]
    )
    files_after = ingest_and_list_files([(9, FAR, 1, timestamp_at_minute(1440 + 605))])
    assert [
        (len(a), len(b), len(a & b)) for a, b in zip(files_before, files_after)
    ] == [(4, 4, 3)] * 2


def test_episode_extended_past_midnight_is_not_duplicated(spark, feed):
    batches = [
        [(minute, FAR, 1, timestamp_at_minute(minute)) for minute in minutes]
        for minutes in ((1420, 1428, 1436), (1444,))
    ]
    feed.run(
        lambda: monitoring.monitor_outliers(
            feed.rows, "points", TWO_COMPONENT_MODEL, 30, feed.folder
        ),
        batches,
    )
    alerts_df = monitoring.get_outlier_alerts_table(spark, feed.folder).read()
    assert_rows_equal(
        alerts_df.drop("max_distance"),
        [(1, timestamp_at_minute(1420), timestamp_at_minute(1444), 4)],
    )


def test_text_lines_are_scored_or_quarantined_exactly_once(spark, feed):
    def run_query():
        lines_df = read_lines(spark, str(feed.inbox), streaming=True)
        serving.score_text_stream(
            lines_df, TWO_COMPONENT_MODEL, feed.folder
        ).awaitTermination()

    # The malformed line is synthetic test data.
    (feed.inbox / "a.txt").write_text("1 | {0, 0}\n2 | {0,\n\\.\n")
    run_query()
    feed.forget_last_commit()
    (feed.inbox / "b.txt").write_text("1 | {0, 0}\n\n\\N | {1}\n")
    run_query()
    expected = [(1, 0, log_density(NEAR))] * 2 + [(None, None, None)]
    assert_rows_equal(serving.get_scored_table(spark, feed.folder).read_all(), expected)
    ((name, text),) = (
        serving.get_quarantine_table(spark, feed.folder).read_all().collect()
    )
    assert (Path(name).name, text) == ("a.txt", "2 | {0,")


def test_rows_keep_scores_from_model_active_at_processing_time(spark, feed):
    registry = serving.ModelRegistry(spark, f"{feed.folder}/served")
    new_model = Mixture.around([FAR, NEAR])

    def ingest_and_score(*pids):
        feed.deliver([(pid, NEAR, 1, None) for pid in pids])
        serving.score_stream(
            feed.rows, "points", registry, feed.folder
        ).awaitTermination()

    with pytest.raises(InvalidModelError):
        ingest_and_score(1)
    registry.publish("pair", TWO_COMPONENT_MODEL)
    ingest_and_score()
    registry.publish("other", new_model)
    feed.forget_last_commit()
    ingest_and_score(2)
    registry.versions.write_row(
        2, {**TWO_COMPONENT_MODEL.as_row(), "model_name": "bad", "weight_vector": [1.0]}
    )
    ingest_and_score(3)
    scored_df = serving.get_scored_table(spark, feed.folder).read_all()
    expected = [(1, "pair", 0, log_density(NEAR))]
    expected += [(pid, "other", 1, log_density(NEAR, new_model)) for pid in (2, 3)]
    assert_rows_equal(
        scored_df.select("pid", "model_name", "component", "log_density"), expected
    )


def test_scoring_continues_during_drift_refit(spark, feed, monkeypatch):
    registry = serving.ModelRegistry(spark, f"{feed.folder}/served")
    registry.publish("pair", TWO_COMPONENT_MODEL)
    publish_allowed = threading.Event()
    original_publish = registry.publish
    monkeypatch.setattr(
        registry,
        "publish",
        lambda *args: publish_allowed.wait(60) and original_publish(*args),
    )

    with DriftMonitor(
        spark, registry, feed.folder, "points", window_rows=800
    ) as monitor:
        query = serving.score_stream(
            feed.rows, "points", registry, feed.folder, "0 seconds", monitor.check
        )
        try:
            for batch_index, shift in enumerate([0, 0, 3, 3, 3]):
                if batch_index == 4:
                    publish_allowed.set()
                    monitor.wait()
                feed.deliver(
                    [
                        (0, v, 1, None)
                        for v in sample_points(TWO_COMPONENT_MODEL, 800, batch_index)
                        + [shift, 0]
                    ]
                )
                query.processAllAvailable()
        finally:
            publish_allowed.set()
            query.stop()

    checks = sorted(monitor.history().collect())
    assert [check.model_name for check in checks] == ["pair"] * 4 + ["refit_after_2"]
    assert [check.refit_started for check in checks] == [
        False,
        False,
        True,
        False,
        False,
    ]
    assert checks[4].mean_log_density == pytest.approx(
        checks[0].mean_log_density, abs=0.15
    )


def test_low_volume_stream_detects_drift_and_refits_across_restarts(spark, feed):
    registry = serving.ModelRegistry(spark, f"{feed.folder}/served")
    registry.publish("pair", TWO_COMPONENT_MODEL)
    for batch_index in range(6):
        feed.deliver(
            [
                (0, v, 1, None)
                for v in sample_points(TWO_COMPONENT_MODEL, 20, batch_index)
                + [4 * (batch_index >= 3), 0]
            ]
        )
        monitor = DriftMonitor(
            spark, registry, feed.folder, "points", min_rows=60, window_rows=60
        )
        serving.score_stream(
            feed.rows, "points", registry, feed.folder, None, monitor.check
        ).awaitTermination()
        monitor.wait()
    checks_df = monitor.history().select(
        "first_batch_id", "batch_id", "n_rows", "refit_started"
    )
    assert_rows_equal(checks_df, [(0, 2, 60, False), (3, 5, 60, True)])
    shifted_points = np.vstack(
        [
            sample_points(TWO_COMPONENT_MODEL, 20, batch_index)
            for batch_index in (3, 4, 5)
        ]
    ) + [4, 0]
    assert_rows_equal(
        [to_reference_model(registry.current().model)],
        [brute.train(shifted_points, to_reference_model(TWO_COMPONENT_MODEL)).model],
    )
