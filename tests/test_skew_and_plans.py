"""Scalability tests: both execution paths for skewed groups, top-k pruning and query plans."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    get,
    timestamp_seconds,
    unix_seconds,
)

from tests import brute_force as brute
from tests.builders import (
    NAN,
    INVALID_VECTORS,
    TWO_COMPONENT_MODEL,
    sample_points,
    to_reference_run,
    frame,
    to_reference_model,
    make_points_df,
)
from tests.compare import assert_rows_equal
from tiedmix import EmSettings, Fit, Mixture, TrainingError, fit_mixture
from tiedmix.jobs import aggregates, reports, scoring
from tiedmix.mixture import MODEL_SCHEMA
from tiedmix.operators import aggregates as aggregate_operators
from tiedmix.operators import matrices
from tiedmix.operators.em import em
from tiedmix.operators.grouped import fit_by_group, fit_weights_by_group
from tiedmix.operators.scoring import score_by_chosen_model
from tiedmix.plans import frames, quantiles
from tiedmix.plans.blocks import PointBlocks
from tiedmix.plans.copies import deduplicate_within_partitions
from tiedmix.plans.top_k import first_per_key, bottom_k_per_group
from tiedmix.session import default_settings, with_settings
from tiedmix.sources import models

GROUPS = {
    "hot": sample_points(TWO_COMPONENT_MODEL, 600, 1),
    "warm": sample_points(TWO_COMPONENT_MODEL, 150, 2),
    "cool": sample_points(TWO_COMPONENT_MODEL, 40, 3),
    "few": sample_points(TWO_COMPONENT_MODEL, 19, 4),
    "lone": sample_points(TWO_COMPONENT_MODEL, 1, 5),
    "copies": np.ones((200, 2)),
}
EXECUTION_PATHS = [
    pytest.param(10_000, id="all in tasks"),
    pytest.param(100, id="mixed"),
    pytest.param(1, id="all by scans"),
]


@pytest.fixture(scope="module")
def skewed(spark):
    rows = [
        (key, vector) for key, x in GROUPS.items() for vector in (*x, *INVALID_VECTORS)
    ]
    rows += [(None, vector) for vector in GROUPS["warm"]] + [("unusable", None)] * 300
    return frame(spark, rows, "site string, points array<double>").repartition(3)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("task_rows", EXECUTION_PATHS)
def test_fit_by_group(skewed, task_rows):
    fitted_df = fit_by_group(
        skewed, "site", "points", TWO_COMPONENT_MODEL, min_rows=20, task_rows=task_rows
    )
    reference_runs = {
        key: brute.train(GROUPS[key], to_reference_model(TWO_COMPONENT_MODEL))
        for key in ("hot", "warm", "cool")
    }
    expected = [
        (key, *run.model, *run[1:], len(GROUPS[key]))
        for key, run in reference_runs.items()
    ]
    assert_rows_equal(fitted_df, expected)


def expected_weights(iterations):
    return [
        (
            key,
            len(x),
            brute.fit_mixing_weights(
                x, to_reference_model(TWO_COMPONENT_MODEL), iterations
            ),
        )
        for key, x in GROUPS.items()
    ]


@pytest.mark.parametrize("task_rows", EXECUTION_PATHS)
def test_fit_weights_by_group_across_arrow_batches(spark, skewed, task_rows):
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        weights_df = fit_weights_by_group(
            skewed, "site", "points", TWO_COMPONENT_MODEL, 5, task_rows=task_rows
        )
        assert_rows_equal(weights_df, expected_weights(5))


def test_large_groups_with_timestamp_keys(skewed):
    df = skewed.withColumn("hour", timestamp_seconds(crc32("site")))
    weights_df = fit_weights_by_group(
        df, "hour", "points", TWO_COMPONENT_MODEL, 2, task_rows=100
    )
    expected = [
        (zlib.crc32(site.encode()), *rest) for site, *rest in expected_weights(2)
    ]
    assert_rows_equal(weights_df.withColumn("hour", unix_seconds("hour")), expected)


def test_large_group_count_exceeds_scan_and_broadcast_limits(skewed, monkeypatch):
    monkeypatch.setattr(
        models, "NUMBERS_PER_SCAN", 2 * models.count_model_parameters(2, 2)
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 1)
    weights_df = fit_weights_by_group(
        skewed, "site", "points", TWO_COMPONENT_MODEL, 2, task_rows=30
    )
    assert_rows_equal(weights_df, expected_weights(2))


def test_group_sums_are_unchanged_by_buffer_flushes(skewed, monkeypatch):
    expected = aggregate_operators.compute_group_sums(
        skewed, "site", "points", TWO_COMPONENT_MODEL
    ).collect()
    monkeypatch.setattr(aggregate_operators, "_HELD_NUMBERS", 1)
    assert_rows_equal(
        aggregate_operators.compute_group_sums(
            skewed, "site", "points", TWO_COMPONENT_MODEL
        ),
        expected,
    )


def test_bottom_k_returns_distinct_items_when_one_item_dominates(spark):
    rng = np.random.default_rng(0)
    rows = [(1, 0, -float(n)) for n in range(500)]
    rows += [
        (g, int(rng.integers(60)), float(rng.integers(9))) for g in [1, 2, None] * 300
    ]
    rows += [(3, 5, 1.0)]
    min_values = {
        (g, item): value for g, item, value in sorted(rows, key=lambda row: -row[2])
    }
    expected = [
        (group, rank, item, value)
        for group in (1, 2, 3, None)
        for rank, (value, item) in enumerate(
            sorted((v, item) for (g, item), v in min_values.items() if g == group)[:4],
            1,
        )
    ]
    df = frame(spark, rows, "g int, item bigint, value double").repartition(5)
    assert_rows_equal(bottom_k_per_group(df, "g", "item", "value", 4, "rank"), expected)


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(first_per_key(skewed, "site", "points"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_deduplicate_within_partitions_preserves_distinct_rows(spark):
    schema = "a int, b int, points array<double>"
    rows = [(1, None, [0.5, 2.0])] * 500 + [(2, 3, [0.5, 2.0]), (2, 3, None)]
    assert_rows_equal(
        deduplicate_within_partitions(frame(spark, rows, schema).coalesce(1)), rows[-3:]
    )
    # Spark's hash skips nulls, so these two distinct rows produce a hash collision.
    colliding_rows = [(7, None, []), (None, 7, [])]
    assert_rows_equal(
        deduplicate_within_partitions(frame(spark, colliding_rows, schema).coalesce(1)),
        colliding_rows,
    )
    distinct_rows = [*colliding_rows, (1, 1, [None, NAN]), (1, 1, [NAN, None]), rows[0]]
    assert_rows_equal(
        deduplicate_within_partitions(
            frame(spark, distinct_rows * 1000, schema).coalesce(1)
        ),
        distinct_rows,
    )


def test_large_catalog_avoids_shuffling_points_and_per_row_models(spark, monkeypatch):
    monkeypatch.setattr(
        models, "NUMBERS_PER_SCAN", 2 * models.count_model_parameters(2, 2)
    )
    model_rows = [
        (f"m{n}", *Mixture.around([[n, 0]]).as_row().values()) for n in range(50)
    ]
    catalog_df = frame(spark, model_rows, f"model_name string, {MODEL_SCHEMA}")
    assignments_df = frame(
        spark, [(n, f"m{n}") for n in (1, 2, 3)], "pid bigint, model_name string"
    )
    points_df = make_points_df(spark, [[float(n), 0.0] for n in range(4)])
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scored_df = score_by_chosen_model(
            points_df, "points", 2, "pid", assignments_df, catalog_df, "m0"
        )
        plan = get_executed_plan(scored_df)
        actual_df = scored_df.select("pid", "model_name", "log_density")
        assert_rows_equal(
            actual_df, [(n, f"m{n}", -np.log(2 * np.pi)) for n in range(4)]
        )
    assert plan.count("ArrowEvalPython") == 2 and "mean_matrix" not in plan
    assert (
        len(
            re.findall(
                r"BroadcastHashJoin.*\n.*LocalTableScan \[pid#\d+L, points", plan
            )
        )
        == 2
    )


def test_fit_preserves_caller_config_and_cache(spark):
    df = make_points_df(spark, GROUPS["hot"]).cache()
    conf_before = spark.conf.getAll
    conf_snapshots = []
    assert with_settings(df, {"spark.sql.ansi.enabled": False}).count() == 600
    with PointBlocks.of(df, "points", 2).cached() as blocks:
        blocks.run(
            em(
                Fit(TWO_COMPONENT_MODEL),
                EmSettings(1),
                on_iteration=lambda *_: conf_snapshots.append(spark.conf.getAll),
            )
        )
    assert conf_snapshots == [conf_before] and df.storageLevel.useMemory
    df.unpersist(blocking=True)


@pytest.mark.parametrize(
    ("table", "operator", "n_scans", "n_shuffles", "n_explosions"),
    [
        (
            "dense_rows",
            lambda df: matrices.concat_arrays(df, "val", "row_no", ["matrix_id"]),
            1,
            1,
            0,
        ),
        (
            "dense_rows",
            lambda df: matrices.stack_arrays(df, "val", "row_no", ["matrix_id"]),
            1,
            1,
            0,
        ),
        (
            "sparse_cells",
            lambda df: matrices.densify(df, "row_no", "col_no", "val", ["matrix_id"]),
            2,
            3,
            2,
        ),
        (
            "soft_labels",
            lambda df: aggregate_operators.update_weight(df, *df.columns[1:], 5, 13),
            1,
            1,
            2,
        ),
    ],
    ids=["concat", "stack", "densify", "weights"],
)
def test_plan_scan_shuffle_and_explode_counts(
    spark, medium_dir, table, operator, n_scans, n_shuffles, n_explosions
):
    plan = get_executed_plan(
        operator(spark.read.parquet(f"{medium_dir}/{table}.parquet"))
    )
    node_counts = [
        plan.count(node)
        for node in ("FileScan", "Exchange hashpartitioning", "Generate")
    ]
    assert node_counts == [n_scans, n_shuffles, n_explosions]


@pytest.mark.parametrize("tasks_per_shard", [1, 1024])
def test_quantiles_stay_within_error_bound(spark, monkeypatch, tasks_per_shard):
    monkeypatch.setattr(quantiles, "TASKS_PER_SHARD", tasks_per_shard)
    rng = np.random.default_rng(0)
    probabilities = [0.001, 0.05, 0.5, 1.0]
    groups = [
        np.sort(np.append(rng.normal(size=n), np.zeros(n // 2))) for n in (1, 7, 40_000)
    ]
    rows = [(group, value) for group, values in enumerate(groups) for value in values]
    rows = frame(spark, rows, "g int, v double")
    actual = sorted(
        quantiles.quantiles_per_group(rows, "g", "v", probabilities, 200).collect()
    )
    for (_, n_rows, estimates), values in zip(actual, groups, strict=True):
        assert n_rows == len(values)
        for probability, estimate in zip(probabilities, estimates):
            ranks = 1 + np.flatnonzero(values == estimate)
            assert np.abs(ranks - probability * n_rows).min() <= n_rows / 200 + 1


def test_training_tolerates_cache_eviction(spark):
    x = GROUPS["hot"]
    with PointBlocks.of(
        make_points_df(spark, x).coalesce(1), "points", 2
    ).cached() as blocks:
        run = em(
            Fit(TWO_COMPONENT_MODEL),
            EmSettings(4),
            on_iteration=lambda *_: spark.catalog.clearCache(),
        )
        assert_rows_equal(
            [to_reference_run(blocks.run(run))],
            [brute.train(x, to_reference_model(TWO_COMPONENT_MODEL), 4)],
        )


def test_task_retry_does_not_double_count(spark):
    def crash_on_first_attempt(block):
        if block.tag and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return {"n_rows": block.points.shape[1]}

    df = spark.range(0, 1000, 1, 3).select(array("id").alias("x"))
    with PointBlocks.of(df, "x", 1, tag=get("x", 0) > 900).cached() as blocks:
        assert blocks.sum(crash_on_first_attempt)["n_rows"] == 1000


def test_failed_fit_does_not_leak_cache_or_config(spark):
    conf_before = spark.conf.getAll
    with pytest.raises(TrainingError):
        fit_mixture(
            make_points_df(spark, GROUPS["copies"]), "points", TWO_COMPONENT_MODEL
        )
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert spark.conf.getAll == conf_before


def test_em_runs_one_scan_per_iteration(spark, monkeypatch):
    scans = []
    original_sum_each = PointBlocks.sum_each
    monkeypatch.setattr(
        PointBlocks,
        "sum_each",
        lambda *args: scans.append(args) or original_sum_each(*args),
    )
    fit = fit_mixture(
        make_points_df(spark, GROUPS["hot"]),
        "points",
        TWO_COMPONENT_MODEL,
        EmSettings(5, 1e-9),
    )
    assert len(scans) == fit.num_iterations + 1
    blocks = PointBlocks.of(make_points_df(spark, GROUPS["hot"]), "points", 2)
    assert blocks.run(em(fit, EmSettings(5))) is fit and len(scans) == 6


def test_sums_multiple_blocks_per_task(spark):
    df = spark.range(0, 100_000, 1, 3).select(array("id", col("id") % 7).alias("x"))
    with PointBlocks.of(df, "x", 2, tag=get("x", 1) > 0).cached() as blocks:
        totals = blocks.sum(
            lambda block: {"sum": block.points[0].sum() * block.tag, "blocks": 1}
        )
    assert totals["blocks"] > 6
    assert totals["sum"] == sum(n for n in range(100_000) if n % 7)


@pytest.mark.parametrize(
    "job",
    [
        scoring.memberships,
        scoring.log_densities,
        scoring.codebook_labels,
        scoring.euclidean_distances,
    ],
)
def test_scoring_prunes_columns_and_avoids_shuffle(spark, medium_dir, job):
    plan = get_executed_plan(job(spark, medium_dir))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<pid:bigint,points:array<double>>" in plan


@pytest.mark.parametrize(
    "job",
    [
        scoring.memberships,
        scoring.codebook_labels,
        scoring.scores_by_source_model,
        aggregates.graded_log_likelihood,
        aggregates.step_per_site,
        reports.component_profile,
        reports.typical_points,
        reports.unlikely_points,
        reports.outlier_thresholds,
        reports.source_drift,
    ],
)
def test_scoring_uses_single_arrow_udf(spark, medium_dir, job):
    plan = get_executed_plan(job(spark, medium_dir))
    assert len(re.findall(r"ArrowEvalPython \[[^\]]*\], \[pythonUDF0#\d+\]", plan)) == 1
    assert plan.count("ArrowEvalPython ") == 1
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)
