"""Online learning from a stream, using sufficient statistics accumulated in a single pass."""

from dataclasses import asdict, dataclass
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, transform, when
from pyspark.sql.streaming import StreamingQuery

from tiedmix.errors import InvalidModelError
from tiedmix.functions.dates import epoch_day
from tiedmix.functions.vectors import as_vector, is_valid_vector
from tiedmix.mixture import MODEL_COLUMNS, Mixture
from tiedmix.moments import Moments, Sums, add_sums
from tiedmix.operators.em import standard_expectation
from tiedmix.operators.kmeans import make_assignment_kernel
from tiedmix.plans.blocks import Kernel, PointBlocks
from tiedmix.plans.copies import deduplicate_within_partitions
from tiedmix.sources.partitions import PartitionedLog
from tiedmix.sources.versions import Versions
from tiedmix.streaming.runner import (
    ROCKSDB_STATE_STORE_SETTINGS,
    replay_batch_for_state,
    start_stream,
)

Arrays = dict[str, np.ndarray]


def _to_lists(arrays: Arrays) -> dict:
    return {name: np.asarray(values).tolist() for name, values in arrays.items()}


def _to_arrays(lists: dict) -> Arrays:
    return {name: np.array(values, float) for name, values in lists.items()}


def get_learned_models_table(spark: SparkSession, output_dir: str) -> Versions:
    """Return the table of models published by a stream in this module, one row per version."""
    return Versions(spark, f"{output_dir}/models")


def start_em_step_stream(
    df: DataFrame,
    column: str,
    model: Mixture,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Continuously publish the result of one EM step from ``model`` over all distinct rows so far.

    Rows are deduplicated on all columns with no watermark, so the state is kept on disk in RocksDB.
    Nothing is published until every component has nonzero membership.
    """
    sums_table = Versions(df.sparkSession, f"{output_dir}/sums")
    models_table = get_learned_models_table(df.sparkSession, output_dir)
    without_negative_zeros = when(
        array_contains(column, 0), transform(column, lambda element: element + 0)
    ).otherwise(col(column))
    valid_df = df.where(is_valid_vector(column, model.d)).withColumn(
        column, without_negative_zeros
    )
    saved_row = sums_table.read_row()
    if saved_row and saved_row.pop("model") != model.digest:
        raise InvalidModelError(
            f"the stream in {output_dir!r} was begun with another model"
        )
    sums = saved_row and _to_arrays(saved_row)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal sums
        if sums_table.has(batch_id):
            replay_batch_for_state(batch_df)
        else:
            blocks = PointBlocks.of(batch_df, column, model.d)
            batch_sums = blocks.sum(partial(standard_expectation, model, model.means))
            if batch_sums is None:
                return
            sums = add_sums(sums, batch_sums)
            sums_table.write_row(batch_id, {**_to_lists(sums), "model": model.digest})
        if sums["mass"].all():
            parameters = Moments.from_sums(sums, model.means).parameters()
            row = _to_lists(dict(zip(MODEL_COLUMNS, parameters)))
            models_table.write_row(batch_id, {**row, "n_rows": int(sums["n_rows"])})

    deduped_df = deduplicate_within_partitions(valid_df).dropDuplicates()
    return start_stream(
        deduped_df,
        process_batch,
        output_dir,
        interval,
        settings=ROCKSDB_STATE_STORE_SETTINGS,
    )


class DailyLearner(Protocol):
    """A model updated once per day from statistics computed with its start-of-day state."""

    def initial(self) -> Arrays:
        """Return the state before the first day."""

    def kernel(self, state: Arrays) -> Kernel:
        """Return the kernel that computes sufficient statistics for a day's points."""

    def updated(self, state: Arrays, sums: Sums) -> Arrays:
        """Return the state after applying one day's sufficient statistics."""

    def columns(self, state: Arrays) -> dict:
        """Return the column values to publish for ``state``."""


@dataclass(frozen=True)
class OnlineEm:
    """Stepwise EM (Cappé and Moulines, 2009) that downweights earlier days by a ``decay`` factor.

    The initial model ``start`` acts as a prior with the weight of ``prior_rows`` points.
    """

    start: Mixture
    decay: float = 0.8
    prior_rows: float = 100

    def initial(self) -> Arrays:
        return asdict(Moments.expected(self.start, self.prior_rows))

    def kernel(self, state: Arrays) -> Kernel:
        return partial(
            standard_expectation, Moments(**state).to_mixture(), state["means"]
        )

    def updated(self, state: Arrays, sums: Sums) -> Arrays:
        decayed = Moments(
            self.decay * state["mass"], state["means"], self.decay * state["scatter"]
        )
        return asdict(decayed.merged(Moments.from_sums(sums, state["means"])))

    def columns(self, state: Arrays) -> dict:
        return Moments(**state).to_mixture().as_row()


@dataclass(frozen=True)
class SequentialKMeans:
    """k-means without reassignment: each centroid is the running mean of its assigned rows."""

    centroids: np.ndarray

    def initial(self) -> Arrays:
        return {"centroids": self.centroids, "n_members": np.zeros(len(self.centroids))}

    def kernel(self, state: Arrays) -> Kernel:
        return make_assignment_kernel(state["centroids"])

    def updated(self, state: Arrays, sums: Sums) -> Arrays:
        n_members = state["n_members"] + sums["n_members"]
        deltas = sums["shift"] / np.maximum(n_members, 1)[:, None]
        return {"centroids": state["centroids"] + deltas, "n_members": n_members}

    def columns(self, state: Arrays) -> dict:
        return _to_lists({**state, "n_members": state["n_members"].astype(int)})


def start_daily_learning_stream(
    df: DataFrame,
    column: str,
    d: int,
    arrival_column: str,
    learner: DailyLearner,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update a learner once per UTC day of ``arrival_column``, publishing intraday results too.

    A day may span many micro-batches and a micro-batch many days, in any order; the result is the
    same as processing the days chronologically. Points are appended to a log partitioned by day,
    and each day's sums are saved with the state used to compute them. In-order rows are therefore
    aggregated once, while a late row causes all subsequent days to be recomputed from the log. Each
    published row contains the learner's columns, ``n_days`` and ``progress`` (the batch ID and the
    last day processed).
    """
    spark = df.sparkSession
    points = as_vector(column).alias("points")
    models_table = get_learned_models_table(spark, output_dir)
    models_table.write_row(0, {**learner.columns(learner.initial()), "n_days": 0})
    points_log = PartitionedLog(spark, f"{output_dir}/points", "points array<double>")

    def get_day_table(day: int) -> Versions:
        return Versions(spark, f"{output_dir}/days/{day}")

    def get_end_of_day_state(day: int) -> Arrays:
        saved_row = get_day_table(day).read_row()
        return learner.updated(
            _to_arrays(saved_row["state"]), _to_arrays(saved_row["sums"])
        )

    def aggregate_day(
        day: int, state: Arrays, batch_id: int, state_is_unchanged: bool
    ) -> None:
        day_table = get_day_table(day)
        if not day_table.has(batch_id):
            previous_row = day_table.read_row() if state_is_unchanged else None
            pending_df = points_log.read(
                [day], batch=batch_id if previous_row else None
            )
            sums = PointBlocks.of(pending_df, "points", d).sum(learner.kernel(state))
            sums = add_sums(previous_row and _to_arrays(previous_row["sums"]), sums)
            day_table.write_row(
                batch_id, {"state": _to_lists(state), "sums": _to_lists(sums)}
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (batch_days := points_log.add(batch_id, batch_df, col("part"))):
            return
        days = points_log.parts()
        last_progress = models_table.read_row().get("progress")
        start_index = days.index(batch_days[0])
        state = (
            get_end_of_day_state(days[start_index - 1])
            if start_index
            else learner.initial()
        )
        for n_days, day in enumerate(days[start_index:], start_index + 1):
            aggregate_day(day, state, batch_id, state_is_unchanged=day == batch_days[0])
            state = get_end_of_day_state(day)
            if (
                not last_progress
                or day >= last_progress[1]
                and [batch_id, day] > last_progress
            ):
                row = {
                    **learner.columns(state),
                    "n_days": n_days,
                    "progress": [batch_id, day],
                }
                models_table.write_row(models_table.next_number(), row)

    valid_df = df.where(is_valid_vector(column, d)).dropna(subset=arrival_column)
    return start_stream(
        valid_df.select(points, epoch_day(arrival_column).alias("part")),
        process_batch,
        output_dir,
        interval,
    )
