"""Drift detection and background retraining for the served model."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tiedmix.errors import TrainingError
from tiedmix.mixture import Mixture
from tiedmix.operators.em import EmSettings, fit_mixture
from tiedmix.plans.frames import create_local_dataframe
from tiedmix.sources.versions import Versions
from tiedmix.streaming.serving import ModelRegistry, get_scored_table

_log = logging.getLogger(__name__)

_CHECK_SCHEMA = (
    "batch_id bigint, first_batch_id bigint, model_name string, n_rows bigint, "
    "mean_log_density double, baseline double, refit_started boolean"
)


class _BatchFitMetrics(NamedTuple):
    number: int
    model_name: str
    n_rows: int
    log_likelihood: float


class DriftMonitor:
    """Detect drift in the output of `score_stream`; pass `check` as that stream's ``after_batch``.

    Micro-batches are buffered until they contain ``min_rows`` scored rows and are then checked
    together, so every row is checked even at low throughput. A model's baseline is the highest mean
    log-density across its checks. When a check falls more than ``max_drop`` below the baseline, the
    model is refitted in a background thread and then published, without blocking scoring. The refit
    uses the data from the most recent checks that total at least ``window_rows`` rows.

    Use it as a context manager so that any in-progress refit completes on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: ModelRegistry,
        output_dir: str,
        column: str,
        *,
        max_drop: float = 0.2,
        window_rows: int = 2000,
        min_rows: int = 100,
        settings: EmSettings = EmSettings(),
    ):
        self._registry = registry
        self._column = column
        self._settings = settings
        self._max_drop = max_drop
        self._window_rows = window_rows
        self._min_rows = min_rows
        self._scored = get_scored_table(spark, output_dir)
        self._checks = Versions(spark, f"{output_dir}/drift_checks")
        self._pooled: list[_BatchFitMetrics] = []
        self._next_batch = self._checks.next_number()
        self._background = ThreadPoolExecutor(max_workers=1, thread_name_prefix="refit")
        self._refit: Future | None = None

    def __enter__(self) -> "DriftMonitor":
        return self

    def __exit__(self, *_) -> None:
        self._record_pooled()
        self._background.shutdown()
        self.wait()

    def wait(self) -> None:
        """Block until any in-progress refit completes, re-raising its exception if it failed."""
        future, self._refit = self._refit, None
        if future:
            future.result()

    def history(self) -> DataFrame:
        """Return one row per drift check, covering batches ``first_batch_id`` to ``batch_id``."""
        if self._checks.latest() is None:
            return create_local_dataframe(self._checks.spark, [], _CHECK_SCHEMA)
        return self._checks.read_all()

    def check(self, batch_id: int) -> None:
        """Process the scored micro-batches through ``batch_id`` and start a refit on drift."""
        if self._refit and self._refit.done():
            self.wait()
        agg_exprs = F.max("model_name"), count("log_density"), F.sum("log_density")
        for pending_id in range(self._next_batch, batch_id + 1):
            metrics = _BatchFitMetrics(
                pending_id, *self._scored.read(pending_id).agg(*agg_exprs).first()
            )
            if metrics.n_rows:
                if self._pooled and self._pooled[0].model_name != metrics.model_name:
                    self._record_pooled()
                self._pooled.append(metrics)
            self._next_batch = pending_id + 1
            if sum(buffered.n_rows for buffered in self._pooled) >= self._min_rows:
                self._record_pooled()

    def _record_pooled(self) -> None:
        """Run and record a drift check on the buffered micro-batches.

        A check with fewer than ``min_rows`` rows neither raises the baseline nor triggers a refit.
        """
        if not self._pooled:
            return
        batch_ids, (model_name, *_), row_counts, log_likelihoods = zip(*self._pooled)
        n_rows = sum(row_counts)
        last_check = self._checks.read_row()
        baseline = mean = sum(log_likelihoods) / n_rows
        has_min_rows = n_rows >= self._min_rows
        if last_check and last_check["model_name"] == model_name:
            baseline = (
                max(mean, last_check["baseline"])
                if has_min_rows
                else last_check["baseline"]
            )
        served = self._registry.current()
        drifted = has_min_rows and baseline - mean > self._max_drop
        refit_started = drifted and self._refit is None and served.name == model_name
        values = (
            batch_ids[-1],
            batch_ids[0],
            model_name,
            n_rows,
            mean,
            baseline,
            refit_started,
        )
        self._checks.write_row(
            batch_ids[-1], dict(zip(StructType.fromDDL(_CHECK_SCHEMA).names, values))
        )
        self._pooled = []
        if refit_started:
            self._refit = self._background.submit(
                self._retrain, served.model, self._window()
            )

    def _window(self) -> range:
        """Return the batch IDs covered by the latest checks that total ``window_rows`` or more rows."""
        versions, n_rows = self._checks.numbers(), 0
        for version in reversed(versions):
            check = self._checks.read_row(version)
            if (n_rows := n_rows + check["n_rows"]) >= self._window_rows:
                break
        return range(check["first_batch_id"], versions[-1] + 1)

    def _retrain(self, model: Mixture, batch_ids: range) -> None:
        try:
            fit = fit_mixture(
                self._scored.read(*batch_ids), self._column, model, self._settings
            )
        except TrainingError as error:
            _log.warning(
                "keeping the served model, because its refit failed: %s", error
            )
        else:
            self._registry.publish(f"refit_after_{batch_ids[-1]}", fit.model)
