"""Streaming inference: score text files with a fixed model, or points with a hot-swappable one."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tiedmix.errors import InvalidModelError, MixtureError
from tiedmix.mixture import Mixture
from tiedmix.operators.scoring import ASSIGNMENT_FIELDS, with_scores
from tiedmix.sources.models import load_model
from tiedmix.sources.text import parsed_lines
from tiedmix.sources.versions import Versions
from tiedmix.streaming.runner import start_stream

_log = logging.getLogger(__name__)


class ServedModel(NamedTuple):
    """A served model with its registry version and name."""

    version: int
    name: str
    model: Mixture


class ModelRegistry:
    """A versioned model store, one row per version, that serves the latest valid model."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = Versions(spark, path)
        self._checked_up_to, self._served = None, None

    def publish(self, name: str, model: Mixture) -> None:
        """Publish a new model version; running streams use it from their next micro-batch."""
        self.versions.write_row(
            self.versions.next_number(), {"model_name": name, **model.as_row()}
        )

    def current(self) -> ServedModel:
        """Return the latest valid model, skipping versions that fail validation."""
        latest_version = self.versions.latest()
        if self._served is None or latest_version != self._checked_up_to:
            self._served, self._checked_up_to = self._newest_valid(), latest_version
        return self._served

    def _newest_valid(self) -> ServedModel:
        for version in reversed(self.versions.numbers()):
            model_df = self.versions.read(version)
            try:
                model = load_model(self.versions.spark, model_df)
            except MixtureError as error:
                _log.warning(
                    "not serving %s: %s", self.versions.location(version), error
                )
            else:
                return ServedModel(
                    version,
                    model_df.first().asDict().get("model_name", str(version)),
                    model,
                )
        raise InvalidModelError(f"{self.versions.path!r} holds no valid model")


def get_scored_table(spark: SparkSession, output_dir: str) -> Versions:
    """Return the output table of a scoring stream, one version per micro-batch."""
    return Versions(spark, f"{output_dir}/scored")


def get_quarantine_table(spark: SparkSession, output_dir: str) -> Versions:
    """Return the malformed lines quarantined by `score_text_stream`, one version per micro-batch."""
    return Versions(spark, f"{output_dir}/quarantine")


def score_stream(
    df: DataFrame,
    column: str,
    registry: ModelRegistry,
    output_dir: str,
    interval: str | None = None,
    after_batch: Callable[[int], None] | None = None,
    keep_vectors: bool = True,
) -> StreamingQuery:
    """Score each micro-batch with the currently served model and write it with the model's name.

    ``after_batch`` is called with the batch ID once each micro-batch is written. Setting
    ``keep_vectors=False`` avoids most of the write volume, but `DriftMonitor` needs the vectors.
    """
    scored_table = get_scored_table(df.sparkSession, output_dir)
    registry.current()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        served = registry.current()
        tagged_df = batch_df.withColumn("model_name", lit(served.name))
        scored_df = with_scores(tagged_df, column, served.model, ASSIGNMENT_FIELDS)
        scored_table.write(
            batch_id, scored_df if keep_vectors else scored_df.drop(column)
        )
        if after_batch:
            after_batch(batch_id)

    return start_stream(df, process_batch, output_dir, interval)


def score_text_stream(
    lines_df: DataFrame, model: Mixture, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Parse and score a stream from `read_lines`, quarantining malformed lines."""
    scored_table = get_scored_table(lines_df.sparkSession, output_dir)
    quarantine_table = get_quarantine_table(lines_df.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with parsed_lines(batch_df) as (points_df, malformed_df):
            quarantine_table.write(batch_id, malformed_df)
            scored_table.write(
                batch_id,
                with_scores(points_df, "points", model, ASSIGNMENT_FIELDS).drop(
                    "points"
                ),
            )

    return start_stream(lines_df, process_batch, output_dir, interval)
