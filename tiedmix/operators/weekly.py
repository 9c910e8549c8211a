"""Incremental weekly retraining of a mixture, with full version history."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tiedmix.functions.dates import utc_week
from tiedmix.functions.vectors import is_valid_vector
from tiedmix.mixture import Mixture
from tiedmix.operators.em import TRAINED_SCHEMA, EmSettings, Fit, em
from tiedmix.plans.blocks import PointBlocks
from tiedmix.plans.frames import create_local_dataframe
from tiedmix.plans.top_k import first_per_key
from tiedmix.sources.versions import Versions

_WEEKLY_SCHEMA = f"week_start date, {TRAINED_SCHEMA}, n_rows bigint, revision bigint"


def _get_week_bounds(week_start: date) -> tuple[datetime, datetime]:
    start_ts = datetime.combine(week_start, time(), timezone.utc)
    return start_ts, start_ts + timedelta(weeks=1)


def read_weekly_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest model written by `retrain_weekly` for each ``week_start``."""
    revisions = Versions(spark, folder)
    if revisions.latest() is None:
        return create_local_dataframe(spark, [], _WEEKLY_SCHEMA)
    return first_per_key(revisions.read_all(), "week_start", desc("revision"))


def retrain_weekly(
    rows: DataFrame,
    column: str,
    timestamp: str,
    start: Mixture,
    folder: str,
    settings: EmSettings = EmSettings(),
    *,
    min_rows: int = 100,
    refit_from: date | None = None,
) -> DataFrame:
    """Fit one model per UTC week, warm-started from the previous one; return `read_weekly_models`.

    Each model is upserted by ``week_start`` (a Monday) as soon as it is fitted, and later calls
    resume after the last week written. Pass a Monday as ``refit_from`` to reprocess stored weeks,
    for example after late-arriving data. Weeks with fewer than ``min_rows`` valid rows are skipped.
    """
    spark = rows.sparkSession
    revisions = Versions(spark, folder)
    if refit_from is None:
        previous_row = revisions.read_row()
    else:
        prior_models_df = read_weekly_models(spark, folder).where(
            col("week_start") < refit_from
        )
        previous_row = prior_models_df.orderBy(desc("week_start")).first()
    model, event_time = start, col(timestamp)
    if previous_row:
        model = Mixture.from_row(previous_row)
        rows = rows.where(event_time >= _get_week_bounds(previous_row["week_start"])[1])

    valid_df = rows.where(is_valid_vector(column, model.d) & event_time.isNotNull())
    counts_df = (
        valid_df.groupBy(utc_week(event_time)).count().where(col("count") >= min_rows)
    )
    for week_start, n_rows in sorted(counts_df.collect()):
        # A timestamp range, unlike the derived week, allows file skipping and partition pruning.
        start_ts, end_ts = _get_week_bounds(week_start)
        points = PointBlocks.of(
            rows.where((event_time >= start_ts) & (event_time < end_ts)),
            column,
            model.d,
        )
        with points.cached(n_rows) as blocks:
            fit = blocks.run(em(Fit(model), settings))
        model = fit.model
        revision = revisions.next_number()
        row = {"week_start": week_start, **fit.as_row(), "revision": revision}
        revisions.write(revision, create_local_dataframe(spark, [row], _WEEKLY_SCHEMA))
    return read_weekly_models(spark, folder)
