"""Spark session creation and configuration."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

OWN_WORKERS_KEY = "spark.tiedmix.ownWorkers"
"""Set to true at application startup to let the library tune the application's Python workers."""

_settings_lock = threading.RLock()


def with_settings(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Rebind a DataFrame to an isolated session that uses ``settings`` as defaults for unset keys.

    The caller's session, which is shared with other threads and queries, is not modified.
    """
    spark = df.sparkSession
    view_name = f"tiedmix_{uuid.uuid4().hex}"
    isolated_session = _create_session_with_settings(
        spark.sparkContext, frozenset((settings | spark.conf.getAll).items())
    )
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        # The public API would also uncache the DataFrame if the caller has cached it.
        spark._jsparkSession.sessionState().catalog().dropGlobalTempView(view_name)


@lru_cache(maxsize=16)
def _create_session_with_settings(
    context: SparkContext, settings: frozenset
) -> SparkSession:
    session = SparkSession(context).newSession()
    inherited_settings = session.conf.getAll
    for key, value in settings:
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply defaults for the session's unset keys, holding a lock for the block.

    Intended for short blocks that start a streaming query, which copies its configuration but must
    belong to the caller's session. Use `with_settings` for everything else.
    """
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def create_local_session(
    cores: int | str = "*", memory: str = "8g", settings: dict | None = None
) -> SparkSession:
    """Return a local-mode session tuned for many short jobs. On a cluster, create your own."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tiedmix")
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(OWN_WORKERS_KEY, "true")
        .config(map=settings or {})
        .getOrCreate()
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
