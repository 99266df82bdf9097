"""Spark session configuration. The library works with any session and preserves its settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from orderlake.arguments import check_type

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join keys and oversized daily partitions on write.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each partition becomes one file, and Parquet is several times smaller than shuffle data.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts of active ``preferring`` contexts, keyed by session ID and config key.
_ACTIVE_OVERRIDES: Counter[tuple[str, str]] = Counter()
_LOCK = threading.Lock()


def create_session(app_name: str = "orderlake") -> SparkSession:
    """Get or create a session. Cluster configuration takes precedence over :data:`SETTINGS`."""
    check_type("app_name", app_name, str)
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS)
        .getOrCreate()
    )
    for key, value in SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def preferring(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that the session has already set.

    Use only for settings that do not affect results. Contexts may overlap across threads: a
    setting stays in effect until the last context that requested it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    acquired_keys = []
    try:
        with _LOCK:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif (session_id, key) not in _ACTIVE_OVERRIDES:
                    continue
                _ACTIVE_OVERRIDES[session_id, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _LOCK:
            for key in acquired_keys:
                _ACTIVE_OVERRIDES[session_id, key] -= 1
                if not _ACTIVE_OVERRIDES[session_id, key]:
                    del _ACTIVE_OVERRIDES[session_id, key]
                    spark.conf.unset(key)
