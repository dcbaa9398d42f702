"""Build a Spark session with the configuration that the library is tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Wide schemas generate methods above this size, which the JVM will not JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Row counts arrive through this queue, which drops events when a very large job overflows it.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Recording a call site for every column expression slows down planning for wide schemas.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps each overridden (session, config key) to its original value and active overrides.
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, list[str]]] = {}
_conf_lock = Lock()


def build_session(
    app_name: str = "tableferry",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block.

    Blocks in different threads may overlap. The original value is restored when the last one exits.
    """
    with _conf_lock:
        original_value, overrides = _conf_overrides.get((spark, name)) or (
            spark.conf.get(name),
            [],
        )
        _conf_overrides[spark, name] = original_value, overrides
        overrides.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            overrides.remove(value)
            spark.conf.set(name, overrides[-1] if overrides else original_value)
            if not overrides:
                del _conf_overrides[spark, name]
