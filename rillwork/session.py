"""Helpers for building a Spark session and temporarily overriding its settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLEAN_CHECKPOINTS_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Streams checkpoint intermediate results in every micro-batch; let Spark clean them up.
    CLEAN_CHECKPOINTS_SETTING: "true",
    "spark.checkpoint.compress": "true",
    # Every micro-batch runs the same few plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile methods above this size, which a large rule set would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression slows down each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("rillwork")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Read a session setting as an integer."""
    return int(spark.conf.get(name, str(default)))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the same local disk."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
