"""SparkSession setup for the CLI, and a context manager for temporary config defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Multi-step jobs reuse the same generated code, and the default cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reelworks",
    settings: Mapping[str, str] | None = None,
    runs_user_sql: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions are left to ``spark-submit``.

    The library's results do not depend on ANSI mode, and disabling it lets dirty numeric data be parsed with a
    plain, much faster cast. It is therefore disabled unless it was set explicitly or ``runs_user_sql`` is true,
    since user SQL must not overflow silently.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if not runs_user_sql and spark.conf.get("spark.sql.ansi.enabled", None) is None:
        spark.conf.set("spark.sql.ansi.enabled", "false")
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
