"""SparkSession factory with the recommended settings for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect results, so the library also works with an externally built session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps carry no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression more than doubles plan building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A study generates more classes than the default cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the recommended ones."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
