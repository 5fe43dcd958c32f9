"""Ingestion jobs: partition the logs by date, load text exports and audit data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from feedpulse.execution import materialize, resolve_output_dir, union_by_name
from feedpulse.functions.segments import age_or_null
from feedpulse.operators import quality
from feedpulse.periods import DateRange
from feedpulse.sinks.exports import append_lines, load_lines, quarantine_table
from feedpulse.sinks.tables import SnapshotTable, Table
from feedpulse.sources import exports
from feedpulse.sources.schemas import COLUMNS, EXPORT_LINES, FEED_ACTIONS, LOGS, to_ddl
from feedpulse.sources.tables import LOGGED_AGE, read_logs, read_table, table_path

__all__ = [
    "event_logs_by_date",
    "export_quarantine",
    "export_load",
    "log_quality_audit",
]


def event_logs_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write both logs partitioned by event date and return statistics for each partition.

    Every row is kept, and the only change is that age 0 becomes null. A rerun overwrites the
    partitions for the dates it reads: all of them, or just ``days``. ``output_dir`` can be used as
    any batch job's ``data_dir``. That job then benefits from partition pruning and returns the same
    result, because the extra ``logged_age`` column preserves the original zeros.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if output_root.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError(
            "the dated logs need a folder of their own, not that of the raw logs"
        )

    def filter_by_date(log: DataFrame) -> DataFrame:
        return days.select(log) if days else log

    partition_stats = []
    for name, log in zip(LOGS, read_logs(spark, data_dir)):
        schema = f"{to_ddl(COLUMNS[name])}, {LOGGED_AGE} int, event_date date"
        table = Table(
            spark, table_path(output_root, name), schema, ["event_date"], bulky=True
        )
        table.replace_partitions(
            filter_by_date(log).withColumns({LOGGED_AGE: log.age, "age": age_or_null()})
        )
        partition_stats.append(
            quality.compute_daily_log_stats(filter_by_date(table.read()), name)
        )
    return union_by_name(*partition_stats)


def export_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate a text export of both logs before loading and return invalid lines with reasons.

    Writes the invalid lines to ``quarantine`` and the counts of passed and failed lines per log to
    ``export_counts``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    validated_lines = exports.validate_lines(read_table(spark, data_dir, EXPORT_LINES))
    is_invalid = col("reason").isNotNull()
    # Aggregate valid lines to one count per log in the same pass, so the export is parsed once.
    validation_results = materialize(
        validated_lines.groupBy(
            when(is_invalid, col("line_id")).alias("line_id"),
            "log_name",
            "reason",
            when(is_invalid, col("raw_line")).alias("raw_line"),
        ).agg(count_if(~is_invalid).alias("passed"))
    )
    invalid_lines = validation_results.filter(is_invalid).drop("passed")
    append_lines(invalid_lines, [(quarantine_table(spark, output_root), invalid_lines)])
    counts = validation_results.groupBy("log_name").agg(
        F.sum("passed").alias("passed"), count("reason").alias("failed")
    )
    schema = "log_name string, passed bigint, failed bigint"
    SnapshotTable(spark, f"{output_root}/export_counts", schema).publish(counts)
    return invalid_lines


def export_load(
    spark: SparkSession,
    data_dir: str,
    *,
    log: str = FEED_ACTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one log's text export (the feed by default) into a typed, date-partitioned table.

    Invalid lines are written to ``quarantine`` unchanged. An export contains only part of each
    date, so rows are appended. Deduplication on ``line_id`` makes reruns idempotent, and an export
    that reuses a stored ``line_id`` for a different line is rejected. Returns the stored table.
    """
    lines = exports.filter_log_lines(read_table(spark, data_dir, EXPORT_LINES), log)
    (table,) = load_lines(lines, (log,), resolve_output_dir(spark, output_dir))
    return table.read().drop("event_date")


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality violations that distort metrics, per log and day.

    Covers missing IDs and ages, unknown labels, duplicate rows, late-arriving rows and timestamps
    in the future due to clock skew.
    """
    logs = zip(LOGS, read_logs(spark, data_dir))
    return union_by_name(
        *(quality.count_daily_violations(log, name) for name, log in logs)
    )
