"""Batch and streaming readers for the input tables, with schema validation.

A table named ``feed_actions`` is the Parquet file or directory ``<data_dir>/feed_actions.parquet``.
Batch jobs also accept a ``data_dir`` like ``catalog:app``, and then read ``app.feed_actions`` from
the session catalog, regardless of its storage format.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamReader

from feedpulse.functions.times import utc_date
from feedpulse.sinks.folders import Folder
from feedpulse.sources.files import has_file_metadata
from feedpulse.sources.schemas import (
    COLUMNS,
    FEED_ACTIONS,
    LOGS,
    MESSAGE_ACTIONS,
    to_ddl,
)

CATALOG_PREFIX = "catalog:"
MAX_BATCH_BYTES = 2**38

# Date-partitioned logs keep the raw age in this column, since their age column has no zeros.
LOGGED_AGE = "logged_age"

# In a streamed log, this column holds the file path on the first row of each file, otherwise null.
OPENS_FILE = "opens_file"


class SchemaError(ValueError):
    """Raised when a stored table is missing a declared column or has the wrong type for it."""


class LogSource(NamedTuple):
    """Log DataFrames and their storage locations, which are omitted if any log lacks file info."""

    rows: list[DataFrame]
    locations: list[str]

    def feed(self) -> LogSource:
        """Return a source containing only the first log."""
        return LogSource(self.rows[:1], self.locations[:1])


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the declared columns, plus ``event_date`` if the table is partitioned by date.

    The stored schema is validated first, because Spark silently reads a missing column as null.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        df = spark.read.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table}")
        _validate_schema(table, dict(df.dtypes))
    else:
        df = _read_parquet(spark, table_path(data_dir, table), table)
    if LOGGED_AGE in df.columns:
        df = df.withColumn("age", df[LOGGED_AGE])
    has_event_date = dict(df.dtypes).get("event_date") == "date"
    return df.select(*COLUMNS[table], *(["event_date"] if has_event_date else []))


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a reader for new files of any age. Spark's default skips those over a week behind."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, fraction: float = 1.0
) -> DataFrame:
    """Stream a table's files, reading at most ``fraction`` of ``MAX_BATCH_BYTES`` per trigger."""
    try:
        _read_parquet(spark, table_path(data_dir, table), table)
    except AnalysisException as error:
        # A directory with no files yet has no schema to validate.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = file_stream_reader(spark, to_ddl(COLUMNS[table])).option(
        "recursiveFileLookup", True
    )
    reader = reader.option("maxBytesPerTrigger", math.ceil(fraction * MAX_BATCH_BYTES))
    # The file source requires a directory or a glob. A glob also matches a single-file table.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``time``, if it is missing. The operators require it."""
    return (
        df
        if "event_date" in df.columns
        else df.withColumn("event_date", utc_date("time"))
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log: one row per view or like."""
    return with_event_date(read_table(spark, data_dir, FEED_ACTIONS))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log: one row per message, with the sender's attributes."""
    return with_event_date(read_table(spark, data_dir, MESSAGE_ACTIONS))


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the message log."""
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


def locate_logs(
    spark: SparkSession, data_dir: str, logs: Sequence[str] = LOGS
) -> LogSource:
    """Read logs (both by default) with their locations, for jobs that track processed files."""
    dfs = [with_event_date(read_table(spark, data_dir, log)) for log in logs]
    locations = [_resolve_location(spark, data_dir, log) for log in logs]
    return LogSource(
        dfs, locations if all(locations) and all(map(has_file_metadata, dfs)) else []
    )


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log as a stream."""
    return with_event_date(stream_table(spark, data_dir, FEED_ACTIONS))


def stream_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the feed log and the message log as streams, with the extra column ``OPENS_FILE``.

    Each micro-batch is split between the logs in proportion to their sizes, so the smaller one does
    not get weeks ahead while processing a backlog. Each log gets at least 1%, even if it is empty.
    """
    sizes = [Folder(spark, table_path(data_dir, log)).size() for log in LOGS]
    fractions = [max(size / max(sum(sizes), 1), 0.01) for size in sizes]
    streams = (
        stream_table(spark, data_dir, log, fraction)
        for log, fraction in zip(LOGS, fractions)
    )
    file_path = when(col("_metadata.row_index") == 0, col("_metadata.file_path"))
    return [
        with_event_date(stream.withColumn(OPENS_FILE, file_path)) for stream in streams
    ]


def _resolve_location(spark: SparkSession, data_dir: str, table: str) -> str | None:
    if not data_dir.startswith(CATALOG_PREFIX):
        return table_path(data_dir, table)
    qualified_name = f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table}"
    details = spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", [qualified_name]).collect()
    location = next(
        (row.data_type for row in details if row.col_name == "Location"), None
    )
    # Partitions may have custom locations, which listing the table location would miss.
    prefix = location and f"{unquote(urlsplit(location).path)}/"
    paths = (
        unquote(urlsplit(file).path)
        for file in spark.table(qualified_name).inputFiles()
    )
    return (
        location
        if prefix and all(f"{path}/".startswith(prefix) for path in paths)
        else None
    )


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    df = spark.read.parquet(path)
    dtypes = dict(df.dtypes)
    _validate_schema(
        table, {name: dtype.removesuffix("_ntz") for name, dtype in dtypes.items()}
    )
    if "timestamp_ntz" in dtypes.values():
        # With the declared schema, timestamps stored without a time zone are read as UTC.
        return spark.read.schema(to_ddl(COLUMNS[table])).parquet(path)
    return df


def _validate_schema(table: str, stored_types: dict[str, str]) -> None:
    errors = []
    for name, expected in COLUMNS[table].items():
        actual = stored_types.get(name)
        if actual is None:
            errors.append(f"column {name} is missing")
        elif actual != expected:
            errors.append(f"column {name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
