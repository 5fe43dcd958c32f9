"""Validate and parse the tab-separated text export of the logs.

Each line holds its log's columns in schema order, unquoted and untrimmed, with ``\\N`` for null.
Validation is stricter than Spark's casts, which would accept `` 12``, ``+3`` or a bare date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    ifnull,
    lit,
    size,
    split,
    when,
)

from feedpulse.execution import with_columns_no_pushdown
from feedpulse.sources.schemas import COLUMNS, LOGS, to_ddl
from feedpulse.sources.tables import with_event_date

QUARANTINE_SCHEMA = "line_id bigint, log_name string, reason string, raw_line string"

_NULL_MARKER = r"\N"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Match only values that are always valid: integers too short to overflow, and non-leap days.
_FAST_PATH_DAY_PATTERN = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
)
_FAST_PATH_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FAST_PATH_FIELD_PATTERNS = {
    "string": r"[^\t]*+",
    "int": r"(?:-?[0-9]{1,9}+|\\N)",
    "bigint": r"(?:-?[0-9]{1,18}+|\\N)",
    "timestamp": f"[1-9][0-9]{{3}}-(?:{_FAST_PATH_DAY_PATTERN}|(?:0[13578]|1[02])-31) {_FAST_PATH_TIME_PATTERN}",
}

# One field more than the widest schema is enough to detect lines with too many fields.
_SPLIT_LIMIT = max(len(COLUMNS[log_name]) for log_name in LOGS) + 1


def typed_schema(log_name: str) -> str:
    """Return the output schema of ``parse_valid_lines`` for the given log."""
    return f"line_id bigint, {to_ddl(COLUMNS[log_name])}, event_date date"


def filter_log_lines(lines: DataFrame, log_name: str) -> DataFrame:
    """Return the lines that belong to the given log."""
    if log_name not in LOGS:
        raise ValueError(f"unknown log {log_name!r}; the logs are {', '.join(LOGS)}")
    return lines.filter(col("log_name") == log_name)


def line_id_range_filter(lines: DataFrame) -> Column:
    """Build a predicate that ``line_id`` is between the minimum and maximum in ``lines``."""
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    return col("line_id").between(lit(min_id), lit(max_id))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its failure ``reason``, which is null for valid lines.

    The reason is the first that applies of ``unknown_log``, ``empty``, ``field_count`` and the
    name of the leftmost column whose field is malformed.
    """
    log_name_col = col("log_name")
    reason = when(log_name_col.isNull() | ~log_name_col.isin(*LOGS), "unknown_log")
    for log_name in LOGS:
        reason = reason.when(
            log_name_col == log_name, _first_validation_error(log_name)
        )
    validated_df = with_columns_no_pushdown(_with_fields(lines), reason=reason)
    return validated_df.select("line_id", "log_name", "reason", "raw_line")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, unchanged, each with its failure reason."""
    fast_path_checks = (
        when(col("log_name") == log_name, _matches_fast_path(log_name))
        for log_name in LOGS
    )
    slow_path_df = lines.filter(~coalesce(*fast_path_checks, lit(False)))
    return validate_lines(slow_path_df).filter(col("reason").isNotNull())


def parse_valid_lines(lines: DataFrame, log_name: str) -> DataFrame:
    """Parse one log's valid lines into typed rows with ``line_id`` and ``event_date``."""
    columns = (
        _cast_field(get("fields", position), data_type).alias(name)
        for position, (name, data_type) in enumerate(COLUMNS[log_name].items())
    )
    valid_df = _with_fields(filter_log_lines(lines, log_name)).filter(
        _matches_fast_path(log_name) | _first_validation_error(log_name).isNull()
    )
    return with_event_date(valid_df.select("line_id", *columns))


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(lines, fields=split("raw_line", "\t", _SPLIT_LIMIT))


def _matches_fast_path(log_name: str) -> Column:
    """Check a whole line with one regex. A match is valid; other lines need per-field checks."""
    line_pattern = r"\t".join(
        _FAST_PATH_FIELD_PATTERNS[data_type] for data_type in COLUMNS[log_name].values()
    )
    return col("raw_line").rlike(rf"\A{line_pattern}\z")


def _first_validation_error(log_name: str) -> Column:
    columns = COLUMNS[log_name]
    reason = when(ifnull(col("raw_line"), lit("")) == "", "empty")
    reason = reason.when(size("fields") != len(columns), "field_count")
    for position, (name, data_type) in enumerate(columns.items()):
        if data_type != "string":
            reason = reason.when(
                ~_is_valid_field(get("fields", position), data_type), name
            )
    return reason


def _is_valid_field(field: Column, data_type: str) -> Column:
    is_castable = _cast_field(field, data_type).isNotNull()
    if data_type == "timestamp":
        return field.rlike(_UTC_TIMESTAMP_PATTERN) & is_castable
    return (field == _NULL_MARKER) | (field.rlike(_INTEGER_PATTERN) & is_castable)


def _cast_field(field: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        return concat(field, lit("Z")).try_cast(data_type)
    return when(field != _NULL_MARKER, field.try_cast(data_type))
