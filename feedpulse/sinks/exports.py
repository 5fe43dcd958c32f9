"""Load text log exports into typed tables and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedpulse.sinks.tables import Table
from feedpulse.sources import exports


def quarantine_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table that stores the invalid lines of all deliveries unchanged."""
    return Table(
        spark, f"{output_dir}/quarantine", exports.QUARANTINE_SCHEMA, bulky=True
    )


def load_lines(
    lines: DataFrame,
    log_names: tuple[str, ...],
    output_dir: str,
    id_range_filter: Column | None = None,
) -> list[Table]:
    """Append valid lines to each log's ``exported_<log>`` table and quarantine invalid ones."""
    spark, writes = lines.sparkSession, []
    for log_name in log_names:
        path = f"{output_dir}/exported_{log_name}"
        schema = exports.typed_schema(log_name)
        table = Table(spark, path, schema, ["event_date"], bulky=True)
        writes.append((table, exports.parse_valid_lines(lines, log_name)))
    quarantine_write = (
        quarantine_table(spark, output_dir),
        exports.get_invalid_lines(lines),
    )
    append_lines(lines, [*writes, quarantine_write], id_range_filter)
    return [table for table, _ in writes]


def append_lines(
    lines: DataFrame,
    writes: Sequence[tuple[Table, DataFrame]],
    id_range_filter: Column | None = None,
) -> None:
    """Append each subset of a delivery's lines to its target table.

    Lines that are already stored are skipped, so reruns are idempotent. If an existing ``line_id``
    arrives with different content, ``ValueError`` is raised before anything is written. Pass a
    precomputed ``exports.line_id_range_filter(lines)`` as ``id_range_filter`` to avoid a scan.
    """
    if id_range_filter is None:
        id_range_filter = exports.line_id_range_filter(lines)
    for table, df in writes:
        existing_rows = table.read().filter(id_range_filter)
        if existing_rows.isEmpty():
            continue
        matched_rows = existing_rows.join(lines, "line_id", "left_semi")
        conflicts = matched_rows.subtract(df.select(*matched_rows.columns))
        conflict_count, example_id = conflicts.agg(count("*"), F.min("line_id")).first()
        if conflict_count:
            raise ValueError(
                f"{table.path} holds other lines under {conflict_count} ids of this delivery, such as "
                f"{example_id}; line_id must not be used again"
            )
    for table, df in writes:
        table.append_new(df, ["line_id"], near=id_range_filter)
