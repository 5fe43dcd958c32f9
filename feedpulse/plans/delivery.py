"""Ingest a raw text delivery of both logs, restate the KPIs and cube, and publish daily reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedpulse.execution import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    union_by_name,
)
from feedpulse.functions.metrics import to_additive_counts, sum_columns
from feedpulse.functions.segments import ATTRIBUTES
from feedpulse.functions.times import date_literal, midnight_literal
from feedpulse.operators import audience, cube, kpis
from feedpulse.operators.calendars import CALENDAR_SCHEMA
from feedpulse.operators.cube import PreaggregatedFacts, Facts
from feedpulse.periods import date_filter, yesterday
from feedpulse.plans import defaults
from feedpulse.sinks.cube import cube_table, merge_late_facts, update_calendars
from feedpulse.sinks.exports import load_lines
from feedpulse.sinks.reports import publish_app_report, publish_feed_report
from feedpulse.sinks.tables import SnapshotTable, collect_event_dates
from feedpulse.sources.exports import line_id_range_filter
from feedpulse.sources.schemas import EXPORT_LINES, LOGS
from feedpulse.sources.tables import read_logs, read_table

__all__ = ["delivery_to_report"]

_GROUP_KEYS = ("event_date", "user_id", *ATTRIBUTES, "receiver_id")
_COUNT_COLUMNS = ("actions", "likes", "views", "messages")


def delivery_to_report(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    run_date: date = defaults.DELIVERY_RUN_DATE,
    snapshot_date: date = defaults.RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest a delivery, restate the stored KPIs and cube, and publish yesterday's reports.

    The logs in ``data_dir`` are a base snapshot taken on ``snapshot_date``. A delivery is an
    incremental batch, read from ``export_lines`` in ``delivery_dir`` (default: ``data_dir``). Valid
    lines are appended to ``exported_<log>`` and invalid lines go to ``quarantine``. The first run
    builds ``daily_kpis`` and ``daily_cube`` from the snapshot. After that, only dates affected by
    the delivery and dates completed since the last run are recomputed.

    Returns every KPI for every date before ``run_date``, with its ``old_value`` as of the previous
    run date and a status of ``new``, ``restated`` or ``unchanged``. Retries return the same result.
    """
    if run_date <= snapshot_date:
        raise ValueError(
            f"the run date {run_date} must follow the snapshot of {snapshot_date}"
        )
    folder, snapshot_logs = resolve_output_dir(spark, output_dir), read_logs(
        spark, data_dir
    )
    marts = _DataMarts(spark, folder)
    if not marts.published():
        snapshot_logs = marts.build(*snapshot_logs, snapshot_date)
    kpi_versions = marts.published()
    if run_date < max(kpi_versions):
        raise ValueError(f"{folder} has already been brought up to {max(kpi_versions)}")

    lines_df = read_table(spark, delivery_dir or data_dir, EXPORT_LINES)
    in_delivery = line_id_range_filter(lines_df)
    is_unpublished = _on_or_after_day(max(kpi_versions))
    ingested_logs = [
        to_additive_counts(table.read())
        for table in load_lines(lines_df, LOGS, folder, in_delivery)
    ]
    logs = [
        union_by_name(to_additive_counts(base_df), ingested_df)
        for base_df, ingested_df in zip(snapshot_logs, ingested_logs)
    ]
    unprocessed_logs = [
        union_by_name(
            to_additive_counts(base_df).filter(is_unpublished),
            ingested_df.filter(is_unpublished | in_delivery),
        )
        for base_df, ingested_df in zip(snapshot_logs, ingested_logs)
    ]
    kpis_df = marts.restate(logs, unprocessed_logs, run_date)
    publish_feed_report(logs[0], yesterday(run_date), folder)
    publish_app_report(
        audience.union_events(*logs), marts.starts.read(), yesterday(run_date), folder
    )

    previous_run_date = max(day for day in kpi_versions if day < run_date)
    return kpis.compare_with_previous_run(
        kpis_df,
        marts.kpis.read_version(kpi_versions[previous_run_date]),
        previous_run_date,
    )


class _DataMarts:
    """KPI and cube tables over the snapshot and deliveries, plus aggregates to update them cheaply."""

    def __init__(self, spark: SparkSession, folder: str):
        self.cube = cube_table(spark, folder)
        self.kpis = SnapshotTable(spark, f"{folder}/daily_kpis", kpis.KPI_SCHEMA)
        summaries_dir = f"{folder}/delivery_summaries"
        self.spark, self.summaries = spark, summaries_dir
        self.activity = SnapshotTable(
            spark, f"{summaries_dir}/activity", kpis.ACTIVITY_SCHEMA
        )
        self.starts = SnapshotTable(
            spark, f"{summaries_dir}/first_seen", audience.FIRST_SEEN_SCHEMA
        )
        self.calendars = SnapshotTable(
            spark, f"{summaries_dir}/calendars", CALENDAR_SCHEMA
        )

    def build(
        self, feed: DataFrame, messages: DataFrame, run_date: date
    ) -> list[DataFrame]:
        """Run the initial full load of the tables, scanning each log once.

        Returns the logs aggregated by user and day, which is sufficient for all tables and reports.
        """
        feed, feed_row_count = self._condensed("feed_days", feed)
        messages, message_row_count = self._condensed("message_days", messages)
        complete_day_logs = [
            log.filter(_before_day(run_date)) for log in (feed, messages)
        ]
        self._publish_kpis(
            run_date,
            lambda: self._add_newcomers(feed, messages),
            lambda: self._build_cube(
                PreaggregatedFacts.of_logs(*complete_day_logs),
                feed_row_count + 2 * message_row_count,
            ),
            lambda: self.activity.publish(
                kpis.compute_daily_app_activity(
                    audience.union_events(*complete_day_logs)
                )
            ),
        )
        return [feed, messages]

    def published(self) -> dict[date, str]:
        """Return the latest KPI table version for each run date."""
        versions = reversed(list(self.kpis.versions.annotated()))
        return {
            date.fromisoformat(metadata["run_date"]): version
            for version, metadata in versions
        }

    def restate(
        self, logs: Sequence[DataFrame], unseen: Sequence[DataFrame], run_date: date
    ) -> DataFrame:
        """Incrementally update the tables for dates before ``run_date`` and return their KPIs.

        ``unseen`` holds the rows that may be unprocessed. It only determines what to recompute, so
        duplicates are harmless and every step is idempotent. It is materialized once for all steps.
        """
        unseen = [materialize(_aggregate_by_user_day(log)) for log in unseen]
        complete_day_logs, late_logs = (
            [log.filter(_before_day(run_date)) for log in dfs] for dfs in (logs, unseen)
        )
        return self._publish_kpis(
            run_date,
            lambda: self._add_newcomers(*unseen),
            lambda: self._restate_cube(
                Facts.of_logs(*complete_day_logs), Facts.of_logs(*late_logs)
            ),
            lambda: self._restate_activity(
                audience.union_events(*complete_day_logs),
                audience.union_events(*late_logs),
            ),
        )

    def _publish_kpis(
        self, run_date: date, *updates: Callable[[], object]
    ) -> DataFrame:
        """Update the other tables, then publish the KPIs last as the run date's commit marker."""
        run_concurrently(self.spark, *updates)
        version = self.kpis.publish(
            kpis.compute_app_kpis(self.activity.read(), self.starts.read())
        )
        self.kpis.versions.annotate(version, {"run_date": run_date.isoformat()})
        return self.kpis.read_version(version)

    def _condensed(self, table_name: str, log: DataFrame) -> tuple[DataFrame, int]:
        """Write a user-day aggregate, date-sorted for data skipping; return it and its row count."""
        aggregated_df = _aggregate_by_user_day(log).sortWithinPartitions("event_date")
        observation = Observation()
        schema = aggregated_df.schema.toNullable().toDDL()
        table = SnapshotTable(self.spark, f"{self.summaries}/{table_name}", schema)
        version = table.publish(
            aggregated_df.observe(observation, count("*").alias("rows"))
        )
        return table.read_version(version), observation.get["rows"]

    def _add_newcomers(self, feed: DataFrame, messages: DataFrame) -> None:
        self.starts.publish(
            audience.update_first_seen(self.starts.read(), feed, messages)
        )

    def _build_cube(self, facts: Facts, max_rows: int) -> None:
        self.calendars.publish(update_calendars(self.calendars.read(), facts, facts))
        self.cube.replace_partitions(cube.cube(cube.user_days(facts, max_rows)))

    def _restate_cube(self, facts: Facts, late_facts: Facts) -> None:
        self.calendars.publish(
            update_calendars(self.calendars.read(), late_facts, facts)
        )
        merge_late_facts(self.cube, late_facts, facts, self.calendars.read())

    def _restate_activity(
        self, events_df: DataFrame, late_events_df: DataFrame
    ) -> None:
        stale_dates = collect_event_dates(late_events_df)
        recomputed_df = kpis.compute_daily_app_activity(
            events_df.filter(date_filter(stale_dates))
        )
        is_stale = col("event_date").isin([date_literal(day) for day in stale_dates])
        self.activity.publish(
            union_by_name(recomputed_df, self.activity.read().filter(~is_stale))
        )


def _aggregate_by_user_day(log: DataFrame) -> DataFrame:
    """Aggregate counts and latest ``time`` by date, user, attributes and (for messages) receiver."""
    counts_df = to_additive_counts(log)
    group_keys, count_columns = (
        [name for name in names if name in counts_df.columns]
        for names in (_GROUP_KEYS, _COUNT_COLUMNS)
    )
    return counts_df.groupBy(*group_keys).agg(
        F.max("time").alias("time"), *sum_columns(*count_columns)
    )


def _before_day(day: date) -> Column:
    return col("time") < midnight_literal(day)


def _on_or_after_day(day: date) -> Column:
    """Match rows from ``day`` on. The date predicate allows data skipping without ``time`` stats."""
    return (col("event_date") >= date_literal(day)) & ~_before_day(day)
