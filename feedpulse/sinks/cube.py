"""Daily cube tables and incremental merging of late-arriving rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from feedpulse.execution import materialize, union_by_name
from feedpulse.functions.metrics import to_additive_counts
from feedpulse.operators import calendars, cube
from feedpulse.periods import LoadWindow
from feedpulse.sinks.catalog import CatalogTable
from feedpulse.sinks.sums import LogAggregates
from feedpulse.sinks.tables import Table, collect_event_dates
from feedpulse.sinks.users import MergeStrategy, calendar_table
from feedpulse.sources.tables import LogSource

_log = logging.getLogger(__name__)


def cube_table(spark: SparkSession, output_dir: str, name: str = "daily_cube") -> Table:
    """Return the date-partitioned cube table in ``output_dir``, creating it if missing."""
    table = Table(spark, f"{output_dir}/{name}", cube.CUBE_SCHEMA, ["event_date"])
    table.create()
    return table


def catalog_cube_table(spark: SparkSession, output_dir: str, name: str) -> CatalogTable:
    """Return the cube table registered as ``name``, creating it in ``output_dir`` if missing."""
    table = CatalogTable(spark, name, cube.CUBE_SCHEMA)
    table.create(output_dir)
    return table


def merge_late_facts(
    table: Table, late_facts: cube.Facts, facts: cube.Facts, user_calendars: DataFrame
) -> DataFrame:
    """Update the stored cube to match ``facts``, assuming at most ``late_facts`` are missing.

    ``user_calendars`` must cover all facts and is used to find the other dates affected by a
    late-arriving user profile. Only those dates and the late facts' own dates are read and
    recomputed. Only partitions that changed are overwritten, which also removes their stale cells.
    The merge is idempotent: repeating it writes nothing. Returns the inserted or updated cells.
    """
    late_facts = late_facts._replace(
        feed=materialize(late_facts.feed.select(*calendars.USER_DAY_KEYS).distinct())
    )
    receiver_days = calendars.find_affected_receiver_days(
        user_calendars, late_facts.feed
    )
    affected_dates = collect_event_dates(
        union_by_name(late_facts.rows(), receiver_days)
    )
    activity = cube.build_sparse_user_days(
        facts.on(affected_dates).materialized(), user_calendars
    )
    recomputed_cube = materialize(cube.cube(activity))
    changes = materialize(
        cube.diff_cubes(recomputed_cube, table.read_partitions(affected_dates))
    )
    changed_dates = collect_event_dates(changes)
    _log.info(
        "late rows reach %d dates of the cube and change %d",
        len(affected_dates),
        len(changed_dates),
    )
    if changed_dates:
        table.replace_partitions(recomputed_cube.join(changes, "event_date", "semi"))
    return changes.dropna(subset=cube.MEASURES)


def repair_cube(
    spark: SparkSession,
    output_dir: str,
    logs: LogSource,
    load_window: LoadWindow,
    aggregates: LogAggregates | None = None,
) -> DataFrame:
    """Run ``merge_late_facts`` for ``load_window`` and all files added since the last repair.

    Also updates ``user_calendars`` in ``output_dir`` from the dates with new rows. If a previously
    merged file has been replaced, every date that still has rows is recomputed. If ``aggregates``
    is provided, it is read instead of the raw logs.
    """
    table = calendar_table(spark, output_dir)
    is_initial_load = table.versions.latest() is None
    if is_initial_load and not aggregates:
        # New calendars need the full history aggregated by user and day, which the cube can reuse.
        aggregates = LogAggregates.of(logs, load_window)
    if aggregates:
        log_dfs, load_times = (
            aggregates.split_by(load_window).rows,
            aggregates.load_times,
        )
        facts = cube.PreaggregatedFacts.of_logs(*log_dfs)
    else:
        log_dfs, load_times = logs.rows, []
        facts = cube.Facts.of_logs(*log_dfs)

    def compute_calendar_updates(
        stored_calendars: DataFrame, *new_rows: DataFrame
    ) -> DataFrame:
        new_facts = facts if is_initial_load else cube.Facts.of_logs(*new_rows)
        return _calendar_changes(stored_calendars, new_facts, facts)

    strategy = MergeStrategy(compute_calendar_updates, calendars.merged)
    with table.catching_up(strategy, logs, load_times) as (user_calendars, new_log_dfs):
        late_facts = [
            load_window.select(to_additive_counts(log_df)) for log_df in log_dfs
        ]
        late_facts = cube.Facts.of_logs(
            *(
                map(union_by_name, late_facts, map(to_additive_counts, new_log_dfs))
                if new_log_dfs
                else late_facts
            )
        )
        return merge_late_facts(
            cube_table(spark, output_dir), late_facts, facts, user_calendars
        )


def update_calendars(
    stored_calendars: DataFrame, late_facts: cube.Facts, facts: cube.Facts
) -> DataFrame:
    """Return calendars updated to match ``facts``, assuming at most ``late_facts`` are missing."""
    return calendars.merged(
        union_by_name(
            stored_calendars, _calendar_changes(stored_calendars, late_facts, facts)
        )
    )


def _calendar_changes(
    stored_calendars: DataFrame, late_facts: cube.Facts, facts: cube.Facts
) -> DataFrame:
    affected_facts = (
        facts if late_facts is facts else facts.on(collect_event_dates(late_facts.feed))
    )
    return calendars.compute_updates(
        stored_calendars, affected_facts.feed_days(), late_facts.messages
    )
