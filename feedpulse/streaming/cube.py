"""Incremental maintenance of the daily cube from the event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from feedpulse.execution import (
    materialize,
    materialize_and_maybe_broadcast,
    union_by_name,
)
from feedpulse.operators import calendars, cube
from feedpulse.operators.calendars import CALENDAR_SCHEMA, USER_DAY_KEYS
from feedpulse.operators.cube import PreaggregatedFacts, Facts
from feedpulse.sinks.cube import cube_table
from feedpulse.sinks.tables import Table
from feedpulse.streaming.runner import StreamRunner
from feedpulse.streaming.stores import PartialAggregateStore


def maintain_daily_cube(
    runner: StreamRunner, feed_df: DataFrame, messages_df: DataFrame
) -> Table:
    """Incrementally update ``daily_cube`` to match a full recompute, however late rows arrive.

    A late profile can reassign messages received on other days, so no day's state could be evicted
    from a state store. Instead, facts are stored in ``cube_facts``, partitioned by day, and user
    calendars in ``cube_calendars``. Each micro-batch finds the user-days it can affect and replaces
    only their contribution to the cells. Fact partitions for other dates are not read.
    """
    fact_state = runner.ledger("cube_facts", cube.FACT_SCHEMA)
    calendar_state = runner.ledger("cube_calendars", CALENDAR_SCHEMA)
    cell_state = runner.ledger("cube_cells", f"{cube.CUBE_SCHEMA}, members bigint")
    table = cube_table(runner.spark, runner.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        day = unix_date("event_date")
        period = col("period")
        fact_store = PartialAggregateStore(
            fact_state, batch_id, day, ["receiver_id", "user_id"], cube.compact_facts
        )
        calendar_store = PartialAggregateStore(
            calendar_state, batch_id, period, ["user_id"], calendars.merged
        )
        new_facts_df = materialize(cube.compact_facts(batch_df))
        if new_facts_df.isEmpty():
            return
        calendar_updates_df, cell_deltas_df = _compute_changes(
            new_facts_df, fact_store, _lookup_calendars(new_facts_df, calendar_store)
        )
        cells_df = cube.merge_cell_deltas(
            union_by_name(cell_state.before(batch_id)[0], cell_deltas_df)
        )
        cells_df = cell_state.commit(batch_id, cells_df)
        table.replace_partitions(
            cells_df.join(cell_deltas_df, "event_date", "left_semi")
        )
        calendar_store.commit(calendar_updates_df)
        fact_store.commit(new_facts_df)

    facts_df = Facts.of_logs(feed_df, messages_df).rows()
    runner.start("daily_cube", facts_df.writeStream.foreachBatch(process_batch))
    return table


def _lookup_calendars(
    new_facts_df: DataFrame, calendar_store: PartialAggregateStore
) -> DataFrame:
    """Return the stored calendars of the users referenced by the new facts."""
    stored_df = calendar_store.all()
    if calendar_store.is_empty():
        return stored_df
    users_df = materialize_and_maybe_broadcast(Facts.of_rows(new_facts_df).users())
    # Calendar files are sorted by user_id, so a batch with few users skips most of each file.
    min_user_id, max_user_id = users_df.agg(F.min("user_id"), F.max("user_id")).first()
    in_range_df = stored_df.filter(col("user_id").between(min_user_id, max_user_id))
    return _materialize_lookup(
        calendars.merged(in_range_df.join(users_df, "user_id", "left_semi"))
    )


def _compute_changes(
    new_facts_df: DataFrame,
    fact_store: PartialAggregateStore,
    old_calendars_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the calendar updates and cell deltas caused by the new facts.

    New dates have no stored facts to look up. New users need no calendar to resolve their profile,
    since all their facts are in the current batch.
    """
    new_facts = PreaggregatedFacts.of_rows(new_facts_df)
    user_days_df = materialize_and_maybe_broadcast(
        Facts.of_rows(fact_store.in_filed_parts(new_facts_df)).user_days()
    )
    existing_feed_df = Facts.of_rows(fact_store.near(user_days_df)).feed.join(
        user_days_df, USER_DAY_KEYS, "left_semi"
    )
    updates_df = materialize(
        calendars.compute_updates(
            old_calendars_df,
            union_by_name(existing_feed_df, new_facts.feed),
            new_facts.messages,
        )
    )
    existing_user_updates_df = updates_df.join(old_calendars_df, "user_id", "left_semi")
    new_calendars_df = _materialize_lookup(
        calendars.merged(union_by_name(old_calendars_df, existing_user_updates_df))
    )

    affected_days_df = materialize_and_maybe_broadcast(
        union_by_name(
            user_days_df,
            calendars.find_affected_receiver_days(new_calendars_df, new_facts.feed),
        ).distinct()
    )
    old_facts_df = _materialize_lookup(
        Facts.of_rows(fact_store.near(affected_days_df)).about(affected_days_df).rows()
    )
    # An existing message's unaffected sender or receiver counts equally in both deltas and cancels.
    retractions_df = cube.compute_cell_deltas(
        PreaggregatedFacts.of_rows(old_facts_df), old_calendars_df, sign=-1
    )
    additions_df = cube.compute_cell_deltas(
        PreaggregatedFacts.of_rows(union_by_name(old_facts_df, new_facts_df)),
        new_calendars_df,
        sign=1,
    )
    return updates_df, materialize(
        cube.merge_cell_deltas(union_by_name(retractions_df, additions_df))
    )


def _materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df``. If it is empty, apply ``limit(0)`` so the optimizer can prune its joins."""
    df = materialize(df)
    return df.limit(0) if df.isEmpty() else df
