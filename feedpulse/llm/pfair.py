"""Earliest-deadline-first Pfair scheduling, parallelized over ranges of slots.

A slot range can be scheduled once the blocks pending at its first slot are known. These follow from
the backlog, the number of blocks released but not yet served, which can be computed without a
schedule because every slot serves exactly one block. A first pass summarizes each range's backlog,
and a second schedules all ranges in parallel, with the same result as a sequential loop.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from feedpulse.execution import repartition_across_cores
from feedpulse.llm.frames import num_partitions_for

_SCHEDULE_SCHEMA = pa.schema(
    dict.fromkeys(("source", "turn", "release", "deadline", "slot"), pa.int64())
)


def pfair_schedule(
    sources: DataFrame, num_slots: int, slots_per_task: int
) -> DataFrame:
    """Return the ``release``, ``deadline`` and ``slot`` of each ``turn`` in the first ``num_slots`` slots.

    ``sources`` has a numeric id ``source``, a ``name``, a positive integer ``share``, and the
    number of ``blocks`` to return turns for. Deadline ties are broken by ascending name, nulls first.
    """

    def get_slot_range(group: pa.Table) -> range:
        start = group["stretch"][0].as_py() * slots_per_task
        return range(start, min(start + slots_per_task, num_slots))

    def summarize_backlog(group: pa.Table) -> pa.Table:
        lows = backlog_lows(
            list(map(int, group["share"].to_pylist())), get_slot_range(group)
        )
        # There are as many backlog levels as sources, so store one level on each source's row.
        levels = pa.array(np.arange(len(lows)))
        return group.append_column("level", levels).append_column("low", pa.array(lows))

    def schedule_range(group: pa.Table) -> pa.Table:
        group = group.sort_by([("named", "ascending"), ("name", "ascending")])
        shares = list(map(int, group["share"].to_pylist()))
        source_ids = group["source"].to_pylist()
        block_counts = group["blocks"].to_pylist()
        assignments = assign_slots(
            shares, get_slot_range(group), sorted(group["low"].to_pylist())
        )
        rows = [
            (source_ids[i], turn, *times)
            for i, turn, *times in assignments
            if turn < block_counts[i]
        ]
        columns = np.array(rows, np.int64).reshape(-1, len(_SCHEDULE_SCHEMA)).T
        return pa.table(list(columns), schema=_SCHEDULE_SCHEMA)

    has_name = col("name").isNotNull().alias("named")
    sources = sources.select("source", has_name, "name", "share", "blocks")
    range_ids = sequence(lit(0), lit(num_partitions_for(num_slots, slots_per_task) - 1))
    tasks = repartition_across_cores(
        sources.withColumn("stretch", explode(range_ids)), "stretch"
    )
    summaries = tasks.groupBy("stretch").applyInArrow(
        summarize_backlog, f"{tasks.schema.toNullable().toDDL()}, level long, low long"
    )
    level_window = Window.partitionBy("level").orderBy("stretch")
    previous_low = zeroifnull(
        F.max("low").over(level_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    initial_states = repartition_across_cores(
        summaries.withColumn("low", previous_low), "stretch"
    )
    return initial_states.groupBy("stretch").applyInArrow(
        schedule_range, from_arrow_schema(_SCHEDULE_SCHEMA)
    )


def backlog_lows(shares: Sequence[int], slots: range) -> np.ndarray:
    """For each level from 0, return the last time one of ``slots`` ended with backlog <= that level.

    Levels that the backlog never dropped to get time 0, before any block was released.
    """
    period = sum(shares)
    released_before = [-(-slots.start * share // period) for share in shares]
    release_offsets = (
        turn * period // share - slots.start
        for share, first_turn in zip(shares, released_before)
        for turn in range(first_turn, -(-slots.stop * share // period))
    )
    release_counts = np.bincount(
        np.fromiter(release_offsets, np.int64), minlength=len(slots)
    )
    backlog = sum(released_before) - slots.start + np.cumsum(release_counts - 1)
    suffix_min = np.minimum.accumulate(backlog[::-1])[::-1]
    end_offsets = np.searchsorted(suffix_min, np.arange(len(shares)), "right")
    return np.where(end_offsets > 0, slots.start + end_offsets, 0)


def assign_slots(
    shares: Sequence[int], slots: range, lows: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield (source, turn, release, deadline, slot) for the block assigned to each of ``slots``.

    ``lows`` are the ``backlog_lows`` of all earlier slots. Deadline ties are broken by the order of
    the sources in ``shares``.
    """
    period = sum(shares)

    def release_time(source: int, turn: int) -> int:
        return turn * period // shares[source]

    def deadline_key(source: int, turn: int) -> tuple[int, int, int]:
        return -(-(turn + 1) * period // shares[source]), source, turn

    next_turns = [-(-slots.start * share // period) for share in shares]
    release_queue = sorted(
        (release_time(i, turn), i, turn) for i, turn in enumerate(next_turns)
    )
    carryover_candidates = sorted(
        (release_time(i, turn - 1), i, turn - 1)
        for i, turn in enumerate(next_turns)
        if slots.start * shares[i] % period
    )
    # Of the blocks released by a given slot, the number still pending cannot exceed the minimum
    # backlog since that slot, and those with the earliest deadlines were served first.
    ready_queue: list[tuple[int, int, int]] = []
    for released_at, source, turn in carryover_candidates:
        heapq.heappush(ready_queue, deadline_key(source, turn))
        if len(ready_queue) > bisect_right(lows, released_at):
            heapq.heappop(ready_queue)
    for slot in slots:
        while release_queue and release_queue[0][0] <= slot:
            _, source, turn = release_queue[0]
            heapq.heapreplace(
                release_queue, (release_time(source, turn + 1), source, turn + 1)
            )
            heapq.heappush(ready_queue, deadline_key(source, turn))
        deadline, source, turn = heapq.heappop(ready_queue)
        yield source, turn, release_time(source, turn), deadline, slot
