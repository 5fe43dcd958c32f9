"""Weighted source mixing using proportionate-fair (Pfair) scheduling.

See Baruah et al., "Proportionate progress: a notion of fairness in resource allocation" (1996).
Each source is shuffled and split into fixed-size blocks of documents. For a source with share w,
block k (zero-based) is released at slot floor(k / w) and is due before slot ceil((k + 1) / w). Each
slot is assigned to the released block with the earliest deadline. After any t slots, each source's
block count therefore differs from w * t by less than one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from feedpulse.execution import MAX_BROADCAST_ROWS, literal_table, materialize
from feedpulse.llm.frames import require_positive, salted_join
from feedpulse.llm.pfair import pfair_schedule, assign_slots

ADDED_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

Source = str | None

# Broadcast short schedules, whose few join keys would cause skew. Long ones spread rows evenly.
_MAX_LOCAL_SLOTS = 2**14


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    slots: int,
    block_docs: int = 8,
    max_epochs: int = 1,
    seed: int = 0,
    docs_per_task: int = 2**12,
    slots_per_task: int = 2**16,
) -> DataFrame:
    """Schedule documents so that every prefix of the mix matches the per-``source`` weights.

    The mix consists of the first ``slots`` blocks. Each row is returned with its input columns plus
    ``ADDED_COLUMNS``, which overwrite existing columns of the same name: the source's normalized
    ``weight``, the row's ``block`` and that block's ``release``, ``deadline`` and ``slot``, the
    row's ``position`` in the mix, and ``selected``, which is true if its slot is within the mix. An
    exhausted source starts a new ``epoch``, which adds rows, up to ``max_epochs``. After that its
    slots are left empty and the other sources keep their proportions.

    Null is treated as a regular source. Rows from a source without a positive weight are not
    selected and have no slot. Rows are shuffled by a hash of ``seed`` and ``doc_id``. Rows with a
    null id are dropped, and duplicate rows each get their own position. Document text is not read,
    and empty input produces empty output. Shares use exact arithmetic. The schedule extends to the
    latest deadline of any row or until it repeats, so a tiny weight on a large source is expensive.
    """
    require_positive(block_docs=block_docs, max_epochs=max_epochs)
    require_positive(docs_per_task=docs_per_task, slots_per_task=slots_per_task)
    schema = "weighted string, share decimal(38, 0)"
    shares = literal_table(
        docs.sparkSession, to_integer_shares(weights).items(), schema
    )
    sources = count_docs_per_source(docs).join(
        shares, col("name").eqNullSafe(col("weighted")), "full"
    )
    sources = sources.select(
        coalesce("name", "weighted").alias("name"), "size", "share"
    )
    return _mix_by_shares(
        docs,
        sources,
        slots,
        block_docs,
        max_epochs,
        seed,
        docs_per_task,
        slots_per_task,
    )


def tempered_mix(
    docs: DataFrame, temperature: float = 2.0, block_docs: int = 8
) -> DataFrame:
    """Mix sources like ``mix_sources``, downsampling large ones and never repeating documents.

    Sources up to the mean size are included in full. A source that is r times the mean is capped
    at ``r ** (1 / temperature)`` times the mean, rounded up to a multiple of ``block_docs``.

    Weights are document counts. A partial block would still occupy a full slot, so the block size
    is the largest value up to ``block_docs`` that divides every source's quota.
    """
    require_positive(temperature=temperature, block_docs=block_docs)
    source_sizes = materialize(count_docs_per_source(docs))
    size = col("size")
    mean_size = source_sizes.agg(avg(size)).first()[0] or 1.0
    size_cap = (
        ceil(mean_size * (size / mean_size) ** (1 / temperature) / block_docs)
        * block_docs
    )
    quota = least(size, size_cap)
    divisibility_checks = (
        bool_and(quota % block_size == 0) for block_size in range(1, block_docs + 1)
    )
    total_docs, *divisor_flags = source_sizes.agg(
        F.sum(quota), *divisibility_checks
    ).first()
    block_docs = max(
        (
            block_size
            for block_size, is_divisor in enumerate(divisor_flags, 1)
            if is_divisor
        ),
        default=1,
    )
    sources = source_sizes.withColumn("share", _int_div(quota, lit(block_docs)))
    return _mix_by_shares(docs, sources, (total_docs or 0) // block_docs, block_docs)


def longest_mix(
    docs: DataFrame, weights: Mapping[Source, float], block_docs: int = 8
) -> DataFrame:
    """Run ``mix_sources`` until a weighted source runs out of full blocks, without repeating rows.

    Raises ``ValueError`` if a source with a positive weight cannot fill a single block.
    """
    require_positive(block_docs=block_docs)
    shares = to_integer_shares(weights)
    name = col("name")
    source_sizes = dict(
        count_docs_per_source(docs)
        .filter(name.isin(list(shares)) | name.isNull())
        .collect()
    )
    block_counts = {
        source: source_sizes.get(source, 0) // block_docs for source in shares
    }
    if undersized := [source for source in shares if not block_counts[source]]:
        raise ValueError(
            f"the sources {undersized} have a weight, but under {block_docs} documents"
        )
    period = sum(shares.values())
    slots = min(
        (block_counts[source] * period // share for source, share in shares.items()),
        default=0,
    )
    return mix_sources(docs, weights, slots, block_docs)


def count_docs_per_source(docs: DataFrame) -> DataFrame:
    """Count documents with a non-null id per source, returning ``name`` and ``size`` columns."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.groupBy(col("source").cast("string")).count().toDF("name", "size")


def to_integer_shares(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Convert the positive weights to integers with the same ratios, sorted by source name."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    names = sorted(weights, key=lambda name: (name is not None, name))
    exact_weights = {
        name: Fraction(str(weights[name])) for name in names if weights[name]
    }
    total = sum(exact_weights.values())
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    return {
        name: int(weight / total * period) for name, weight in exact_weights.items()
    }


def pfair_slots(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots within one period of the schedule (``sum(shares)`` slots).

    Deadline ties are broken in favour of the source listed first.
    """
    slots: list[list[int]] = [[] for _ in shares]
    for source, *_, slot in assign_slots(shares, range(sum(shares)), lows=[]):
        slots[source].append(slot)
    return slots


def _mix_by_shares(
    docs: DataFrame,
    sources: DataFrame,
    slots: int,
    block_docs: int,
    max_epochs: int = 1,
    seed: int = 0,
    docs_per_task: int = 2**12,
    slots_per_task: int = 2**16,
) -> DataFrame:
    """Implement ``mix_sources`` given each source's ``name``, ``size`` and integer ``share``."""
    size = col("size")
    share = col("share")
    block = col("block")
    doc_index = col("place")
    sources = materialize(sources.withColumn("source", monotonically_increasing_id()))
    max_blocks = _ceil_div(size * max_epochs, block_docs)
    num_periods = _ceil_div(size, block_docs) / share.cast("double")
    num_sources, period, num_periods = sources.agg(
        F.count("*"), F.sum(share), F.max(num_periods)
    ).first()
    period = int(period or 1)
    schedule_length = min(
        period, max(slots, math.ceil((num_periods or 0) * period) + 1)
    )
    weighted_sources = sources.filter(share.isNotNull()).withColumn(
        "blocks", zeroifnull(max_blocks)
    )
    # Each task reads every source, so give it at least as many slots as there are sources.
    schedule = pfair_schedule(
        weighted_sources, schedule_length, max(slots_per_task, num_sources)
    )
    # Without a join hint, the planner would estimate the schedule to be as small as `sources`.
    schedule = schedule.hint(
        "broadcast" if schedule_length <= _MAX_LOCAL_SLOTS else "merge"
    )

    weight = zeroifnull(share.cast("double") / float(period))
    max_docs = (ceil(weight * slots) + 1) * block_docs
    last_epoch = least(_int_div(max_docs, size), lit(max_epochs - 1))
    period_start = _int_div(block, share) * schedule_length
    slot = period_start + col("slot")
    source_settings = sources.withColumn("ranges", _ceil_div(size, docs_per_task))
    return (
        _rank_within_source(
            _join_source_settings(
                docs.drop(*ADDED_COLUMNS), source_settings, num_sources
            ),
            seed,
        )
        .withColumn("epoch", explode(sequence(lit(0), last_epoch.cast("int"))))
        .withColumn("place", col("epoch") * size + col("rank"))
        .withColumn("block", _int_div(doc_index, lit(block_docs)))
        .withColumn("turn", (block % share).cast("long"))
        .join(schedule, ["source", "turn"], "left")
        .select(
            "given.*",
            weight.alias("weight"),
            "epoch",
            "block",
            (period_start + col("release")).alias("release"),
            (period_start + col("deadline")).alias("deadline"),
            slot.alias("slot"),
            (slot * block_docs + doc_index % block_docs).alias("position"),
            coalesce(slot < slots, lit(False)).alias("selected"),
        )
        .filter(col("selected") | (col("epoch") == 0))
    )


def _join_source_settings(docs: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    """Nest each row in the ``given`` struct and join it to its source's settings.

    ``count`` is the number of sources and determines whether to use a broadcast or salted join.
    """
    rows = docs.filter(col("doc_id").isNotNull()).select(struct("*").alias("given"))
    source_name = col("given.source").cast("string")
    if count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(sources), source_name.eqNullSafe(col("name")))
    # Wrap the join key in a struct to make the comparison null-safe.
    rows = rows.withColumn("key", struct(source_name.alias("name")))
    return salted_join(
        rows, sources.withColumn("key", struct("name")), ["key"], "given.doc_id"
    )


def _rank_within_source(rows: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``rank`` within its source, in seeded pseudorandom order.

    Each source is range-partitioned by hash, with more ranges for larger sources. Rows are ranked
    within their range, so only a source's per-range counts are processed in a single task.
    """
    sort_key = shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), col("given.doc_id")), 24
    )
    rows = rows.withColumn("draw", sort_key)
    rows = rows.withColumn("range", floor(col("draw") / 2**40 * col("ranges")))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("source").orderBy("range")
    )
    range_counts = rows.groupBy("source", "range").count()
    range_offsets = range_counts.select(
        "source", "range", (cumulative_count - col("count")).alias("before")
    )
    range_window = Window.partitionBy("source", "range").orderBy("draw", "given.doc_id")
    rank_in_range = row_number().over(range_window)
    return rows.join(range_offsets, ["source", "range"]).withColumn(
        "rank", col("before") + rank_in_range - 1
    )


def _ceil_div(total: Column, divisor: int) -> Column:
    return _int_div(total + divisor - 1, lit(divisor))


def _int_div(dividend: Column, divisor: Column) -> Column:
    """Perform integer division that stays exact beyond double precision."""
    return call_function("div", dividend, divisor)
