"""Tests for Pfair scheduling and for mixes staying within one block of their target shares."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, format_string

from feedpulse.execution import literal_table
from feedpulse.llm import jobs, mixing
from feedpulse.llm.mixing import (
    mix_sources,
    pfair_slots,
    tempered_mix,
    to_integer_shares,
)
from feedpulse.llm.pfair import backlog_lows, assign_slots
from tests.llm.corpus import sorted_rows, with_conflicting_columns


def sources(spark, sizes, more=()):
    names = [name for name, size in sizes.items() for _ in range(size)]
    rows = [*enumerate(names), *more]
    return with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, source string")
    )


def assert_fair(schedule, weights):
    counts = Counter()
    for elapsed, scheduled_source in enumerate(schedule, 1):
        counts[scheduled_source] += 1
        for source, weight in weights.items():
            assert (
                abs(counts[source] - Fraction(weight * elapsed, sum(weights.values())))
                < 1
            )


def reference_schedule(shares: dict, num_slots: int) -> list:
    """Assign each slot to the earliest-deadline source among those not ahead of their share."""
    counts = dict.fromkeys(shares, 0)
    total = sum(shares.values())
    schedule = []
    for slot in range(num_slots):
        ready = [
            name for name in shares if counts[name] * total < (slot + 1) * shares[name]
        ]
        source = min(
            ready, key=lambda name: math.ceil((counts[name] + 1) * total / shares[name])
        )
        counts[source] += 1
        schedule.append(source)
    return schedule


def test_pfair_slots_match_hand_computed_schedule():
    assert pfair_slots([3, 2, 1]) == [[0, 2, 4], [1, 3], [5]]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(shares):
    schedule = sorted(
        (slot, i) for i, slots in enumerate(pfair_slots(shares)) for slot in slots
    )
    assert [slot for slot, _ in schedule] == list(range(sum(shares)))
    assert_fair([i for _, i in schedule] * 2, dict(enumerate(shares)))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=20), st.integers(1, 30))
def test_chunked_schedule_matches_single_pass(shares, chunk_size):
    period, lows, assigned = sum(shares), np.zeros(len(shares), int), []
    for start in range(0, period, chunk_size):
        slots = range(start, min(start + chunk_size, period))
        assigned += assign_slots(shares, slots, lows.tolist())
        lows = np.maximum(lows, backlog_lows(shares, slots))
    assert assigned == list(assign_slots(shares, range(period), []))
    assert [source for source, *_ in assigned] == reference_schedule(
        dict(enumerate(shares)), period
    )


def test_large_mix_preserves_exact_shares(spark):
    sizes = {"a": 500_005, "b": 300_001, "c": 199_993, "d": 1}
    total = sum(sizes.values())
    source = expr(
        "if(id < 500005, 'a', if(id < 800006, 'b', if(id < 999999, 'c', 'd')))"
    )
    docs = spark.range(total).select(col("id").alias("doc_id"), source.alias("source"))
    mixed = mix_sources(docs, sizes, total, block_docs=1).toArrow().sort_by("slot")
    assert mixed["selected"].to_numpy().all()
    assert np.array_equal(mixed["slot"], np.arange(total))
    for name, size in sizes.items():
        running_count = np.cumsum(mixed["source"].to_numpy() == name)
        assert (
            np.abs(running_count * total - size * np.arange(1, total + 1)).max() < total
        )


def test_high_precision_weights_stay_fair_across_tasks(spark):
    weights = {"a": 1 / 3, None: 2**0.5, "c": 1 / 70}
    docs = sources(spark, {"a": 2000, None: 2000, "c": 30})
    rows = mix_sources(docs, weights, 900, block_docs=1, slots_per_task=97).collect()
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.slot for row in rows}) == 4030
    selected = sorted((row.slot, row.source) for row in rows if row.selected)
    assert [slot for slot, _ in selected] == list(range(900))
    assert_fair([source for _, source in selected], to_integer_shares(weights))


def test_salted_join_matches_broadcast_join(spark, monkeypatch, capsys):
    docs = sources(
        spark, {"hot": 600, None: 40, "": 9, **{f"s{n}": 2 for n in range(50)}}
    )
    broadcast_rows = sorted(tempered_mix(docs).collect())
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 10)
    salted_df = tempered_mix(docs)
    salted_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert sorted(salted_df.collect()) == broadcast_rows and len(broadcast_rows) == 749


def test_weights_reduce_to_smallest_integer_shares():
    assert to_integer_shares({"b": 0.3, "a": 0.1, None: 0.6, "c": 0}) == {
        None: 6,
        "a": 1,
        "b": 3,
    }
    assert to_integer_shares({"a": 1, "b": 1e-12}) == {"a": 10**12, "b": 1}
    for weight in (-1, float("nan"), float("inf")):
        with pytest.raises(ValueError):
            to_integer_shares({"a": weight})


def test_every_prefix_matches_weights_and_small_sources_are_upsampled(spark):
    docs = sources(spark, {"web": 900, "code": 200, None: 30})
    weights = {"web": 5, "code": 3, None: 2}
    mixed = mix_sources(
        docs, weights, slots=103, block_docs=4, max_epochs=9, docs_per_task=64
    )
    rows = mixed.collect()
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected] == list(range(412))
    assert_fair([row.source for row in selected[::4]], weights)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert all(row.source == selected[row.slot * 4].source for row in selected)
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(range(1130))
    repeat_counts = Counter((row.source, row.doc_id) for row in selected)
    assert {(source, count) for (source, _), count in repeat_counts.items()} == {
        ("web", 1),
        ("code", 1),
        (None, 2),
        (None, 3),
    }
    assert {row.rank for row in rows} == {"extra"}
    assert {row.source: row.weight for row in rows} == {
        "web": 0.5,
        "code": 0.3,
        None: 0.2,
    }


def test_order_depends_on_seed_not_partitioning(spark):
    def get_order(num_partitions, **options):
        docs = sources(spark, {"a": 300, "b": 100}).repartition(num_partitions)
        return sorted_rows(
            mix_sources(docs, {"a": 1, "b": 1}, 20, **options), "position", "doc_id"
        )

    assert get_order(1) == get_order(5, docs_per_task=16) != get_order(1, seed=1)


def test_handles_edge_case_rows_and_missing_unweighted_or_exhausted_sources(spark):
    docs = sources(
        spark, {"a": 1, "b": 5, "unweighted": 1}, more=[(None, "a"), (0, "a")]
    )
    mixed = mix_sources(docs, {"a": 1, "b": 1, "missing": 1}, slots=12, block_docs=1)
    assert sorted_rows(mixed, "source", "slot", "selected") == [
        *[("a", slot, True) for slot in (0, 3)],
        *[("b", slot, slot < 12) for slot in (1, 4, 7, 10, 13)],
        ("unweighted", None, False),
    ]


def test_tempering_downsamples_only_the_large_source(spark):
    mixed = tempered_mix(
        sources(spark, {"hot": 1024, "a": 100, "b": 155, "c": 1, "d": 0}), 2, 4
    )
    selected_counts = Counter(row.source for row in mixed.filter("selected").collect())
    assert selected_counts == {"hot": 576, "a": 100, "b": 155, "c": 1}
    assert tempered_mix(sources(spark, {})).collect() == []


def test_supports_high_cardinality_sources(spark):
    domain = format_string("%d.example", col("id") % 70_000).alias("source")
    docs = spark.range(100_000).select(col("id").alias("doc_id"), domain)
    mixed = tempered_mix(docs, temperature=1, block_docs=1)
    on_time = mixed.filter("selected and release <= slot and slot < deadline")
    assert np.array_equal(
        np.sort(on_time.select("slot").toArrow()["slot"]), np.arange(100_000)
    )


def test_large_source_keeps_its_weight_among_many_tiny_sources(spark):
    sizes = {"large": 8000, **{f"tiny {i:03}": 1 for i in range(1000)}}
    rows = sorted_rows(
        tempered_mix(sources(spark, sizes)).filter("selected"), "position", "source"
    )
    # The mean size is 8.99, so the large source's tempered size is sqrt(8000 * 8.99) = 268.2.
    quotas = {**sizes, "large": 272}
    assert rows == list(enumerate(reference_schedule(quotas, 1272)))
    running_count = np.cumsum([source == "large" for _, source in rows])
    assert np.abs(running_count - np.arange(1, 1273) * 272 / 1272).max() < 1


def test_job_schedules_every_document_once(spark, sample_dir):
    rows = sorted(
        jobs.source_mix(spark, sample_dir).collect(), key=lambda row: row.position
    )
    assert (
        len({row.doc_id for row in rows}) == len({row.position for row in rows}) == 1000
    )
    sizes = Counter(
        pq.read_table(f"{sample_dir}/documents.parquet")["source"].to_pylist()
    )
    # Every source has 50 documents, which fill blocks of five.
    schedule = reference_schedule(dict(sorted(sizes.items())), 200)
    assert [row.source for row in rows] == [
        source for source in schedule for _ in range(5)
    ]
    assert_fair(schedule, sizes)


def test_job_follows_explicit_weights_until_a_source_is_exhausted(spark, inputs):
    sizes = {"a": 100, "b": 500, "c": 90, "d": 5}
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    sources(spark, sizes).write.parquet(str(inputs / "documents.parquet"))
    mixed = jobs.source_mix(spark, str(inputs), weights=weights).filter("selected")
    order = [
        source
        for source in reference_schedule(to_integer_shares(weights), 24)
        for _ in range(8)
    ]
    assert sorted_rows(mixed, "position", "source") == list(enumerate(order))
    with pytest.raises(ValueError, match="'d'"):
        jobs.source_mix(spark, str(inputs), weights={"a": 1, "d": 1})
