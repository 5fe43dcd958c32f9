"""Test idempotent table writes and the shared directory for intermediate results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest

from feedpulse import execution
from feedpulse.execution import literal_table
from feedpulse.sinks import outbox
from feedpulse.sinks.tables import (
    SnapshotTable,
    Table,
    collect_event_dates,
    read_result,
    store_result,
)

SCHEMA = "event_date date, n bigint"
MONDAY = date(2023, 9, 4)
TUESDAY = date(2023, 9, 5)


def test_replace_partitions_preserves_other_partitions_and_schema(spark, outputs):
    table = Table(spark, str(outputs), SCHEMA, ["event_date"])
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        table.read(must_exist=True)
    table.replace_partitions(literal_table(spark, [(MONDAY, 1), (TUESDAY, 2)], SCHEMA))
    table.replace_partitions(
        literal_table(spark, [(3, TUESDAY)], "n int, event_date date")
    )
    assert sorted(table.read().collect()) == [(MONDAY, 1), (TUESDAY, 3)]
    assert table.read_partitions([TUESDAY, date(2000, 1, 1)]).collect() == [
        (TUESDAY, 3)
    ]


def test_replace_partitions_on_unpartitioned_table_raises(spark, outputs):
    with pytest.raises(ValueError, match="no partitions"):
        Table(spark, str(outputs), SCHEMA).replace_partitions(
            literal_table(spark, [], SCHEMA)
        )


def test_read_ignores_uncommitted_snapshot(spark, outputs):
    table = SnapshotTable(spark, str(outputs), SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read(must_exist=True)
    table.publish(literal_table(spark, [(MONDAY, 1)], SCHEMA))
    # Simulate partial output from a job that crashed mid-write.
    (outputs / "version=2").mkdir()
    (outputs / "version=2" / "part-0.parquet").write_text("cut off")
    assert table.read().collect() == [(MONDAY, 1)]

    table.publish(table.read().selectExpr("event_date", "n + 1 AS n"))
    assert table.read().collect() == [(MONDAY, 2)]


def test_rerun_overwrites_only_its_own_result(spark, outputs):
    for run_id, row_count in [("10:15 a/b", 5), ("second", 2), ("10:15 a/b", 3)]:
        assert (
            store_result(spark.range(row_count), str(outputs), run_id).count()
            == row_count
        )
    assert read_result(spark, str(outputs), "second").count() == 2
    assert spark.read.parquet(str(outputs)).count() == 5
    with pytest.raises(FileNotFoundError, match="third"):
        read_result(spark, str(outputs), "third")


def test_empty_rerun_clears_previous_rows(spark, outputs):
    for row_count in (0, 3, 0, 0):
        assert (
            store_result(spark.range(row_count), str(outputs), "poll").count()
            == row_count
        )
    assert read_result(spark, str(outputs), "poll").collect() == []


def test_new_table_exposes_schema_to_parquet_readers(spark, outputs):
    table = Table(spark, str(outputs), SCHEMA, ["event_date"])
    for _ in range(2):
        table.create()
    empty_df = spark.read.parquet(str(outputs))
    assert (
        empty_df.dtypes == [("event_date", "date"), ("n", "bigint")]
        and empty_df.collect() == []
    )
    table.replace_partitions(table.literal([(MONDAY, 1)]))
    assert spark.read.parquet(str(outputs)).select("event_date", "n").collect() == [
        (MONDAY, 1)
    ]


def test_collecting_too_many_dates_raises(spark, monkeypatch):
    monkeypatch.setattr("feedpulse.sinks.tables.MAX_DATES", 1)
    with pytest.raises(ValueError, match="more than 1 dates"):
        collect_event_dates(literal_table(spark, [(MONDAY, 1), (TUESDAY, 2)], SCHEMA))


def test_repartition_respects_configured_min_tasks(spark):
    spark.conf.set("spark.feedpulse.minTasks", "97")
    try:
        assert (
            execution.repartition_across_cores(spark.range(5)).rdd.getNumPartitions()
            == 97
        )
    finally:
        spark.conf.unset("spark.feedpulse.minTasks")


def test_outbox_supports_concurrent_posts_of_different_kinds(spark, outputs):
    messages_df = spark.range(3).selectExpr(
        "string(id) key", "timestamp_seconds(id) ts", "'-' text"
    )
    kinds = ["alert", "app_report", "feed_report"]
    for _ in range(2):
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda kind: outbox.post(kind, messages_df, str(outputs)), kinds
                )
            )
    stored_df = outbox.read(spark, str(outputs))
    assert stored_df.columns == ["kind", "key", "ts", "text"]
    assert sorted(row[:2] for row in stored_df.collect()) == list(product(kinds, "012"))


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (
        execution.resolve_output_dir(spark, None) for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(execution.get_shared_dir(spark))
