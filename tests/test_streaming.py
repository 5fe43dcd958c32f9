"""Test that streams match batch results across deliveries, restarts and micro-batch retries."""

import os
import re
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from feedpulse.operators.anomalies import Rule
from feedpulse.plans import (
    alerts_sql,
    audience_sql,
    cube_sql,
    experiments_sql,
    ingest_sql,
    live,
    live_sql,
)
from feedpulse.sinks import outbox
from feedpulse.sinks.folders import Folder, VersionedFolder
from feedpulse.sinks.tables import SnapshotTable, Table
from feedpulse.streaming import alerts, buckets
from feedpulse.streaming.runner import StreamRunner
from feedpulse.streaming.stores import PartialAggregateStore
from tests.builders import (
    RULES,
    to_datetime,
    write_tables,
    feed_row,
    message_row,
    edge_case_tables,
    corrupt_files,
    unit_rows,
)
from tests.compare import assert_matches_sql, run_sql
from tests.stages import get_group_stages

DELIVERY_CUTOFFS = [
    to_datetime("1900-01-01"),
    to_datetime("2023-08-01 00:40"),
    to_datetime("2023-09-05 18:00"),
    to_datetime("2200-01-01"),
]


def write_deliveries(inputs: Path):
    """Write selected days of the edge-case tables to ``inputs`` in three deliveries by load time.

    Yields the data directory after each. The last one is backdated a month to simulate a restore.
    """

    def is_selected_day(row: dict) -> bool:
        return row["time"].day in (1, 5, 30, 31)

    tables = edge_case_tables()
    write_tables(
        inputs,
        experiment_plans=tables["experiment_plans"],
        alert_rules=tables["alert_rules"],
    )
    for delivery_index, (start, end) in enumerate(
        zip(DELIVERY_CUTOFFS, DELIVERY_CUTOFFS[1:])
    ):
        logs = {
            log: [
                row
                for row in tables[log]
                if start <= row["loaded_at"] < end and is_selected_day(row)
            ]
            for log in ("feed_actions", "message_actions")
        }
        existing_files = set(inputs.glob("*/*"))
        data_dir = write_tables(
            inputs, export_lines=tables["export_lines"][delivery_index::3], **logs
        )
        if end == DELIVERY_CUTOFFS[-1]:
            for file in set(inputs.glob("*/*")) - existing_files:
                os.utime(file, (time.time() - timedelta(days=30).total_seconds(),) * 2)
        yield data_dir


def read_latest_state(spark, table_path: Path):
    """Read the latest version of a state table that a stream persists between micro-batches."""
    return spark.read.parquet(VersionedFolder(spark, str(table_path)).latest())


def count_rejections(spark, outputs: Path) -> dict[tuple[str, str], int]:
    grouped = spark.read.parquet(str(outputs / "rejected_rows")).groupBy(
        "product", "reason"
    )
    return {
        (product, reason): count
        for product, reason, count in grouped.sum("row_count").collect()
    }


def crash_after(monkeypatch, target, attr_name: str) -> None:
    """Patch a function or method to raise after it completes, forcing a micro-batch retry."""
    original = getattr(target, attr_name)

    def call_then_raise(*args):
        original(*args)
        raise OSError("made-up failure after the write")

    monkeypatch.setattr(target, attr_name, call_then_raise)


def run_with_restarts(spark, inputs, outputs, job, failing_step=None):
    """Restart the job for each delivery; on the second, inject a failure after ``failing_step``."""
    for delivery_index, data_dir in enumerate(write_deliveries(inputs)):
        if delivery_index == 1 and failing_step:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                crash_after(patch, *failing_step)
                job(spark, data_dir, output_dir=str(outputs))
        result_df = job(spark, data_dir, output_dir=str(outputs))
    assert spark.streams.active == []
    return result_df


@pytest.mark.parametrize(
    "job, statement, failing_step",
    [
        (
            live.stream_quarter_hour_metrics,
            alerts_sql.QUARTER_HOUR_METRICS,
            (Table, "replace_partitions"),
        ),
        (live.stream_daily_cube, cube_sql.CUBE, (PartialAggregateStore, "commit")),
        (live.stream_new_users, audience_sql.NEW_USERS, (SnapshotTable, "publish")),
        (
            live.stream_experiment_monitor,
            experiments_sql.WELCH_CTR_TEST,
            (SnapshotTable, "publish"),
        ),
    ],
    ids=["metrics", "cube", "new_users", "experiments"],
)
def test_streaming_result_matches_batch(
    spark, inputs, outputs, job, statement, failing_step
):
    result_df = run_with_restarts(spark, inputs, outputs, job, failing_step)
    assert_matches_sql(result_df, statement, inputs)


def test_backlog_is_processed_in_bounded_batches(spark, inputs, outputs, monkeypatch):
    monkeypatch.setattr("feedpulse.sources.tables.MAX_BATCH_BYTES", 1)
    *_, data_dir = write_deliveries(inputs)
    result_df = live.stream_new_users(spark, data_dir, output_dir=str(outputs))
    assert len(list((outputs / "new_users").iterdir())) == len(DELIVERY_CUTOFFS)
    assert_matches_sql(result_df, audience_sql.NEW_USERS, inputs)


def test_cluster_uses_disk_state_store_without_leaking_session_config(
    spark, inputs, outputs, monkeypatch
):
    monkeypatch.setattr("feedpulse.streaming.runner.is_local", lambda spark: False)
    counts_df = run_with_restarts(spark, inputs, outputs, live.stream_new_users)
    assert_matches_sql(counts_df, audience_sql.NEW_USERS, inputs)
    assert list((outputs / "checkpoints" / "new_users" / "state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_export_lines_are_stored_or_quarantined_exactly_once(spark, inputs, outputs):
    stored_df = run_with_restarts(spark, inputs, outputs, live.stream_export_load)
    assert_matches_sql(stored_df, ingest_sql.TYPED_MESSAGE_LINES, inputs)
    quarantine_df = spark.read.parquet(
        str(outputs / "streamed_message_actions_quarantine")
    )
    invalid_lines_sql = (
        f"FROM ({ingest_sql.INVALID_LINES}) WHERE log_name = 'message_actions'"
    )
    assert_matches_sql(quarantine_df, invalid_lines_sql, inputs)


def test_buckets_verdicts_and_alerts_are_emitted_exactly_once(spark, inputs, outputs):
    verdicts_df = run_with_restarts(
        spark, inputs, outputs, live.stream_alerts, (outbox, "post")
    )
    assert_matches_sql(verdicts_df, live_sql.CLOSED_BUCKET_VERDICTS, inputs)
    closed_df = spark.read.parquet(str(outputs / "closed_buckets"))
    assert_matches_sql(closed_df, live_sql.CLOSED_BUCKETS, inputs)
    keys = [row.key for row in outbox.read(spark, str(outputs)).collect()]
    assert len(keys) == len(set(keys)) == verdicts_df.where("is_alert").count() > 0

    rejected_count_sql = f"""{alerts_sql.EVENTS_CTE}
        SELECT count(*) FROM events
        WHERE loaded_at < time OR loaded_at >= ts + INTERVAL 45 MINUTE"""
    rejected_rows = spark.read.parquet(str(outputs / "rejected_rows")).collect()
    assert (
        sum(row.row_count for row in rejected_rows)
        == run_sql(rejected_count_sql, inputs)[0][0].as_py()
    )


def test_bucket_closes_exactly_at_deadline_despite_clock_skew(spark, inputs, outputs):
    future_event = feed_row(3, "2023-09-07 12:00", loaded_at="2023-09-07 10:01")
    data_dir = write_tables(
        inputs, feed_actions=[feed_row(1, "2023-09-07 10:00"), future_event]
    )
    assert live.stream_closed_buckets(
        spark, data_dir, output_dir=str(outputs)
    ).isEmpty()

    on_time_event = feed_row(2, "2023-09-07 10:14", loaded_at="2023-09-07 10:44:59")
    late_event = feed_row(4, "2023-09-07 10:14", loaded_at="2023-09-07 10:45")
    deadline_event = message_row(1, 2, "2023-09-07 10:45")
    write_tables(
        inputs,
        feed_actions=[on_time_event, late_event],
        message_actions=[deadline_event],
    )
    (bucket,) = live.stream_closed_buckets(
        spark, data_dir, output_dir=str(outputs)
    ).collect()
    assert (bucket.hm, bucket.users_lenta, bucket.users_mes) == ("10:00", 2, None)
    assert count_rejections(spark, outputs) == {
        ("feed", "early"): 1,
        ("feed", "late"): 1,
    }

    write_tables(inputs, feed_actions=[feed_row(5, "2023-09-07 10:05")])
    rerun_df = live.stream_closed_buckets(spark, data_dir, output_dir=str(outputs))
    assert (
        rerun_df.collect() == [bucket]
        and count_rejections(spark, outputs)["feed", "closed"] == 1
    )


def test_emitted_pending_and_rejected_rows_reconcile_when_a_source_lags(
    spark, inputs, outputs
):
    event_times = ["1969-12-31 10:00", "2023-09-07 10:00", "2023-09-07 11:00"]
    data_dir = write_tables(
        inputs, feed_actions=[feed_row(1, ts) for ts in event_times]
    )
    live.stream_closed_buckets(spark, data_dir, output_dir=str(outputs))
    lagging_messages = [
        message_row(1, 2, f"2023-09-07 {hm}") for hm in ("10:05", "11:01")
    ]
    write_tables(inputs, message_actions=lagging_messages)
    closed_rows = live.stream_closed_buckets(
        spark, data_dir, output_dir=str(outputs)
    ).collect()

    assert sorted(
        (row.date.year, row.views, row.messages_sent) for row in closed_rows
    ) == [
        (1969, 1, None),
        (2023, 1, None),
    ]
    assert (
        sum(
            row.row_count
            for row in read_latest_state(spark, outputs / "open_buckets").collect()
        )
        == 2
    )
    assert count_rejections(spark, outputs) == {("message", "closed"): 1}


def test_backlog_of_misaligned_files_matches_batch_with_bounded_state(
    spark, inputs, outputs, monkeypatch
):
    monkeypatch.setattr("feedpulse.sources.tables.MAX_BATCH_BYTES", 1)
    event_times = [
        to_datetime("2023-09-01") + timedelta(minutes=15 * step) for step in range(60)
    ]
    for file_index in range(6):
        # Each message file ends an hour before the feed file read in the same micro-batch.
        lagging_times = event_times[max(10 * file_index - 4, 0) : 10 * file_index + 6]
        data_dir = write_tables(
            inputs,
            feed_actions=[
                feed_row(1, ts) for ts in event_times[10 * file_index :][:10]
            ],
            message_actions=[message_row(1, 2, ts) for ts in lagging_times],
        )
    closed_df = live.stream_closed_buckets(spark, data_dir, output_dir=str(outputs))
    assert_matches_sql(closed_df, live_sql.CLOSED_BUCKETS, inputs)
    assert count_rejections(spark, outputs) == {}
    state_sizes = (
        spark.read.parquet(str(outputs / "open_buckets"))
        .groupBy("version")
        .count()
        .collect()
    )
    assert len(state_sizes) >= 6 and max(size for _, size in state_sizes) <= 10


@pytest.mark.parametrize("layout", ["by user", "by date", "in reverse"])
def test_small_batches_match_single_batch_alerts_for_any_file_order(
    spark, inputs, outputs, monkeypatch, layout
):
    monkeypatch.setattr("feedpulse.sources.tables.MAX_BATCH_BYTES", 1)
    event_times = [
        to_datetime("2023-09-01") + timedelta(minutes=7 * step) for step in range(610)
    ]
    rows = [
        feed_row(
            step % 9, ts, receiver_id=1, loaded_at=ts + timedelta(minutes=step % 29)
        )
        for step, ts in enumerate(event_times)
    ]
    get_file_index = {
        "by user": lambda row: row["user_id"] % 3,
        "by date": lambda row: row["time"].day % 3,
        "in reverse": lambda row: max(3 - row["loaded_at"].day, 0),
    }[layout]
    write_tables(
        inputs, alert_rules=RULES, feed_actions=rows[:1], message_actions=rows[-1:]
    )
    for file_index in range(3):
        file_rows = [row for row in rows if get_file_index(row) == file_index]
        data_dir = write_tables(
            inputs, feed_actions=file_rows, message_actions=file_rows[::2]
        )
    verdicts_df = live.stream_alerts(spark, data_dir, output_dir=str(outputs))
    assert_matches_sql(verdicts_df, live_sql.CLOSED_BUCKET_VERDICTS, inputs)
    closed_df = spark.read.parquet(str(outputs / "closed_buckets"))
    assert_matches_sql(closed_df, live_sql.CLOSED_BUCKETS, inputs)
    assert (
        count_rejections(spark, outputs) == {}
        and len(os.listdir(outputs / "open_buckets")) == 4
    )


@pytest.mark.parametrize(
    "job",
    [
        live.stream_quarter_hour_metrics,
        live.stream_closed_buckets,
        live.stream_outage_alerts,
        live.stream_daily_cube,
        live.stream_new_users,
        live.stream_experiment_monitor,
    ],
)
def test_incremental_batch_avoids_version_listing_and_python_workers(
    spark, inputs, outputs, monkeypatch, job
):
    experiment_plan = (
        "test",
        to_datetime("2023-09-07").date(),
        to_datetime("2023-09-07").date(),
        1,
        2,
        1,
    )
    feed_rows = [feed_row(hour, f"2023-09-07 {hour}:00") for hour in (10, 11, 12)]
    data_dir = write_tables(
        inputs, feed_actions=feed_rows[:2], experiment_plans=[experiment_plan]
    )
    job(spark, data_dir, output_dir=str(outputs))
    corrupt_files((outputs / "closed_buckets").glob("*.parquet"))

    listed_paths = []
    query_plans = []
    original_wait = StreamRunner._wait

    def spy_wait(runner):
        with monkeypatch.context() as patch:
            patch.setattr(
                Folder, "children", lambda folder: listed_paths.append(folder.address())
            )
            original_wait(runner)
        query_plans.extend(
            query._jsq.explainInternal(False) for query in runner._queries
        )

    monkeypatch.setattr(StreamRunner, "_wait", spy_wait)
    job(
        spark, write_tables(inputs, feed_actions=feed_rows[2:]), output_dir=str(outputs)
    )
    assert (
        listed_paths == []
        and "FileScan" in query_plans[0]
        and not re.search("Python|Pandas|Arrow", *query_plans)
    )


def test_start_date_updates_repeatedly_and_only_changed_users_are_looked_up(
    spark, inputs, outputs
):
    def ingest_and_count_new_users(*rows):
        counts_df = live.stream_new_users(
            spark, write_tables(inputs, feed_actions=rows), output_dir=str(outputs)
        )
        return {str(row.start_date): row.new_users for row in counts_df.collect()}

    min_user_id = -(2**63)
    assert ingest_and_count_new_users(
        feed_row(1, "2023-09-07"), feed_row(min_user_id, "2023-09-07")
    ) == {"2023-09-07": 2}
    assert ingest_and_count_new_users(feed_row(min_user_id, "2023-09-06")) == {
        "2023-09-06": 1,
        "2023-09-07": 1,
    }
    assert ingest_and_count_new_users(feed_row(min_user_id, "1969-12-31")) == {
        "1969-12-31": 1,
        "2023-09-07": 1,
    }
    corrupt_files((outputs / "user_starts").rglob("*.parquet"))
    same_day_rows = [
        feed_row(1, "2023-09-07 10:00"),
        feed_row(min_user_id, "2023-09-07"),
    ]
    assert ingest_and_count_new_users(*same_day_rows) == {
        "1969-12-31": 1,
        "2023-09-07": 1,
    }


def test_buckets_emitted_before_failure_stay_closed(
    spark, inputs, outputs, monkeypatch
):
    feed_rows = [feed_row(1, "2023-09-07 10:00"), feed_row(1, "2023-09-07 11:00")]
    data_dir = write_tables(
        inputs,
        feed_actions=feed_rows,
        message_actions=[message_row(1, 2, "2023-09-07")],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, Table, "append")
        live.stream_closed_buckets(spark, data_dir, output_dir=str(outputs))
    write_tables(inputs, message_actions=[message_row(1, 2, "2023-09-07 10:05")])
    closed_df = live.stream_closed_buckets(spark, data_dir, output_dir=str(outputs))
    assert sorted(row.hm for row in closed_df.collect()) == ["00:00", "10:00"]
    assert count_rejections(spark, outputs) == {("message", "closed"): 1}


def test_late_and_epoch_dated_rows_read_only_affected_partitions(
    spark, inputs, outputs
):
    days = [f"2023-08-{day:02}" for day in range(1, 13)]
    feed_rows = [
        feed_row(user, day)
        for user in (1, 2)
        for day in days
        if day[-2:] not in ("09", "10")
    ]
    messages = [message_row(1, 2, day) for day in days]
    data_dir = write_tables(inputs, feed_actions=feed_rows, message_actions=messages)
    live.stream_daily_cube(spark, data_dir, output_dir=str(outputs))

    # Corrupt the fact partitions of all other days so that reading them fails the test.
    affected_partitions = {
        f"part={(to_datetime(day) - to_datetime('1970-01-01')).days}"
        for day in days[7:10]
    }
    for file in (outputs / "cube_facts").rglob("*.parquet"):
        if file.parent.name not in affected_partitions:
            file.write_text("cut off")
    late_times = ["2023-08-08 20:00", "1970-01-01"]
    write_tables(
        inputs, feed_actions=[feed_row(2, ts, os="Android") for ts in late_times]
    )
    cube_df = live.stream_daily_cube(spark, data_dir, output_dir=str(outputs))
    assert_matches_sql(cube_df, cube_sql.CUBE, inputs)


def test_partial_aggregates_are_compacted_and_commits_are_idempotent(spark, outputs):
    ledger = StreamRunner(spark, str(outputs)).ledger("partials", "id bigint")

    def open_store(batch_id):
        return PartialAggregateStore(ledger, batch_id, lit(0), ["id"], lambda df: df)

    for batch_id in [0, 1, 1, *range(2, 9)]:
        open_store(batch_id).commit(spark.range(batch_id, batch_id + 1))
    stored_df = open_store(9).all()
    assert sorted(row.id for row in stored_df.collect()) == list(range(9))
    assert len(stored_df.inputFiles()) <= 3


def test_variance_is_zero_when_updates_make_unit_ctrs_equal(spark, inputs, outputs):
    day = "2023-08-01"
    experiment_plan = (
        "test",
        to_datetime(day).date(),
        to_datetime(day).date(),
        1,
        2,
        1,
    )
    initial_rows = unit_rows(1, [(1, 3), (1, 7), (2, 9)], day) + unit_rows(
        2, [(1, 7), (2, 14)], day
    )
    data_dir = write_tables(
        inputs, feed_actions=initial_rows, experiment_plans=[experiment_plan]
    )
    assert (
        live.stream_experiment_monitor(spark, data_dir, output_dir=str(outputs))
        .first()
        .t
        > 0
    )
    write_tables(inputs, feed_actions=unit_rows(1, [(0, 7), (0, 3), (1, 21)], day))
    result = live.stream_experiment_monitor(
        spark, data_dir, output_dir=str(outputs)
    ).first()
    assert (result.n_a, result.mean_a, result.t) == (3, pytest.approx(0.1), None)
    assert read_latest_state(spark, outputs / "experiment_results_tally").count() == 4


def test_late_arriving_profile_removes_unknown_cube_cells(spark, inputs, outputs):
    data_dir = write_tables(
        inputs, message_actions=[message_row(1, 2, "2023-09-06 10:00")]
    )
    before_df = live.stream_daily_cube(spark, data_dir, output_dir=str(outputs))
    assert before_df.where("dimensions_value = 'unknown'").count() == 3
    write_tables(
        inputs, feed_actions=[feed_row(2, "2023-09-02", loaded_at="2023-09-07")]
    )
    after_df = live.stream_daily_cube(spark, data_dir, output_dir=str(outputs))
    assert after_df.where("dimensions_value = 'unknown'").count() == 0


def test_cube_shuffle_volume_is_bounded_for_new_users_on_new_dates(
    spark, inputs, outputs, monkeypatch
):
    run_ids, original_wait = [], StreamRunner._wait

    def spy_wait(runner):
        run_ids.extend(query.runId for query in runner._queries)
        original_wait(runner)

    monkeypatch.setattr(StreamRunner, "_wait", spy_wait)
    for month, users in [(7, range(50)), (8, range(50, 100))]:
        visits = [
            (user, f"2023-0{month}-{day}") for user in users for day in range(10, 30)
        ]
        feed_rows = [feed_row(user, day) for user, day in visits]
        messages = [message_row(user, user + 1000, day) for user, day in visits]
        data_dir = write_tables(
            inputs, feed_actions=feed_rows, message_actions=messages
        )
        cube_df = live.stream_daily_cube(spark, data_dir, output_dir=str(outputs))
        rows_shuffled = sum(
            stage.rows_shuffled for stage in get_group_stages(spark, run_ids[-1])
        )
        assert 1 < rows_shuffled / len(feed_rows + messages) < 8
    assert_matches_sql(cube_df, cube_sql.CUBE, inputs)


def test_late_batch_preserves_metrics_of_message_counterparties(spark, inputs, outputs):
    day = "2023-08-10 10:00"
    next_day = "2023-08-11 10:00"
    feed_rows = [
        feed_row(2, day, os="reads"),
        feed_row(3, "2023-08-01", os=None),
        feed_row(None, day),
    ]
    pairs = [
        (1, 2),
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 5),
        (1, 1),
        (6, 2),
        (1, None),
        (None, 1),
    ]
    messages = [message_row(*pair, day) for pair in pairs]
    messages += [message_row(4, 1, day, os="first"), message_row(4, 6, day, os="last")]
    write_tables(
        inputs,
        feed_actions=feed_rows,
        message_actions=[*messages, message_row(6, 7, day)],
    )
    live.stream_daily_cube(spark, str(inputs), output_dir=str(outputs))

    # User 7 has only appeared as a receiver so far, and user 8 is new.
    feed_rows = [
        feed_row(user, "2023-08-05", None, os="late", age=0) for user in (7, 8, 8, None)
    ]
    messages = [message_row(1, 8, day, os="other"), message_row(8, 3, next_day)] * 2
    data_dir = write_tables(inputs, feed_actions=feed_rows, message_actions=messages)
    cube_df = live.stream_daily_cube(spark, data_dir, output_dir=str(outputs))
    assert_matches_sql(cube_df, cube_sql.CUBE, inputs)


def test_running_job_alerts_on_files_arriving_after_start(spark, inputs, outputs):
    views_by_time = {"10:00": 2, "10:15": 2, "10:30": 40, "11:15": 1}
    feed_rows = [
        feed_row(1, f"2023-09-07 {hm}")
        for hm, count in views_by_time.items()
        for _ in range(count)
    ]
    messages, deadline = [], time.monotonic() + 120
    with StreamRunner(spark, str(outputs), every="1 second") as runner:
        closed_buckets = buckets.close_buckets(runner, write_tables(inputs))
        alerts.raise_alerts(
            runner, runner.follow(closed_buckets), [Rule(*rule) for rule in RULES]
        )
        write_tables(inputs, feed_actions=feed_rows)
        while not messages and time.monotonic() < deadline:
            time.sleep(0.5)
            messages = outbox.read(spark, str(outputs)).collect()
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert [message.key for message in messages] == ["views 2023-09-07 10:30"]
