"""End-to-end tests for ingesting a delivery into the stored logs, KPIs, cube and reports."""

from datetime import date

import pytest

from feedpulse.plans import cube_sql, delivery_sql
from feedpulse.plans.delivery import delivery_to_report
from feedpulse.sinks import outbox
from feedpulse.sinks.cube import cube_table
from feedpulse.sources import exports
from feedpulse.sources.schemas import (
    COLUMNS,
    EXPORT_LINES,
    FEED_ACTIONS,
    LOGS,
    MESSAGE_ACTIONS,
)
from feedpulse.sources.tables import read_table
from tests.builders import write_tables, feed_row, message_row
from tests.compare import assert_matches_sql, assert_tables_equal
from tests.stages import capture_stages


def make_export_line(line_id: int, row: dict) -> tuple:
    log = MESSAGE_ACTIONS if "receiver_id" in row else FEED_ACTIONS
    return line_id, log, "\t".join(str(row[name]) for name in COLUMNS[log])


def test_incremental_deliveries_with_retry_match_single_batch(spark, inputs, outputs):
    first_batch = [
        make_export_line(1, feed_row(2, "2023-09-01 10:00", os="Android")),
        make_export_line(2, feed_row(3, "2023-09-08 10:00", "like")),
        # Deliberately truncated line.
        (3, FEED_ACTIONS, "4\t1\tvi"),
    ]
    second_batch = [
        make_export_line(4, message_row(1, 3, "2023-09-09")),
        make_export_line(5, feed_row(1, "2023-09-10")),
    ]
    data_dir = write_tables(
        inputs / "snapshot",
        feed_actions=[feed_row(2, "2023-09-05"), feed_row(1, "2023-09-07 09:00")],
        message_actions=[message_row(1, 2, "2023-09-03")],
        export_lines=first_batch + second_batch,
    )

    def run_pipeline(delivery_dir, day):
        options = {"run_date": date(2023, 9, day), "output_dir": str(outputs)}
        return delivery_to_report(spark, data_dir, delivery_dir=delivery_dir, **options)

    new_users_df = run_pipeline(
        write_tables(inputs / "a", export_lines=first_batch), 8
    ).filter("metric = 'new_users_feed'")
    assert sorted((row.date.day, *row[2:]) for row in new_users_df.collect()) == [
        (1, 1, 0, "restated"),
        (3, 0, 0, "unchanged"),
        (5, 0, 1, "restated"),
        (7, 1, None, "new"),
    ]
    second_dir = write_tables(inputs / "b", export_lines=second_batch)
    result_df = run_pipeline(second_dir, 10)
    assert_tables_equal(run_pipeline(second_dir, 10), result_df)
    assert {(row.date.day > 7, row.status) for row in result_df.collect()} == {
        (False, "unchanged"),
        (True, "new"),
    }
    single_batch_sql = f"SELECT date, metric, value FROM ({delivery_sql.RESTATED_KPIS})"
    assert_matches_sql(
        result_df.select("date", "metric", "value"), single_batch_sql, data_dir
    )
    full_cube_sql = delivery_sql.with_extended_logs(cube_sql.CUBE)
    expected_cube_sql = f"FROM ({full_cube_sql}) WHERE event_date < '2023-09-10'"
    assert_matches_sql(
        cube_table(spark, str(outputs)).read(), expected_cube_sql, data_dir
    )

    tables = ("exported_feed_actions", "exported_message_actions", "quarantine")
    rows_per_table = [
        spark.read.parquet(str(outputs / name)).collect() for name in tables
    ]
    assert [sorted(row.line_id for row in rows) for rows in rows_per_table] == [
        [1, 2, 5],
        [4],
        [3],
    ]
    assert sorted(row[:2] for row in outbox.read(spark, str(outputs)).collect()) == [
        (kind, f"2023-09-0{day}")
        for kind in ("app_report", "feed_report")
        for day in (7, 9)
    ]
    with pytest.raises(ValueError, match="already been brought up to 2023-09-10"):
        run_pipeline(second_dir, 9)


def test_first_run_scans_snapshot_once(spark, inputs, outputs):
    events = [
        (1, "view", "iOS"),
        (1, "like", None),
        (2, None, "iOS"),
        (None, "view", "iOS"),
    ]
    feed = [
        feed_row(user, f"2023-09-0{day} 10:0{minute}", action, os=os)
        for day in (1, 5, 7)
        for minute, (user, action, os) in enumerate(events)
    ] * 1000
    pairs = [(3, 1), (1, 2), (3, None), (None, 2)]
    messages = [
        message_row(*pair, f"2023-09-0{day}") for pair in pairs for day in (2, 6)
    ] * 1000
    lines = [
        make_export_line(1, feed_row(1, "2023-09-05 23:00", age=30)),
        make_export_line(2, feed_row(4, "2023-09-09")),
    ]
    data_dir = write_tables(
        inputs, feed_actions=feed, message_actions=messages, export_lines=lines
    )
    with capture_stages(spark) as stages:
        result_df = delivery_to_report(spark, data_dir, output_dir=str(outputs))
    assert 1 <= sum(stage.rows_scanned for stage in stages) / len(feed + messages) < 1.2
    assert_matches_sql(result_df, delivery_sql.RESTATED_KPIS, data_dir)
    expected_cube_sql = delivery_sql.with_extended_logs(cube_sql.CUBE)
    assert_matches_sql(
        cube_table(spark, str(outputs)).read(), expected_cube_sql, data_dir
    )


def test_high_cardinality_aggregates_are_scanned_once_per_table(spark, inputs, outputs):
    days = [f"2023-08-{day}" for day in range(10, 30)]
    user_days = [(user, day) for user in (None, *range(100)) for day in days]
    feed = [feed_row(user, day) for user, day in user_days]
    messages = [message_row(7, user, day) for user, day in user_days]
    rows = [feed_row(user, "2023-09-09", None, os=None) for user in (1, 1, None, 500)]
    rows += [
        message_row(*pair, "2023-09-08")
        for pair in [(1, 2), (1, 2), (3, None), (None, 4)]
    ]
    lines = [make_export_line(*indexed_row) for indexed_row in enumerate(rows)]
    lines = [
        (line_id, log, text.replace("None", r"\N")) for line_id, log, text in lines
    ]
    data_dir = write_tables(
        inputs, feed_actions=feed, message_actions=messages, export_lines=lines
    )
    with capture_stages(spark) as stages:
        result_df = delivery_to_report(spark, data_dir, output_dir=str(outputs))
    # One scan builds the aggregates, then one each for first dates, activity, calendars and cube.
    assert sum(stage.rows_scanned for stage in stages) / len(feed + messages) < 5.8
    assert_matches_sql(result_df, delivery_sql.RESTATED_KPIS, data_dir)
    expected_cube_sql = delivery_sql.with_extended_logs(cube_sql.CUBE)
    assert_matches_sql(
        cube_table(spark, str(outputs)).read(), expected_cube_sql, data_dir
    )


def test_delivery_extends_empty_snapshot(spark, inputs, outputs):
    data_dir = write_tables(
        inputs, export_lines=[make_export_line(1, feed_row(1, "2023-09-09"))]
    )
    result_df = delivery_to_report(spark, data_dir, output_dir=str(outputs))
    assert_matches_sql(result_df, delivery_sql.RESTATED_KPIS, data_dir)


def test_boundary_values_are_classified_consistently_with_full_validation(
    spark, inputs
):
    # Synthetic test data: most of these values are deliberately malformed.
    days = [
        f"{month:02}-{day:02}"
        for month in range(14)
        for day in (0, 1, 28, 29, 30, 31, 32)
    ]
    timestamps = [
        f"{year}-{day} 10:00:00" for year in ("0000", "1500", "2024") for day in days
    ]
    timestamps += [
        f"2023-09-08 {time}"
        for time in ("23:59:59", "24:00:00", "10:60:00", "10:00:60")
    ]
    numbers = [
        sign + "9" * digits for sign in ("", "-", "+") for digits in (0, 9, 10, 18, 19)
    ]
    values = [*timestamps, *numbers, r"\N", "N", "1\n", "1\t1", "2023-09-08 10:00:00\n"]
    valid_rows = (feed_row(1, "2023-09-08"), message_row(1, 2, "2023-09-08"))
    rows = [
        row | {name: value} for row in valid_rows for name in row for value in values
    ]
    data_dir = write_tables(
        inputs,
        export_lines=[
            make_export_line(*indexed_row) for indexed_row in enumerate(rows)
        ],
    )
    lines_df = read_table(spark, data_dir, EXPORT_LINES)
    validated_df = exports.validate_lines(lines_df)
    assert_tables_equal(
        exports.get_invalid_lines(lines_df), validated_df.filter("reason IS NOT NULL")
    )
    for log in LOGS:
        valid_df = exports.filter_log_lines(validated_df, log).filter("reason IS NULL")
        assert_tables_equal(
            exports.parse_valid_lines(lines_df, log).select("line_id"),
            valid_df.select("line_id"),
        )
