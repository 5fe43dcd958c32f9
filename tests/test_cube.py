"""Tests for the daily cube: receiver profile attribution and the table's load modes."""

from datetime import date, timedelta

import pytest

from feedpulse.functions.times import epoch_micros
from feedpulse.periods import DateRange, LoadWindow
from feedpulse.plans import audience, cube, cube_sql
from feedpulse.sinks.cube import cube_table
from feedpulse.sinks.sums import LogAggregates
from feedpulse.sinks.users import calendar_table
from feedpulse.sources.tables import LogSource, read_logs
from tests.builders import to_datetime, data_files, write_tables, feed_row, message_row
from tests.compare import assert_matches_sql
from tests.stages import capture_stages


def test_daily_load_aggregates_senders_receivers_and_unknown_users(spark, inputs):
    noon = "2023-09-06 12:00"
    user2_profile = dict(gender=1, age=30, os="Android")
    user3_profile = dict(gender=1, age=20, os="Android")
    feed = [feed_row(1, noon), feed_row(1, noon), feed_row(1, noon, "like")]
    messages = [message_row(1, 3, noon)] * 2
    messages += [
        message_row(2, receiver, noon, **user2_profile) for receiver in (3, 1, 4)
    ]
    data_dir = write_tables(
        inputs,
        feed_actions=[*feed, feed_row(3, noon, **user3_profile)],
        message_actions=messages,
    )
    cells = {
        row[1:3]: row[3:] for row in cube.daily_cube_load(spark, data_dir).collect()
    }
    assert cells == {
        ("gender", "0"): (2, 1, 1, 2, 1, 1),
        ("gender", "1"): (1, 0, 3, 3, 2, 3),
        ("gender", "unknown"): (0, 0, 1, 0, 1, 0),
        ("os", "iOS"): (2, 1, 1, 2, 1, 1),
        ("os", "Android"): (1, 0, 3, 3, 2, 3),
        ("os", "unknown"): (0, 0, 1, 0, 1, 0),
        ("age", "20"): (3, 1, 4, 2, 3, 1),
        ("age", "30"): (0, 0, 0, 3, 0, 3),
        ("age", "unknown"): (0, 0, 1, 0, 1, 0),
    }


def test_received_messages_are_attributed_to_exactly_one_profile(spark, inputs):
    feed = [
        feed_row(1, "2023-09-02 10:00", os="tie lost", gender=None),
        feed_row(1, "2023-09-02 10:00", os="old feed"),
        feed_row(1, "2023-09-04 23:00", os="new feed"),
    ]
    sent = [
        message_row(1, 9, "2023-09-04 08:00", os="first sent"),
        message_row(1, 9, "2023-09-04 09:00", os="last sent"),
        message_row(1, None, "2023-09-04 10:00", os="to nobody"),
    ]
    received = [message_row(2, 1, f"2023-09-0{day} 01:00") for day in range(1, 6)]
    data_dir = write_tables(inputs, feed_actions=feed, message_actions=sent + received)
    activity_df = cube.user_day_activity(spark, data_dir)
    received_df = activity_df.filter("user_id = 1 AND messages_received > 0")
    profiles = [row.os for row in received_df.orderBy("event_date").collect()]
    assert profiles == [None, "old feed", "old feed", "last sent", "new feed"]


def test_daily_load_after_backfill_overwrites_only_its_partition(
    spark, odd_dir, outputs
):
    days = DateRange.parse("2023-09-03..2023-09-06")
    cube.daily_cube_backfill(spark, odd_dir, days=days, output_dir=str(outputs))
    files_before = data_files(outputs / "daily_cube")
    cube.daily_cube_load(spark, odd_dir, output_dir=str(outputs))

    rewritten_files = files_before ^ data_files(outputs / "daily_cube")
    assert {path.parent.name for path in rewritten_files} == {"event_date=2023-09-06"}
    expected_sql = f"FROM ({cube_sql.CUBE}) WHERE event_date BETWEEN '{days.first}' AND '{days.last}'"
    assert_matches_sql(cube_table(spark, str(outputs)).read(), expected_sql, odd_dir)


@pytest.mark.parametrize("merged_until", ["2023-08-10", "2023-08-20", "2023-09-30"])
def test_load_with_stored_profiles_matches_full_history(
    spark, odd_dir, outputs, merged_until
):
    deliveries = [LoadWindow(until=to_datetime(merged_until))]
    audience.user_profile_upsert(
        spark, odd_dir, deliveries=deliveries, output_dir=str(outputs)
    )
    run_date = date(2023, 8, 21)
    cube_df = cube.daily_cube_load(
        spark, odd_dir, run_date=run_date, profiles_dir=str(outputs)
    )
    assert_matches_sql(
        cube_df, f"FROM ({cube_sql.CUBE}) WHERE event_date = '2023-08-20'", odd_dir
    )


def test_load_with_stored_profiles_needs_only_recently_loaded_rows(
    spark, inputs, outputs
):
    history = [feed_row(user, "2023-08-01", os="stored") for user in (2, 3)]
    output_dir = str(outputs)
    archive_dir = write_tables(inputs / "archive", feed_actions=history)
    audience.user_profile_upsert(
        spark, archive_dir, deliveries=[LoadWindow()], output_dir=output_dir
    )
    recent_dir = write_tables(
        inputs / "recent",
        feed_actions=[feed_row(3, "2023-09-04", loaded_at="2023-09-06", os="late")],
        message_actions=[message_row(1, user, "2023-09-06") for user in (2, 3)],
    )
    cube_df = cube.daily_cube_load(spark, recent_dir, profiles_dir=output_dir)
    receivers = cube_df.filter("dimension = 'os' AND messages_received > 0").collect()
    assert {row.dimensions_value for row in receivers} == {"stored", "late"}


def test_missed_profile_upsert_does_not_affect_cube(spark, inputs, outputs):
    feed = [feed_row(2, "2023-09-01", os="old"), feed_row(2, "2023-09-03", os="new")]
    feed.append(feed_row(3, "2023-09-05"))
    data_dir = write_tables(
        inputs, feed_actions=feed, message_actions=[message_row(1, 2, "2023-09-06")]
    )
    for name, first_window in [
        ("gap", "..2023-09-02"),
        ("no start", "2023-09-01..2023-09-02"),
    ]:
        load_windows = [first_window, "2023-09-04..2023-09-06"]
        output_dir = str(outputs / name)
        deliveries = list(map(LoadWindow.parse, load_windows))
        audience.user_profile_upsert(
            spark, data_dir, deliveries=deliveries, output_dir=output_dir
        )
        cube_df = cube.daily_cube_load(spark, data_dir, profiles_dir=output_dir)
        assert_matches_sql(cube_df, cube_sql.CUBE_OF_YESTERDAY, data_dir)


def test_incremental_daily_loads_are_correct_in_any_order(spark, odd_dir, outputs):
    for day in ("2023-08-20", "2023-09-05", "2023-08-30", "2023-08-01"):
        run_date = date.fromisoformat(day) + timedelta(days=1)
        cube_df = cube.daily_cube_load(
            spark, odd_dir, run_date=run_date, output_dir=str(outputs)
        )
        assert_matches_sql(
            cube_df, f"FROM ({cube_sql.CUBE}) WHERE event_date = '{day}'", odd_dir
        )


def test_append_ignores_profiles_loaded_after_its_run_time(spark, inputs, outputs):
    feed = [feed_row(2, "2023-09-01", os="known")]
    feed.append(
        feed_row(2, "2023-09-02", loaded_at="2023-09-07 12:00", os="not yet known")
    )
    data_dir = write_tables(
        inputs, feed_actions=feed, message_actions=[message_row(1, 2, "2023-09-06")]
    )
    cube.daily_cube_load(spark, data_dir, output_dir=str(outputs))
    run_times = [to_datetime("2023-09-07 01:00")]
    cube_df = cube.daily_cube_append(
        spark, data_dir, run_times=run_times, output_dir=str(outputs)
    )
    assert (
        cube_df.filter("dimension = 'os' AND messages_received = 1").first()[2]
        == "known"
    )


def test_append_does_not_overwrite_existing_partition(spark, inputs, outputs):
    late_row = feed_row(2, "2023-09-06 10:00", loaded_at="2023-09-07 23:00")
    data_dir = write_tables(
        inputs, feed_actions=[feed_row(1, "2023-09-06 10:00"), late_row]
    )
    files_per_run = []
    for run_time in ("2023-09-07 23:00", "2023-09-07 23:30"):
        stored_df = cube.daily_cube_append(
            spark, data_dir, run_times=[to_datetime(run_time)], output_dir=str(outputs)
        )
        files_per_run.append(data_files(outputs / "daily_cube_as_reported"))
    assert [row.views for row in stored_df.collect()] == [1, 1, 1]
    assert files_per_run[0] == files_per_run[1]


def test_late_profile_repair_rewrites_only_affected_partitions(spark, inputs, outputs):
    late_row = feed_row(2, "2023-08-28 10:00", loaded_at="2023-09-02", os="Android")
    messages = [message_row(1, 2, f"2023-08-{day} 10:00") for day in (27, 30, 31)]
    messages.append(message_row(2, 1, "2023-08-31 11:00"))
    data_dir = write_tables(inputs, feed_actions=[late_row], message_actions=messages)
    cutoff = to_datetime("2023-09-01")
    output_dir = str(outputs)
    cube.daily_cube_backfill(spark, data_dir, known_at=cutoff, output_dir=output_dir)
    files_before = data_files(outputs)

    changes_df = cube.daily_cube_repair(
        spark, data_dir, since=cutoff, output_dir=output_dir
    )
    assert {row.event_date for row in changes_df.collect()} == {
        date(2023, 8, 28),
        date(2023, 8, 30),
    }
    files_after = data_files(outputs)
    assert {path.parent.name[-2:] for path in files_before & files_after} == {
        "27",
        "31",
    }
    assert_matches_sql(cube_table(spark, output_dir).read(), cube_sql.CUBE, data_dir)

    assert cube.daily_cube_repair(
        spark, data_dir, since=cutoff, output_dir=output_dir
    ).isEmpty()
    assert data_files(outputs) == files_after


def test_late_row_affects_dates_only_until_users_next_feed_row(
    spark, inputs, outputs, caplog
):
    feed = [feed_row(2, "2023-08-12"), feed_row(3, "2023-08-01")]
    feed += [feed_row(2, "1970-01-01", loaded_at="2023-09-02", os="reset clock")]
    feed += [feed_row(3, "2023-08-20", loaded_at="2023-09-02", os="new phone")]
    messages = [message_row(1, 2, f"2023-08-{day}") for day in range(10, 18)]
    messages += [message_row(1, 3, f"2023-08-{day}") for day in (19, 21)]
    data_dir = write_tables(inputs, feed_actions=feed, message_actions=messages)
    with caplog.at_level("INFO", "feedpulse"):
        cube.daily_cube_late_repair(spark, data_dir, output_dir=str(outputs))
    assert "reach 5 dates of the cube and change 5" in caplog.text
    assert_matches_sql(cube_table(spark, str(outputs)).read(), cube_sql.CUBE, data_dir)


def test_second_repair_stops_at_returning_users_next_feed_date(
    spark, inputs, outputs, caplog
):
    feed = [feed_row(2, day) for day in ("2023-03-01", "2023-06-10", "2023-06-13")]
    messages = [message_row(1, 2, f"2023-06-{day}") for day in range(10, 20)]
    data_dir = write_tables(inputs, feed_actions=feed, message_actions=messages)
    output_dir = str(outputs)
    cube.daily_cube_late_repair(spark, data_dir, output_dir=output_dir)
    write_tables(
        inputs,
        feed_actions=[feed_row(2, "2023-06-10 20:00", loaded_at="2023-09-02", age=21)],
    )
    with caplog.at_level("INFO", "feedpulse"):
        cube.daily_cube_repair(
            spark, data_dir, since=to_datetime("2023-09-01"), output_dir=output_dir
        )
    assert "reach 3 dates of the cube and change 3" in caplog.text
    assert_matches_sql(cube_table(spark, output_dir).read(), cube_sql.CUBE, data_dir)


def test_repair_uses_profile_updated_between_repaired_dates(spark, inputs, outputs):
    late_fields = {"loaded_at": "2023-09-02"}
    feed = [
        feed_row(2, "2023-08-01", os="old", **late_fields),
        feed_row(2, "2023-08-10", os="new"),
    ]
    messages = [message_row(1, 2, "2023-08-20", **late_fields)]
    data_dir = write_tables(inputs, feed_actions=feed, message_actions=messages)
    cube.daily_cube_late_repair(spark, data_dir, output_dir=str(outputs))
    assert_matches_sql(cube_table(spark, str(outputs)).read(), cube_sql.CUBE, data_dir)


def test_repair_merges_late_rows_with_extreme_timestamps(spark, inputs, outputs):
    timestamps = ["0001-01-01", "1582-10-10", "1970-01-01", "9999-12-31 23:59:59"]
    feed = [
        feed_row(user, time, loaded_at="2023-09-02")
        for user, time in enumerate(timestamps)
    ]
    messages = [
        message_row(9, user, "2023-08-15 10:00") for user in range(len(timestamps))
    ]
    data_dir = write_tables(inputs, feed_actions=feed, message_actions=messages)
    changes_df = cube.daily_cube_late_repair(spark, data_dir, output_dir=str(outputs))
    assert_matches_sql(changes_df, cube_sql.REPAIRED_CELLS, data_dir)
    assert_matches_sql(cube_table(spark, str(outputs)).read(), cube_sql.CUBE, data_dir)


def test_first_repair_aggregates_feed_once_including_edge_cases(spark, inputs, outputs):
    late_fields = {"loaded_at": "2023-09-02"}
    events = [
        (1, "view", "iOS"),
        (1, "like", None),
        (2, None, "Android"),
        (None, "view", "iOS"),
    ]
    feed = [
        feed_row(user, f"2023-08-{day} 10:00", action, os=os)
        for day in (10, 12)
        for user, action, os in events
    ] * 1000
    pairs = [(3, 1), (3, 1), (1, 2), (2, 4), (3, 3), (3, None), (None, 2)]
    messages = [
        message_row(*pair, f"2023-08-{day}") for pair in pairs for day in (10, 11, 12)
    ]
    write_tables(inputs, feed_actions=feed, message_actions=messages)
    late_rows = [
        feed_row(user, "2023-08-10 11:00", age=0, **late_fields)
        for user in (1, 4, 4, None)
    ]
    data_dir = write_tables(
        inputs,
        feed_actions=late_rows,
        message_actions=[message_row(5, 2, "2023-08-12", **late_fields)],
    )
    options = {"output_dir": str(outputs)}
    cube.daily_cube_backfill(
        spark, data_dir, known_at=to_datetime("2023-09-01"), **options
    )
    with capture_stages(spark) as stages:
        changes_df = cube.daily_cube_repair(
            spark, data_dir, since=to_datetime("2023-09-01"), **options
        )
    # One scan aggregates the feed, and another records the load times of each file.
    assert sum(stage.rows_scanned for stage in stages) / len(feed) < 2.2
    assert_matches_sql(changes_df, cube_sql.REPAIRED_CELLS, data_dir)
    assert_matches_sql(cube_table(spark, str(outputs)).read(), cube_sql.CUBE, data_dir)


def test_backfill_and_repair_share_one_log_scan(spark, inputs, outputs):
    events = [
        (1, "view", 20),
        (1, "like", 0),
        (1, "view", None),
        (2, None, 20),
        (None, "view", 20),
    ]
    pairs = [(3, 1), (1, 2), (2, 4), (3, 3), (3, None), (None, 2)]
    # The same users and dates appear on both sides of the cutoff within a single file.
    load_times = ["2023-08-31 23:59:59"] * 500 + ["2023-09-01 00:00:00"] * 500
    feed = [
        feed_row(user, "2023-08-10", action, age=age, loaded_at=loaded_at)
        for user, action, age in events
        for loaded_at in load_times
    ]
    messages = [
        message_row(*pair, "2023-08-11", loaded_at=t)
        for pair in pairs
        for t in load_times
    ]
    # No late row affects this date, so the backfill alone must compute it correctly.
    messages += [message_row(5, 6, "2023-08-01", age=age) for age in (0, None, 20, 20)]
    write_tables(inputs, feed_actions=feed, message_actions=messages)
    data_dir = write_tables(inputs, feed_actions=[feed_row(None, "2023-09-03")])
    with capture_stages(spark) as stages:
        changes_df = cube.daily_cube_late_repair(
            spark, data_dir, output_dir=str(outputs)
        )
    assert 1 <= sum(stage.rows_scanned for stage in stages) / len(feed + messages) < 1.1
    assert_matches_sql(changes_df, cube_sql.REPAIRED_CELLS, data_dir)
    assert_matches_sql(cube_table(spark, str(outputs)).read(), cube_sql.CUBE, data_dir)

    # A file containing only null user IDs is still marked as merged.
    files = calendar_table(spark, str(outputs)).merged_files.read().collect()
    expected_load_times = [
        epoch_micros(to_datetime(f"2023-09-0{day}")) for day in (1, 1, 3)
    ]
    assert sorted(file.last_loaded for file in files) == expected_load_times
    assert all(file.file_path and file.pending_from is None for file in files)


def test_aggregates_support_in_memory_logs_and_reject_other_cutoffs(
    spark, inputs, outputs
):
    feed = [feed_row(2, "2023-08-10", loaded_at="2023-09-02")]
    data_dir = write_tables(
        inputs, feed_actions=feed, message_actions=[message_row(1, 2, "2023-08-11")]
    )
    cutoff = to_datetime("2023-09-01")
    options = {"output_dir": str(outputs)}
    aggregates = LogAggregates.of(
        LogSource(list(read_logs(spark, data_dir)), []), LoadWindow(since=cutoff)
    )
    with pytest.raises(ValueError, match="cannot tell the rows"):
        cube.daily_cube_backfill(
            spark, data_dir, aggregates, known_at=to_datetime("2023-08-20"), **options
        )
    cube.daily_cube_backfill(spark, data_dir, aggregates, known_at=cutoff, **options)
    changes_df = cube.daily_cube_repair(
        spark, data_dir, aggregates, since=cutoff, **options
    )
    assert_matches_sql(changes_df, cube_sql.REPAIRED_CELLS, data_dir)
