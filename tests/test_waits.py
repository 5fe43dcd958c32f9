"""Check the bucket-closing wait study against a hand-computed case and the streaming job."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from feedpulse.operators.waits import compute_buckets_by_wait
from feedpulse.plans import alerts, live
from feedpulse.plans.inputs import read_events
from tests.builders import write_tables, feed_row
from tests.compare import assert_tables_equal


def test_short_wait_flags_delayed_data_as_drop_and_misses_late_spike(spark, inputs):
    def view_rows(count, event_time, load_time=None):
        return [
            feed_row(
                1,
                f"2023-09-07 {event_time}",
                loaded_at=f"2023-09-07 {load_time or event_time}",
            )
        ] * count

    baseline_times = ("10:00", "10:15", "10:45", "11:00")
    feed = [row for event_time in baseline_times for row in view_rows(4, event_time)]
    feed += view_rows(1, "10:30") + view_rows(3, "10:30", load_time="10:50")
    feed += view_rows(4, "11:15") + view_rows(16, "11:15", load_time="12:00")
    clock_skew_rows = view_rows(9, "10:15", load_time="10:14")
    data_dir = write_tables(
        inputs,
        feed_actions=feed + clock_skew_rows,
        alert_rules=[("views", "iqr", 2, 1)],
    )

    study_df = alerts.closing_wait_study(spark, data_dir, wait_minutes=[31, 5, 6, 5])
    assert sorted(map(tuple, study_df.collect())) == [
        (5, "views", 6, 4, 19 / 40, 1, 1, 1),
        (6, "views", 6, 5, 16 / 40, 0, 0, 1),
        (31, "views", 6, 6, 0.0, 1, 0, 0),
    ]


def test_buckets_by_wait_match_streaming_output(spark, odd_dir, outputs):
    closed_df = live.stream_closed_buckets(
        spark, odd_dir, wait_minutes=15, output_dir=str(outputs)
    )
    batch_df = compute_buckets_by_wait(read_events(spark, odd_dir), [0, 15, 60]).filter(
        "wait_minutes = 15"
    )
    (last_closed_ts,) = closed_df.agg(F.max(unix_seconds("ts"))).first()
    assert_tables_equal(
        batch_df.filter(unix_seconds("ts") <= last_closed_ts).drop("wait_minutes"),
        closed_df,
    )


@pytest.mark.parametrize("waits", [[], [30, -1]])
def test_rejects_empty_or_negative_waits(spark, silent_dir, waits):
    with pytest.raises(ValueError, match="waits"):
        alerts.closing_wait_study(spark, silent_dir, wait_minutes=waits)
