"""Tests for anomaly detectors, polls, outages and replays on small, hand-checkable series."""

from datetime import date, timedelta

import pytest

from feedpulse.execution import literal_table
from feedpulse.operators import anomalies
from feedpulse.operators.anomalies import Rule
from feedpulse.plans import alerts, alerts_sql
from feedpulse.plans.inputs import read_rules
from feedpulse.sinks import outbox
from tests.builders import RULES, to_datetime, write_tables, feed_row
from tests.compare import assert_matches_sql, to_pandas


def views_per_bucket(start_time: str, counts: list[int], **columns) -> list[dict]:
    bucket_starts = (
        to_datetime(start_time) + timedelta(minutes=15 * i) for i in range(len(counts))
    )
    return [
        feed_row(1, ts, **columns)
        for ts, count in zip(bucket_starts, counts)
        for _ in range(count)
    ]


def score_values(spark, rule: Rule, values: list):
    rows = [(0, *point) for point in enumerate(values)]
    points = literal_table(spark, rows, "s int, i int, views double")
    return anomalies.score_series(points, rule, ["s"], "i").orderBy("i").collect()


@pytest.mark.parametrize(
    "rule, bounds",
    [
        (Rule("views", "iqr", 4, 3.5), (5.5, 17.5)),
        (Rule("views", "sigma", 4, 3.0), (7.627017, 15.372983)),
    ],
)
def test_spike_alerts_without_widening_its_own_bounds(spark, rule, bounds):
    first, *_, last = score_values(spark, rule, [999, 10, 12, 11, 13, 50])
    assert (last.low, last.up, last.deviation) == pytest.approx((*bounds, 0.77))
    assert last.is_alert
    assert (first.low, first.up, first.is_alert) == (None, None, False)


def test_boundary_and_null_values_do_not_alert(spark):
    *_, boundary_row, null_row = score_values(
        spark, Rule("views", "iqr", 4, 3.5), [10, 12, 11, 13, 17.5, None]
    )
    assert not boundary_row.is_alert and not null_row.is_alert
    constant_rows = score_values(spark, Rule("views", "sigma", 16, 3.0), [0.1] * 20)
    assert {(row.sd, row.is_alert) for row in constant_rows[2:]} == {(0.0, False)}


@pytest.mark.parametrize(
    "rules",
    [
        [("clicks", "iqr", 3, 5.0)],
        [("ctr", "mad", 3, 5.0)],
        [("ctr", "iqr", 1, 5.0)],
        RULES * 2,
    ],
)
def test_rejects_invalid_rules(spark, inputs, rules):
    with pytest.raises(ValueError):
        read_rules(spark, write_tables(inputs, alert_rules=rules))


def test_poll_ignores_incomplete_bucket_and_alerts_once(spark, inputs, outputs):
    feed = views_per_bucket("2023-09-06 23:30", [10, 12, 11, 50, 900])
    data_dir = write_tables(inputs, feed_actions=feed, alert_rules=RULES)
    for poll_time in ("2023-09-07 00:31", "2023-09-07 00:44"):
        poll = alerts.alert_poll(
            spark, data_dir, poll_time=to_datetime(poll_time), output_dir=str(outputs)
        )

    assert [row.metric for row in poll.collect() if row.is_alert] == ["views"]
    (message,) = outbox.read(spark, str(outputs)).collect()
    assert (message.kind, message.key) == ("alert", "views 2023-09-07 00:15")
    assert "Current value: 50.00" in message.text and "78.00%" in message.text
    chart = to_pandas(spark.read.parquet(str(outputs / "alert_charts")))
    assert chart.metric.tolist() == ["views"] * 2 and chart.value.tolist() == [11, 50]
    assert chart.display_low.tolist() == [5.5, 5.5]


def test_backfill_posts_each_alert_exactly_once(spark, odd_dir, outputs):
    for _ in range(2):
        alerts_df = alerts.alert_outbox_backfill(
            spark, odd_dir, output_dir=str(outputs)
        )
    assert_matches_sql(alerts_df.drop("alert_text"), alerts_sql.ALL_ALERTS, odd_dir)
    messages = outbox.read(spark, str(outputs)).collect()
    assert sorted(row.text for row in messages) == sorted(
        row.alert_text for row in alerts_df.collect()
    )


def test_outage_alerts_on_empty_buckets_and_reports_duration(spark, inputs):
    feed = views_per_bucket("2023-09-07", [0, 50, 50, 51, 50])
    data_dir = write_tables(inputs, feed_actions=feed, alert_rules=RULES)
    outages_df = alerts.outage_alerts(
        spark,
        data_dir,
        history_start=date(2023, 9, 7),
        poll_time=to_datetime("2023-09-07 01:50"),
    )
    views = to_pandas(outages_df.where("metric = 'views'"))
    assert views.is_alert.tolist() == [False, True, False]
    assert views.silent_buckets.tolist() == [1, 1, 2]


def test_replay_reproduces_alert_caused_by_late_data(spark, inputs):
    feed = views_per_bucket("2023-09-07 10:00", [50, 51, 50, 5, 50])
    feed += views_per_bucket("2023-09-07 10:45", [45], loaded_at="2023-09-07 11:00")
    data_dir = write_tables(inputs, feed_actions=feed, alert_rules=RULES)
    polls = to_pandas(
        alerts.alert_poll_replay(spark, data_dir).where("metric = 'views'")
    )
    partial_poll = polls.iloc[3]
    next_poll = polls.iloc[4]
    assert (partial_poll.value, partial_poll.final_value, partial_poll.is_alert) == (
        5,
        50,
        True,
    )
    assert (next_poll.low, next_poll.up, next_poll.is_alert) == (47.5, 53, False)
