"""Hand-computed cases for guardrails, advanced CTR tests, alert causes, weekly flow and posts."""

from datetime import date

import pytest

from feedpulse.execution import literal_table
from feedpulse.operators.significance import with_holm_correction
from feedpulse.plans import alerts, audience, experiments, posts
from tests.builders import write_tables, feed_row, message_row, unit_rows

PLAN = ("test", date(2023, 8, 1), date(2023, 8, 3), 1, 2, 2)


def test_guardrails_count_events_in_any_arm_from_first_exposure(spark, inputs):
    feed = [
        feed_row(1, "2023-08-01 09:59:59.5", exp_group=0),
        feed_row(1, "2023-08-01 10:00", "like"),
        feed_row(1, "2023-08-01 10:00", exp_group=0),
        feed_row(1, "2023-08-03 23:59", exp_group=2),
        feed_row(2, "2023-08-02"),
        feed_row(2, "2023-08-11"),
    ]
    times = ("08-01 09:00", "08-01 10:00", "08-02 12:00", "08-10 23:59")
    messages = [message_row(1, 2, f"2023-{time}") for time in times]
    data_dir = write_tables(
        inputs, feed_actions=feed, message_actions=messages, experiment_plans=[PLAN]
    )

    def get_sizes_and_means(run_date):
        rows = experiments.experiment_guardrails(
            spark, data_dir, run_date=run_date
        ).collect()
        return {row.metric: row[2:6] for row in rows}

    assert get_sizes_and_means(date(2023, 8, 11)) == {
        "views": (2, 1, 1.5, 1),
        "messages_sent": (2, 1, 1, 0),
        "active_days": (2, 1, 2, 1),
        "returned": (2, 1, 0.5, 1),
    }
    assert get_sizes_and_means(date(2023, 8, 10))["returned"] == (0, 0, None, None)


def test_guardrails_flag_fewer_views_only_in_treatment_arm(spark, inputs):
    feed = unit_rows(1, [(0, 1), (0, 2)] * 5, "2023-08-01")
    feed += unit_rows(2, [(0, 8), (0, 9)] * 5, "2023-08-01")
    data_dir = write_tables(
        inputs, feed_actions=feed, experiment_plans=[PLAN, ("other", *PLAN[1:5], 1)]
    )
    violations = (
        experiments.experiment_guardrails(spark, data_dir).filter("harmed").collect()
    )
    assert [row[:2] for row in violations] == [("test", "views")]


def test_holm_correction_is_monotonic_and_skips_null_p_values(spark):
    rows = [("a", p) for p in (0.01, 0.011, 0.2, 0.2, None)] + [("b", 0.6), ("b", 0.7)]
    adjusted_df = with_holm_correction(
        literal_table(spark, rows, "family string, p_value double"), ["family"]
    )
    p_values = [
        row.p_adjusted for row in adjusted_df.orderBy("family", "p_value").collect()
    ]
    assert p_values == pytest.approx([None, 0.04, 0.04, 0.4, 0.4, 1, 1])


def test_delta_method_computes_variance_over_users(spark, inputs):
    # Arm 1 has a CTR of 0.25, residuals of 1, -2 and 1, and 4 views per user. Arm 2 has variance 0.
    feed = unit_rows(1, [(2, 4), (0, 8), (1, 0)], "2023-08-01")
    feed += unit_rows(2, [(1, 10), (3, 30)], "2023-08-01")
    plans = [PLAN, ("swapped", *PLAN[1:3], 2, 1, 2)]
    data_dir = write_tables(inputs, feed_actions=feed, experiment_plans=plans)
    swapped, result = sorted(
        experiments.delta_method_ctr_test(spark, data_dir).collect()
    )
    assert result[1:9] == pytest.approx(
        (3, 2, 0.25, 0.1, 0.15, 0.25, 0, 0.25), abs=1e-15
    )
    assert (result.z, result.p_value, result.significant) == (
        pytest.approx(0.6),
        swapped.p_value,
        False,
    )
    assert (swapped.z, swapped.p_value) == pytest.approx((-0.6, 0.548506))


def test_pre_period_adjustment_reduces_variance(spark, inputs):
    # The pre-period covariate x is -1, -1, 1, 1 in both arms. The control's y is -3, -1, 1, 3.
    feed = [feed_row(1000, "2023-07-03 23:59", "like")]
    for arm, lift in ((1, 1), (2, 0)):
        feed += unit_rows(arm, [(likes, 10) for likes in (1, 1, 3, 3)], "2023-07-04")
        feed += unit_rows(
            arm, [(likes + lift, 10) for likes in (0, 2, 4, 6)], "2023-08-01"
        )
    data_dir = write_tables(inputs, feed_actions=feed, experiment_plans=[PLAN])
    adjusted = experiments.pre_period_adjusted_test(spark, data_dir).first()
    assert adjusted[1:8] == pytest.approx((4, 4, 2, 1, 1, 1.5**0.5, 6))
    assert adjusted.variance_reduction == pytest.approx(32 / 42)
    unadjusted = experiments.pre_period_adjusted_test(
        spark, data_dir, pre_days=27
    ).first()
    assert (unadjusted.theta, unadjusted.variance_reduction) == (0, 0)


def test_root_cause_attributes_alert_deviation_to_segments(spark, inputs):
    views = {"10:00": (2, 2), "10:15": (3, 1), "10:45": (12, 0)}
    feed = [
        feed_row(1, f"2023-09-07 {time}", os=os)
        for time, counts in views.items()
        for os, count in zip(("iOS", None), counts)
        for _ in range(count)
    ]
    # The message-only bucket counts toward the three-bucket window, but not toward the baseline.
    messages = [message_row(1, 2, "2023-09-07 10:30", os="Android")]
    rules = [("views", "iqr", 3, 1.0)]
    data_dir = write_tables(
        inputs, feed_actions=feed, message_actions=messages, alert_rules=rules
    )
    causes = (
        alerts.alert_root_cause(spark, data_dir).filter("dimension = 'os'").collect()
    )
    assert sorted(row[3:] for row in causes) == [
        ("iOS", 12, 2.5, 9.5, 9.5 / 8),
        ("unknown", 0, 1.5, -1.5, -1.5 / 8),
    ]


def test_weekly_audience_flow_uses_weeks_starting_on_monday(spark, inputs):
    active_days = {1: ("08-13", "08-14", "08-28"), 2: ("08-20",), 3: ("09-10", "09-11")}
    active_days[None] = ("08-21",)
    feed = [
        feed_row(user, f"2023-{day}")
        for user, days in active_days.items()
        for day in days
    ]
    weekly_df = audience.weekly_audience_flow(
        spark, write_tables(inputs, feed_actions=feed * 2)
    )
    assert [(row.week_start.day, *row[2:]) for row in sorted(weekly_df.collect())] == [
        (7, 1, 1, 0, 0, 0, True),
        (14, 2, 1, 1, 0, 0, True),
        (21, 0, 0, 0, 0, 2, True),
        (28, 1, 0, 0, 1, 0, True),
        (4, 1, 1, 0, 0, 1, False),
    ]


def test_post_decay_is_measured_from_first_event_and_ties_share_rank(
    spark, inputs, outputs
):
    times = ["09-01 10:31", "09-02 10:29:59.9", "09-02 10:30", "09-05 00:00"]
    feed = [
        feed_row(user, f"2023-{time}") for user, time in zip((1, 1, 2, None), times)
    ]
    feed += [feed_row(3, "2023-09-01 10:30", "like", post_id=post) for post in (1, 2)]
    feed += [feed_row(user, "2023-09-01", post_id=3) for user in (1, 2)]
    data_dir = write_tables(inputs, feed_actions=feed)
    posts_df = posts.post_performance(spark, data_dir, output_dir=str(outputs))
    assert [row[3:] for row in sorted(posts_df.collect())] == [
        (4, 1, 0.25, 2, 1, 2, 86_399, 1),
        (0, 1, None, 0, 1, 0, None, 3),
        (2, 0, 0.0, 2, 0, 2, 0, 1),
    ]
    assert spark.read.parquet(str(outputs / "posts")).count() == 3
