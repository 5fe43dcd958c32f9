"""Small hand-computed cases covering boundary values, window frames and ties."""

from datetime import date, timedelta
from math import sqrt

import pytest
from pytest import approx

from feedpulse.periods import DateRange
from feedpulse.plans import (
    alerts,
    audience,
    experiments,
    forecasts,
    impact,
    ingest,
    reports,
)
from tests.builders import to_datetime, write_tables, feed_row, message_row, unit_rows
from tests.compare import to_pandas

DAY = "2023-08-01"
PLAN = ("test", date(2023, 8, 1), date(2023, 8, 2), 1, 2, 2)

# CTRs of 1/2, 1/4 and 3/4 versus 0 and 1/2: the means differ by 1/4, with variance 1/48 + 3/48.
UNITS = unit_rows(1, [(2, 4), (1, 4), (3, 4)], DAY) + unit_rows(
    2, [(0, 4), (2, 4)], DAY
)
ERROR = sqrt(1 / 12)
DEGREES_OF_FREEDOM = 16 / 9.5


@pytest.fixture
def run(spark, inputs):
    def run_job(job, feed, **tables):
        data_dir = write_tables(
            inputs, feed_actions=feed, experiment_plans=[PLAN], **tables
        )
        return to_pandas(job(spark, data_dir))

    return run_job


def views(counts, interval_minutes=15, **columns):
    times = (
        to_datetime(DAY) + timedelta(minutes=interval_minutes * step)
        for step in range(len(counts))
    )
    return [
        feed_row(1, time, **columns) for time, n in zip(times, counts) for _ in range(n)
    ]


def table(df, columns):
    return df[columns.split()].to_numpy().tolist()


def test_sample_ratio(run):
    result = run(experiments.sample_ratio_check, UNITS)
    assert table(result, "n_a n_b z p_value") == [
        approx([3, 2, 0.5 / sqrt(1.25), 0.654721])
    ]


def test_sensitivity(run):
    result = run(experiments.ab_sensitivity, UNITS)
    assert result.method.tolist() == ["linearized_welch", "smoothed_welch", "welch"]
    assert table(result, "n_a n_b ctr_gap standard_error detectable_gap") == [
        approx([3, 2, 0.25, std_error, (1.959964 + 0.841621) * std_error])
        for std_error in (ERROR, ERROR * 4 / 4.5, ERROR)
    ]


def test_sensitivity_without_units(run):
    result = run(experiments.ab_sensitivity, [])
    assert (
        table(result, "n_a n_b") == [[0, 0]] * 3 and result.detectable_gap.isna().all()
    )


def test_ab_by_segment_includes_user_in_each_of_their_segments(run):
    unknown_profile_rows = [
        feed_row(1000, DAY, action, os=None, age=0) for action in ("like", "view")
    ]
    result = run(experiments.ab_by_segment, UNITS + unknown_profile_rows).fillna(-1)
    assert table(
        result[result.dimension == "os"], "dimensions_value n_a n_b mean_a mean_b t df"
    ) == [
        approx(["iOS", 3, 2, 0.5, 0.25, 0.25 / ERROR, DEGREES_OF_FREEDOM]),
        ["unknown", 1, 0, 1.0, -1, -1, -1],
    ]
    assert result[result.dimension == "age"].dimensions_value.tolist() == [
        "20",
        "unknown",
    ]
    assert result[result.dimension == "gender"].mean_a.item() == approx(
        (0.6 + 0.25 + 0.75) / 3
    )


def test_ab_day_by_day_uses_cumulative_control_ctr(run):
    later_rows = unit_rows(2, [(2, 0)], "2023-08-02 23:59:59") + unit_rows(
        2, [(9, 0)], "2023-08-03"
    )
    assert table(
        run(experiments.ab_day_by_day, UNITS + later_rows), "n_a n_b control_ctr t df"
    ) == [
        approx([3, 2, 0.25, 1 / sqrt(1 / 3 + 1), DEGREES_OF_FREEDOM]),
        approx([3, 2, 0.5, 0, 2]),
    ]


def test_arm_crossover_audit(run):
    arms_by_user = {1: [2, 1, 2, 1], 2: [10, 10, 2, None], 3: [3, 4], 4: [1, 1, None]}
    feed = [
        feed_row(user, DAY, exp_group=arm)
        for user, arms in arms_by_user.items()
        for arm in arms
    ]
    result = run(
        experiments.arm_crossover_audit, [*feed, feed_row(4, "2023-08-03", exp_group=2)]
    )
    assert table(result, "user_id arms row_count main_arm stray_rows in_both") == [
        [1, "1,2", 4, 1, 2, True],
        [2, "2,10", 3, 10, 1, False],
    ]


def test_ctr_on_bin_edge_falls_in_upper_bin(run):
    counts = [
        (0, 1),
        (1, 21),
        (1, 20),
        (3, 20),
        (7, 10),
        (19, 20),
        (1, 1),
        (3, 1),
        (5, 0),
    ]
    result = run(experiments.ctr_histogram, unit_rows(1, counts, DAY))
    assert len(result) == 40 and result[result.exp_group == 2].share.isna().all()
    assert table(result[result.units > 0], "bin bin_low units share") == [
        approx([bin_index, bin_index / 20, units, units / 8])
        for bin_index, units in [(0, 2), (1, 1), (3, 1), (14, 1), (19, 3)]
    ]


def test_log_quality_audit(run):
    feed = [
        feed_row(1, DAY, loaded_at=f"{DAY} 00:15"),
        feed_row(1, DAY, loaded_at=f"{DAY} 00:15:01"),
        feed_row(None, DAY, "Like", post_id=None, age=0),
        feed_row(
            2, DAY, None, source="ads ", age=None, loaded_at="2023-07-31 23:59:59"
        ),
    ]
    result = run(
        ingest.log_quality_audit, feed, message_actions=[message_row(1, None, DAY)] * 3
    )
    assert result.iloc[:, 2:].to_numpy().tolist() == [
        [4, 1, 1, 2, 1, 2, 1, 1, 1],
        [3, 0, 3, 0, 0, 0, 2, 0, 0],
    ]


def test_segment_week_over_week(run):
    os_by_day = {
        "01": ["iOS", "iOS", "old"],
        "02": ["iOS"] * 5,
        "08": ["iOS", "iOS", "iOS", "new"],
    }
    feed = [
        feed_row(user, f"2023-08-{day}", os=os)
        for day, os_values in os_by_day.items()
        for user, os in enumerate(os_values)
    ]
    result = run(reports.segment_week_over_week, feed * 2).astype(object)
    result = result[
        (result.dimension == "os") & (result.event_date >= date(2023, 8, 8))
    ]
    assert result.where(result.notna(), None).iloc[:, 2:].to_numpy().tolist() == [
        ["iOS", 3, 2, 50.0, "growth"],
        ["new", 1, 0, None, None],
        ["old", 0, 1, -100.0, "fall"],
    ]


def test_segment_alerts_fire_when_total_is_flat(run):
    feed = views([10, 10, 10, 14, 14]) + views([10, 10, 10, 6, 6], os="Android")
    result = run(alerts.segment_alerts, feed, alert_rules=[("views", "iqr", 3, 1.0)])
    assert table(result, "os value low up") == [
        ["Android", 6, 10, 10],
        ["iOS", 14, 10, 10],
    ]
    assert set(result.ts) == {to_datetime(f"{DAY} 00:45")}


def test_display_bands_use_centred_upper_and_trailing_lower_windows(run):
    rules = [("views", "iqr", 4, 1.0)]
    result = run(
        alerts.alert_chart_bands, views([10, 12, 14, 16, 30]), alert_rules=rules
    ).fillna(-1)
    assert result.up.tolist() == [-1, 10, 12.5, 15, 17.5]
    assert result.display_up.tolist() == [10, 11.25, 12.5, 13.75, 15]
    assert result.display_low.tolist() == [-1, 10, 9.75, 9.5, 9.25]


def test_rule_sweep_does_not_alert_on_value_equal_to_bound(run):
    result = run(alerts.alert_rule_sweep, views([10, 12, 14, 22]))
    assert table(
        result[(result.metric == "views") & (result.n == 3)], "detector a judged alerts"
    ) == [
        ["iqr", 5, 3, 1],
        ["iqr", 3, 3, 2],
        ["iqr", 3.5, 3, 2],
        ["sigma", 5, 2, 0],
        ["sigma", 3, 2, 1],
        ["sigma", 3.5, 2, 1],
    ]


def test_post_baseline_uses_exactly_three_previous_active_hours(run):
    views_by_post = {1: [50, 10, 12, 14, 23], 2: [50, 10, 12, 14, 24], 3: [1, 1, 99]}
    feed = [
        row
        for post, counts in views_by_post.items()
        for row in views(counts, 120, post_id=post)
    ]
    result = run(alerts.post_view_anomalies, feed)
    assert table(result, "post_id views low up deviation") == [[2, 24, 1, 23, 0.5]]
    assert result.ts.item() == to_datetime(f"{DAY} 08:00")


def test_user_baseline_uses_exactly_sixteen_previous_days(run):
    daily_likes = enumerate([4, *[1, 2] * 8, 4], start=1)
    feed = [
        row
        for day, likes in daily_likes
        for row in unit_rows(1, [(likes, 4)], f"2023-08-{day:02}")
    ]
    half_width = 3 * 0.125 * sqrt(16 / 15)
    result = run(alerts.user_ctr_anomalies, feed)
    assert table(result, "ctr baseline_days low up") == [
        approx([1, 16, 0.375 - half_width, 0.375 + half_width])
    ]


def test_load_summary_skips_empty_hours_and_picks_earliest_tied_peak(run):
    result = run(
        forecasts.hourly_load_summary,
        views([2, 5, 0, 5, 4], 60) + [feed_row(1, DAY, None)],
    )
    assert result.iloc[:, 2:].to_numpy().tolist() == [
        [
            4,
            2,
            5,
            4.0,
            approx(sqrt(2)),
            to_datetime(DAY),
            2,
            to_datetime(f"{DAY} 04"),
            4,
            to_datetime(f"{DAY} 01"),
        ]
    ]


def test_daily_audience_by_product_source_and_profile(spark, inputs):
    feed = [feed_row(1, DAY), feed_row(1, f"{DAY} 23:59:59", source="organic", age=0)]
    feed += [feed_row(2, DAY), feed_row(2, DAY), feed_row(None, DAY)]
    messages = [message_row(2, 9, DAY), message_row(3, None, DAY, source="organic")]
    data_dir = write_tables(inputs, feed_actions=feed, message_actions=messages)

    def collect_rows(job, *columns):
        return sorted(
            map(tuple, job(spark, data_dir).select(*columns).collect()), key=str
        )

    dau_columns = ("dau_feed", "dau_message", "dau_all", "dau_both")
    assert collect_rows(audience.dau_by_product, *dau_columns) == [(2, 2, 3, 1)]
    assert collect_rows(audience.dau_by_source, "source", "dau") == [
        ("ads", 2),
        ("organic", 2),
    ]
    assert collect_rows(
        audience.user_day_presence, "user_id", "source", "in_feed", "in_messages"
    ) == [
        (1, "ads", True, False),
        (1, "organic", True, False),
        (2, "ads", True, True),
        (3, "organic", False, True),
    ]
    variants = collect_rows(
        audience.user_profile_variants, "user_id", "age", "variants"
    )
    assert variants == [(1, 20, 2), (1, None, 2), (2, 20, 1)]


def test_arm_pooled_ctr_differs_from_mean_ctr(spark, inputs):
    feed = unit_rows(1, [(1, 2), (0, 6), (2, 0)], DAY)
    data_dir = write_tables(inputs, feed_actions=feed, experiment_plans=[PLAN])
    populated_arm, empty_arm = sorted(
        experiments.arm_summary(spark, data_dir).collect()
    )
    assert populated_arm[2:] == approx((3, 2, 3, 8, 3 / 8, 0.25, sqrt(0.125), 0, 0.5))
    assert empty_arm[2:] == (0, 0, 0, 0, *[None] * 5)


def test_daily_and_hourly_series_fill_gaps(spark, inputs):
    feed = [
        feed_row(1, f"{DAY} 00:59:59"),
        feed_row(1, f"{DAY} 01:00", "like", post_id=2),
    ]
    feed += [
        feed_row(None, f"{DAY} 01:00"),
        feed_row(2, f"{DAY} 02:00", None, post_id=3),
    ]
    data_dir = write_tables(inputs, feed_actions=feed)
    days = DateRange(*PLAN[1:3])

    daily = to_pandas(impact.daily_metric_series(spark, data_dir, days=days)).fillna(-1)
    values = daily[daily.segment == "all"].groupby("metric").value.agg(list).to_dict()
    assert values == {"actions": [3, 0], "ctr": [1, -1], "posts": [3, 0]}

    hourly = to_pandas(forecasts.hourly_load_series(spark, data_dir, days=days))
    total = hourly[hourly.series == "all"]
    assert total.actions.tolist() == [1, 2] + [0] * 46
    assert total.z.iloc[1] == approx((2 - 3 / 48) / sqrt((5 - 9 / 48) / 47))

    chart_rows = reports.report_chart_series(
        spark, data_dir, run_date=date(2023, 8, 8)
    ).collect()
    first_day, last_day = (
        {r.metric: r.value for r in chart_rows if r.date.day == day} for day in (1, 7)
    )
    assert {name: value for name, value in first_day.items() if value} == {
        **dict.fromkeys(("dau_all", "dau_feed", "dau_source=ads", "views"), 2),
        **{"actions_feed": 3, "likes": 1, "ctr": 0.5},
    }
    assert last_day == {**dict.fromkeys(first_day, 0), "ctr": None} and len(
        chart_rows
    ) == 7 * len(first_day)
