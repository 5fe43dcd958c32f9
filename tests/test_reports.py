"""Tests for daily report messages, chart data and ad-hoc SQL reports."""

from datetime import date

import pytest

from feedpulse.plans import audience, reports, reports_sql
from feedpulse.sinks import outbox
from feedpulse.sinks.tables import read_result
from tests.builders import write_tables, feed_row, message_row, unit_rows
from tests.compare import assert_matches_sql


def test_feed_report_rounds_ctr_half_up_and_is_posted_once(spark, inputs, outputs):
    data_dir = write_tables(
        inputs, feed_actions=unit_rows(1, [(1, 10), (0, 6)], "2023-09-06 23:59:59")
    )
    for _ in range(2):
        report = reports.feed_report(spark, data_dir, output_dir=str(outputs)).first()

    expected_text = (
        "Feed report for 2023-09-06\nDAU: 2\nCTR: 0.063\nLikes: 1\nViews: 16"
    )
    assert report == (date(2023, 9, 6), 2, 0.063, 1, 16, expected_text)
    (message,) = outbox.read(spark, str(outputs)).collect()
    assert (message.kind, message.key, message.text) == (
        "feed_report",
        "2023-09-06",
        expected_text,
    )
    chart_rows = read_result(
        spark, str(outputs / "feed_report_charts"), report.date
    ).collect()
    assert len(chart_rows) == 4 * 7
    empty_day_metrics = {
        row.metric: row.value for row in chart_rows if row.date == date(2023, 8, 31)
    }
    assert empty_day_metrics == {"dau": 0, "ctr": None, "likes": 0, "views": 0}


def test_app_report_computes_week_over_week_change_across_date_gaps(
    spark, inputs, outputs
):
    feed = unit_rows(1, [(1, 4)], "2023-08-30 10:00") + unit_rows(
        1, [(1, 2), (0, 1)], "2023-09-06"
    )
    messages = [message_row(5, 6, "2023-08-30 10:00", source="organic")]
    data_dir = write_tables(inputs, feed_actions=feed, message_actions=messages)
    for _ in range(2):
        reports.app_report(spark, data_dir, output_dir=str(outputs))

    (message,) = outbox.read(spark, str(outputs)).collect()
    assert message.text.replace(" on the week before", "").splitlines() == [
        "App report for 2023-09-06",
        "DAU, whole app: 2 (+0.00%)",
        "DAU, feed: 2 (+100.00%)",
        "DAU, messenger: 0 (-100.00%)",
        "DAU from ads: 2 (+100.00%)",
        "DAU, organic: 0 (-100.00%)",
        "Feed actions: 4 (-20.00%)",
        "Messages sent: 0 (-100.00%)",
        "New feed users: 1 (+0.00%)",
        "New messenger users: 0 (-100.00%)",
        "Feed CTR: 0.3333 (+33.33%)",
    ]
    chart_counts_df = (
        spark.read.parquet(str(outputs / "app_report_charts")).groupBy("metric").count()
    )
    assert [row["count"] for row in chart_counts_df.collect()] == [7] * 7


def test_app_report_reads_new_users_from_first_seen_table(spark, odd_dir, outputs):
    audience.first_seen_upsert(spark, odd_dir, output_dir=str(outputs))
    report = reports.app_report(spark, odd_dir, first_seen_dir=str(outputs))
    assert_matches_sql(report, reports_sql.APP_REPORT, odd_dir)


@pytest.mark.parametrize("kept_in", ["first_seen_dir", "output_dir"])
def test_app_report_counts_new_users_arriving_after_last_upsert(
    spark, inputs, outputs, kept_in
):
    data_dir = write_tables(
        inputs, feed_actions=[feed_row(1, "2023-09-06"), feed_row(3, "2023-07-01")]
    )
    audience.first_seen_upsert(spark, data_dir, output_dir=str(outputs))
    late_rows = [
        feed_row(user, "2023-09-06 23:50", loaded_at="2023-09-07 02:00")
        for user in (2, 3)
    ]
    write_tables(inputs, feed_actions=late_rows)
    report = reports.app_report(spark, data_dir, **{kept_in: str(outputs)})
    assert report.filter("metric = 'new_users_feed'").first().value == 2


def test_placeholders_in_quotes_and_comments_are_not_substituted(spark, inputs):
    statement = r"""
        SELECT '{db}.feed_actions', "it's {db}.a", 'a\'{db}.b', r'\' AS `{db}.c` -- {db}.d isn't
        /* {db}.e */ FROM {db}.feed_actions WHERE os <> ''"""
    data_dir = write_tables(inputs, feed_actions=[feed_row(1, "2023-09-06")])
    result = reports.adhoc_sql_report(spark, data_dir, statement=statement)
    assert result.collect() == [("{db}.feed_actions", "it's {db}.a", "a'{db}.b", "\\")]


def test_bound_parameters_prevent_sql_injection(spark, inputs):
    # Synthetic SQL injection attempt.
    injection_payload = "x' OR {db}.feed_actions.os <> '"
    rows = [feed_row(1, "2023-09-06", os=injection_payload), feed_row(2, "2023-09-06")]
    result = reports.adhoc_sql_report(
        spark,
        write_tables(inputs, feed_actions=rows),
        statement="SELECT user_id FROM {db}.feed_actions WHERE os = :os AND source RLIKE '^.{3}$'",
        arguments={"os": injection_payload},
    )
    assert result.collect() == [(1,)]
    assert spark.catalog.listTables() == []


def test_adhoc_query_reads_additional_tables(spark, odd_dir, outputs):
    spark.range(4).write.parquet(str(outputs))
    result = reports.adhoc_sql_report(
        spark,
        odd_dir,
        statement="SELECT sum(id) FROM {db}.ids",
        tables={"ids": str(outputs)},
    )
    assert result.collect() == [(6,)]


def test_adhoc_query_rejects_unknown_table(spark, odd_dir):
    with pytest.raises(ValueError, match="clicks"):
        reports.adhoc_sql_report(spark, odd_dir, statement="SELECT * FROM {db}.clicks")
