"""Test daily post counts per segment when posts appear in many segments."""

from feedpulse.plans import impact, impact_sql
from tests.builders import write_tables, feed_row
from tests.compare import assert_matches_sql
from tests.stages import capture_stages


def test_posts_are_not_shuffled_once_per_segment(spark, inputs):
    # Use more ages than fit in two 64-bit bitmask words, each with a different set of posts.
    feed_rows = [
        feed_row(age, "2023-08-01", post_id=post_id, age=age, os=("iOS", None)[age % 2])
        for age in range(150)
        for post_id in (None, *range(age, 400))
    ]
    data_dir = write_tables(inputs, feed_actions=feed_rows + feed_rows[:500])
    with capture_stages(spark) as stages:
        series_df = impact.daily_metric_series(spark, data_dir)
        assert_matches_sql(series_df, impact_sql.DAILY_METRIC_SERIES, data_dir)
    assert 0 < sum(stage.rows_shuffled for stage in stages) < len(feed_rows) / 5
