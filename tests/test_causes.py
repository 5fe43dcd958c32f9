"""Tests for root cause analysis when an alert's bucket has too many users for a single task."""

from feedpulse import execution
from feedpulse.plans import alerts, alerts_sql
from tests.builders import write_tables, feed_row
from tests.compare import assert_matches_sql
from tests.stages import capture_stages


def test_task_count_scales_with_burst_size(spark, inputs, monkeypatch):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 40, raising=False)

    def measure_max_tasks(burst_size: int) -> int:
        users_per_bucket = {"10:00": 2, "10:15": 3, "10:30": 2, "10:45": burst_size}
        # Each user has two OS values but must count once per gender, age and channel segment.
        feed = [
            feed_row(
                user_id, f"2023-09-07 {bucket_time}", os=os, age=20 + (user_id or 0) % 3
            )
            for bucket_time, num_users in users_per_bucket.items()
            for user_id in (None, *range(num_users))
            for os in ("iOS", None)
        ]
        rules = [("users_lenta", "iqr", 3, 1.0), ("views", "iqr", 3, 1.0)]
        data_dir = write_tables(
            inputs / str(burst_size), feed_actions=feed, alert_rules=rules
        )
        with capture_stages(spark) as stages:
            causes = alerts.alert_root_cause(spark, data_dir)
            assert_matches_sql(causes, alerts_sql.SEGMENT_CHANGES, data_dir)
        return max(stage.tasks for stage in stages)

    cores = execution.get_parallelism(spark)
    assert (
        2 * cores
        <= measure_max_tasks(20 * cores)
        < 4 * cores
        <= measure_max_tasks(40 * cores)
    )
