"""Query plan scalability tests: pruned scans, early aggregation, no single-partition stages."""

import re
from contextlib import contextmanager
from datetime import date

import pytest

from feedpulse import execution
from feedpulse.periods import DateRange
from feedpulse.plans import (
    alerts,
    audience,
    cube,
    experiments,
    forecasts,
    ingest,
    reports,
)
from feedpulse.sources.tables import read_feed
from tests.builders import to_datetime, write_tables, feed_row, message_row

SINGLE_PASS_JOBS = [
    audience.dau_by_product,
    audience.new_users_daily,
    cube.user_day_activity,
    reports.daily_feed_metrics,
    experiments.arm_crossover_audit,
    experiments.welch_ctr_test,
    experiments.mann_whitney_ctr_test,
    experiments.ab_by_segment,
    experiments.ab_day_by_day,
    experiments.sequential_ctr_test,
    alerts.alert_chart_bands,
    alerts.alert_poll_replay,
    alerts.alert_rule_sweep,
    alerts.outage_alerts,
    alerts.post_view_anomalies,
    forecasts.hourly_load_series,
]


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield get_physical_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def find_file_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


@contextmanager
def capture_file_scans(spark):
    """Yield a list that is populated on exit with descriptions of the block's file scans."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList().takeRight(100)
        runs = (recent.apply(index) for index in range(recent.size()))
        return {run.executionId(): run.physicalPlanDescription() for run in runs}

    last_execution_id = max(get_recent_plans())
    scans = []
    yield scans
    for execution_id, plan in get_recent_plans().items():
        if execution_id > last_execution_id:
            scans += [node for node in plan.split("\n\n") if "Location" in node]


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS)
def test_job_scans_each_log_once_and_stays_distributed_in_jvm(
    spark, odd_dir, plan_of, job
):
    plan = plan_of(job(spark, odd_dir))
    assert (
        len(find_file_scans(plan, "feed_actions")) == 1
        and len(find_file_scans(plan, "message_actions")) <= 1
    )
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|Arrow", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    (scan,) = find_file_scans(
        plan_of(experiments.welch_ctr_test(spark, odd_dir)), "feed_actions"
    )
    assert "GreaterThanOrEqual(time," in scan and "LessThan(time," in scan
    assert "struct<user_id:bigint,action:string,time:timestamp,exp_group:int>" in scan


def test_date_partitioned_log_uses_partition_pruning(spark, inputs, outputs, plan_of):
    data_dir = write_tables(inputs, feed_actions=[feed_row(1, "2023-09-06")])
    ingest.event_logs_by_date(spark, data_dir, output_dir=str(outputs))
    single_day_df = DateRange.parse("2023-09-06").select(read_feed(spark, str(outputs)))
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2023-09-06",
        plan_of(single_day_df),
    )


def test_default_adhoc_query_pushes_time_filter_into_raw_log_scan(
    spark, odd_dir, plan_of
):
    (scan,) = find_file_scans(
        plan_of(reports.adhoc_sql_report(spark, odd_dir)), "feed_actions"
    )
    assert "LessThan(time," in scan


@pytest.mark.parametrize(
    "job, first, second",
    [
        (cube.daily_cube_load, {"run_date": date(2023, 9, 6)}, {}),
        (reports.app_report, {"run_date": date(2023, 9, 6)}, {}),
        (reports.feed_report, {"run_date": date(2023, 9, 6)}, {}),
        (
            cube.daily_cube_append,
            *({"run_times": [to_datetime(f"2023-09-0{day} 23:00")]} for day in (5, 6)),
        ),
        (
            cube.daily_cube_repair,
            *({"since": to_datetime(f"2023-09-0{day}")} for day in (5, 6)),
        ),
    ],
)
def test_incremental_run_pushes_lower_time_bound_into_every_log_scan(
    spark, inputs, outputs, plan_of, job, first, second
):
    days = ("2023-07-01", "2023-09-05", "2023-09-06")
    feed = [feed_row(2, day) for day in days]
    data_dir = write_tables(
        inputs, feed_actions=feed, message_actions=[message_row(1, 2, days[-1])]
    )
    job(spark, data_dir, output_dir=str(outputs), **first)
    with capture_file_scans(spark) as all_scans:
        job(spark, data_dir, output_dir=str(outputs), **second)
    # Exclude file listings: they appear as scans but read no file contents.
    is_listing = re.compile(r"Scan binaryFile.*ReadSchema: struct<>", re.DOTALL).search
    log_scans = [
        scan
        for scan in all_scans
        if "_actions.parquet" in scan and not is_listing(scan)
    ]
    assert log_scans and all(
        re.search(r"GreaterThanOrEqual\((time|loaded_at),", s) for s in log_scans
    )


def test_experiment_plans_are_broadcast_only_within_row_limit(
    spark, odd_dir, plan_of, monkeypatch
):
    assert "BroadcastHashJoin" in plan_of(experiments.experiment_units(spark, odd_dir))
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 5)
    assert "Broadcast" not in plan_of(experiments.experiment_units(spark, odd_dir))
