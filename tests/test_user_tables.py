"""Nightly jobs pick up late files, skip merged files, and never shuffle the stored user tables."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from feedpulse.periods import LoadWindow
from feedpulse.plans import audience, audience_sql, cube, cube_sql, reports, reports_sql
from feedpulse.sinks import users
from feedpulse.sinks.cube import cube_table
from feedpulse.sources.schemas import LOGS
from feedpulse.sources.tables import locate_logs
from tests.builders import (
    to_datetime,
    data_files,
    write_tables,
    feed_row,
    message_row,
    corrupt_files,
)
from tests.compare import assert_matches_sql, assert_tables_equal, run_sql

FULL_LOAD = [LoadWindow()]


def write_initial_load(inputs) -> str:
    feed = [feed_row(1, "2023-08-01"), feed_row(4, "2023-09-06 10:00")]
    times = ("2023-08-31", "2023-09-05", "2023-09-06 12:00")
    messages = [message_row(1, user, time) for user in (2, 3) for time in times]
    feed.append(feed_row(1, "2023-09-06 12:00"))
    return write_tables(inputs, feed_actions=feed, message_actions=messages)


def write_late_files(inputs) -> None:
    """Write one file 90 minutes behind the latest load time and one over five days behind."""
    write_tables(inputs, feed_actions=[feed_row(2, "2023-09-06 10:30", os="Android")])
    write_tables(
        inputs, feed_actions=[feed_row(user, "2023-08-30", os="old") for user in (3, 4)]
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (cube.daily_cube_load, cube_sql.CUBE_OF_YESTERDAY),
        (cube.daily_cube_late_repair, cube_sql.REPAIRED_CELLS),
        (reports.app_report, reports_sql.APP_REPORT),
    ],
    ids=["load", "repair", "report"],
)
def test_rerun_after_late_files_matches_full_recompute(
    spark, inputs, outputs, job, statement
):
    data_dir = write_initial_load(inputs)
    job(spark, data_dir, output_dir=str(outputs))
    write_late_files(inputs)
    assert_matches_sql(
        job(spark, data_dir, output_dir=str(outputs)), statement, data_dir
    )


def test_next_append_uses_late_arriving_profile(spark, inputs, outputs):
    data_dir = write_initial_load(inputs)
    output_dir = str(outputs)
    cube.daily_cube_append(
        spark,
        data_dir,
        run_times=[to_datetime("2023-09-05 23:00")],
        output_dir=output_dir,
    )
    write_late_files(inputs)
    next_run_times = [to_datetime("2023-09-06 23:00")]
    stored_df = cube.daily_cube_append(
        spark, data_dir, run_times=next_run_times, output_dir=output_dir
    )
    assert_matches_sql(stored_df, cube_sql.CUBE_AS_REPORTED, data_dir)
    assert stored_df.filter("dimensions_value = 'old'").count() == 1


def test_repair_picks_up_files_before_cutoff_after_failed_run(
    spark, inputs, outputs, monkeypatch
):
    data_dir = write_initial_load(inputs)
    options = {"output_dir": str(outputs)}
    cube.daily_cube_late_repair(spark, data_dir, **options)
    write_late_files(inputs)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("feedpulse.sinks.cube.merge_late_facts", lambda *args: 1 / 0)
        cube.daily_cube_repair(
            spark, data_dir, since=to_datetime("2023-09-07"), **options
        )
    cube.daily_cube_repair(spark, data_dir, since=to_datetime("2023-09-07"), **options)
    assert_matches_sql(cube_table(spark, str(outputs)).read(), cube_sql.CUBE, data_dir)


def test_merged_files_are_not_reread(spark, tmp_path):
    inputs = tmp_path / "in 100%25 é"
    outputs = tmp_path / "out 100%25 é"
    data_dir = write_initial_load(inputs)
    options = {"deliveries": FULL_LOAD, "output_dir": str(outputs)}
    audience.first_seen_upsert(spark, data_dir, **options)
    merged_files = list(inputs.glob("*_actions.parquet/*"))
    output_files = data_files(outputs)
    audience.first_seen_upsert(spark, data_dir, **options)
    assert data_files(outputs) == output_files

    write_late_files(inputs)
    expected = run_sql(audience_sql.FIRST_SEEN, data_dir)
    logs = locate_logs(spark, data_dir)
    corrupt_files(merged_files)
    table = users.first_seen_table(spark, str(outputs))
    assert_tables_equal(table.catch_up(users.FIRST_SEEN_STRATEGY, logs), expected)
    assert table.merged_files.read().count() == 4


def test_overwritten_file_is_merged_again(spark, inputs, outputs, monkeypatch):
    monkeypatch.setattr("feedpulse.sources.files.MAX_NAMED_FILES", 0)
    data_dir = write_initial_load(inputs)
    options = {"deliveries": FULL_LOAD, "output_dir": str(outputs)}
    (file,) = (inputs / "feed_actions.parquet").iterdir()
    full_table = pq.read_table(file)
    pq.write_table(full_table.slice(0, 1), file)
    audience.user_profile_upsert(spark, data_dir, **options)
    pq.write_table(full_table, file)
    stored_df = audience.user_profile_upsert(spark, data_dir, **options)
    assert_matches_sql(stored_df, audience_sql.LATEST_PROFILES, data_dir)


@pytest.mark.parametrize("kind", ["TABLE", "VIEW"])
def test_upsert_picks_up_late_files_from_catalog_sources(spark, inputs, outputs, kind):
    data_dir = write_initial_load(inputs)
    options = {"deliveries": FULL_LOAD, "output_dir": str(outputs)}
    source_clause = (
        "USING parquet LOCATION '{}'"
        if kind == "TABLE"
        else "AS SELECT * FROM parquet.`{}`"
    )
    spark.sql(f"CREATE DATABASE late_{kind} LOCATION '{outputs / 'database'}'")
    for log in LOGS:
        spark.sql(
            f"CREATE {kind} late_{kind}.{log} "
            + source_clause.format(inputs / f"{log}.parquet")
        )
    assert bool(locate_logs(spark, f"catalog:late_{kind}").locations) == (
        kind == "TABLE"
    )
    audience.first_seen_upsert(spark, f"catalog:late_{kind}", **options)
    write_late_files(inputs)
    spark.catalog.refreshTable(f"late_{kind}.feed_actions")
    stored_df = audience.first_seen_upsert(spark, f"catalog:late_{kind}", **options)
    assert_matches_sql(stored_df, audience_sql.FIRST_SEEN, data_dir)


def plan_ancestors(plan: str, marker: str) -> list[str]:
    """Return the first query plan line containing the marker, then its ancestors up to the root."""
    lines = plan.splitlines()
    path = [next(line for line in lines if marker in line)]
    for line in reversed(lines[: lines.index(path[0])]):
        if re.search(r"\w", line).start() < re.search(r"\w", path[-1]).start():
            path.append(line)
    return path


@pytest.mark.parametrize(
    "table_in, fold, logs",
    [
        (users.first_seen_table, users.FIRST_SEEN_STRATEGY, LOGS),
        (
            users.profile_history_table,
            users.latest_profile_strategy(date(2023, 9, 5)),
            LOGS[:1],
        ),
    ],
    ids=["first_seen", "profiles"],
)
def test_incremental_merge_does_not_shuffle_stored_users(
    spark, inputs, outputs, table_in, fold, logs
):
    data_dir = write_initial_load(inputs)
    table = table_in(spark, str(outputs))
    table.catch_up(fold, locate_logs(spark, data_dir, logs))
    write_late_files(inputs)
    current_df = table.current(fold, locate_logs(spark, data_dir, logs))
    plan = current_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan
    assert not any(
        "Exchange" in node for node in plan_ancestors(plan, "Bucketed: true")
    )
    assert_tables_equal(
        table.catch_up(fold, locate_logs(spark, data_dir, logs)), current_df
    )


def test_bucket_count_doubles_as_table_grows(spark, inputs, outputs, monkeypatch):
    monkeypatch.setattr(users, "MAX_BUCKET_BYTES", 500)
    for run_index in range(3):
        rows = [
            feed_row(user, f"2023-09-0{3 - run_index}")
            for user in range(40 * run_index + 40)
        ]
        data_dir = write_tables(inputs, feed_actions=rows[run_index::2])
        stored_df = audience.first_seen_upsert(
            spark, data_dir, deliveries=FULL_LOAD, output_dir=str(outputs)
        )
    assert_matches_sql(stored_df, audience_sql.FIRST_SEEN, data_dir)
    versions = users.first_seen_table(spark, str(outputs)).versions.annotated()
    latest_buckets, _, initial_buckets = (
        metadata["buckets"] for _, metadata in versions
    )
    assert (
        latest_buckets > initial_buckets
        and len(stored_df.inputFiles()) <= latest_buckets
    )
