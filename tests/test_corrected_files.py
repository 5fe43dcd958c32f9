"""User tables forget the rows of replaced files, and keep those of retired ones."""

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedpulse.periods import LoadWindow
from feedpulse.plans import audience, audience_sql, cube, cube_sql, reports, reports_sql
from feedpulse.sinks import users
from feedpulse.sinks.cube import cube_table
from feedpulse.sources.tables import locate_logs, read_feed
from tests.builders import (
    to_datetime,
    write_tables,
    feed_row,
    message_row,
    corrupt_files,
)
from tests.compare import assert_matches_sql


def write_feed_file(inputs: Path, *rows: dict) -> Path:
    existing_files = set(inputs.glob("feed_actions.parquet/*"))
    write_tables(inputs, feed_actions=rows)
    (new_file,) = set(inputs.glob("feed_actions.parquet/*")) - existing_files
    return new_file


def rewrite_without_os(file: Path, excluded_os: str = "wrong") -> None:
    pq.write_table(pq.read_table(file).filter(pc.field("os") != excluded_os), file)


def feed_starts(
    spark, inputs, outputs, table_method=users.UserTable.catch_up
) -> dict[int, str]:
    table = users.first_seen_table(spark, str(outputs))
    first_seen_df = table_method(
        table, users.FIRST_SEEN_STRATEGY, locate_logs(spark, str(inputs))
    )
    return {row.user_id: f"{row.feed_start:%m-%d}" for row in first_seen_df.collect()}


@pytest.mark.parametrize(
    "job, statement",
    [
        (cube.daily_cube_load, cube_sql.CUBE_OF_YESTERDAY),
        (reports.app_report, reports_sql.APP_REPORT),
    ],
    ids=["load", "report"],
)
def test_rerun_after_file_correction_matches_full_recompute(
    spark, inputs, outputs, job, statement
):
    data_dir = write_tables(
        inputs, message_actions=[message_row(1, 2, "2023-09-06 12:00")]
    )
    bad_rows = [feed_row(user_id, "2023-08-02", os="wrong") for user_id in (2, 3)]
    file = write_feed_file(
        inputs, feed_row(2, "2023-08-01"), feed_row(3, "2023-09-06"), *bad_rows
    )
    job(spark, data_dir, output_dir=str(outputs))
    rewrite_without_os(file)
    assert_matches_sql(
        job(spark, data_dir, output_dir=str(outputs)), statement, data_dir
    )


def test_successive_corrections_do_not_reread_previously_merged_files(
    spark, inputs, outputs
):
    merged_file = write_feed_file(inputs, feed_row(1, "2023-08-05"))
    # Spark infers a table's schema from the file that sorts first.
    pq.write_table(
        pq.read_table(merged_file).slice(0, 0), merged_file.with_name("0.parquet")
    )
    feed_starts(spark, inputs, outputs)
    corrupt_files([merged_file])
    file = write_feed_file(
        inputs,
        feed_row(1, "2023-08-01", os="wrong"),
        feed_row(1, "2023-08-02", os="bad"),
    )
    assert feed_starts(spark, inputs, outputs) == {1: "08-01"}

    rewrite_without_os(file)
    assert feed_starts(spark, inputs, outputs) == {1: "08-02"}
    write_feed_file(inputs, feed_row(2, "2023-08-09"))
    assert feed_starts(spark, inputs, outputs) == {1: "08-02", 2: "08-09"}
    rewrite_without_os(file, "bad")
    assert feed_starts(spark, inputs, outputs, users.UserTable.current) == {
        1: "08-05",
        2: "08-09",
    }


def test_partition_overwrite_is_treated_as_correction(spark, tmp_path, inputs, outputs):
    rows = [
        feed_row(1, "2023-08-01"),
        feed_row(2, "2023-08-01"),
        feed_row(2, "2023-08-03"),
    ]
    feed = read_feed(spark, write_tables(tmp_path / "raw", feed_actions=rows))
    path = f"{write_tables(inputs)}/feed_actions.parquet"
    feed.write.partitionBy("event_date").parquet(path, "overwrite")
    assert feed_starts(spark, inputs, outputs) == {1: "08-01", 2: "08-01"}

    writer = feed.filter(
        (feed.event_date == date(2023, 8, 1)) & (feed.user_id == 1)
    ).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "event_date"
    )
    assert feed_starts(spark, inputs, outputs) == {1: "08-01", 2: "08-03"}


def test_correction_preserves_rows_from_deleted_file(spark, inputs, outputs, caplog):
    expired_file = write_feed_file(inputs, feed_row(1, "2023-07-01"))
    file = write_feed_file(
        inputs, feed_row(1, "2023-08-01"), feed_row(2, "2023-08-01", os="wrong")
    )
    feed_starts(spark, inputs, outputs)
    expired_file.unlink()
    rewrite_without_os(file)
    assert feed_starts(spark, inputs, outputs) == {1: "07-01", 2: "08-01"}
    assert "keeps rows of replaced files" in caplog.text


def test_replaying_old_batch_after_correction_preserves_later_rows(
    spark, inputs, outputs
):
    rows = [feed_row(1, "2023-08-01", os="wrong"), feed_row(1, "2023-08-02")]
    file = write_feed_file(inputs, *rows, feed_row(2, "2023-09-05"))
    output_dir = str(outputs)
    audience.first_seen_upsert(spark, str(inputs), output_dir=output_dir)
    rewrite_without_os(file)
    old_windows = [LoadWindow(until=to_datetime("2023-09-01"))]
    result_df = audience.first_seen_upsert(
        spark, str(inputs), deliveries=old_windows, output_dir=output_dir
    )
    assert_matches_sql(result_df, audience_sql.FIRST_SEEN, inputs)


def test_repair_recomputes_dates_affected_only_by_removed_rows(spark, inputs, outputs):
    data_dir = write_tables(inputs, message_actions=[message_row(1, 2, "2023-08-04")])
    write_feed_file(inputs, feed_row(2, "2023-08-01"), feed_row(3, "2023-08-02"))
    options = {"since": to_datetime("2023-09-07"), "output_dir": str(outputs)}
    cube.daily_cube_late_repair(spark, data_dir, output_dir=str(outputs))
    file = write_feed_file(
        inputs, feed_row(2, "2023-08-02", os="wrong"), feed_row(4, "2023-08-20")
    )
    cube.daily_cube_repair(spark, data_dir, **options)
    rewrite_without_os(file)
    changes = cube.daily_cube_repair(spark, data_dir, **options)
    assert {row.event_date.day for row in changes.collect()} == {2, 4}
    assert_matches_sql(cube_table(spark, str(outputs)).read(), cube_sql.CUBE, data_dir)
