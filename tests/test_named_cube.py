"""Tests for publishing the cube as a catalog table and querying it with SQL."""

import uuid
from datetime import date

import pytest

from feedpulse.plans import cube, cube_sql
from tests.builders import data_files, write_tables, feed_row, message_row
from tests.compare import assert_matches_sql


@pytest.fixture
def name() -> str:
    return f"marts_{uuid.uuid4().hex}.daily_cube"


def views_by_day(spark, table_name) -> dict[int, int]:
    statement = f"SELECT day(event_date), sum(views) FROM {table_name} WHERE dimension = 'os' GROUP BY 1"
    return dict(spark.sql(statement).collect())


def test_publish_is_immediately_queryable_and_idempotent(spark, inputs, outputs, name):
    def publish(run_day: int):
        options = {"table": name, "output_dir": str(outputs)}
        return cube.daily_cube_publish(
            spark, data_dir, run_date=date(2023, 9, run_day), **options
        )

    data_dir = write_tables(
        inputs, feed_actions=[feed_row(1, "2023-09-05"), feed_row(1, "2023-09-06")]
    )
    publish(6)
    assert views_by_day(spark, name) == {5: 1}
    initial_files = data_files(outputs / name)
    publish(7)
    assert views_by_day(spark, name) == {5: 1, 6: 1}
    write_tables(inputs, feed_actions=[feed_row(2, "2023-09-06")])
    assert_matches_sql(publish(7), cube_sql.CUBE_OF_YESTERDAY, data_dir)
    assert publish(8).isEmpty()
    assert views_by_day(spark, name) == {5: 1, 6: 2} and initial_files < data_files(
        outputs / name
    )

    # A session with a fresh catalog recovers the existing partitions.
    spark.sql(f"DROP TABLE {name}")
    publish(7)
    assert views_by_day(spark, name) == {5: 1, 6: 2}


def test_report_aggregates_weeks_from_monday_and_excludes_later_dates(
    spark, inputs, outputs, name
):
    feed = [feed_row(1, f"2023-09-0{day}") for day in (3, 4, 6, 6, 7)]
    messages = [message_row(1, 1, f"2023-09-0{day}") for day in (4, 5)]
    feed.append(feed_row(1, "2023-09-06", "like"))
    data_dir = write_tables(inputs, feed_actions=feed, message_actions=messages)
    for run_date in (date(2023, 9, 8), date(2023, 9, 7)):
        report = cube.cube_sql_report(
            spark, data_dir, table=name, run_date=run_date, output_dir=str(outputs)
        )
    assert sorted(report.filter("dimension = 'os'").collect()) == [
        (date(2023, 8, 28), "os", "iOS", 1, 1, 0, 0, 0, 0, 0, 0.0),
        (date(2023, 9, 4), "os", "iOS", 3, 3, 1, 2, 2, 2, 2, 1 / 3),
    ]


def test_existing_table_with_different_schema_is_not_overwritten(
    spark, inputs, outputs
):
    table_name = f"other_{uuid.uuid4().hex}"
    spark.range(3).write.saveAsTable(table_name, path=str(outputs / "other"))
    try:
        with pytest.raises(ValueError, match="exists, but not as"):
            cube.cube_sql_report(spark, write_tables(inputs), table=table_name)
        assert spark.table(table_name).count() == 3
    finally:
        spark.sql(f"DROP TABLE {table_name}")
