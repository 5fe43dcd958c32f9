"""Job that builds the post performance table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.execution import resolve_output_dir
from feedpulse.operators import posts
from feedpulse.sinks.tables import SnapshotTable
from feedpulse.sources.tables import read_feed

__all__ = ["post_performance"]


def post_performance(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the ``posts`` table with each post's reach, likes, view half-life and daily rank.

    ``reach`` and ``likers`` are exact distinct user counts. ``half_life_seconds`` is the time from
    the post's first event until it reached half its views. ``day_rank`` ranks posts first seen on
    the same date by reach, and ties share a rank. Returns the stored table.
    """
    table = SnapshotTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/posts", posts.POST_SCHEMA
    )
    return table.read_version(
        table.publish(posts.compute_post_performance(read_feed(spark, data_dir)))
    )
