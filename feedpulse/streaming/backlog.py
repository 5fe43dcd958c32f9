"""Tracking of a stream's progress through its logs, independent of file processing order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from feedpulse.execution import union_by_name
from feedpulse.sources.files import list_files, filter_logs_by_files, with_file_metadata
from feedpulse.sources.schemas import LOGS
from feedpulse.sources.tables import OPENS_FILE, table_path
from feedpulse.streaming.runner import StreamRunner


class Backlog:
    """Tracks the files of both logs that have landed but that a query has not read yet.

    Spark assigns files to micro-batches by modification time, which is unrelated to the load times
    they contain. The state table ``name`` therefore lists every file, with the minimum ``loaded_at``
    of each unread one. That column is scanned once per file, and only for files deferred to a later
    batch.
    """

    def __init__(self, runner: StreamRunner, name: str, data_dir: str):
        self._ledger = runner.ledger(name, "file_path string, unread_from timestamp")
        self._locations = [table_path(data_dir, log) for log in LOGS]

    def complete_until(self, batch_df: DataFrame, batch_id: int) -> float:
        """Mark a micro-batch's files as read and return the earliest load time of any unread file.

        The time is in epoch seconds, or infinity if there is no backlog.
        """
        spark = self._ledger.spark
        batch_files_df = batch_df.select(col(OPENS_FILE).alias("file_path")).dropna()
        previous_df = self._ledger.before(batch_id)[0].join(
            batch_files_df, "file_path", "left_anti"
        )
        tracked_df = union_by_name(previous_df, batch_files_df)
        listed_df = list_files(spark, *self._locations).select("file_path")

        # This read lists files after the listing above, so a listed file with no rows here is empty.
        reader = spark.read.schema("loaded_at timestamp").option(
            "recursiveFileLookup", True
        )
        load_times_df = with_file_metadata(reader.parquet(*self._locations))
        for untracked_df in filter_logs_by_files(
            [load_times_df], listed_df.join(tracked_df, "file_path", "left_anti")
        ):
            min_loaded_at = F.min("loaded_at").alias("unread_from")
            tracked_df = union_by_name(
                tracked_df, untracked_df.groupBy("file_path").agg(min_loaded_at)
            )

        files_df = self._ledger.commit(
            batch_id, listed_df.join(tracked_df, "file_path", "left").coalesce(1)
        )
        (min_loaded_at,) = files_df.agg(unix_seconds(F.min("unread_from"))).first()
        return math.inf if min_loaded_at is None else min_loaded_at
