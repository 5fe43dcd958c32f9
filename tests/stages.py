"""Helpers that collect Spark stage metrics for scalability tests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Stage(NamedTuple):
    tasks: int
    rows_scanned: int
    rows_shuffled: int


@contextmanager
def capture_stages(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages.extend(get_group_stages(spark, group_id))


def get_group_stages(spark: SparkSession, group_id: str) -> Iterator[Stage]:
    """Yield stage metrics for a job group. A streaming query's group ID is its run ID."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long-running sessions evict stages from the status store, starting with skipped ones.
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        yield Stage(
            stage.numCompleteTasks(), stage.inputRecords(), stage.shuffleWriteRecords()
        )
