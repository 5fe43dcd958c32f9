"""Spark execution helpers for checkpointing, broadcasting and partitioning."""

from __future__ import annotations

import atexit
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline_outer, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 400_000


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without one gets a temporary folder, which lasts as long as the program. On a
    cluster that folder would exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir is not None:
        if current_dir is None or urlsplit(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="feedpulse-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, where it survives executor loss.

    Use this for aggregates read by several steps, each of which would otherwise rescan the logs.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, a known upper bound on the row count, is small enough.

    Otherwise return ``df`` unchanged for a shuffle join.
    """
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def materialize_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its row count is small enough."""
    df = materialize(df)
    return broadcast_if_small(df, df.count())


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep all cores busy.

    An autoscaling cluster may currently have few cores, so on a cluster the result is at least
    the number of shuffle partitions. ``spark.feedpulse.minTasks`` overrides that minimum.
    """
    default_min_tasks = (
        "1" if is_local(spark) else spark.conf.get("spark.sql.shuffle.partitions")
    )
    min_tasks = int(spark.conf.get("spark.feedpulse.minTasks", default_min_tasks))
    return max(min_tasks, spark.sparkContext.defaultParallelism)


def num_partitions_for_rows(rows: int) -> int:
    """Return the partition count needed to hold ``rows`` rows in memory at ``ROWS_PER_TASK`` each.

    Adaptive query execution (AQE) sizes partitions by compressed bytes and cannot predict how much
    memory a task will use.
    """
    return max(1, math.ceil(rows / ROWS_PER_TASK))


def repartition_for_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Like ``repartition_across_cores``, with more partitions if needed to hold ``rows`` rows."""
    return df.repartition(
        max(num_partitions_for_rows(rows), get_parallelism(df.sparkSession)), *keys
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, round-robin or by ``keys``, before compute-heavy work.

    AQE sizes partitions by bytes, so it could put a thousand model fits in a single task.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return the results.

    Errors are raised only after all actions finish, so a retry never overlaps a running write.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation of job parameters that can be scanned without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking pushdown of filters that reference them.

    Catalyst pushes a filter through ``withColumns`` by inlining each column's expression at every
    reference. It cannot do that through a generator, so the columns come from a one-row ``inline``.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(struct_col)))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)
