"""Two Parquet table types whose writes can be retried without duplicating or losing rows.

Neither ever clears its directory. Both assume a single writer at a time.
"""

from __future__ import annotations

import io
import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.execution import literal_table, repartition_across_cores
from feedpulse.sinks.folders import Folder, VersionedFolder

# Over a century of days. More distinct dates than this indicates corrupt timestamps.
MAX_DATES = 50_000

# Summary file in which Parquet readers look for the table-level schema.
_SCHEMA_FILE = "_common_metadata"

_MAX_DIRECT_LOOKUP_PARTITIONS = 32
_UNESCAPED_PARTITION_PATTERN = re.compile(r"\w+=[\w.-]+", re.ASCII)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A Parquet table updated by appending rows or overwriting whole partitions.

    Set ``bulky`` when partition size grows with log volume. Such partitions are rebalanced across
    tasks and files according to their size; otherwise each partition is written as a single file.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    bulky: bool = False

    def create(self) -> None:
        """Create an empty table if none exists, storing its schema for external readers."""
        folder = Folder(self.spark, self.path)
        if not folder.holds(_SCHEMA_FILE):
            footer = io.BytesIO()
            pq.write_metadata(to_arrow_schema(StructType.fromDDL(self.schema)), footer)
            folder.add_file(_SCHEMA_FILE, footer.getvalue())

    def literal(self, rows: Iterable[Sequence]) -> DataFrame:
        """Create a small DataFrame from ``rows`` with the table's schema."""
        return literal_table(self.spark, rows, self.schema)

    def read(self, must_exist: bool = False) -> DataFrame:
        """Read the declared columns in schema order. A missing table is empty by default."""
        if Folder(self.spark, self.path).exists():
            return self._read([self.path])
        if must_exist:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._read([])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given values of the first partition column without listing other partitions."""
        return self._read(
            _find_partition_folders(self.spark, self.path, self.partition_by[0], values)
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        _log.info("replaced partitions of %s", self.path)

    def append_new(
        self, df: DataFrame, key: Sequence[str], near: Column | None = None
    ) -> None:
        """Append the rows whose ``key`` is not in the table. Existing files are never rewritten.

        ``near`` is a predicate that all incoming keys satisfy, so the anti join can skip old files.
        """
        existing_df = self.read() if near is None else self.read().where(near)
        self.append(df.join(existing_df.select(*key), list(key), "left_anti"))

    def append(self, df: DataFrame) -> None:
        """Append rows that are known to be new, without reading existing files."""
        self._writer(df).mode("append").parquet(self.path)
        _log.info("appended to %s", self.path)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.literal([])
        schema = StructType.fromDDL(self.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.to(StructType.fromDDL(self.schema))
        if self.bulky:
            df = df.hint("rebalance", *self.partition_by)
        else:
            df = (
                repartition_across_cores(df, *self.partition_by)
                if self.partition_by
                else df.repartition(1)
            )
        return df.write.partitionBy(*self.partition_by)


@dataclass(frozen=True)
class SnapshotTable:
    """A table published as full snapshots, each in a new ``version=N`` directory.

    Readers use the latest successfully written version. A merge can therefore read the table
    while writing the next version, and a failed job leaves the previous version current.
    """

    spark: SparkSession
    path: str
    schema: str

    @property
    def versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def literal(self, rows: Iterable[Sequence]) -> DataFrame:
        """Create a small DataFrame from ``rows`` with the table's schema."""
        return literal_table(self.spark, rows, self.schema)

    def read(self, must_exist: bool = False) -> DataFrame:
        """Read the latest snapshot. An unpublished table is empty by default."""
        version_path = self.versions.latest()
        if version_path is None and must_exist:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        return self.read_version(version_path)

    def read_version(self, version_path: str | None) -> DataFrame:
        """Read the snapshot at ``version_path``, or return an empty DataFrame if it is None."""
        if version_path is None:
            return self.literal([])
        return self.spark.read.schema(self.schema).parquet(version_path)

    def publish(self, df: DataFrame, folder: str | None = None) -> str:
        """Publish ``df`` as the new snapshot and return its path."""
        version_path = self.versions.publish(
            df.to(StructType.fromDDL(self.schema)), folder=folder
        )
        _log.info("published %s", version_path)
        return version_path


def store_result(df: DataFrame, path: str, run_id: object) -> DataFrame:
    """Write a run's result to the table partition ``run=<run_id>`` and read it back.

    A rerun overwrites only its own partition. An empty result writes nothing, unless the partition
    already has data, in which case it is overwritten with a single all-null placeholder row.
    """
    spark = df.sparkSession
    table = Table(
        spark, path, f"{df.schema.toNullable().toDDL()}, run string", ["run"], True
    )

    def list_partition_files() -> set[str]:
        folders = _find_partition_folders(spark, path, "run", [run_id])
        return {name for folder in folders for name in Folder(spark, folder).children()}

    previous_files = list_partition_files()
    table.replace_partitions(df.withColumn("run", lit(str(run_id))))
    if previous_files and previous_files == list_partition_files():
        table.replace_partitions(
            table.literal([(*[None] * len(df.columns), str(run_id))])
        )
    return table.read_partitions([run_id]).drop("run").dropna("all")


def read_result(spark: SparkSession, path: str, run_id: object) -> DataFrame:
    """Read a run's ``store_result`` output, raising ``FileNotFoundError`` if there is none."""
    folders = _find_partition_folders(spark, path, "run", [run_id])
    if not folders:
        raise FileNotFoundError(f"{path} holds no result for the run {run_id}")
    return spark.read.parquet(*folders).dropna("all")


def collect_event_dates(df: DataFrame) -> set[date]:
    """Collect the distinct event dates, for use as literals in partition pruning."""
    return {row.event_date for row in collect_dates(df.select("event_date").distinct())}


def collect_dates(daily_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per date, raising ``ValueError`` above ``MAX_DATES``."""
    rows = daily_df.sort(daily_df.columns[0]).take(MAX_DATES + 1)
    if len(rows) > MAX_DATES:
        raise ValueError(
            f"the rows have more than {MAX_DATES} dates; merge them in smaller parts"
        )
    return rows


def _find_partition_folders(
    spark: SparkSession, path: str, column: str, values: Iterable[object]
) -> list[str]:
    """Find existing partition paths, avoiding a listing for a few names that need no escaping."""
    folder = Folder(spark, path)
    partition_names = {f"{column}={value}" for value in values}
    if len(partition_names) <= _MAX_DIRECT_LOOKUP_PARTITIONS and all(
        map(_UNESCAPED_PARTITION_PATTERN.fullmatch, partition_names)
    ):
        return [
            f"{path}/{name}" for name in sorted(partition_names) if folder.holds(name)
        ]
    return [
        f"{path}/{name}"
        for name in folder.children()
        if unquote(name) in partition_names
    ]
