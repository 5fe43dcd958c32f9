"""Tables registered in the session catalog, for SQL access by name or for bucketed joins.

All are external tables in a caller-provided directory, so dropping one never deletes its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedpulse.execution import repartition_across_cores
from feedpulse.sinks.folders import Folder


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table partitioned by ``event_date`` and queryable as ``database.table``.

    Neither write method depends on the session's partition overwrite mode, so no setting can cause
    a load to delete other partitions.
    """

    spark: SparkSession
    name: str
    schema: str

    def create(self, base_dir: str) -> None:
        """Create the table and its database if missing; raise on a schema or partitioning mismatch.

        A new table is located at ``<base_dir>/<name>``. Partitions written there by an earlier
        session are recovered, so no data is lost with an in-memory catalog.
        """
        catalog = self.spark.catalog
        database = self.name.rpartition(".")[0]
        if catalog.tableExists(self.name):
            self._check_shape()
            return
        if database:
            self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        location = Folder(self.spark, f"{base_dir}/{self.name}")
        location.create()
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(?) ({self.schema}) USING parquet "
            "PARTITIONED BY (event_date) LOCATION ?",
            [self.name, location.address()],
        )
        if location.children():
            catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Read the table with its columns in the declared order."""
        return self.spark.table(self.name).select(*self._declared().names)

    def append_new_days(self, df: DataFrame) -> None:
        """Append rows for dates not yet in the table. Existing files are never rewritten."""
        new_rows = df.join(
            self.read().select("event_date").distinct(), "event_date", "left_anti"
        )
        repartition_across_cores(
            self._conformed(new_rows), "event_date"
        ).write.insertInto(self.name)

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite the partition for ``day`` with ``df``. An empty ``df`` clears the partition."""
        self.spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION (event_date = DATE '{day}') "
            "SELECT * EXCEPT (event_date) FROM {rows}",
            {"table": self.name},
            rows=self._conformed(df).hint("rebalance"),
        )

    def _declared(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Match the catalog schema (partition column last), since inserts resolve by position."""
        return df.to(self.spark.table(self.name).schema)

    def _check_shape(self) -> None:
        columns = self.spark.catalog.listColumns(self.name)
        actual_columns = {
            (column.name, column.dataType, column.isPartition) for column in columns
        }
        expected_schema = self._declared()
        if actual_columns != {
            (f.name, f.dataType.simpleString(), f.name == "event_date")
            for f in expected_schema
        }:
            raise ValueError(
                f"{self.name} exists, but not as ({self.schema}) by event_date"
            )


@dataclass(frozen=True)
class Bucketing:
    """Hash bucketing by ``key``, so that joins and aggregations on the key avoid a shuffle.

    Spark only gets bucket metadata from the catalog, so a directory is registered as a table just
    long enough to write it or to plan a read.
    """

    key: str
    buckets: int

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key to match the bucketed table's partitioning."""
        return df.repartition(self.buckets, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory. Input from ``align`` produces one file per bucket."""
        location = Folder(df.sparkSession, path).address()
        writer = (
            df.write.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key)
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, path=location)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read the output of ``write``, with one partition per bucket."""
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({self.key}) "
                f"SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION ?",
                [Folder(spark, path).address()],
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"feedpulse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
