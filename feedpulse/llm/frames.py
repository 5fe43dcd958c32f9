"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from feedpulse.execution import materialize

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a size.

    Each batch is copied several times off-heap, so Spark's 64 MB default costs hundreds of MB per
    executor. The setting does not affect results. Because DataFrames are lazy, it must stay set
    until execution, so jobs and stages apply it and operators never modify the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def select_id_and_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids. Null texts become empty."""
    text = coalesce(col("text").cast("string"), lit(""))
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def with_stored_order(df: DataFrame, col_name: str) -> DataFrame:
    """Add a sort key column that restores the write order of a Parquet table.

    Spark schedules the largest files first, so a sorted table is not read back in order. Falls back
    to partition order if ``df`` does not come from a single Parquet table.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        path = metadata["file_path"]
        # Part numbers are only zero-padded to five digits, so sort by path length first.
        return df.withColumn(
            col_name, struct(length(path), path, metadata["row_index"])
        )
    except AnalysisException:
        return df.withColumn(col_name, monotonically_increasing_id())


def with_global_rank(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a 1-based global ``rank``. Only per-partition counts are shuffled to a single task."""
    position_cols = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.sort(*order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy("_part").agg(
        count("*").alias("rows"), F.max("_place").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_part")) - col("last")
    with_offsets = sorted_df.join(
        partition_stats.select("_part", offset.alias("_shift")), "_part"
    )
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias("rank")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the join keys to handle skew.

    Each key's rows are spread across partitions by hashing ``salt_by``, and its lookup row is
    replicated only for the salts that occur. ``df`` is read twice, so it should be cheap to scan.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def num_partitions_for(total: int | None, partition_size: int) -> int:
    """Return ``ceil(total / partition_size)``, or 1 if ``total`` is zero or None."""
    return max(1, -(-(total or 0) // partition_size))


def require_positive(**settings: float) -> None:
    """Raise a ``ValueError`` naming the first setting that is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
