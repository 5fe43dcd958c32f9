"""File metadata helpers that let incremental jobs read only unprocessed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, regexp_replace, struct, to_json

# Maximum number of files in a scan's IN filter. Above this, a semi join filters after the read.
MAX_NAMED_FILES = 100_000

# Size and modification time distinguish a file rewritten at the same path from the original.
FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]
FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


def list_files(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively list the ``FILE_COLUMNS`` of the data files in ``locations``, opening none."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return with_file_metadata(reader.load(list(locations))).select(*FILE_COLUMNS)


def find_superseded_files(
    previous_files: DataFrame, current_files: DataFrame
) -> DataFrame:
    """Return the previously listed files that have been replaced rather than just deleted.

    A file counts as replaced if it was rewritten at the same path, or if its partition directory
    now contains only new files, as after a Spark overwrite.
    """
    location = regexp_replace("file_path", "(/[^/]+=[^/]*)/[^/]+$", "$1").alias("place")
    rewritten_locations = current_files.select(location).subtract(
        current_files.join(previous_files, FILE_COLUMNS, "semi").select(location)
    )
    return (
        previous_files.select(*FILE_COLUMNS, location)
        .join(rewritten_locations, "place", "semi")
        .select(*FILE_COLUMNS)
    )


def has_file_metadata(rows: DataFrame) -> bool:
    """Return whether ``rows`` exposes file metadata, which views and database sources do not."""
    try:
        with_file_metadata(rows)
    except AnalysisException:
        return False
    return True


def with_file_metadata(rows: DataFrame) -> DataFrame:
    """Add the ``FILE_COLUMNS`` of each row's source file."""
    metadata = rows.metadataColumn("_metadata")
    return rows.withColumns({name: metadata[name] for name in FILE_COLUMNS})


def filter_logs_by_files(
    log_dfs: Sequence[DataFrame], files: DataFrame
) -> list[DataFrame]:
    """Filter each log to the rows from ``files``, or return an empty list if there are no files.

    The logs must come from ``with_file_metadata``, and ``files`` has a subset of the columns it adds.
    """
    file_hash = md5(to_json(struct(*files.columns))).alias("file_name")
    hashes = [
        row[0]
        for row in files.select(file_hash).sort("file_name").take(MAX_NAMED_FILES + 1)
    ]
    if not hashes:
        return []
    if len(hashes) > MAX_NAMED_FILES:
        return [df.join(files, files.columns, "left_semi") for df in log_dfs]
    is_listed = f"file_name IN ({', '.join(map(repr, hashes))})"
    return [
        df.select("*", file_hash).filter(is_listed).drop("file_name") for df in log_dfs
    ]
