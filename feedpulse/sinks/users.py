"""Incrementally maintained user tables that save other jobs a full scan of the history.

Each table has a manifest of the log files merged into it, such as ``first_seen_files``. A job reads
only unmerged files, however late they arrive and however old their rows are. The tables are
bucketed by user, so a merge shuffles only the new rows.

Merging a first-seen date or a latest profile is irreversible. When merged files are replaced by
corrected ones, a job therefore rebuilds from the last version that did not include them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from feedpulse.execution import (
    materialize,
    run_concurrently,
    union_by_name,
    get_parallelism,
)
from feedpulse.functions.times import epoch_micros
from feedpulse.operators import audience, profiles
from feedpulse.operators.calendars import CALENDAR_SCHEMA
from feedpulse.periods import LoadWindow
from feedpulse.sinks.catalog import Bucketing
from feedpulse.sinks.folders import Folder
from feedpulse.sinks.tables import SnapshotTable, Table
from feedpulse.sources.files import (
    FILE_COLUMNS,
    FILE_SCHEMA,
    list_files,
    filter_logs_by_files,
    find_superseded_files,
    with_file_metadata,
)
from feedpulse.sources.tables import LogSource

# The bucket count is doubled when the average bucket exceeds this size.
MAX_BUCKET_BYTES = 2**28

# ``pending_from`` is the earliest load time of a file's unmerged rows, if any. ``last_loaded`` is
# the latest load time included in its last merge. Both are in epoch microseconds.
_MERGED_FILE_SCHEMA = f"{FILE_SCHEMA}, pending_from bigint, last_loaded bigint"

_log = logging.getLogger(__name__)


class MergeStrategy(NamedTuple):
    """Defines how log rows are merged into a user table. The merge must be idempotent.

    ``additions`` takes the existing table and each log's new rows, and returns rows in the table's
    schema. ``merged`` combines them with the existing rows; its grouping keys must always include
    ``user_id``.
    """

    additions: Callable[..., DataFrame]
    merged: Callable[[DataFrame], DataFrame]


FIRST_SEEN_STRATEGY = MergeStrategy(
    lambda existing_df, *log_dfs: audience.first_seen(audience.union_events(*log_dfs)),
    audience.merge_first_seen,
)


def latest_profile_strategy(through: date | None = None) -> MergeStrategy:
    """Return the feed-to-profile merge strategy. See ``profiles.latest`` for ``through``."""
    merge_fn = partial(profiles.latest, through=through)
    return MergeStrategy(
        lambda existing_df, feed: profiles.get_latest_profile_candidates(feed, through),
        merge_fn,
    )


def logs_with_file_metadata(logs: LogSource) -> list[DataFrame]:
    """Add ``FILE_COLUMNS`` to each log, as nulls if the source has no file metadata."""
    if not logs.locations:
        return [
            df.withColumns(dict.fromkeys(FILE_COLUMNS, lit(None))) for df in logs.rows
        ]
    return list(map(with_file_metadata, logs.rows))


class _Version(NamedTuple):
    """A table version's path and metadata. It includes no rows loaded after ``last_loaded``.

    ``parent`` names the version it was merged from: empty if there is none, None if unknown.
    """

    folder: str | None
    buckets: int
    files: str | None = None
    last_loaded: int | None = None
    serves: str = date.min.isoformat()
    parent: str | None = None


@dataclass(frozen=True)
class UserTable(SnapshotTable):
    """A per-user summary of the logs in which each version tracks the log rows it includes.

    Readers merge in the remaining rows, so a stale table is slower but gives the same results.
    Data from files that have since been deleted is retained, while data from replaced files is
    removed. If the two conflict, all data is retained and a warning is logged. Sources without
    file metadata, such as views, are merged in full every time.
    """

    @property
    def merged_files(self) -> SnapshotTable:
        """The manifest of log files that have been merged, fully or up to some load time."""
        return SnapshotTable(self.spark, f"{self.path}_files", _MERGED_FILE_SCHEMA)

    def current(self, strategy: MergeStrategy, logs: LogSource) -> DataFrame:
        """Return the up-to-date summary of all log rows without writing anything."""
        start, _, unmerged = self._outstanding(self._start(), logs, LoadWindow())
        return (
            self._folded(start, strategy, unmerged, start.buckets)
            if unmerged
            else self._read(start)
        )

    def catch_up(
        self,
        strategy: MergeStrategy,
        logs: LogSource,
        until: datetime | None = None,
        serves: date = date.min,
    ) -> DataFrame:
        """Return the summary of all rows, or of those loaded before ``until``.

        A new version is published if there is anything to merge. If the strategy retains only the
        data needed from a given date onward, pass that date as ``serves``. The resulting versions
        are then never used as the base for an earlier date.
        """
        start = self._start(until, serves)._replace(serves=serves.isoformat())
        with self._merging(start, strategy, logs, LoadWindow(until=until)) as (
            version,
            _,
        ):
            return self._read(version)

    @contextmanager
    def catching_up(
        self,
        strategy: MergeStrategy,
        logs: LogSource,
        load_times: Sequence[DataFrame] = (),
    ) -> Iterator[tuple[DataFrame, list[DataFrame]]]:
        """Yield the full summary and, if the table already existed, each log's unmerged rows.

        The merge is committed only if the block succeeds, so a job can process every new row.
        After a correction all rows are yielded, because the dates of the removed rows are unknown.
        Pass ``load_times``, the latest ``loaded_at`` per file of each log, to avoid an extra scan.
        """
        start = self._start()
        with self._merging(start, strategy, logs, LoadWindow(), load_times) as (
            version,
            unmerged,
        ):
            if unmerged and start.folder != f"{self.path}/{version.parent}":
                unmerged = logs.rows
            yield self._read(version), unmerged if start.folder else []

    def upsert(
        self, strategy: MergeStrategy, logs: LogSource, load_window: LoadWindow
    ) -> None:
        """Merge one load window. If the table exists, also backfill any skipped earlier rows."""
        start = self._start()
        merge_window = (
            LoadWindow(until=load_window.until) if start.folder else load_window
        )
        with self._merging(start, strategy, logs, merge_window) as (version, _):
            _log.info("%s accounts for the delivery %s", version.folder, merge_window)

    def _start(
        self, until: datetime | None = None, serves: date = date.min
    ) -> _Version:
        """Find the latest version valid for ``serves`` with only rows loaded before ``until``."""
        cutoff_micros = epoch_micros(until) if until else float("inf")
        for folder, metadata in self.versions.annotated():
            # Without a file manifest, a version's unmerged rows cannot be determined.
            if "files" in metadata and metadata["serves"] <= serves.isoformat():
                if (
                    metadata["last_loaded"] is None
                    or metadata["last_loaded"] < cutoff_micros
                ):
                    return _Version(folder, **metadata)
        return _Version(None, get_parallelism(self.spark))

    @contextmanager
    def _merging(
        self,
        start: _Version,
        strategy: MergeStrategy,
        logs: LogSource,
        load_window: LoadWindow,
        load_times: Sequence[DataFrame] = (),
    ) -> Iterator[tuple[_Version, list[DataFrame]]]:
        start, load_window, unmerged = self._outstanding(start, logs, load_window)
        if not unmerged:
            yield start, unmerged
            return
        buckets, folder = start.buckets, self.versions.next_folder()
        size_bytes = Folder(self.spark, start.folder).size() if start.folder else 0
        while buckets * MAX_BUCKET_BYTES < size_bytes:
            buckets *= 2
        summary = self._folded(
            start, strategy, [load_window.select(df) for df in unmerged], buckets
        )
        load_time_dfs = list(load_times) or unmerged
        _, (manifest_version, last_loaded) = run_concurrently(
            self.spark,
            lambda: Bucketing("user_id", buckets).write(summary, folder),
            lambda: self._record(
                start, self._files_after(start, logs, load_time_dfs, load_window)
            ),
        )
        parent = (start.folder or "").rpartition("/")[2]
        version = _Version(
            folder, buckets, manifest_version, last_loaded, start.serves, parent
        )
        yield version, unmerged
        self.versions.annotate(folder, dict(zip(version._fields[1:], version[1:])))

    def _record(self, start: _Version, files: DataFrame) -> tuple[str, int | None]:
        """Publish the file manifest and return its version name and the load-time watermark."""
        folder = self.merged_files.publish(files)
        watermark = greatest(F.max("last_loaded"), lit(start.last_loaded))
        (last_loaded,) = self.merged_files.read_version(folder).agg(watermark).first()
        return folder.rpartition("/")[2], last_loaded

    def _outstanding(
        self, start: _Version, logs: LogSource, load_window: LoadWindow
    ) -> tuple[_Version, LoadWindow, list[DataFrame]]:
        """Return the base version, the load window to merge and each log's candidate rows."""
        unmerged = self._unmerged(start, logs, load_window)
        # A corrected file counts as a new file, so no unmerged rows means no corrections.
        if not (unmerged and start.folder and logs.locations):
            return start, load_window, unmerged
        valid_version = self._before_corrections(start, logs)._replace(
            serves=start.serves
        )
        if valid_version == start:
            return start, load_window, unmerged
        if load_window.until and start.last_loaded is not None:
            # Extend the window so the rebuilt table reaches its previous watermark.
            lag_micros = max(start.last_loaded + 1 - epoch_micros(load_window.until), 0)
            load_window = LoadWindow(
                until=load_window.until + timedelta(microseconds=lag_micros)
            )
        return (
            valid_version,
            load_window,
            self._unmerged(valid_version, logs, load_window),
        )

    def _before_corrections(self, start: _Version, logs: LogSource) -> _Version:
        """Find the latest version in the lineage of ``start`` with no data from replaced files."""
        current_files = list_files(self.spark, *logs.locations)
        version = start
        replaced_files = materialize(
            find_superseded_files(self._files_of(start), current_files)
        )
        while (
            version.folder
            and not self._files_of(version).join(replaced_files, FILE_COLUMNS).isEmpty()
        ):
            parent = self._parent_of(version)
            added_files = parent and self._files_of(version).subtract(
                self._files_of(parent)
            )
            if not (
                parent
                and added_files.join(
                    union_by_name(current_files, replaced_files), FILE_COLUMNS, "anti"
                ).isEmpty()
            ):
                _log.warning(
                    "%s cannot go back, and keeps rows of replaced files", self.path
                )
                return start
            version = parent
        return version

    def _parent_of(self, version: _Version) -> _Version | None:
        """Return the parent version, or None if it is unknown or no longer stored."""
        if version.parent == "":
            return _Version(None, version.buckets)
        folder = f"{self.path}/{version.parent}"
        metadata = version.parent and self.versions.notes(folder)
        return _Version(folder, **metadata) if metadata else None

    def _unmerged(
        self, start: _Version, logs: LogSource, load_window: LoadWindow
    ) -> list[DataFrame]:
        """Return each log's unmerged rows from new files and files pending in the load window."""
        log_dfs = logs_with_file_metadata(logs)
        if not (start.folder and logs.locations):
            return log_dfs
        manifest = self._files_of(start)
        batches = [
            filter_logs_by_files(
                log_dfs,
                list_files(self.spark, *logs.locations).join(
                    manifest, FILE_COLUMNS, "anti"
                ),
            )
        ]
        pending_files = manifest.filter(
            load_window.holds(timestamp_micros("pending_from"))
        )
        pending_files = pending_files.dropna(subset="pending_from")
        (min_pending_from,) = pending_files.agg(F.min("pending_from")).first()
        if min_pending_from is not None:
            is_pending = col("loaded_at") >= timestamp_micros(lit(min_pending_from))
            batches.append(
                filter_logs_by_files(
                    [df.filter(is_pending) for df in log_dfs],
                    pending_files.select(*FILE_COLUMNS),
                )
            )
        return [union_by_name(*dfs) for dfs in zip(*filter(None, batches))]

    def _files_after(
        self,
        start: _Version,
        logs: LogSource,
        unmerged: list[DataFrame],
        load_window: LoadWindow,
    ) -> DataFrame:
        """Build the new manifest from the same scan as the merge, dropping deleted files."""
        loaded_micros = unix_micros("loaded_at")
        is_merged = load_window.holds(col("loaded_at"))
        by_file = union_by_name(
            *(df.select(*FILE_COLUMNS, "loaded_at") for df in unmerged)
        ).groupBy(*FILE_COLUMNS)
        scanned_files = by_file.agg(
            F.min(when(~is_merged, loaded_micros)).alias("pending_from"),
            F.max(when(is_merged, loaded_micros)).alias("last_loaded"),
        )
        if not (start.folder and logs.locations):
            return scanned_files
        unscanned_files = self._files_of(start).join(
            scanned_files, FILE_COLUMNS, "anti"
        )
        return union_by_name(
            scanned_files,
            unscanned_files.join(
                list_files(self.spark, *logs.locations), FILE_COLUMNS, "semi"
            ),
        )

    def _folded(
        self,
        start: _Version,
        strategy: MergeStrategy,
        rows: list[DataFrame],
        buckets: int,
    ) -> DataFrame:
        existing_df = self._read(start)
        bucketing = Bucketing("user_id", buckets)
        updates_df = strategy.additions(existing_df, *rows).to(
            StructType.fromDDL(self.schema)
        )
        if start.folder and start.buckets == buckets:
            return strategy.merged(
                union_by_name(existing_df, bucketing.align(updates_df))
            )
        return strategy.merged(bucketing.align(union_by_name(existing_df, updates_df)))

    def _read(self, version: _Version) -> DataFrame:
        if not version.folder:
            return self.read_version(None)
        return Bucketing("user_id", version.buckets).read(
            self.spark, version.folder, self.schema
        )

    def _files_of(self, version: _Version) -> DataFrame:
        table = self.merged_files
        return table.read_version(version.files and f"{table.path}/{version.files}")


def first_seen_table(spark: SparkSession, folder: str) -> UserTable:
    """Return the table of each user's first active date per product."""
    return UserTable(spark, f"{folder}/first_seen", audience.FIRST_SEEN_SCHEMA)


def profile_table(spark: SparkSession, folder: str) -> UserTable:
    """Return the table of each user's latest feed profile."""
    return UserTable(spark, f"{folder}/user_profiles", profiles.PROFILE_SCHEMA)


def profile_history_table(spark: SparkSession, folder: str) -> UserTable:
    """Return the table of daily feed profiles, from the day before the last loaded day onward."""
    return UserTable(spark, f"{folder}/profile_history", profiles.PROFILE_SCHEMA)


def calendar_table(spark: SparkSession, folder: str) -> UserTable:
    """Return the table of days on which each user had each profile or received messages."""
    return UserTable(spark, f"{folder}/user_calendars", CALENDAR_SCHEMA)


def sketch_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of distinct-user sketches, one per date."""
    return Table(
        spark, f"{folder}/audience_sketches", audience.SKETCH_SCHEMA, ["event_date"]
    )
