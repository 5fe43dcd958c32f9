"""Streaming state persisted across micro-batches in tables rather than in a state store.

Every micro-batch reads the state committed by the previous one and writes a new version. A batch
retried after a failure therefore starts from the same state, which makes retries idempotent.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from feedpulse.execution import union_by_name
from feedpulse.sinks.tables import SnapshotTable, collect_dates

# Version numbers reserved for each micro-batch. Further attempts take the next unused number.
_VERSIONS_PER_BATCH = 10


@dataclass(frozen=True)
class BatchStateTable(SnapshotTable):
    """A small state table that is fully rewritten by every micro-batch.

    Version numbers are derived from the batch ID, so a batch finds the previous version without
    listing the directory, and the cost does not grow with the age of the stream.
    """

    _last_commit: deque[str] = field(
        default_factory=lambda: deque(maxlen=1), compare=False
    )

    def read(self, must_exist: bool = False) -> DataFrame:
        """Read the latest version. The directory is listed only if this run has not committed."""
        if self._last_commit:
            return self.read_version(self._last_commit[0])
        return super().read(must_exist)

    def before(self, batch_id: int) -> tuple[DataFrame, dict]:
        """Return the rows and metadata last committed by an earlier batch; empty for the first."""
        version_dir, metadata = self.committed(range(batch_id))
        return self.read_version(version_dir), metadata

    def attempted(self, batch_id: int) -> tuple[DataFrame, dict]:
        """Return the rows and metadata committed by a failed attempt of this batch; empty if none."""
        version_dir, metadata = self.committed([batch_id])
        return self.read_version(version_dir), metadata

    def committed(self, batch_ids: Sequence[int]) -> tuple[str | None, dict]:
        """Return the directory and metadata of the last version committed by any of these batches."""
        for batch_id in reversed(batch_ids):
            for version_dir in map(
                self.versions.folder, reversed(self._numbers_of(batch_id))
            ):
                metadata = self.versions.notes(version_dir)
                if metadata and metadata["batch"] in batch_ids:
                    return version_dir, metadata
        return None, {}

    def free_folder(self, batch_id: int) -> str:
        """Return the version directory for a micro-batch's next attempt."""
        return self.versions.folder(self._numbers_of(batch_id).stop)

    def commit(self, batch_id: int, rows: DataFrame, **metadata: object) -> DataFrame:
        """Write a micro-batch's state as a new version and read it back."""
        version_dir = self.publish(rows, self.free_folder(batch_id))
        self.versions.annotate(version_dir, {**metadata, "batch": batch_id})
        self._last_commit.append(version_dir)
        return self.read_version(version_dir)

    def _numbers_of(self, batch_id: int) -> range:
        return self.versions.taken_from(batch_id * _VERSIONS_PER_BATCH + 1)


class PartialAggregateStore:
    """One micro-batch's view of partial aggregates that are too large to rewrite on every batch.

    They are partitioned by an integer time period, such as the day, in the column ``part``. On
    commit, a batch's rows are compacted with the newest segments of their partitions, as long as
    each segment is at most twice the accumulated size. A partition thus spans a logarithmic number
    of directories, which the latest metadata lists; all others can be cleaned up.
    """

    def __init__(
        self,
        state_table: BatchStateTable,
        batch_id: int,
        partition_expr: Column,
        order: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._ledger = state_table
        self._batch_id = batch_id
        self._part = partition_expr.alias("part")
        self._order = order
        self._merge = merge_fn
        self._files: dict[str, list] = state_table.committed(range(batch_id))[1].get(
            "files", {}
        )

    def is_empty(self) -> bool:
        """Return whether earlier micro-batches have stored no data."""
        return not self._files

    def all(self) -> DataFrame:
        """Read all partial aggregates from earlier micro-batches."""
        return self._read(
            path for segments in self._files.values() for path, _ in segments
        )

    def since(self, first_partition: int) -> DataFrame:
        """Read the partial aggregates of ``first_partition`` and all later partitions."""
        segment_lists = (
            segments
            for partition, segments in self._files.items()
            if int(partition) >= first_partition
        )
        return self._read(path for segments in segment_lists for path, _ in segments)

    def near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` fall in. No other directory is scanned."""
        partitions = self._sizes(rows)
        return self._read(
            path
            for partition in partitions
            for path, _ in self._files.get(partition, [])
        )

    def in_filed_parts(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the partitions that already have data from earlier micro-batches."""
        return rows.filter(
            self._part.isin([int(partition) for partition in self._files])
        )

    def commit(self, rows: DataFrame) -> None:
        """Write this micro-batch's partial aggregates, compacting recent segments into them."""
        manifest = dict(self._files)
        row_counts = self._sizes(rows)
        compacted_paths = []
        for partition in row_counts:
            manifest[partition] = list(manifest.get(partition, []))
            while (
                manifest[partition]
                and manifest[partition][-1][1] <= 2 * row_counts[partition]
            ):
                path, row_count = manifest[partition].pop()
                compacted_paths.append(path)
                row_counts[partition] += row_count
        if compacted_paths:
            rows = self._merge(union_by_name(rows, self._read(compacted_paths)))
        rows = rows.to(StructType.fromDDL(self._ledger.schema)).select("*", self._part)
        sorted_df = rows.hint("rebalance", "part").sortWithinPartitions(
            "part", *self._order
        )
        version_dir = self._ledger.free_folder(self._batch_id)
        self._ledger.versions.publish(sorted_df, ["part"], version_dir)
        for partition, row_count in row_counts.items():
            manifest[partition].append(
                (f"{version_dir.rpartition('/')[2]}/part={partition}", row_count)
            )
        self._ledger.versions.annotate(
            version_dir, {"batch": self._batch_id, "files": manifest}
        )

    def _sizes(self, rows: DataFrame) -> dict[str, int]:
        counts_df = rows.groupBy(self._part).agg(count("*"))
        return {
            str(partition): row_count
            for partition, row_count in collect_dates(counts_df)
        }

    def _read(self, relative_paths: Iterable[str]) -> DataFrame:
        state_table = self._ledger
        if full_paths := [f"{state_table.path}/{path}" for path in relative_paths]:
            return state_table.spark.read.schema(state_table.schema).parquet(
                *full_paths
            )
        return state_table.read_version(None)
