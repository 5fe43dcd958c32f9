"""Exact deduplication using a cuckoo-filter index of the texts currently in a corpus.

Texts are duplicates if they are identical after lowercasing A-Z. A null text is treated as empty.

Only digests are sent to the filters. A miss proves that a text is new, so it is neither shuffled
nor compared with stored data. Only hits are fetched from the batch and the index for comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, pmod, sha2, unhex

from feedpulse.execution import literal_table, materialize, union_by_name
from feedpulse.llm.cuckoo import CuckooFilter
from feedpulse.llm.frames import (
    select_id_and_text,
    num_partitions_for,
    require_positive,
    salted_join,
)
from feedpulse.llm.hash_sets import BloomPrefilter

_HELD_BYTES = 2**22
_INITIAL_FILTER_CELLS = 16
# Maximum number of buckets listed in a scan predicate to prune the remaining buckets.
_MAX_PRUNING_BUCKETS = 1000

_KEY_COUNT_SCHEMA = "key binary, keep_id long, copies long"
_TABLE_SCHEMAS = {
    "filters": "bucket int, filter binary",
    "entries": "bucket int, digest binary, keep_id long, copies long",
    "contents": "bucket int, digest binary, content binary",
}

Batches = Iterator[pa.RecordBatch]


def exact_duplicate_groups(docs: DataFrame, bucket_texts: int = 2**14) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest``. The
    document with the largest id in each group is kept. Every copy of a repeated row counts toward
    ``group_size``, and every copy is marked ``kept`` if it has that id.

    Null and empty texts form one group, and long texts are compared in full. Rows with a null id
    are dropped, other columns are ignored, and empty input yields empty output.
    """
    require_positive(bucket_texts=bucket_texts)
    spark = docs.sparkSession
    batch = _DocumentBatch.of(docs)
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        num_partitions_for(batch.members.count(), bucket_texts), min_buckets
    )
    index = DigestIndex.empty(spark, num_buckets)
    return salted_join(batch.members, index.admit(batch), ["digest"], "doc_id").select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        (col("doc_id") == col("keep_id")).alias("kept"),
        "digest",
    )


def content_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text with A-Z lowercased."""

    @arrow_udf("binary")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sha256(value.as_buffer()).digest() for value in _normalize_texts(texts)],
            pa.binary(),
        )

    return compute_digests(text)


@dataclass(frozen=True)
class _DocumentBatch:
    """A batch of input documents for the index. ``members`` holds each document's id and digest."""

    docs: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> _DocumentBatch:
        docs = select_id_and_text(docs)
        return cls(
            docs,
            materialize(docs.select("doc_id", content_digest("text").alias("digest"))),
        )

    def digests(self) -> DataFrame:
        """Return partial counts per digest, aggregated within each partition."""
        count_digests = partial(_count_keys, key_of=lambda batch: batch["digest"])
        return self.members.mapInArrow(
            count_digests, _KEY_COUNT_SCHEMA
        ).withColumnRenamed("key", "digest")

    def contents(self, target_digests: DataFrame) -> DataFrame:
        """Return partial counts of the texts in ``target_digests``, prefiltered before the shuffle."""
        docs = BloomPrefilter(
            BloomPrefilter(target_digests, "digest").passing(self.members), "doc_id"
        ).passing(self.docs)
        count_texts = partial(
            _count_keys, key_of=lambda batch: _normalize_texts(batch["text"])
        )
        counts = docs.mapInArrow(count_texts, _KEY_COUNT_SCHEMA).withColumnRenamed(
            "key", "content"
        )
        counts = counts.withColumn("digest", unhex(sha2("content", 256)))
        return counts.join(target_digests.select("digest"), "digest", "left_semi")


@dataclass(frozen=True)
class DigestIndex:
    """An index of a corpus's texts, hash-partitioned by digest into a fixed number of buckets.

    It consists of three separately stored tables: ``filters`` has one cuckoo filter per bucket,
    using a few bytes per text; ``entries`` has each text's ``digest``, largest id (``keep_id``) and
    ``copies``; and ``contents`` has the normalized texts. Filter hits are verified against the
    content, so false positives do not affect results. Choose ``buckets`` so that one bucket's
    digests fit in a task's memory.

    The index is immutable: every update returns a new one. ``save`` it to a new directory to reuse
    it in the next run.
    """

    filters: DataFrame
    entries: DataFrame
    contents: DataFrame
    buckets: int

    @classmethod
    def empty(cls, spark: SparkSession, buckets: int) -> DigestIndex:
        """Create an empty index."""
        require_positive(buckets=buckets)
        return cls(
            *(literal_table(spark, [], schema) for schema in _TABLE_SCHEMAS.values()),
            buckets,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by ``save``."""
        (buckets,) = spark.read.parquet(f"{path}/settings").first()
        tables = (
            spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")
            for name in _TABLE_SCHEMAS
        )
        return cls(*tables, buckets)

    def save(self, path: str) -> DigestIndex:
        """Write the tables to a new directory, sorted by bucket, and return the reloaded index."""
        spark = self.filters.sparkSession
        for name in _TABLE_SCHEMAS:
            sorted_df = (
                getattr(self, name)
                .hint("rebalance", "bucket")
                .sortWithinPartitions("bucket")
            )
            sorted_df.write.parquet(f"{path}/{name}")
        literal_table(spark, [(self.buckets,)], "buckets int").write.parquet(
            f"{path}/settings"
        )
        return self.load(spark, path)

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for each document whose text is in the index."""
        batch = _DocumentBatch.of(docs)
        matches = salted_join(batch.members, self._live(batch), ["digest"], "doc_id")
        return matches.select("doc_id", "keep_id")

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Upsert documents. An overflowing filter is rebuilt larger from its bucket's digests."""
        batch = _DocumentBatch.of(docs)
        upserts = materialize(self.admit(batch))
        entries = union_by_name(
            _exclude_digests(self.entries, upserts), upserts.drop("was_live")
        )
        new_entries = upserts.filter("NOT was_live")
        contents = self._in_buckets(
            batch.contents(new_entries).select("digest", "content").distinct()
        )

        def add_digests(cuckoo: CuckooFilter, rows: pa.Table) -> pa.Table:
            return _serialize_filter(
                rows, cuckoo if all(map(cuckoo.add, _keys(rows))) else None
            )

        def rebuild_filter(rows: pa.Table) -> pa.Table:
            return _serialize_filter(
                rows, CuckooFilter.holding(_keys(rows), _INITIAL_FILTER_CELLS)
            )

        filters = materialize(
            self._with_filters(new_entries, add_digests, _TABLE_SCHEMAS["filters"])
        )
        overflowed = filters.filter("filter IS NULL").select("bucket")
        overflowed_entries = entries.filter(_bucket_predicate(overflowed)).join(
            overflowed, "bucket", "left_semi"
        )
        rebuilt = overflowed_entries.groupBy("bucket").applyInArrow(
            rebuild_filter, _TABLE_SCHEMAS["filters"]
        )
        filters = union_by_name(
            self.filters.join(filters, "bucket", "anti"), filters.dropna(), rebuilt
        )
        return DigestIndex(
            filters, entries, union_by_name(self.contents, contents), self.buckets
        )

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Delete these documents' texts, including all copies. Unindexed texts are ignored."""
        # Verify matches first: deleting a false positive would remove another text's fingerprint.
        to_delete = materialize(self._live(_DocumentBatch.of(docs)))

        def remove_digests(cuckoo: CuckooFilter, rows: pa.Table) -> pa.Table:
            for digest in _keys(rows):
                cuckoo.remove(digest)
            return _serialize_filter(rows, cuckoo)

        updated_filters = self._with_filters(
            to_delete, remove_digests, _TABLE_SCHEMAS["filters"]
        )
        filters = union_by_name(
            self.filters.join(to_delete, "bucket", "anti"), updated_filters
        )
        remaining = (
            _exclude_digests(table, to_delete)
            for table in (self.entries, self.contents)
        )
        return DigestIndex(filters, *remaining, self.buckets)

    def admit(self, batch: _DocumentBatch) -> DataFrame:
        """Compute the entry to upsert for each text. ``was_live`` marks texts already indexed."""

        def flag_hits(cuckoo: CuckooFilter, rows: pa.Table) -> pa.Table:
            digests = _keys(rows)
            hits = {
                *CuckooFilter.repeats(digests),
                *filter(cuckoo.__contains__, digests),
            }
            return rows.append_column(
                "is_hit", pa.array(digest in hits for digest in digests)
            )

        output_schema = f"{_TABLE_SCHEMAS['entries']}, is_hit boolean"
        probed = materialize(
            self._with_filters(
                self._in_buckets(batch.digests()), flag_hits, output_schema
            )
        )
        hits = probed.filter("is_hit").select("bucket", "digest")
        misses = probed.filter("NOT is_hit").withColumnRenamed("is_hit", "was_live")
        stored = self._stored(hits).withColumn("was_live", lit(True))
        verified = union_by_name(batch.contents(hits), stored).groupBy(
            "digest", "content"
        )
        verified = verified.agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("copies").alias("copies"),
            (count("was_live") > 0).alias("was_live"),
        )
        return union_by_name(misses, self._in_buckets(verified.drop("content")))

    def _live(self, batch: _DocumentBatch) -> DataFrame:
        """Return the index entries whose content matches a document in the batch."""

        def select_hits(cuckoo: CuckooFilter, rows: pa.Table) -> pa.Table:
            return rows.filter(pa.array(digest in cuckoo for digest in _keys(rows)))

        digests = self._in_buckets(batch.digests())
        hits = materialize(
            self._with_filters(digests, select_hits, _TABLE_SCHEMAS["entries"])
        )
        matches = self._stored(hits).join(
            batch.contents(hits), ["digest", "content"], "left_semi"
        )
        return matches.drop("content")

    def _stored(self, hits: DataFrame) -> DataFrame:
        """Fetch the entries and contents for the digests in ``hits``, pruning other buckets."""
        prefilter = BloomPrefilter(hits, "digest")
        in_hit_buckets = _bucket_predicate(hits)
        entries, contents = (
            prefilter.passing(t.filter(in_hit_buckets))
            for t in (self.entries, self.contents)
        )
        return entries.join(hits, "digest", "left_semi").join(
            contents.drop("bucket"), "digest"
        )

    def _with_filters(
        self,
        df: DataFrame,
        func: Callable[[CuckooFilter, pa.Table], pa.Table],
        output_schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the cuckoo filter and rows of each bucket present in ``df``."""

        def process_bucket(stored_filter: pa.Table, rows: pa.Table) -> pa.Table:
            if stored_filter.num_rows:
                return func(
                    CuckooFilter.from_bytes(stored_filter["filter"][0].as_py()), rows
                )
            return func(CuckooFilter(_INITIAL_FILTER_CELLS), rows)

        filters = self.filters.join(
            df.select("bucket").distinct(), "bucket", "left_semi"
        )
        # Assign new column ids to avoid ambiguous references when both sides share lineage.
        grouped = (side.toDF(*side.columns).groupBy("bucket") for side in (filters, df))
        return (
            next(grouped)
            .cogroup(next(grouped))
            .applyInArrow(process_bucket, output_schema)
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(F.hash("digest"), lit(self.buckets)))


def _bucket_predicate(df: DataFrame) -> Column:
    """Build a pruning predicate for the buckets in ``df``, or literal true if there are too many."""
    buckets = (
        df.select("bucket").distinct().sort("bucket").take(_MAX_PRUNING_BUCKETS + 1)
    )
    if len(buckets) > _MAX_PRUNING_BUCKETS:
        return lit(True)
    return col("bucket").isin([row.bucket for row in buckets])


def _exclude_digests(df: DataFrame, excluded: DataFrame) -> DataFrame:
    prefilter = BloomPrefilter(excluded, "digest")
    return union_by_name(
        prefilter.others(df),
        prefilter.passing(df).join(excluded, "digest", "left_anti"),
    )


def _keys(rows: pa.Table) -> list[bytes]:
    return rows["digest"].to_pylist()


def _serialize_filter(rows: pa.Table, cuckoo: CuckooFilter | None) -> pa.Table:
    serialized = pa.array([cuckoo and cuckoo.to_bytes()], pa.binary())
    return pa.table({"bucket": rows["bucket"][:1], "filter": serialized})


def _count_keys(
    batches: Batches, key_of: Callable[[pa.RecordBatch], pa.Array]
) -> Batches:
    """Count keys map-side, buffering repeats so a hot key is emitted once unless the buffer fills."""
    schema = pa.schema(
        {"key": pa.binary(), "keep_id": pa.int64(), "copies": pa.int64()}
    )
    buffered = schema.empty_table()
    for batch in batches:
        columns = [key_of(batch), batch["doc_id"], pa.repeat(1, batch.num_rows)]
        by_key = pa.concat_tables(
            [buffered, pa.table(columns, schema=schema)]
        ).group_by("key", False)
        counts = by_key.aggregate([("keep_id", "max"), ("copies", "sum")])
        counts = counts.rename_columns(schema.names)
        should_buffer = (counts["copies"].to_numpy() > 1) & (
            buffered.nbytes < _HELD_BYTES
        )
        buffered = counts.filter(should_buffer)
        yield from counts.filter(~should_buffer).to_batches()
    yield from buffered.to_batches()


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.fill_null("")).cast(pa.binary())
