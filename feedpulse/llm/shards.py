"""Range-partition a corpus by id into shards that each fit in one task's memory."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedpulse.execution import materialize
from feedpulse.llm.batches import run_offsets, slice_by_text_bytes
from feedpulse.llm.frames import (
    select_id_and_text,
    num_partitions_for,
    with_global_rank,
    require_positive,
)

MAX_SHARDS = 2**20

_SAMPLES_PER_SHARD = 32
_ROW_OVERHEAD_BYTES = 32
_SLICE_BYTES = 2**23
_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.large_binary()})
_SHARD_CHUNK_SCHEMA = pa.schema({"shard": pa.int32(), "parcel": pa.binary()})


def build_ordered_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents as rows of ``shard`` and compressed ``parcel``, plus the shard count.

    Every id in a shard is smaller than every id in the next. Unlike with ``repartitionByRange``,
    the boundaries are computed once up front, so re-evaluating the result gives the same shards.
    """
    require_positive(shard_bytes=shard_bytes)
    docs = select_id_and_text(docs)
    boundaries = _sample_shard_boundaries(docs, shard_bytes)

    def serialize_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch, _SLICE_BYTES):
                chunk = chunk.cast(_DOCUMENT_SCHEMA).sort_by("doc_id")
                shard_ids = np.searchsorted(
                    boundaries, chunk["doc_id"].to_numpy(), "right"
                )
                offsets = run_offsets(shard_ids)
                payloads = [
                    _compress(chunk[start:stop]) for start, stop in pairwise(offsets)
                ]
                yield pa.record_batch(
                    [shard_ids[offsets[:-1]], payloads], _SHARD_CHUNK_SCHEMA
                )

    return (
        docs.mapInArrow(serialize_by_shard, from_arrow_schema(_SHARD_CHUNK_SCHEMA)),
        len(boundaries) + 1,
    )


def read_shard(chunks: pa.Table) -> pa.Table:
    """Deserialize a shard into ``doc_id`` and ``text`` (as bytes), sorted by id and then text."""
    tables = [
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in chunks["parcel"]
    ]
    return pa.concat_tables(tables).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )


def _sample_shard_boundaries(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the starting id of each shard after the first, up to ``MAX_SHARDS`` boundaries.

    Ids are sampled in proportion to document size, and every n-th sample in id order becomes a
    boundary. For very large corpora, shard size grows with the square root of the corpus size, so
    that the data exchanged between two shards still justifies the overhead of a shuffle row.
    """
    bytes_per_sample = shard_bytes / _SAMPLES_PER_SHARD
    expected_samples = (octet_length("text") + _ROW_OVERHEAD_BYTES) / bytes_per_sample
    jitter = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    repeated_ids = array_repeat("doc_id", floor(expected_samples + jitter).cast("int"))
    samples = materialize(docs.select(explode(repeated_ids).alias("doc_id")))
    num_samples = samples.count()
    shard_limit = min(
        MAX_SHARDS, 1 + math.isqrt(int(num_samples * bytes_per_sample)) // 10
    )
    stride = max(_SAMPLES_PER_SHARD, num_partitions_for(num_samples, shard_limit))
    boundaries = with_global_rank(samples, "doc_id").where(col("rank") % stride == 0)
    return np.unique(boundaries.toArrow()["doc_id"].to_numpy())


def _compress(docs: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
        writer.write_batch(docs)
    return sink.getvalue().to_pybytes()
