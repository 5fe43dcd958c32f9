"""Line-level deduplication using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). The minimum hash in each window of ``min_lines`` consecutive lines is selected as a
fingerprint, so two identical runs of that length are guaranteed to share a fingerprint at the same
offset. Shorter runs are detected with a window size of one, where every line is a fingerprint.

The 64-bit fingerprints are only used to generate candidates. Matches are verified with 128-bit line
hashes, because 64-bit hashes would collide at the scale of a trillion lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    md5,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from feedpulse.execution import materialize
from feedpulse.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_text_bytes,
)
from feedpulse.llm.frames import select_id_and_text, require_positive, salted_join
from feedpulse.llm.hash_sets import BloomPrefilter

_SLICE_BYTES = 2**22
_DIGEST_BYTES = 16
_DOCUMENT_KEY = ["doc_id", "text_hash"]

_FINGERPRINT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "fingerprint": pa.int64(),
        "context_start": pa.int32(),
        "context": pa.binary(),
        "window": pa.int32(),
        "enough_lines": pa.int32(),
    }
)
_RUN_TYPE = pa.struct({"first_line": pa.int32(), "last_line": pa.int32()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_lines": pa.int64(),
        "n_removed": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
    }
)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 13, min_docs: int = 5
) -> DataFrame:
    """Remove runs of lines that duplicate an earlier run, ignoring likely coincidental matches.

    A duplicate run is removed if it has at least ``min_lines`` lines, has at least ``min_words``
    words, occurs under at least ``min_docs`` distinct ids, or spans its entire document. Words are
    delimited by ASCII whitespace.

    Occurrences are ordered by document id, then by position within the document, so the first
    occurrence of every line is kept. Lines are split on line feeds, trimmed of ASCII whitespace and
    compared by 128-bit hash. Blank lines are ignored when matching and are only removed when they
    fall inside a removed run.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines`` and
    ``n_removed`` (both excluding blank lines), and the removed ``runs`` as zero-based first and
    last line numbers. Rows with the same id are ordered by text hash, and identical rows produce
    identical results.

    Null text is returned as an empty string, and long texts are searched without truncation. Rows
    with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    require_positive(min_lines=min_lines, min_words=min_words, min_docs=min_docs)
    docs = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_text_bytes(batch, _SLICE_BYTES):
                yield from _compute_fingerprints(batch_slice, min_lines, min_words)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_remove_runs, slice_by_text_bytes(batch, _SLICE_BYTES))

    fingerprints = materialize(
        docs.mapInArrow(fingerprint_batches, from_arrow_schema(_FINGERPRINT_SCHEMA))
    )
    duplicates = _find_duplicate_runs(fingerprints, min_docs).groupBy(*_DOCUMENT_KEY)
    duplicates = duplicates.agg(
        collect_list(struct("start", "length")).alias("repeats")
    )
    return docs.join(duplicates, _DOCUMENT_KEY, "left").mapInArrow(
        deduplicate_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _find_duplicate_runs(fingerprints: DataFrame, min_docs: int) -> DataFrame:
    """Return the document key, ``start`` and ``length`` of every run to remove.

    Occurrences of a shared fingerprint are expanded into candidate runs instead of being compared
    pairwise. A winnowed fingerprint expands to every window that selected it, and a single-line
    fingerprint to every short run starting at that line. Runs are then grouped by hash and compared
    with the first occurrence in their group. Longer matches are covered by chains of these runs.
    """
    join_keys = ["fingerprint", "window"]
    shared_keys = (
        fingerprints.groupBy(*join_keys).count().where(col("count") > 1).drop("count")
    )
    shared_keys = materialize(shared_keys)
    candidates = BloomPrefilter(shared_keys, "fingerprint").passing(fingerprints)
    matched = salted_join(candidates, shared_keys, join_keys, "doc_id")
    window, step = col("window"), col("step")
    context_lines = (F.length("context") / _DIGEST_BYTES).cast("int")
    steps = explode(sequence(lit(0), context_lines - window))
    offset = when(window == 1, 0).otherwise(step)
    length = window + step - offset
    digests = substring("context", offset * _DIGEST_BYTES + 1, length * _DIGEST_BYTES)
    run_hash = unhex(md5(digests)).alias("run")
    location = struct(
        *_DOCUMENT_KEY, (col("context_start") + offset).alias("start")
    ).alias("place")
    is_long_enough = (length >= col("enough_lines")).alias("enough")
    runs = matched.withColumn("step", steps).select(
        run_hash, location, length.alias("length"), is_long_enough
    )
    runs = materialize(runs)
    run_stats = runs.groupBy("run").agg(
        F.min("place").alias("first"),
        count("*").alias("count"),
        (count_distinct("place.doc_id") >= min_docs).alias("common"),
    )
    duplicates = salted_join(runs, run_stats.where(col("count") > 1), ["run"], "place")
    should_remove = (col("place") > col("first")) & (col("enough") | col("common"))
    return duplicates.where(should_remove).select("place.*", "length")


class _LineIndex:
    """Flattened lines of a batch of texts, with per-text offsets and non-blank line indices."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts.cast(pa.string()), "\n")
        self.all = lines_by_text.flatten()
        self.first_of_text = lengths_to_offsets(
            lines_by_text.value_lengths().to_numpy()
        )
        self.trimmed = pc.ascii_trim_whitespace(self.all)
        self.filled = np.flatnonzero(pc.binary_length(self.trimmed).to_numpy())
        self.first_filled_of_text = np.searchsorted(self.filled, self.first_of_text)
        self.text_of_filled = np.repeat(
            np.arange(len(texts)), np.diff(self.first_filled_of_text)
        )


def _compute_fingerprints(
    docs: pa.RecordBatch, min_lines: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield fingerprints for runs of ``min_lines`` lines, then for all shorter runs."""
    lines = _LineIndex(docs["text"])
    contents = lines.trimmed.take(lines.filled).cast(pa.binary())
    digests = b"".join(map(xxh3_128_digest, contents.to_pylist()))
    hashes = np.frombuffer(digests, np.int64).reshape(-1, 2)
    if len(hashes) >= min_lines:
        yield _winnow(docs, lines, hashes, min_lines)
    if len(hashes) and min_lines > 1:
        yield _fingerprint_single_lines(
            docs,
            lines,
            hashes,
            _count_lines_for_min_words(contents, min_words),
            min_lines,
        )


def _count_lines_for_min_words(contents: pa.Array, min_words: int) -> np.ndarray:
    """Count the lines needed to reach ``min_words`` words, starting from each trimmed line."""
    data, offsets = flatten_bytes(contents)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    word_boundaries = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    word_offsets = np.searchsorted(word_boundaries, offsets) + np.arange(len(offsets))
    return np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - np.arange(
        len(contents)
    )


def _fingerprint_single_lines(
    docs: pa.RecordBatch,
    lines: _LineIndex,
    hashes: np.ndarray,
    required_lines: np.ndarray,
    min_lines: int,
) -> pa.RecordBatch:
    """Return one fingerprint per non-blank line.

    ``context`` holds the hashes of the longest run of fewer than ``min_lines`` lines starting at
    that line. ``enough_lines`` is the length at which the run meets the word threshold or spans the
    entire document.
    """
    line_indices = np.arange(len(hashes))
    doc_indices = lines.text_of_filled
    context_starts = line_indices - lines.first_filled_of_text[doc_indices]
    remaining_lines = lines.first_filled_of_text[doc_indices + 1] - line_indices
    lengths = np.minimum(remaining_lines, min_lines - 1)
    required_lines = np.where(
        context_starts == 0, np.minimum(required_lines, remaining_lines), required_lines
    )
    columns = [
        hashes[:, 0],
        context_starts,
        _pack_context_hashes(hashes, line_indices, lengths),
        np.ones_like(line_indices),
        required_lines,
    ]
    return pa.record_batch(
        [*docs.select(_DOCUMENT_KEY).take(doc_indices).columns, *columns],
        _FINGERPRINT_SCHEMA,
    )


def _winnow(
    docs: pa.RecordBatch, lines: _LineIndex, hashes: np.ndarray, min_lines: int
) -> pa.RecordBatch:
    """Select fingerprints; ``context`` holds the line hashes of all windows that selected each."""
    window_docs = sliding_window_view(lines.text_of_filled, min_lines)
    window_starts = np.flatnonzero(window_docs[:, 0] == window_docs[:, -1])
    selected = (
        window_starts
        + sliding_window_view(hashes[:, 0], min_lines).argmin(axis=1)[window_starts]
    )

    offsets = run_offsets(selected)
    starts = window_starts[offsets[:-1]]
    lengths = np.diff(offsets) + min_lines - 1
    doc_indices = lines.text_of_filled[starts]
    context = _pack_context_hashes(hashes, starts, lengths)
    columns = [
        hashes[selected[offsets[:-1]], 0],
        starts - lines.first_filled_of_text[doc_indices],
        context,
    ]
    columns += [np.full(len(starts), min_lines)] * 2
    return pa.record_batch(
        [*docs.select(_DOCUMENT_KEY).take(doc_indices).columns, *columns],
        _FINGERPRINT_SCHEMA,
    )


def _pack_context_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Concatenate the full 128-bit hashes of each line range into one binary value."""
    offsets = pa.array(
        lengths_to_offsets(lengths * _DIGEST_BYTES), pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(hashes[concat_ranges(starts, lengths)].tobytes())
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, data])


def _remove_runs(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent duplicate runs and remove their lines."""
    lines = _LineIndex(docs["text"])
    doc_indices = np.repeat(
        np.arange(docs.num_rows), docs["repeats"].value_lengths().fill_null(0)
    )
    starts, lengths = (
        field.to_numpy() for field in docs["repeats"].flatten().flatten()
    )
    to_remove = np.unique(
        concat_ranges(lines.first_filled_of_text[doc_indices] + starts, lengths)
    )
    offsets = run_offsets(
        to_remove - np.arange(len(to_remove)), lines.text_of_filled[to_remove]
    )
    first_lines = lines.filled[to_remove[offsets[:-1]]]
    last_lines = lines.filled[to_remove[offsets[1:] - 1]]

    keep_mask = np.ones(len(lines.all), bool)
    keep_mask[concat_ranges(first_lines, last_lines - first_lines + 1)] = False
    kept_lines = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[lines.first_of_text], lines.all.filter(keep_mask)
    )
    doc_starts = lines.first_of_text[lines.text_of_filled[to_remove[offsets[:-1]]]]
    bounds = [
        pa.array(line_indices - doc_starts, pa.int32())
        for line_indices in (first_lines, last_lines)
    ]
    removed_runs = pa.StructArray.from_arrays(bounds, fields=_RUN_TYPE)
    columns = [
        docs["doc_id"],
        pc.binary_join(kept_lines, "\n"),
        np.diff(lines.first_filled_of_text),
        np.diff(np.searchsorted(to_remove, lines.first_filled_of_text)),
        pa.ListArray.from_arrays(
            np.searchsorted(first_lines, lines.first_of_text), removed_runs
        ),
    ]
    return pa.record_batch(columns, _RESULT_SCHEMA)
