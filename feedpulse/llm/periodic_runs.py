"""Detect and collapse periodic runs, where a sequence of words repeats consecutively.

These runs come from degenerate text generation, templates and spam, and a model trained on them
learns to loop. Each document is processed independently, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when
from pyspark.sql.pandas.types import from_arrow_schema

from feedpulse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from feedpulse.llm.frames import select_id_and_text, require_positive
from feedpulse.llm.maximal_pairs import find_runs

# Index this many bytes of text at a time so that the sorts fit in the CPU cache.
_SLICE_BYTES = 2**18

_RUN_TYPE = pa.struct({name: pa.int64() for name in ("start", "length", "period")})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
    }
)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Find every periodic run and keep only the first period of each.

    Words are split on ASCII whitespace and compared without normalization. A run is a span of at
    least ``min_words`` words that contains its smallest period at least ``min_repeats`` times and
    cannot be extended in either direction. Runs may overlap or nest; a word is removed if it falls
    after the first period of any run.

    Returns each row's ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``,
    ``n_removed``, and ``runs`` sorted by ``start`` and then ``period``, each with its ``length``.
    All three run fields are measured in words, and ``start`` is zero-based.

    Null or empty text has no words and is returned as an empty string. Long texts are indexed in
    full, using about 100 bytes per word, or 500 per word within a run. Duplicate rows are
    preserved, rows with a null id are dropped, and other columns are ignored. Empty input produces
    empty output.
    """
    require_positive(min_words=min_words)
    if min_repeats < 2:
        raise ValueError(f"a run has at least two periods, not {min_repeats}")

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch, _SLICE_BYTES):
                yield _collapse_batch(chunk, min_words, min_repeats)

    collapsed = select_id_and_text(docs).mapInArrow(
        collapse_batches, from_arrow_schema(_RESULT_SCHEMA)
    )
    return collapsed.withColumn("text", col("text").cast("string"))


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the most repetitions, or null if there are no runs.

    Runs are compared using exact integer arithmetic, and the first run wins ties.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _collapse_batch(
    docs: pa.RecordBatch, min_words: int, min_repeats: int
) -> pa.RecordBatch:
    data, text_offsets = flatten_bytes(docs["text"])
    word_ids, word_ends = _encode_words(data, text_offsets)
    word_offsets = np.searchsorted(word_ends, text_offsets, "right")
    n_words = np.diff(word_offsets)

    # Give each document its own symbol range and a sentinel so that matches never cross documents.
    doc_idx = np.repeat(np.arange(docs.num_rows), n_words + 1)
    symbols = (doc_idx << 32) + np.insert(word_ids + 1, word_offsets[1:], 0)
    starts, lengths, periods = find_runs(symbols, min_words, min_repeats).T
    doc_idx = doc_idx[starts]
    starts = starts - doc_idx

    removed_word_spans = _merge_intervals(starts + periods, starts + lengths)
    # Remove each word together with its leading whitespace.
    removed_byte_spans = word_ends[removed_word_spans - 1]
    segment_lengths = np.diff(removed_byte_spans.ravel(), prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    texts = to_binary_array(
        retained_bytes,
        text_offsets - _removed_length_before(removed_byte_spans, text_offsets),
    )

    run_fields = [starts - word_offsets[doc_idx], lengths, periods]
    runs = pa.ListArray.from_arrays(
        np.searchsorted(doc_idx, np.arange(docs.num_rows + 1)),
        pa.StructArray.from_arrays(run_fields, fields=list(_RUN_TYPE)),
    )
    n_removed = np.diff(_removed_length_before(removed_word_spans, word_offsets))
    columns = [docs["doc_id"], texts.cast(pa.binary()), n_words, n_removed, runs]
    return pa.record_batch(columns, _RESULT_SCHEMA)


def _encode_words(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning each word's id and exclusive end offset in bytes."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:])
    words = to_binary_array(data[in_word], lengths_to_offsets(ends + 1 - starts))
    return words.dictionary_encode().indices.to_numpy(), ends + 1


def _merge_intervals(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open intervals into sorted (start, stop) rows."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return np.stack([starts[is_gap[:-1]], stops[is_gap[1:]]], axis=1)


def _removed_length_before(spans: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the total length of ``spans`` before each position. No position may be inside a span."""
    return lengths_to_offsets(spans[:, 1] - spans[:, 0])[
        np.searchsorted(spans[:, 1], positions, "right")
    ]
