"""Substring deduplication by relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is partitioned into shards of consecutive ids, and each
shard into reference blocks of a few dozen words. Then:

1. Each shard indexes its distinct windows (runs of ``min_words`` words) by hash and block.
2. The index tells each shard which earlier blocks contain the first occurrence of one of its
   windows. No other block can add to its long factors, so this is equivalent to parsing against
   all blocks but avoids the quadratic cost.
3. The shard fetches those blocks and greedily factorizes its documents against them and against its
   own earlier documents, comparing the actual words rather than their hashes.

A passage shared by a third of the corpus thus costs one index entry and one block per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from feedpulse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
)
from feedpulse.llm.frames import require_positive
from feedpulse.llm.shards import read_shard, build_ordered_shards

_BLOCK_BITS = 16
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("block", "<u2")])

_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("start", "length", "source_id", "source_start")}
)
_INDEX_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "shard": pa.int32(),
        "count": pa.int32(),
        "entries": pa.binary(),
    }
)
_MATCH_SCHEMA = pa.schema({"reader": pa.int32(), "blocks": pa.list_(pa.int64())})
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "position": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "overlap_bytes": pa.int64(),
        "text": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    block_words: int = 64,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Runs are matched against
    the original input, not the deduplicated output, and repeats within a document are kept. For
    each row, returns ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``,
    ``n_removed`` and the removed ``spans`` (start word, length, source document and source word).

    Rows with duplicate ids each produce a result and are never deduplicated against each other.
    Block and shard sizes do not affect which words are removed. A collision between two 64-bit
    window hashes cannot remove a word; at worst, that one window is missed.

    Null or empty text has no words, and long text is not truncated. Rows with a null id are
    dropped, other columns are ignored, and empty input produces empty output.
    """
    require_positive(min_words=min_words, block_words=block_words)
    shards, n_buckets = build_ordered_shards(docs, shard_bytes)

    def build_index(key: tuple, shard_chunks: pa.Table) -> pa.Table:
        words = _WordIndex(read_shard(shard_chunks)["text"])
        return _build_index_entries(
            key[0].as_py(), words, min_words, block_words, n_buckets
        )

    def extract(shard_chunks: pa.Table, requested: pa.Table) -> pa.Table:
        return _extract_blocks(
            read_shard(shard_chunks),
            requested["block"].to_numpy(),
            min_words,
            block_words,
        )

    def parse(shard_chunks: pa.Table, blocks: pa.Table) -> pa.Table:
        return _factorize_shard(read_shard(shard_chunks), blocks, min_words)

    # All three passes over the shards are in one plan, so they reuse one shuffle of the texts.
    by_shard = shards.groupBy("shard")
    entries = by_shard.applyInArrow(build_index, from_arrow_schema(_INDEX_SCHEMA))
    matches = entries.groupBy("bucket").applyInArrow(
        _match, from_arrow_schema(_MATCH_SCHEMA)
    )
    requests = matches.groupBy("reader").applyInArrow(
        _collect_required_blocks, "reader int, block long"
    )
    owner = shiftright("block", _BLOCK_BITS).cast("int")
    requested = (
        requests.select("block").distinct().withColumn("owner", owner).groupBy("owner")
    )
    blocks = by_shard.cogroup(requested).applyInArrow(
        extract, from_arrow_schema(_BLOCK_SCHEMA)
    )
    fetched = requests.join(blocks, "block").groupBy("reader")
    parsed = by_shard.cogroup(fetched).applyInArrow(
        parse, from_arrow_schema(_RESULT_SCHEMA)
    )
    return parsed.withColumn("text", col("text").cast("string"))


class _Span(NamedTuple):
    start: int
    length: int
    source_id: int
    source_start: int


class _WordIndex:
    """Word boundaries for a batch of texts. A word's position is its index across all texts."""

    def __init__(self, texts: pa.ChunkedArray):
        self.data, self.text_offsets = flatten_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.first_of_text = np.searchsorted(self.starts, self.text_offsets)
        self.text_of = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(self.first_of_text)
        )

    def block_size(self, min_size: int) -> int:
        """Return the words per block: ``min_size``, or more if block ids would overflow."""
        return max(min_size, -(-len(self.starts) >> _BLOCK_BITS))

    def windows(self, size: int) -> np.ndarray:
        """Return the start positions of all ``size``-word windows that lie within a single text."""
        last_word_text = self.text_of[size - 1 :]
        return np.flatnonzero(self.text_of[: len(last_word_text)] == last_word_text)

    def vocabulary(self) -> pa.DictionaryArray:
        """Dictionary-encode the words into distinct values and an index for each position."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        return to_binary_array(self.data[self._in_word], offsets).dictionary_encode()


def _window_hashes(
    vocabulary: pa.DictionaryArray, windows: np.ndarray, size: int
) -> np.ndarray:
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[vocabulary.indices.to_numpy()]
    hashes = np.zeros(max(0, len(word_hashes) - size + 1), np.uint64)
    for offset in range(size):
        hashes *= _HASH_BASE
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes[windows]


def _find_first_occurrences(
    hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the hashes and, in that order, each hash's minimum position."""
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    return order, np.repeat(
        np.minimum.reduceat(positions[order], runs[:-1]), np.diff(runs)
    )


def _build_index_entries(
    shard: int, words: _WordIndex, min_words: int, block_words: int, n_buckets: int
) -> pa.Table:
    """Index a shard's distinct windows by hash and first block, with one row per hash bucket."""
    windows = words.windows(min_words)
    hashes = _window_hashes(words.vocabulary(), windows, min_words)
    order, first_positions = _find_first_occurrences(hashes, windows)
    distinct = order[windows[order] == first_positions]
    entries = np.empty(len(distinct), _ENTRY_DTYPE)
    entries["hash"] = hashes[distinct]
    entries["block"] = windows[distinct] // words.block_size(block_words)
    bucket = ((entries["hash"] >> 32) * n_buckets) >> 32
    runs = run_offsets(bucket)
    packed = [_pack_entries(entries[start:stop]) for start, stop in pairwise(runs)]
    columns = [bucket[runs[:-1]], [shard] * len(packed), np.diff(runs), packed]
    return pa.table(columns, schema=_INDEX_SCHEMA)


def _pack_entries(entries: np.ndarray) -> bytes:
    """Compress entries as byte planes, which exploits the leading bytes sorted hashes share."""
    planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack_entries(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed, count * _ENTRY_DTYPE.itemsize, "zstd"), np.uint8
    )
    return planes.reshape(_ENTRY_DTYPE.itemsize, -1).T.ravel().view(_ENTRY_DTYPE)


def _match(bucket: pa.Table) -> pa.Table:
    """For each shard, find the earlier shards' blocks where its windows in this bucket first occur."""
    counts = bucket["count"].to_pylist()
    entries = np.concatenate(
        list(map(_unpack_entries, bucket["entries"].to_pylist(), counts))
    )
    shards = np.repeat(bucket["shard"].to_numpy().astype(np.int64), counts)
    order, first_blocks = _find_first_occurrences(
        entries["hash"], (shards << _BLOCK_BITS) | entries["block"]
    )
    is_later = shards[order] > first_blocks >> _BLOCK_BITS
    readers = shards[order][is_later]
    blocks = first_blocks[is_later]
    order = np.lexsort((blocks, readers))
    order = order[run_offsets(readers[order], blocks[order])[:-1]]
    runs = run_offsets(readers[order])
    columns = [readers[order][runs[:-1]], pa.ListArray.from_arrays(runs, blocks[order])]
    return pa.table(columns, schema=_MATCH_SCHEMA)


def _collect_required_blocks(key: tuple, matches: pa.Table) -> pa.Table:
    blocks = matches["blocks"].combine_chunks().flatten().unique()
    return pa.table({"reader": pa.repeat(key[0], len(blocks)), "block": blocks})


def _extract_blocks(
    docs: pa.Table, block_ids: np.ndarray, min_words: int, block_words: int
) -> pa.Table:
    """Extract the text of all windows starting in ``block_ids``, one row per block and document."""
    words = _WordIndex(docs["text"])
    local_to_global = np.full(2**_BLOCK_BITS, -1)
    local_to_global[block_ids % 2**_BLOCK_BITS] = block_ids
    windows = words.windows(min_words)
    blocks = local_to_global[windows // words.block_size(block_words)]
    windows = windows[blocks >= 0]
    blocks = blocks[blocks >= 0]
    runs = run_offsets(blocks, words.text_of[windows])
    first = windows[runs[:-1]]
    last = windows[runs[1:] - 1] + min_words - 1
    byte_ranges = zip(words.starts[first], words.ends[last])
    texts = [words.data[start:stop].tobytes() for start, stop in byte_ranges]
    doc_indices = words.text_of[first]
    source_columns = [
        docs["doc_id"].take(doc_indices),
        first - words.first_of_text[doc_indices],
    ]
    overlap_bytes = words.starts[first + min_words - 1] - words.starts[first]
    return pa.table(
        [blocks[runs[:-1]], first, *source_columns, overlap_bytes, texts],
        schema=_BLOCK_SCHEMA,
    )


def _merge_adjacent_blocks(blocks: pa.Table) -> pa.Table:
    """Sort blocks in corpus order, merging a document's adjacent ones so factors can span them."""
    passages, last_block = [], None
    for row in blocks.sort_by(
        [("block", "ascending"), ("position", "ascending")]
    ).to_pylist():
        if row["start"] and row["block"] - 1 == last_block:
            passages[-1]["text"] += b" " + row["text"][row["overlap_bytes"] :]
        else:
            passages.append({**row, "text": bytearray(row["text"])})
        last_block = row["block"]
    return pa.Table.from_pylist(passages, _BLOCK_SCHEMA)


def _factorize_shard(docs: pa.Table, blocks: pa.Table, min_words: int) -> pa.Table:
    blocks = _merge_adjacent_blocks(blocks)
    factorizer = _Factorizer(blocks, docs, min_words)
    text_indices = range(blocks.num_rows, blocks.num_rows + docs.num_rows)
    spans = [factorizer.spans(text_index) for text_index in text_indices]
    texts = list(map(factorizer.text_without, text_indices, spans))
    n_words = np.diff(factorizer.words.first_of_text)[blocks.num_rows :]
    n_removed = [sum(span.length for span in doc_spans) for doc_spans in spans]
    return pa.table(
        [docs["doc_id"], texts, n_words, n_removed, spans], schema=_RESULT_SCHEMA
    )


class _Factorizer:
    """Factorizes each text against all earlier ones. Fetched blocks precede the documents."""

    def __init__(self, blocks: pa.Table, docs: pa.Table, min_words: int):
        texts = [*blocks["text"].cast(pa.large_binary()).chunks, *docs["text"].chunks]
        self.words = _WordIndex(pa.chunked_array(texts))
        self._min_words = min_words
        self._doc_ids = np.concatenate(
            [blocks["doc_id"].to_numpy(), docs["doc_id"].to_numpy()]
        )
        self._starts_in_doc = np.pad(blocks["start"].to_numpy(), (0, docs.num_rows))

        vocabulary = self.words.vocabulary()
        windows = self.words.windows(min_words)
        self._word_ids = vocabulary.indices.to_numpy()
        order, first_positions = _find_first_occurrences(
            _window_hashes(vocabulary, windows, min_words), windows
        )
        sources = np.empty_like(windows)
        sources[order] = first_positions
        word_doc_ids = self._doc_ids[self.words.text_of]
        is_repeat = word_doc_ids[sources] < word_doc_ids[windows]
        # A long factor can only start at a window that also occurs in an earlier document.
        self._seeds = windows[is_repeat]
        self._sources = sources[is_repeat]
        self._first_seed = np.searchsorted(
            self._seeds, self.words.first_of_text
        ).tolist()

    def spans(self, text_index: int) -> list[_Span]:
        """Return a text's long factors as spans, trimming any overlap with the previous factor."""
        first_of_text = self.words.first_of_text
        spans, previous_end = [], 0
        for position, source, length in self._factors(text_index):
            overlap = max(0, previous_end - position)
            source_index = self.words.text_of[source]
            start = position + overlap - first_of_text[text_index]
            source_start = (
                source
                + overlap
                - first_of_text[source_index]
                + self._starts_in_doc[source_index]
            )
            spans.append(
                _Span(
                    start, length - overlap, self._doc_ids[source_index], source_start
                )
            )
            previous_end = position + length
        return spans

    def text_without(self, text_index: int, spans: list[_Span]) -> bytes:
        """Return a text with the given spans and their trailing whitespace removed."""
        words = self.words
        starts = words.starts[
            words.first_of_text[text_index] : words.first_of_text[text_index + 1]
        ]
        begin, end = words.text_offsets[text_index : text_index + 2]
        segments = []
        for span in spans:
            segments.append(words.data[begin : starts[span.start]])
            span_end = span.start + span.length
            begin = starts[span_end] if span_end < len(starts) else end
        return b"".join([*segments, words.data[begin:end]])

    def _factors(self, text_index: int) -> Iterator[tuple[int, int, int]]:
        """Yield the position, source and length of each long factor (a maximally extended seed)."""
        seed = self._first_seed[text_index]
        while seed < self._first_seed[text_index + 1]:
            position = int(self._seeds[seed])
            source = int(self._sources[seed])
            length = self._match_length(position, source)
            if length >= self._min_words:
                yield position, source, length
            # Boundary check: a window spanning the end of this factor may match another source.
            # Resuming at the end of the factor would find only a short factor there.
            resume_position = position + max(1, length - self._min_words + 1)
            seed = self._seeds.searchsorted(resume_position)

    def _match_length(self, position: int, source: int) -> int:
        """Count consecutive matching words from two positions, up to the end of either text."""
        ends = self.words.first_of_text
        ids = self._word_ids
        max_length = int(
            min(ends[self.words.text_of[pos] + 1] - pos for pos in (position, source))
        )
        length = 0
        while length < max_length:
            stop = min(max_length, 4 * length + 128)
            mismatches = ids[position:][length:stop] != ids[source:][length:stop]
            if mismatches.any():
                return length + int(mismatches.argmax())
            length = stop
        return max_length
