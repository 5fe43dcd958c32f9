"""Random-access token files, with ids bit-packed to the minimum width for the vocabulary.

A corpus is a directory of ``part-N.tokens`` files in ascending ``doc_id`` order, plus a Parquet
table ``manifest`` that lists them and is written last. The file layout is (all little-endian):

    header      magic, bits per id, ids per block, number of documents, number of blocks
    doc ids     int64 per document, ascending
    doc starts  int64 per document: its token offset in this file; then the total token count
    offsets     int64 per block: its byte offset from the end of these tables; then the end offset
    checksums   uint32 per block: the CRC-32 of its bytes
    blocks      ids packed least significant bit first, zero-padded to a multiple of 64 ids
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from feedpulse.execution import repartition_across_cores
from feedpulse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from feedpulse.llm.files import create_empty_dir, open_file, publish
from feedpulse.llm.frames import select_id_and_text, require_positive
from feedpulse.llm.shards import read_shard, build_ordered_shards
from feedpulse.llm.tokens import (
    ENCODE_BYTES,
    END_ID,
    TOKEN_ID_DTYPE,
    make_encoder_factory,
)
from feedpulse.sinks.folders import Folder

_MAGIC = b"TOKBITS1"
_HEADER_FORMAT = "<8sIIQQ"
_DOCUMENTS_PER_BATCH = 1024

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    text_bytes_per_file: int = 2**23,
    ids_per_block: int = 2**16,
) -> DataFrame:
    """Tokenize all documents into a new directory and return the manifest.

    Each document is terminated by ``end_id``, so empty or null text is stored as just that id. Rows
    with duplicate ids are all written, ordered by text. Fails if the directory is not empty.

    Long text is never truncated or split across files. Rows with a null id are dropped, other
    columns are ignored, and empty input produces an empty manifest.
    """
    require_positive(ids_per_block=ids_per_block)
    spark = docs.sparkSession
    get_encoder = make_encoder_factory(spark, tokenizer_file, end_id)
    output_dir = create_empty_dir(spark, path)

    def write_shard(key: tuple, shard_chunks: pa.Table) -> pa.Table:
        shard = read_shard(shard_chunks)
        file_name = f"part-{key[0].as_py():07d}.tokens"
        encoded = [
            get_encoder().encode(batch["text"])
            for batch in slice_by_text_bytes(shard, ENCODE_BYTES)
        ]
        ids = np.concatenate([batch_ids for batch_ids, _ in encoded])
        starts = lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in encoded])
        )
        doc_ids = shard["doc_id"].to_numpy()
        with publish(f"{output_dir}/{file_name}") as stream:
            write_file(
                stream, doc_ids, starts, ids, get_encoder().id_bits, ids_per_block
            )
        row = [file_name, doc_ids[0], doc_ids[-1], len(doc_ids), len(ids)]
        return pa.table([[value] for value in row], schema=_MANIFEST_SCHEMA)

    sanitized = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    shards, _ = build_ordered_shards(sanitized, text_bytes_per_file)
    files = shards.groupBy("shard").applyInArrow(
        write_shard, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    # The unpartitioned window is safe: there is one row per file and the shard count is bounded.
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    files.withColumn("start", running_total - col("n_tokens")).write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, path: str, first_id: int = -(2**63), last_id: int = 2**63 - 1
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``token_ids``.

    Only the files and blocks that overlap the inclusive ``doc_id`` range are read.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{input_dir}/{entry['file']}") as stream:
                file = TokenFile(stream)
                doc_indices = file.places_of(first_id, last_id)
                for first in doc_indices[::_DOCUMENTS_PER_BATCH]:
                    stop = min(first + _DOCUMENTS_PER_BATCH, doc_indices.stop)
                    starts = file.doc_starts[first : stop + 1]
                    ids = to_binary_array(
                        file.ids(starts[0], starts[-1]), starts - starts[0]
                    )
                    columns = [file.doc_ids[first:stop], entry["start"] + starts[:-1]]
                    yield pa.record_batch(
                        [*columns, np.diff(starts), ids], _DOCUMENT_SCHEMA
                    )

    input_dir = Folder(spark, path).address()
    overlaps = (col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id)
    files = (
        spark.read.parquet(f"{input_dir}/manifest")
        .where(overlaps)
        .select("file", "start")
    )
    return repartition_across_cores(files).mapInArrow(
        read_files, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


class TokenFile:
    """Random-access reader for an open token file. Needs no Spark session, so trainers can use it."""

    def __init__(self, stream: BinaryIO):
        header = stream.read(struct.calcsize(_HEADER_FORMAT))
        if len(header) < struct.calcsize(_HEADER_FORMAT) or not header.startswith(
            _MAGIC
        ):
            raise ValueError("this is not a token file")
        _, self.bits, self._ids_per_block, n_documents, n_blocks = struct.unpack(
            _HEADER_FORMAT, header
        )
        self.doc_ids = np.frombuffer(stream.read(8 * n_documents), "<i8")
        self.doc_starts = np.frombuffer(stream.read(8 * (n_documents + 1)), "<i8")
        self._offsets = np.frombuffer(stream.read(8 * (n_blocks + 1)), "<i8").tolist()
        self._checksums = np.frombuffer(stream.read(4 * n_blocks), "<u4")
        self._stream = stream
        self._blocks_at = stream.tell()

    def places_of(self, first_id: int, last_id: int) -> range:
        """Return the indices into ``doc_ids`` for an inclusive range of document ids."""
        first = np.searchsorted(self.doc_ids, first_id)
        return range(first, np.searchsorted(self.doc_ids, last_id, "right"))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks needed."""
        if not 0 <= start <= stop <= self.doc_starts[-1]:
            raise IndexError(
                f"the file holds {self.doc_starts[-1]} ids, not {start} to {stop}"
            )
        blocks = range(start // self._ids_per_block, -(-stop // self._ids_per_block))
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *map(self._block, blocks)])
        return ids[start % self._ids_per_block :][: stop - start]

    def _block(self, index: int) -> np.ndarray:
        self._stream.seek(self._blocks_at + self._offsets[index])
        packed = self._stream.read(self._offsets[index + 1] - self._offsets[index])
        if zlib.crc32(packed) != self._checksums[index]:
            raise ValueError(f"block {index} of the token file is damaged")
        return unpack_bits(packed, self.bits)[: self._ids_per_block]


def write_file(
    stream: BinaryIO,
    doc_ids: np.ndarray,
    doc_starts: np.ndarray,
    ids: np.ndarray,
    bits: int,
    ids_per_block: int,
) -> None:
    """Write one token file in the layout described in the module docstring."""
    block_starts = range(0, len(ids), ids_per_block)
    blocks = [
        pack_bits(ids[start : start + ids_per_block], bits) for start in block_starts
    ]
    stream.write(
        struct.pack(
            _HEADER_FORMAT, _MAGIC, bits, ids_per_block, len(doc_ids), len(blocks)
        )
    )
    for table in (
        doc_ids,
        doc_starts,
        lengths_to_offsets(np.array(list(map(len, blocks)), np.int64)),
    ):
        stream.write(table.astype("<i8").tobytes())
    stream.write(np.array(list(map(zlib.crc32, blocks)), "<u4").tobytes())
    stream.writelines(blocks)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids at ``bits`` bits each. Every 64 ids fill exactly ``bits`` 64-bit words."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    word_index, shift, straddles = _bit_layout(bits)
    lanes = np.pad(ids, (0, -len(ids) % 64)).astype(np.uint64).reshape(-1, 64)
    words = np.bitwise_or.reduceat(
        lanes << shift, np.searchsorted(word_index, range(bits)), axis=1
    )
    words[:, word_index[straddles] + 1] |= lanes[:, straddles] >> (
        64 - shift[straddles]
    )
    return words.astype("<u8", copy=False).tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the ids written by ``pack_bits``, including the zero padding."""
    word_index, shift, straddles = _bit_layout(bits)
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    lanes = words.take(word_index, axis=1) >> shift
    lanes[:, straddles] |= words[:, word_index[straddles] + 1] << (
        64 - shift[straddles]
    )
    return lanes.astype(TOKEN_ID_DTYPE).ravel() & np.uint32(2**bits - 1)


def _bit_layout(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of 64 ids, return its word index, bit offset and whether it straddles two words."""
    word_index, shift = np.divmod(np.arange(64) * bits, 64)
    return word_index, shift.astype(np.uint64), shift + bits > 64
