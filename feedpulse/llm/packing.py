"""Pack documents into fixed-length training sequences using best-fit decreasing and local search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.execution import materialize
from feedpulse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
)
from feedpulse.llm.bins import best_fit_decreasing, improve_by_swaps
from feedpulse.llm.frames import (
    select_id_and_text,
    num_partitions_for,
    with_global_rank,
    require_positive,
)
from feedpulse.llm.tokens import ENCODE_BYTES, END_ID, make_encoder_factory

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    {"row": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int = END_ID,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids``. Every piece
    except a document's first has exactly ``capacity`` tokens. Empty or null text produces only
    ``end_id``, and duplicate rows produce duplicate pieces.

    Columns listed in ``keep`` are copied to each piece unless they clash with an output column;
    all others are ignored. Rows with a null id are dropped. Empty input produces empty output.
    """
    require_positive(capacity=capacity)
    keep = [name for name in keep if name not in ("text", *_PIECE_SCHEMA.names)]
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch, ENCODE_BYTES):
                token_ids, offsets = get_encoder().encode(chunk["text"])
                piece_counts = -(-np.diff(offsets) // capacity)
                doc_idx = np.repeat(np.arange(chunk.num_rows), piece_counts)
                piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                piece_ends = (
                    offsets[doc_idx + 1]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
                )
                piece_offsets = np.concatenate([[0], piece_ends])
                columns = [
                    chunk["doc_id"].take(doc_idx),
                    piece_idx,
                    piece_offsets[:-1] - offsets[doc_idx],
                ]
                columns += [
                    np.diff(piece_offsets),
                    to_binary_array(token_ids, piece_offsets),
                ]
                passthrough = chunk.select(keep).take(doc_idx)
                yield pa.record_batch(
                    columns + passthrough.columns,
                    pa.schema([*_PIECE_SCHEMA, *passthrough.schema]),
                )

    utf8_docs = select_id_and_text(docs, *keep).withColumn(
        "text", make_valid_utf8("text")
    )
    schema = StructType(
        [*from_arrow_schema(_PIECE_SCHEMA), *(utf8_docs.schema[name] for name in keep)]
    )
    return utf8_docs.mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_task: int = 2**16,
    order_by: str | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and gapless ``offset``, aiming for the fewest sequences.

    Pieces are hash-partitioned into groups of about ``pieces_per_task``, so each group reflects the
    length distribution of the whole corpus. Each group is packed with best-fit decreasing and then
    improved by swaps between its underfilled sequences. The search uses only piece lengths, and
    the result does not depend on the input partitioning.

    With ``order_by``, groups are contiguous ranges in that column's sort order instead, and each
    group's sequences are numbered by the position of their longest piece in that order. Reading by
    ascending ``sequence_id`` then follows the order, with every piece displaced by fewer than
    ``pieces_per_task`` positions. Nulls sort first, and ties are broken by ``doc_id`` and ``piece``.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. All columns are preserved, except that existing ``sequence_id``
    and ``offset`` columns are replaced. Duplicate rows are placed separately. Empty input produces
    empty output.
    """
    require_positive(capacity=capacity, pieces_per_task=pieces_per_task)
    pieces = pieces.drop("sequence_id", "offset")
    with_row_ids = materialize(
        pieces.select(
            struct("*").alias("given"), monotonically_increasing_id().alias("row")
        )
    )
    sort_key = (
        col("given")[order_by] if order_by else xxhash64("given.doc_id", "given.piece")
    )
    metadata = materialize(
        with_row_ids.select(
            "row",
            "given.doc_id",
            "given.piece",
            "given.length",
            sort_key.alias("order"),
        )
    )
    num_pieces, num_valid = metadata.agg(
        count("*"), count_if(metadata["length"].between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )

    num_groups = num_partitions_for(num_pieces, pieces_per_task)
    if order_by:
        metadata = with_global_rank(metadata, "order", "doc_id", "piece").withColumn(
            "order", col("rank") - 1
        )
        group_id = floor(col("order") / num_partitions_for(num_pieces, num_groups))
    else:
        group_id = pmod("order", lit(num_groups))

    def assign_placements(key: tuple, group_pieces: pa.Table) -> pa.Table:
        return _pack_group(
            group_pieces, capacity, first_sequence_id=key[0].as_py() << 32
        )

    placements = (
        metadata.select("row", "length", "order", group_id.cast("int").alias("group"))
        .repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(assign_placements, from_arrow_schema(_PLACEMENT_SCHEMA))
    )
    return with_row_ids.join(placements, "row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            token_ids.alias("token_ids"),
        )
    )


def _pack_group(pieces: pa.Table, capacity: int, first_sequence_id: int) -> pa.Table:
    """Pack one group. Each sequence starts with its longest piece and is ranked by that piece's ``order``."""
    pieces = pieces.sort_by([("length", "ascending"), ("order", "ascending")])
    bins = improve_by_swaps(
        best_fit_decreasing(pieces["length"].to_pylist(), capacity), capacity
    )
    lengths = np.concatenate(
        [sorted(bin_lengths, reverse=True) for bin_lengths in bins]
    )
    piece_counts = np.array(list(map(len, bins)))
    bin_idx = np.repeat(np.arange(len(bins)), piece_counts)
    starts = lengths_to_offsets(lengths)[:-1]
    offsets = starts - starts[lengths_to_offsets(piece_counts)[bin_idx]]

    # Equal-length pieces are interchangeable, so the n-th shortest piece gets the n-th shortest slot.
    by_length = np.argsort(lengths, kind="stable")
    bin_idx = bin_idx[by_length]
    offsets = offsets[by_length]
    by_order = np.argsort(pieces["order"].to_numpy(), kind="stable")
    bin_ranks = np.argsort(bin_idx[by_order][offsets[by_order] == 0])
    return pa.table(
        [pieces["row"], first_sequence_id + bin_ranks[bin_idx], offsets],
        schema=_PLACEMENT_SCHEMA,
    )
