"""Hard negative mining for contrastive training, using exact integer inner products.

A useful negative scores almost as high as the positive, but one that scores just as high is often a
mislabeled positive. Negatives are therefore selected from a band below each positive's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedpulse.execution import (
    materialize,
    materialize_and_maybe_broadcast,
    union_by_name,
)
from feedpulse.llm.frames import num_partitions_for, require_positive
from feedpulse.llm.kronecker import (
    PackedCandidates,
    norm_upper_bound,
    group_by_magnitude,
)

_SCORES_PER_CHUNK = 2**17
# Limit on vector components per block, so blocks of high-dimensional vectors get fewer rows.
_VALUES_PER_BLOCK = 2**21
_MAX_SCORE = 2**63 - 1
_SCORE_SENTINEL = -(2**63)

_MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("anchor_id", "band_id", "vec_id", "score")}
)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    percent_band: tuple[int, int] = (50, 95),
    scale: float = 256,
    block_rows: int = 2**14,
) -> DataFrame:
    """Build (anchor, positive, hard negative) training triplets with their scores.

    Both inputs have ``vec_id``, ``embedding`` and ``label``. Each component x is quantized to
    ``floor(scale * x)``, and a vector's score is its inner product with the anchor. Candidates are
    ranked by descending score, with ties broken by the smaller id. Each anchor gets the top
    ``positives`` other vectors with the same label. Each positive gets the top ``negatives``
    vectors with a different label whose score is within ``percent_band`` (inclusive) of its own; a
    positive that scores below zero gets none.

    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. The search is exact: both inputs are split into blocks of about
    ``block_rows`` rows and compared pairwise, so neither has to fit on one machine and a frequent
    label does not cause skew. The search for positives only scans blocks that can contain the
    anchor's label.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Only
    vectors of the same dimension are compared, and scores that overflow 64 bits are skipped. Rows
    are deduplicated by id, keeping the smallest by label and vector. Identical vectors with
    different ids are separate candidates. Other columns are ignored, and empty input yields empty
    output.
    """
    require_positive(
        positives=positives, negatives=negatives, scale=scale, block_rows=block_rows
    )
    min_pct, max_pct = percent_band
    if not 0 <= min_pct <= max_pct <= 100:
        raise ValueError(
            f"percent_band must ascend within 0 to 100, unlike {percent_band}"
        )
    vectors = materialize(_prepare_vectors(vectors, scale))
    anchors = materialize(_prepare_vectors(anchors, scale))

    unbounded_band = array(
        _band_struct(col("vec_id"), lit(-_MAX_SCORE), lit(_MAX_SCORE))
    )
    label_bucket = pmod(
        xxhash64("label"), lit(num_partitions_for(2 * vectors.count(), block_rows))
    )
    positive_search = _BandSearch(positives, True, scale, block_rows)
    positive_pairs = positive_search.run(
        vectors, anchors.withColumn("bands", unbounded_band), label_bucket
    )
    positive_pairs = positive_pairs.select("anchor_id", "vec_id", "score")
    positive_pairs = materialize(
        positive_pairs.toDF("anchor_id", "band_id", "positive_score")
    )

    decimal_score = col("positive_score").cast("decimal(19, 0)")
    band = _band_struct(
        col("band_id"),
        ceil(decimal_score * min_pct / 100),
        floor(decimal_score * max_pct / 100),
    )
    by_anchor = positive_pairs.groupBy(col("anchor_id").alias("vec_id"))
    anchors_with_bands = anchors.join(
        by_anchor.agg(collect_list(band).alias("bands")), "vec_id"
    )
    hard_negatives = _BandSearch(negatives, False, scale, block_rows).run(
        vectors, anchors_with_bands, lit(0)
    )
    return hard_negatives.join(positive_pairs, ["anchor_id", "band_id"]).select(
        "anchor_id",
        col("band_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


@dataclass(frozen=True)
class _BandSearch:
    """Top-``k`` search within each of an anchor's score bands, excluding the anchor itself."""

    k: int
    same_label: bool
    scale: float
    block_rows: int

    def run(self, vectors: DataFrame, anchors: DataFrame, group: Column) -> DataFrame:
        """Score anchors against the vectors in their ``group``, one pair of blocks per UDF call."""
        keys = {"dimensions": size("embedding"), "group": group}
        vectors = vectors.withColumns(keys)
        anchors = anchors.withColumns(keys)
        combined = union_by_name(
            vectors.select(*keys), anchors.select(*keys, lit(True).alias("asks"))
        )
        rows_per_block = ceil(_VALUES_PER_BLOCK / greatest("dimensions", lit(1)))
        rows_per_block = least(lit(self.block_rows), rows_per_block)
        block_counts = combined.groupBy(*keys).agg(
            ceil(count_if(isnull("asks")) / rows_per_block).alias("vector_blocks"),
            ceil(count("asks") / rows_per_block).alias("anchor_blocks"),
        )
        block_counts = materialize_and_maybe_broadcast(
            block_counts.where("vector_blocks > 0 AND anchor_blocks > 0")
        )

        def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
            block = pmod(xxhash64("vec_id"), col(f"{block_col}s"))
            other_blocks = explode(sequence(lit(0), col(f"{other_block_col}s") - 1))
            tiled = df.join(block_counts, list(keys))
            tiled = tiled.select(
                *df.columns, block.alias(block_col), other_blocks.alias(other_block_col)
            )
            return tiled.groupBy(*keys, "vector_block", "anchor_block")

        def search_tile(candidates: pa.Table, queries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                self._in_tile(candidates, queries), _MATCH_SCHEMA
            ).combine_chunks()

        tiles = group_by_tile(vectors, "vector_block", "anchor_block")
        tiles = tiles.cogroup(group_by_tile(anchors, "anchor_block", "vector_block"))
        matches = tiles.applyInArrow(search_tile, from_arrow_schema(_MATCH_SCHEMA))
        rank_window = Window.partitionBy("anchor_id", "band_id").orderBy(
            desc("score"), "vec_id"
        )
        return matches.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= self.k
        )

    def _in_tile(
        self, vectors: pa.Table, anchors: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        if vectors.num_rows and anchors.num_rows:
            for group_pair in product(
                *map(self._by_magnitude, (vectors.sort_by("vec_id"), anchors))
            ):
                yield from self._in_pack(*group_pair)

    def _by_magnitude(self, table: pa.Table) -> list[pa.Table]:
        return [
            table.take(indices) for indices in group_by_magnitude(self._points(table))
        ]

    def _in_pack(
        self, vectors: pa.Table, anchors: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        ids = vectors["vec_id"].to_numpy()
        unique_labels = vectors["label"].unique()
        labels, anchor_labels = (
            pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
            for table in (vectors, anchors)
        )
        anchor_ids = anchors["vec_id"].to_numpy()
        anchor_points = self._points(anchors)
        packed = PackedCandidates(
            self._points(vectors), norm_upper_bound(anchor_points)
        )
        bands = anchors["bands"].combine_chunks()
        band_to_anchor = pc.list_parent_indices(bands).to_numpy()
        band_ids, lows, highs = (
            field.to_numpy() for field in bands.flatten().flatten()
        )

        chunk_size = max(1, _SCORES_PER_CHUNK // len(ids))
        for start in range(0, anchors.num_rows, chunk_size):
            chunk = slice(start, start + chunk_size)
            is_eligible = (anchor_labels[chunk, None] == labels) == self.same_label
            is_eligible &= anchor_ids[chunk, None] != ids
            scores = packed.scores(anchor_points[chunk])
            if scores.dtype == object:
                is_eligible &= np.abs(scores) <= _MAX_SCORE
            scores = np.where(is_eligible, scores, _SCORE_SENTINEL).astype(
                np.int64, copy=False
            )
            chunk_bands = np.arange(
                *np.searchsorted(band_to_anchor, [chunk.start, chunk.stop])
            )
            scores = scores[band_to_anchor[chunk_bands] - start]
            band_idx, vector_idx, top_scores = _top_k_in_band(
                scores, lows[chunk_bands], highs[chunk_bands], self.k
            )
            columns = [
                anchor_ids[band_to_anchor[chunk_bands[band_idx]]],
                band_ids[chunk_bands[band_idx]],
                ids[vector_idx],
                top_scores,
            ]
            yield pa.record_batch(columns, _MATCH_SCHEMA)

    def _points(self, table: pa.Table) -> np.ndarray:
        values = (
            table["embedding"].combine_chunks().flatten().cast(pa.float64(), safe=False)
        )
        shape = table.num_rows, len(values) // table.num_rows
        return np.floor(self.scale * values.to_numpy()).reshape(shape)


def _top_k_in_band(
    scores: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Return the row, column and value of each row's top ``k`` in-band scores; leftmost wins ties."""
    np.putmask(scores, scores > highs[:, None], _SCORE_SENTINEL)
    rows, matches = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        columns = scores.argmax(axis=1)
        max_scores = scores[rows, columns]
        matches.append(
            [values[max_scores >= lows] for values in (rows, columns, max_scores)]
        )
        scores[rows, columns] = _SCORE_SENTINEL
    return map(np.concatenate, zip(*matches))


def _prepare_vectors(df: DataFrame, scale: float) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value.cast("double") * scale) < float("inf"))

    df = df.select(col("vec_id").cast("long"), "label", "embedding").dropna()
    by_id = df.where(forall("embedding", is_finite)).groupBy("vec_id")
    return by_id.agg(F.min(struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )


def _band_struct(band_id: Column, low: Column, high: Column) -> Column:
    return struct(band_id, low, high).cast(
        "struct<id: bigint, low: bigint, high: bigint>"
    )
