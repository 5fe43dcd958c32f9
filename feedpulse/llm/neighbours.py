"""Maximum inner product search with randomly rotated one-bit codes.

Based on Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound
for approximate nearest neighbor search" (2024). Each vector's residual from its block centroid is
randomly rotated and stored as sign bits plus two scalars: a scale that makes the inner product of
the signs with a query an unbiased estimate, and an error bound for that estimate. Only vectors
whose upper bound could still reach a query's top k are scored exactly.

Codes stay bit-packed during search: each query gets a lookup table of its inner product with every
possible byte value, indexed by the bytes of a code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType

from feedpulse.execution import (
    literal_table,
    materialize,
    materialize_and_maybe_broadcast,
    union_by_name,
)
from feedpulse.llm.batches import run_offsets
from feedpulse.llm.frames import require_positive

_VALUES_PER_CHUNK = 2**19
# Limit on vector components per block, so blocks of high-dimensional vectors get fewer rows.
_VALUES_PER_BLOCK = 2**21

_WAVE_GROWTH = 4
# Large waves assign several blocks to each tile so that they share one copy of the queries.
_TILES_PER_WAVE = 8
_MAX_BLOCKS_PER_TILE = 8

_INDEX_SCHEMA = pa.schema(
    {
        "dimensions": pa.int32(),
        "block": pa.int32(),
        "seed": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "centre": pa.list_(pa.float64()),
        "codes": pa.binary(),
        "scales": pa.list_(pa.float64()),
        "errors": pa.list_(pa.float64()),
        "vectors": pa.binary(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_CODE_COLUMNS = [name for name in _INDEX_SCHEMA.names if name != "vectors"]
_QUERY_COLUMNS = ["vec_id", "embedding", "bar", "bar_id"]
# Maps each byte value to the eight signs (-1 or +1) it encodes.
_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def build_index(
    vectors: DataFrame, min_bits: int = 256, block_rows: int = 2**13, seed: int = 0
) -> DataFrame:
    """Build an index from ``vec_id`` and ``embedding``, with one row per block, storable as a table.

    Each code has one bit per dimension and at least ``min_bits`` bits: low-dimensional vectors are
    rotated into a larger space, which tightens the error bound. No training is needed. Rows with a
    null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite value.

    Other columns are ignored. Empty input produces an empty index, which returns no matches.
    """
    require_positive(min_bits=min_bits, block_rows=block_rows)

    def encode_block(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        embeddings = _to_matrix(rows)
        num_bits = 64 * -(-max(min_bits, embeddings.shape[1]) // 64)
        centroid = embeddings.mean(axis=0)
        rotated = (embeddings - centroid) @ _random_rotation(
            embeddings.shape[1], num_bits, seed
        )
        l2_norms = np.linalg.norm(rotated, axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        cosines = np.ones(len(embeddings))
        np.divide(l1_norms, l2_norms * num_bits**0.5, out=cosines, where=l2_norms > 0)
        block = {
            "dimensions": key[0].as_py(),
            "block": key[1].as_py(),
            "seed": seed,
            "ids": rows["vec_id"].to_numpy(),
            "centre": centroid,
            "codes": np.packbits(rotated > 0).tobytes(),
            "scales": l2_norms / cosines / num_bits**0.5,
            "errors": l2_norms
            * np.sqrt(np.maximum(cosines**-2 - 1, 0) / (num_bits - 1)),
            "vectors": embeddings.astype("<f8").tobytes(),
        }
        return pa.Table.from_pylist([block], _INDEX_SCHEMA)

    by_block = _assign_blocks(vectors, block_rows, "block").groupBy(
        "dimensions", "block"
    )
    return materialize(
        by_block.applyInArrow(encode_block, from_arrow_schema(_INDEX_SCHEMA))
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    query_rows: int = 2**15,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same columns as the input of ``build_index`` and is filtered the same way.
    Each query is compared with every indexed vector of the same dimensionality, except those with
    its own id. Scores are exact, in double precision, and ties are broken by the smaller id.
    Duplicate vectors are separate candidates, and queries with the same id share one result list.

    ``confidence`` is the width of the error bound in standard deviations. At 3, the probability of
    missing a true neighbour is below 1 in 700.

    Blocks of ``query_rows`` queries are cogrouped with the index codes in tiles, so neither side
    has to fit on one machine. Tiles exclude the full-precision indexed vectors. They produce
    shortlists, which are then cogrouped with their blocks' vectors for reranking. The index is
    searched in waves of increasing size, and a query's ``k``-th best score so far is its threshold
    for the next wave. Blocks are random samples, so a wave yields about ``3 * k`` new candidates
    per query regardless of its size, and each wave reranks a smaller fraction of its vectors.
    """
    require_positive(k=k, confidence=confidence, query_rows=query_rows)
    block_counts = materialize_and_maybe_broadcast(
        index.groupBy("dimensions").agg((F.max("block") + 1).alias("blocks"))
    )
    queries = materialize(
        _assign_blocks(queries, query_rows, "query_block").join(
            block_counts, "dimensions"
        )
    )
    last_query_blocks = materialize_and_maybe_broadcast(
        queries.groupBy("dimensions").agg(F.max("query_block").alias("last"))
    )
    codes = index.select(*_CODE_COLUMNS).join(last_query_blocks, "dimensions")
    codes = codes.withColumn("query_block", _explode_range(col("last")))

    top_k = literal_table(index.sparkSession, [], _NEIGHBOUR_SCHEMA)
    for wave in _iter_waves(block_counts.agg(F.max("blocks")).first()[0] or 0):
        thresholds = (
            top_k.where(col("rank") == k).drop("rank").toDF("vec_id", "bar_id", "bar")
        )
        wave_queries = queries.where(col("blocks") > wave.start).join(
            thresholds, "vec_id", "left"
        )
        last_block = least("blocks", lit(wave.stop)) - 1
        wave_queries = wave_queries.withColumn(
            "tile", _explode_range(_tile_index(last_block, wave))
        )
        in_wave = col("block").between(wave[0], wave[-1])
        wave_codes = codes.where(in_wave).withColumn(
            "tile", _tile_index(col("block"), wave)
        )
        shortlists = materialize(
            _build_shortlists(wave_codes, wave_queries, k, confidence)
        )
        matches = _rerank_shortlists(index.where(in_wave), shortlists, k, query_rows)
        top_k = materialize(_top_k_per_query(union_by_name(top_k, matches), k))
    return top_k


@dataclass(frozen=True)
class CodeBlock:
    """The codes and correction scalars of one index row, deserialized within a task."""

    ids: np.ndarray
    centre: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    codes: np.ndarray
    rotation: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> CodeBlock:
        arrays = [
            row[name][0].values.to_numpy()
            for name in ("ids", "centre", "scales", "errors")
        ]
        codes = np.frombuffer(row["codes"][0].as_buffer(), np.uint8).reshape(
            len(arrays[0]), -1
        )
        rotation = _random_rotation(
            len(arrays[1]), 8 * codes.shape[1], row["seed"][0].as_py()
        )
        return cls(*arrays, codes, rotation)

    def estimates(self, queries: np.ndarray) -> np.ndarray:
        """Estimate each vector's inner products with unit-norm queries from its packed code."""
        code_bytes = self.codes.shape[1]
        # Any signed sum of a unit vector's n components is at most sqrt(n), so scaled sums fit int16.
        quant_scale = (2**15 - 1 - min(code_bytes, 2**14)) / (8 * code_bytes) ** 0.5
        rotated = (quant_scale * self.rotation.T @ queries.T).astype(np.float32)
        lookup_tables = np.rint(
            _BYTE_TO_SIGNS @ rotated.reshape(code_bytes, 8, -1)
        ).astype(np.int16)
        sign_products = np.zeros((len(self.ids), len(queries)), np.int16)
        for table, byte_values in zip(lookup_tables, self.codes.T):
            sign_products += table.take(byte_values, axis=0)
        estimates = sign_products * (self.scales / quant_scale)[:, None]
        estimates += queries @ self.centre
        return estimates

    def shortlists(
        self, queries: pa.Table, k: int, confidence: float
    ) -> Iterator[pa.Table]:
        """Yield the queries that have candidates, with the candidates' positions in ``places``.

        A candidate is a vector whose upper bound reaches the query's score threshold, ``bar``.
        Queries without a threshold use the ``k``-th highest lower bound in the block.
        """
        chunk_rows = max(1, _VALUES_PER_CHUNK // len(self.ids))
        margins = confidence * self.errors[:, None]
        for chunk in (
            queries.slice(start, chunk_rows)
            for start in range(0, queries.num_rows, chunk_rows)
        ):
            embeddings = _to_matrix(chunk)
            query_ids = chunk["vec_id"].to_numpy()
            norms = np.linalg.norm(embeddings, axis=1)
            thresholds = chunk["bar"].fill_null(-np.inf).to_numpy() / norms
            scores = self.estimates(embeddings / norms[:, None])
            if len(self.ids) >= k and len(
                unset_idx := np.flatnonzero(chunk["bar"].is_null())
            ):
                not_self = self.ids[:, None] != query_ids[unset_idx]
                lower_bounds = np.where(
                    not_self, scores[:, unset_idx] - margins, -np.inf
                )
                thresholds[unset_idx] = np.partition(lower_bounds, -k, axis=0)[-k]
            scores += margins
            query_idx, vector_idx = np.nonzero(
                (~(scores < thresholds - 1e-6 * np.abs(thresholds))).T
            )
            not_self = self.ids[vector_idx] != query_ids[query_idx]
            query_idx = query_idx[not_self]
            vector_idx = vector_idx[not_self].astype(np.int32)
            offsets = run_offsets(query_idx)
            positions = pa.ListArray.from_arrays(offsets, vector_idx)
            yield chunk.take(query_idx[offsets[:-1]]).append_column("places", positions)


def rerank(block: pa.Table, shortlists: pa.Table, k: int) -> pa.Table:
    """Score one block's shortlists exactly, keeping up to ``k`` matches each that pass ``bar``.

    The threshold ``bar`` is the score of vector ``bar_id``, which wins ties against larger ids.
    """
    if not shortlists.num_rows:
        return _MATCH_SCHEMA.empty_table()
    ids = block["ids"][0].values.to_numpy()
    positions = shortlists["places"].combine_chunks()
    vectors = np.frombuffer(block["vectors"][0].as_py(), "<f8").reshape(len(ids), -1)
    thresholds = shortlists["bar"].fill_null(-np.inf).to_numpy()
    threshold_ids = shortlists["bar_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    candidate_lists = np.split(
        positions.flatten().to_numpy(), np.cumsum(positions.value_lengths())[:-1]
    )
    match_ids, match_scores = [], []
    for query, candidates, threshold, threshold_id in zip(
        _to_matrix(shortlists), candidate_lists, thresholds, threshold_ids
    ):
        # Use row-wise dot products instead of a matmul so that equal vectors get identical scores.
        scores = np.einsum("ij,j->i", vectors[candidates], query)
        passing = np.flatnonzero(
            (scores > threshold)
            | (scores == threshold) & (ids[candidates] <= threshold_id)
        )
        top_k = passing[np.argsort(-scores[passing], kind="stable")[:k]]
        match_ids.append(ids[candidates[top_k]])
        match_scores.append(scores[top_k])
    query_ids = np.repeat(shortlists["vec_id"].to_numpy(), list(map(len, match_ids)))
    return pa.table(
        [query_ids, *map(np.concatenate, (match_ids, match_scores))],
        schema=_MATCH_SCHEMA,
    )


def _build_shortlists(
    codes: DataFrame, queries: DataFrame, k: int, confidence: float
) -> DataFrame:
    """Return the vector positions to rerank, with one row per query and block that has candidates."""
    tile_keys = ["dimensions", "query_block", "tile"]
    query_cols = ["dimensions", *_QUERY_COLUMNS]
    schema = queries.select(*query_cols).schema.toNullable()
    schema = schema.add("places", ArrayType(IntegerType())).add("block", IntegerType())
    empty_table = to_arrow_schema(schema).empty_table()

    def shortlist_tile(blocks: pa.Table, tile_queries: pa.Table) -> pa.Table:
        chunks = [
            chunk.append_column("block", pa.repeat(row["block"][0], chunk.num_rows))
            for row in (blocks.slice(i, 1) for i in range(blocks.num_rows))
            for chunk in CodeBlock.of(row).shortlists(
                tile_queries.select(query_cols), k, confidence
            )
        ]
        conformed = (chunk.cast(empty_table.schema) for chunk in chunks)
        return pa.concat_tables([empty_table, *conformed]).combine_chunks()

    return (
        codes.groupBy(*tile_keys)
        .cogroup(queries.groupBy(*tile_keys))
        .applyInArrow(shortlist_tile, schema)
    )


def _rerank_shortlists(
    index: DataFrame, shortlists: DataFrame, k: int, query_rows: int
) -> DataFrame:
    """Rerank shortlists, replicating a block once per ``query_rows`` of them and skipping unused blocks."""
    block_keys = ["dimensions", "block"]
    by_block = shortlists.groupBy(*block_keys)
    salt_counts = materialize_and_maybe_broadcast(
        by_block.agg(ceil(count("*") / query_rows).alias("parts"))
    )
    vectors = index.select(*block_keys, "ids", "vectors").join(salt_counts, block_keys)
    vectors = vectors.withColumn("part", _explode_range(col("parts") - 1))
    salted = shortlists.join(salt_counts, block_keys).withColumn(
        "part", pmod(xxhash64("vec_id"), "parts")
    )
    cogrouped = vectors.groupBy(*block_keys, "part").cogroup(
        salted.groupBy(*block_keys, "part")
    )
    return cogrouped.applyInArrow(
        lambda block, candidates: rerank(block, candidates, k),
        from_arrow_schema(_MATCH_SCHEMA),
    )


def _assign_blocks(vectors: DataFrame, block_rows: int, block_col: str) -> DataFrame:
    """Drop invalid vectors, add ``dimensions``, and hash each dimensionality's rows into blocks."""
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(
        embedding, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_vectors = vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    ).select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimensions")
    )
    rows_per_block = least(lit(block_rows), ceil(_VALUES_PER_BLOCK / col("dimensions")))
    block_counts = valid_vectors.groupBy("dimensions").agg(
        ceil(count("*") / rows_per_block).alias("blocks")
    )
    block_id = pmod(xxhash64("vec_id"), col("blocks")).cast("int")
    return (
        valid_vectors.join(materialize_and_maybe_broadcast(block_counts), "dimensions")
        .withColumn(block_col, block_id)
        .drop("blocks")
    )


def _iter_waves(num_blocks: int) -> Iterator[range]:
    """Yield consecutive block ranges that grow geometrically, starting with a single block."""
    wave = range(1)
    while wave.start < num_blocks:
        yield wave
        wave = range(wave.stop, min(_WAVE_GROWTH * wave.stop, num_blocks))


def _tile_index(block: Column, wave: range) -> Column:
    blocks_per_tile = min(max(1, len(wave) // _TILES_PER_WAVE), _MAX_BLOCKS_PER_TILE)
    return floor((block - wave.start) / blocks_per_tile).cast("int")


def _explode_range(last: Column) -> Column:
    """Explode into one row per integer from 0 to ``last``, inclusive."""
    return explode(sequence(lit(0), last))


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().cast(pa.float64(), safe=False)
    return values.to_numpy().reshape(rows.num_rows, -1)


def _random_rotation(dimensions: int, num_bits: int, seed: int) -> np.ndarray:
    """Return a uniformly random map into ``num_bits`` dimensions that preserves norms and angles."""
    # RandomState's stream is frozen, so a stored index stays valid across NumPy upgrades.
    q, r = np.linalg.qr(
        np.random.RandomState(seed).standard_normal((num_bits, dimensions))
    )
    return (q * np.sign(np.diag(r))).T
