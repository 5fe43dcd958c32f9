"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
)
from xxhash import xxh64_intdigest

from feedpulse.execution import broadcast_if_small, materialize, union_by_name
from feedpulse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_labels,
    star_edges,
)
from feedpulse.llm.frames import select_id_and_text, require_positive, salted_join

MAX_DISTANCE = 7

_SEED = 42
_SHINGLES_PER_CHUNK = 2**16
_BUCKET_KEY = ["mask", "masked"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Group documents transitively by a fingerprint Hamming distance of at most ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` (64 bits, as a signed long) and ``component_id`` (the
    smallest id in the group) for each row. Texts without words have fingerprint zero and are
    matched like any other. Rows with duplicate ids are grouped independently by their text. There
    are no false negatives: ``bucket_limit`` only controls when a bucket is split further.

    Null text is treated as empty and long text is not truncated. Rows with a null id are dropped,
    other columns are ignored, and empty input produces empty output.
    """
    require_positive(shingle_words=shingle_words)
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(select_id_and_text(docs).select("doc_id", fingerprint))
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    edges = _find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, max(bucket_limit, 2**max_distance)
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    with_components = salted_join(with_roots, component_ids, ["root"], "fingerprint")
    grouped = salted_join(fingerprinted, with_components, ["fingerprint"], "doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than
    ``shingle_words`` forms a single shingle, and a null text has no shingles.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        values = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(values, pa.int64())

    return fingerprints(text)


def covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build masks such that any two values within ``max_distance`` bits match under at least one.

    Each bit is assigned a non-zero binary vector of length ``max_distance + 1``, and the mask for a
    vector v selects the bits whose vector has an odd dot product with v. The differing bits have
    too few vectors to span the space, so some v is orthogonal to all of them. Every mask includes
    ``fixed_mask``, the bits already known to match, and about half of the remaining bits.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        fixed_mask | sum((u & v).bit_count() % 2 << bit for bit, u in bit_vectors)
        for v in vectors
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), ">u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return edges with the same connected components as all near-duplicate fingerprint pairs.

    Oversized buckets are rehashed with covering masks over the bits on which their members can
    still differ. Those bits run out, so every bucket eventually becomes small enough to search.
    """
    pending = fingerprints
    masks = lit(_to_signed_masks(covering_masks(max_distance)))
    edge_dfs = []
    while True:
        hashed = pending.select("fingerprint", explode(masks).alias("mask"))
        hashed = hashed.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = hashed.groupBy(*_BUCKET_KEY).count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > bucket_limit).drop("count")
        )
        if not (n_oversized := oversized.count()):
            return union_by_name(
                *edge_dfs, _compare_within_buckets(hashed, max_distance)
            )
        oversized = broadcast_if_small(oversized, n_oversized)
        edge_dfs.append(
            _compare_within_buckets(
                hashed.join(oversized, _BUCKET_KEY, "left_anti"), max_distance
            )
        )
        pending = materialize(
            hashed.join(oversized, _BUCKET_KEY, "left_semi").drop("masked").distinct()
        )
        masks = _refine_masks("mask", max_distance)


def _refine_masks(mask: Column | str, max_distance: int) -> Column:
    @arrow_udf("array<long>")
    def refine(masks: pa.Array) -> pa.Array:
        distinct = masks.view(pa.uint64()).dictionary_encode()
        families = (
            covering_masks(max_distance, mask)
            for mask in distinct.dictionary.to_pylist()
        )
        return pa.array(map(_to_signed_masks, families), pa.list_(pa.int64())).take(
            distinct.indices
        )

    return refine(mask)


def _to_signed_masks(masks: list[int]) -> np.ndarray:
    return np.unique(np.array(masks, np.uint64)).view(np.int64)


def _compare_within_buckets(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Compare each bucket's members pairwise and emit only the edges needed to connect matches."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            sizes = batch["members"].value_lengths()
            bits = members.to_numpy().view(np.uint64)
            bucket_end = np.repeat(np.cumsum(sizes), sizes)
            nodes, node_indices = np.unique(members, return_inverse=True)
            labels = np.arange(len(nodes))
            left = np.arange(len(bits))
            offset = 1
            while len(left := left[left + offset < bucket_end[left]]):
                matched = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
                ]
                labels = union_labels(
                    labels, node_indices[matched], node_indices[matched + offset]
                )
                offset += 1
            yield star_edges(nodes, labels)

    buckets = hashed.groupBy(*_BUCKET_KEY).agg(
        collect_set("fingerprint").alias("members")
    )
    return (
        buckets.filter(size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, EDGE_SCHEMA)
    )
