"""Tests for binary quantization and nearest-neighbour search against exact inner products."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedpulse.execution import literal_table
from feedpulse.llm import jobs
from feedpulse.llm.neighbours import CodeBlock, build_index, rerank, search
from tests.llm.corpus import sorted_rows, with_conflicting_columns

COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_recall(results, vectors, query_ids, k):
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert [score for *_, score in results] == pytest.approx(
        [scores[q, v] for q, _, v, _ in results]
    )
    ground_truth = {
        (q, v) for q in query_ids for v in np.argsort(-scores[q], kind="stable")[:k]
    }
    return len(ground_truth & {(q, v) for q, _, v, _ in results}) / len(ground_truth)


def random_vectors(count, dimensions):
    rng = np.random.default_rng(count)
    return (rng.normal(size=(count, dimensions)) + 0.5) * rng.uniform(
        0.5, 3, (count, 1)
    )


def test_estimates_are_unbiased_and_within_error_bounds(spark):
    vectors = random_vectors(600, 48)
    block = CodeBlock.of(
        build_index(make_vectors_df(spark, list(enumerate(vectors.tolist())))).toArrow()
    )
    queries = random_vectors(100, 48)
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    z_scores = (block.estimates(queries).T - queries @ vectors.T) / block.errors
    assert block.codes.shape == (600, 256 // 8)
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.1
    assert (np.abs(z_scores) < 3).mean() > 0.99


def test_persisted_multi_block_index_has_high_recall(spark, tmp_path):
    vectors = random_vectors(3000, 40)
    df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    build_index(df, min_bits=64, block_rows=700).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    queries = df.filter("vec_id % 20 = 0")

    def measure_recall(confidence):
        results = sorted_rows(
            search(index, queries, 10, confidence, query_rows=60), *COLUMNS
        )
        return compute_recall(results, vectors, range(0, 3000, 20), 10)

    recall_with_bounds = measure_recall(3.0)
    assert recall_with_bounds >= 0.999 and recall_with_bounds > measure_recall(0.01)


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = random_vectors(400, 33)
    vectors[::3] = 10 * vectors[0]
    df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    results = search(build_index(df, block_rows=90), df.filter("vec_id = 6"), k=5)
    assert sorted_rows(results, "rank", "vec_id") == list(
        enumerate([0, 3, 9, 12, 15], 1)
    )


def test_block_prunes_candidates_by_per_query_threshold(spark):
    rows = list(
        enumerate([[1.0, 0.0], [2.0, 1.0], [2.0, 1.0], [2.0, 1.0], [3.0, -1.0]])
    )
    block = build_index(make_vectors_df(spark, rows)).toArrow()
    thresholds = {
        "vec_id": [10, 11, 12],
        "bar": [None, 2.0, 3.5],
        "bar_id": [None, 1, 99],
    }
    queries = pa.table({**thresholds, "embedding": [[1.0, 0.0]] * 3})
    (candidates,) = CodeBlock.of(block.drop_columns("vectors")).shortlists(
        queries, k=4, confidence=3.0
    )
    assert candidates["places"].to_pylist() == [[1, 2, 3, 4]] * 2
    results = rerank(block, candidates, k=4).to_pydict()
    assert results["query_id"] == [10, 10, 10, 10, 11, 11]
    assert results["vec_id"] == [4, 1, 2, 3, 4, 1]


def test_top_k_accumulates_across_blocks_smaller_than_k(spark):
    # Vectors of the other dimension span fewer blocks, so their search ends a few rounds earlier.
    vectors = random_vectors(120, 5)
    one_dim_rows = [(1000 + i, [i + 1.0]) for i in range(4)]
    df = make_vectors_df(spark, [*enumerate(vectors.tolist()), *one_dim_rows])
    results = search(
        build_index(df, block_rows=3), df.filter("vec_id % 20 = 0"), 15, 5.0
    )
    *five_dim_results, first, second, third = sorted_rows(results, *COLUMNS)
    assert compute_recall(five_dim_results, vectors, range(0, 120, 20), 15) == 1
    assert [first, second, third] == [
        (1000, rank, 1004 - rank, 5 - rank) for rank in (1, 2, 3)
    ]


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 5.0]),
        (2, [3.0, 5.0]),
        (3, [7.0]),
    ]
    df = make_vectors_df(spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid, 10)])
    results = search(build_index(df), df.filter("vec_id NOT IN (1, 2)"))
    assert sorted_rows(results, *COLUMNS) == [
        (0, 1, 2, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 1, -2.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        search(
            build_index(make_vectors_df(spark, [])),
            make_vectors_df(spark, [(1, [1.0])]),
        ).collect()
        == []
    )


def test_job_has_high_recall(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    results = sorted_rows(jobs.nearest_neighbours(spark, sample_dir), *COLUMNS)
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.99
