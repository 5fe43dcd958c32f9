"""Tests for substring deduplication against a brute-force index of every word n-gram."""

from hashlib import sha256

import pytest

from feedpulse.llm import jobs
from feedpulse.llm.shards import read_shard, build_ordered_shards
from feedpulse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_overlapping_texts,
    sorted_rows,
    read_documents,
    split_words,
)


def brute_force_dedup(rows, ngram_size):
    first_doc_ids, results = {}, []
    for doc_id, text in normalize_rows(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + ngram_size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + ngram_size))
        remaining = [word for i, word in enumerate(words) if i not in removed]
        results.append((doc_id, len(words), len(removed), remaining))
    return sorted(results)


@pytest.mark.parametrize(
    ("symbols", "min_words", "block_words", "shard_bytes"),
    [(500, 13, 64, 2**20), (500, 13, 5, 1500), (3, 6, 1, 800), (200, 1, 7, 2000)],
)
def test_removes_exactly_the_words_in_repeated_ngrams(
    spark, symbols, min_words, block_words, shard_bytes
):
    rows = generate_overlapping_texts(symbols, 150, symbols, " ")
    docs = make_documents_df(spark, rows)
    result = remove_repeated_passages(
        docs, min_words, block_words, shard_bytes
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )
    assert actual == brute_force_dedup(rows, min_words)

    words = {doc_id: split_words(text) for doc_id, text in rows}
    spans = [(row.doc_id, *span) for row in result for span in row.spans]
    assert len(spans) > 50
    for doc_id, start, length, source_id, source_start in spans:
        assert source_id < doc_id
        assert (
            words[doc_id][start:][:length] == words[source_id][source_start:][:length]
        )


def test_finds_ngram_spanning_a_factor_boundary(spark):
    rows = [(1, "a b c d"), (2, "c d e"), (3, "x\ta b c  d e\ny"), (4, "p q r p q r")]
    result = remove_repeated_passages(make_documents_df(spark, rows), min_words=3)
    assert sorted_rows(result, "doc_id", "text", "spans")[2:] == [
        (3, "x\ty", [(1, 4, 1, 0), (5, 1, 2, 2)]),
        (4, "p q r p q r", []),
    ]


def test_handles_edge_case_rows_and_widely_shared_passage(spark):
    rows = EDGE_CASE_ROWS + [(i, f"only{i} we all say this too") for i in range(300)]
    rows.append((2000, EDGE_CASE_ROWS[9][1] + " and more"))
    result = remove_repeated_passages(
        make_documents_df(spark, rows), 3, shard_bytes=3000
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )
    assert actual == brute_force_dedup(rows, 3)
    assert [row.spans for row in result if row.doc_id == 2000] == [
        [(0, 84_000, 1004, 0)]
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_corpus_without_ngrams_is_unchanged(spark, rows):
    result = remove_repeated_passages(make_documents_df(spark, rows))
    assert sorted_rows(result, "doc_id", "text") == normalize_rows(rows)


def test_shards_are_ordered_and_balanced_regardless_of_partition_count(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "60")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i**3, "x" * 200) for i in range(2000)]
    chunks, num_shards = build_ordered_shards(
        make_documents_df(spark, rows), shard_bytes=20_000
    )
    chunks = chunks.toArrow()
    shard_ids = chunks["shard"].to_numpy()
    shards = [
        read_shard(chunks.filter(shard_ids == shard_id))
        for shard_id in sorted(set(shard_ids))
    ]
    assert [doc_id.as_py() for shard in shards for doc_id in shard["doc_id"]] == sorted(
        dict(rows)
    )
    assert 15 <= num_shards <= 30 and max(map(len, shards)) < 200


def test_job_hashes_deduplicated_text_of_every_document(spark, sample_dir):
    expected = [
        (*counts, sha256(" ".join(remaining).encode()).hexdigest())
        for *counts, remaining in brute_force_dedup(read_documents(sample_dir), 13)
    ]
    result = jobs.repeated_passages(spark, sample_dir)
    assert (
        sorted_rows(result, "doc_id", "n_words", "n_removed", "kept_sha256") == expected
    )
