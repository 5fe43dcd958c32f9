"""Tests for the cuckoo filter, the digest index built on it, and exact duplicate grouping."""

from hashlib import sha256
from itertools import count

import duckdb

from feedpulse.llm import jobs, jobs_sql
from feedpulse.llm.cuckoo import CuckooFilter
from feedpulse.llm.exact_dedup import DigestIndex, exact_duplicate_groups
from tests.builders import corrupt_files
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    sorted_rows,
)


def digest(text):
    return sha256(str(text).encode().lower()).digest()


def get_single_filter(index):
    (filter_bytes,) = index.filters.select("filter").first()
    return CuckooFilter.from_bytes(filter_bytes)


def test_filter_reaches_high_load_factor_before_insert_fails():
    cuckoo = CuckooFilter(256)
    num_inserted = next(number for number in count() if not cuckoo.add(digest(number)))
    assert 0.9 * 1024 < num_inserted <= 1024


def test_filter_resizes_and_deletes_with_few_false_positives():
    digests = [digest(number) for number in range(3000)]
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(digests, 1).to_bytes())
    assert cuckoo.cells == 1024
    assert sum(digest(-number) in cuckoo for number in range(1, 40_001)) < 15
    for key in digests[:1500]:
        cuckoo.remove(key)
    assert all(key in cuckoo for key in digests[1500:])
    assert sum(key in cuckoo for key in digests[:1500]) <= 2


def test_duplicate_groups_match_in_memory_grouping(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr("feedpulse.llm.exact_dedup._HELD_BYTES", 60)
    rows = EDGE_CASE_ROWS + [
        (n, "Hot" if n % 3 == 0 else f"Text {n % 400}") for n in range(900)
    ]
    rows += [(950, "hOT"), (951, "hot "), (952, "É"), (953, "é")]
    doc_ids_by_digest = {}
    for doc_id, text in normalize_rows(rows):
        doc_ids_by_digest.setdefault(digest(text), []).append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), key)
        for key, ids in doc_ids_by_digest.items()
        for doc_id in ids
    ]
    result_df = exact_duplicate_groups(make_documents_df(spark, rows), bucket_texts=300)
    assert sorted_rows(result_df, *result_df.columns) == sorted(expected)


def test_saved_index_supports_inserts_and_deletes(spark, tmp_path):
    def make_docs(numbers, id_offset=0):
        return make_documents_df(
            spark, [(id_offset + number, f"text {number}") for number in numbers]
        )

    DigestIndex.empty(spark, 2).insert(make_docs(range(100))).save(
        str(tmp_path / "first")
    )
    index = DigestIndex.load(spark, str(tmp_path / "first"))
    index = index.insert(make_docs(range(90, 600), 1000)).delete(
        make_docs([0, 95, 500, 777])
    )
    index = index.insert(make_docs([95], -100)).save(str(tmp_path / "second"))

    expected = {n: n if n < 90 else 1000 + n for n in range(1, 600) if n != 500} | {
        95: -5
    }
    assert dict(index.lookup(make_docs(range(800))).collect()) == expected
    duplicate_keep_ids = sorted_rows(index.entries.filter("copies = 2"), "keep_id")
    assert duplicate_keep_ids == [
        (1000 + number,) for number in range(90, 100) if number != 95
    ]


def test_false_positive_is_not_matched_or_deleted(spark):
    index = DigestIndex.empty(spark, 1).insert(
        make_documents_df(spark, [(n, str(n)) for n in range(50)])
    )
    cuckoo = get_single_filter(index)
    false_positive_df = make_documents_df(
        spark, [(99, next(str(n) for n in count(50) if digest(n) in cuckoo))]
    )
    assert index.lookup(false_positive_df).collect() == []
    assert (
        get_single_filter(index.delete(false_positive_df)).to_bytes()
        == cuckoo.to_bytes()
    )
    assert index.insert(false_positive_df).entries.count() == 51


def test_lookup_misses_read_only_filters(spark, tmp_path):
    known_df = make_documents_df(spark, [(n, f"known {n}") for n in range(60)])
    index = DigestIndex.empty(spark, 3).insert(known_df).save(str(tmp_path))
    corrupt_files(
        file
        for name in ("entries", "contents")
        for file in (tmp_path / name).glob("*.parquet")
    )
    assert (
        index.lookup(
            make_documents_df(spark, [(n, f"new {n}") for n in range(60)])
        ).collect()
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.EXACT_DUPLICATES).to_arrow_table()
    assert_tables_equal(jobs.exact_duplicates(spark, sample_dir), expected)
