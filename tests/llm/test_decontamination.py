"""Test decontamination against brute-force n-gram matching. The benchmark items are synthetic."""

import hashlib
import re

import pyarrow.parquet as pq

from feedpulse.execution import literal_table
from feedpulse.llm import decontamination, jobs
from feedpulse.llm.decontamination import (
    decontaminate,
    drop_contaminated,
    find_contamination,
    count_leaks_per_item,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_overlapping_texts,
    sorted_rows,
    read_documents,
    with_conflicting_columns,
)

QUESTION = "Which planet has the longest day, and how long does that day last?"
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "?! ..."),
    (4, "WORD"),
    (5, "äö naïve"),
    (6, "ÄÖ NAïVE"),
    (7, "line 11999 of a very long text"),
    (7, "of a very long text, line 5 of a very long text"),
    (8, "comes twice"),
    (8, "comes twice"),
    (10, "comes_twice"),
    (None, "least id"),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        literal_table(spark, items, "item_id long, text string")
    )


def tokenize_words(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_matches(rows, items, window_words=10):
    """Yield each document's id, word count, matched word positions and matched item ids."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_words, 0) + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                words[start : start + window_words], set()
            ).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in normalize_rows(rows):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


def span_positions(spans):
    assert all(a.start + a.length < b.start for a, b in zip(spans, spans[1:]))
    return [
        pos for span in spans for pos in range(span.start, span.start + span.length)
    ]


def assert_matches_brute_force(spark, rows, items, window_words=10, **options):
    findings = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        window_words,
        **options,
    ).collect()
    assert all(row.n_hit == len(span_positions(row.spans)) for row in findings)
    actual = [
        (row.doc_id, row.n_words, span_positions(row.spans), row.item_ids)
        for row in findings
    ]
    assert sorted(actual) == sorted(brute_force_matches(rows, items, window_words))
    return findings


def test_overlapping_windows_of_all_lengths_match_brute_force(spark):
    rows = generate_overlapping_texts(3, 150, 40, ", ")
    items = rows[:4] + [
        (n, " ".join(rows[n][1].split()[: n % 7])) for n in range(20, 50)
    ]
    findings = assert_matches_brute_force(spark, rows, items, 6)
    assert 0 < sum(row.n_hit > 0 for row in findings) < len(rows)


def test_handles_edge_case_rows_and_items(spark):
    rows = [*EDGE_CASE_ROWS, (1001, "another text under the same id, word for word")]
    assert_matches_brute_force(spark, rows, EDGE_CASE_ITEMS)


def test_rejects_prefilter_false_positives_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", 0)
    rows = generate_overlapping_texts(4, 120, 30, " ")
    assert_matches_brute_force(spark, rows, [*rows[:9], (-1, "w3")], 5, max_set_rows=2)


def test_handles_empty_tables(spark):
    assert assert_matches_brute_force(spark, [], [(1, QUESTION)]) == []
    assert_matches_brute_force(spark, [(1, QUESTION), (2, None)], [])


def test_removes_only_contaminated_spans_or_documents(spark):
    rows = [
        (1, f"  - Quiz: {QUESTION.upper()}\n(Venus!) {QUESTION}"),
        (2, QUESTION),
        (2, "Which planet has the longest day, and how long?"),
        (3, None),
        (None, QUESTION),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "1 AS spans", "2 AS words")
    findings_df = find_contamination(docs_df, make_benchmark_df(spark, [(1, QUESTION)]))
    cleaned_df = remove_contaminated_spans(docs_df, findings_df)
    assert cleaned_df.columns == docs_df.columns
    actual = {(row.doc_id, row.text, row.spans) for row in cleaned_df.collect()}
    assert actual == {
        (1, "  - Quiz: Venus!) ", 1),
        (2, "", 1),
        (*rows[2], 1),
        (3, None, 1),
    }
    assert (
        sorted_rows(drop_contaminated(docs_df, findings_df), "doc_id", "text")
        == rows[2:4]
    )
    assert sorted_rows(drop_contaminated(docs_df, findings_df, 0.95), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_removes_matches_created_by_span_removal_or_drops_document(spark):
    clean_text = "and many more words that are all quite harmless"
    rows = [
        (1, f"red {clean_text} fox"),
        (2, f"red fox {clean_text}"),
        *[(3, f"red (red fox) fox {clean_text}")] * 2,
        (4, f"red red red fox fox fox {clean_text}"),
        (5, "a red fox"),
        (6, None),
        (None, clean_text),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(1, "Red fox.")])
    cleaned_df = decontaminate(docs_df, benchmark_df, max_cuts=2)
    assert cleaned_df.columns == docs_df.columns
    expected = [rows[0], (2, clean_text), (3, clean_text), (3, clean_text), (6, None)]
    assert sorted_rows(cleaned_df, "doc_id", "text") == expected
    assert decontaminate(make_documents_df(spark, []), benchmark_df).isEmpty()


def test_counts_leaking_documents_for_every_item(spark):
    benchmark_df = make_benchmark_df(spark, EDGE_CASE_ITEMS)
    matches = list(brute_force_matches(EDGE_CASE_ROWS, EDGE_CASE_ITEMS))
    expected = []
    for item_id in sorted({item_id for item_id, _ in EDGE_CASE_ITEMS} - {None}):
        leaking_doc_ids = [
            doc_id for doc_id, _, _, item_ids in matches if item_id in item_ids
        ]
        expected.append(
            (item_id, len(leaking_doc_ids), min(leaking_doc_ids, default=None))
        )
    report_df = count_leaks_per_item(
        benchmark_df,
        find_contamination(make_documents_df(spark, EDGE_CASE_ROWS), benchmark_df),
    )
    assert sorted_rows(report_df, "item_id", "n_documents", "doc_id") == expected


def test_job_matches_brute_force_without_python_workers(spark, sample_dir, monkeypatch):
    plans = []
    materialize = decontamination.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    result_df = materialize_spy(jobs.benchmark_contamination(spark, sample_dir))
    assert not any(re.search("Python|Arrow|Pandas", plan) for plan in plans)
    assert sum("documents.parquet" in plan for plan in plans) == 1

    table = pq.read_table(f"{sample_dir}/benchmark.parquet")
    items = list(zip(table["item_id"].to_pylist(), table["text"].to_pylist()))
    expected, rows = [], read_documents(sample_dir)
    for doc_id, n_words, hit_positions, matched_ids in brute_force_matches(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert sorted_rows(result_df, *result_df.columns[:6]) == expected
    assert any(row[-1] for row in expected)


def test_decontaminated_corpus_has_no_benchmark_matches(spark, sample_dir):
    cleaned_df = jobs.decontaminated_documents(spark, sample_dir)
    benchmark_df = jobs.read_corpus_table(spark, sample_dir, "benchmark")
    findings = find_contamination(cleaned_df, benchmark_df).collect()
    assert len(findings) > 900 and not any(row.n_hit for row in findings)
