"""Test line deduplication against a brute-force reference that indexes every run of lines."""

import pytest
from xxhash import xxh3_64_digest

from feedpulse.llm import jobs, line_dedup
from feedpulse.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_overlapping_texts,
    sorted_rows,
    read_documents,
    split_words,
)

COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def extract_line_windows(text, max_length):
    trimmed_lines = [line.strip(" \t\r\x0b\x0c") for line in text.split("\n")]
    nonblank_indices = [index for index, line in enumerate(trimmed_lines) if line]
    return nonblank_indices, [
        (
            start,
            tuple(
                trimmed_lines[index]
                for index in nonblank_indices[start : start + length]
            ),
        )
        for length in range(1, max_length + 1)
        for start in range(len(nonblank_indices) - length + 1)
    ]


def brute_force_dedup(rows, min_lines, min_words=13, min_docs=5):
    first_occurrences = {}
    doc_ids_by_run = {}
    results = []
    for doc_id, text in normalize_rows(rows):
        for _, run in extract_line_windows(text, min_lines)[1]:
            doc_ids_by_run.setdefault(run, set()).add(doc_id)
    for doc_id, text in normalize_rows(rows):
        lines = text.split("\n")
        nonblank_indices, runs = extract_line_windows(text, min_lines)
        duplicate_positions = set()
        for start, run in runs:
            if first_occurrences.setdefault(run, (doc_id, start)) < (
                doc_id,
                start,
            ) and (
                len(run) in (min_lines, len(nonblank_indices))
                or len(split_words(" ".join(run))) >= min_words
                or len(doc_ids_by_run[run]) >= min_docs
            ):
                duplicate_positions.update(range(start, start + len(run)))
        removed_indices = {nonblank_indices[pos] for pos in duplicate_positions}
        for pos in duplicate_positions & {pos - 1 for pos in duplicate_positions}:
            removed_indices.update(
                range(nonblank_indices[pos], nonblank_indices[pos + 1])
            )
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append(
            (doc_id, cleaned_text, len(nonblank_indices), len(duplicate_positions))
        )
    return results


@pytest.mark.parametrize(
    ("symbols", "min_lines"), [(400, 3), (3, 7), (60, 2), (900, 1)]
)
def test_removes_only_later_occurrences_of_repeated_runs(spark, symbols, min_lines):
    rows = generate_overlapping_texts(symbols, 120, symbols, "\n")
    result_df = remove_repeated_lines(make_documents_df(spark, rows), min_lines)
    assert sorted_rows(result_df, *COLUMNS) == brute_force_dedup(rows, min_lines)


@pytest.mark.parametrize(
    ("symbols", "limits"),
    [(400, (3, 999, 999)), (3, (7, 999, 999)), (60, (2, 999, 999)), (60, (5, 3, 40))],
)
def test_removes_long_runs_when_individual_lines_are_below_thresholds(
    spark, symbols, limits
):
    rows = generate_overlapping_texts(symbols, 120, symbols, "\n")
    result_df = remove_repeated_lines(make_documents_df(spark, rows), *limits)
    assert sorted_rows(result_df, *COLUMNS) == brute_force_dedup(rows, *limits)


def test_removes_duplicate_long_line_line_pair_footer_and_short_document(spark):
    long_line = " ".join(f"w{number}" for number in range(51))
    line_pair = "a b c d e f\ng h i j k l m"
    short_line = "1 2  3\t4 5 6 7 8 9 10 11 12"
    original_rows = [
        (1, f"{long_line}\n{line_pair}\nfooter\n{short_line}"),
        (2, "short\ntext"),
    ]
    duplicate_rows = [
        (3, f"x\n{long_line}"),
        (4, f"{line_pair}\ny"),
        (5, "short\ntext"),
        (6, f"z\n{short_line}"),
    ]
    footer_rows = [(number, f"own {number}\nfooter") for number in range(7, 11)]
    result_df = remove_repeated_lines(
        make_documents_df(spark, original_rows + duplicate_rows + footer_rows)
    )
    assert sorted_rows(result_df, "doc_id", "text") == [
        *original_rows,
        *[(3, "x"), (4, "y"), (5, ""), (6, f"z\n{short_line}")],
        *[(number, f"own {number}") for number in range(7, 11)],
    ]


def test_extends_match_in_both_directions_across_blank_lines(spark):
    rows = [
        (1, "a\nb\nc\nd\ne"),
        (2, "new\n\n a\nb\n\nc\r\nd\ne\n\nlast"),
        (3, "a\nb\nother\nd\ne"),
        (4, "x\ny\nx\ny\nx\ny"),
    ]
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert sorted_rows(result_df, "doc_id", "text", "runs") == [
        (1, "a\nb\nc\nd\ne", []),
        (2, "new\n\n\nlast", [(2, 7)]),
        (3, "a\nb\nother\nd\ne", []),
        (4, "x\ny", [(2, 5)]),
    ]


def test_handles_edge_case_rows_and_shared_footer(spark):
    rows = EDGE_CASE_ROWS + [
        (number, f"own {number}\nabout\nterms\nprivacy") for number in range(300)
    ]
    rows.append((2000, f"preface\n{LONG_TEXT}"))
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert sorted_rows(result_df, *COLUMNS) == brute_force_dedup(rows, 3)


@pytest.mark.parametrize("pad", [bytes.ljust, bytes.rjust])
def test_distinguishes_lines_with_partial_hash_collisions(spark, monkeypatch, pad):
    monkeypatch.setattr(
        line_dedup, "xxh3_128_digest", lambda line: pad(xxh3_64_digest(line), 16)
    )
    rows = generate_overlapping_texts(400, 120, 400, "\n")
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert sorted_rows(result_df, *COLUMNS) == brute_force_dedup(rows, 3)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(read_documents(sample_dir), 3)
    assert sorted_rows(jobs.repeated_lines(spark, sample_dir), *COLUMNS) == expected
    assert sum(n_removed for *_, n_removed in expected) > 100
