"""Tests for periodic run detection against a brute-force search of all periods and positions."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.llm import jobs
from feedpulse.llm.maximal_pairs import find_runs
from feedpulse.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from feedpulse.llm.suffixes import build_suffix_and_lcp_arrays
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    read_documents,
    split_words,
)


def brute_force_runs(words, min_words=24, min_repeats=3) -> list[tuple[int, int, int]]:
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    smallest_period = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        starts, stops = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = stops - starts + period
        is_run = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            smallest_period.setdefault(span, period)
    runs = [(*span, period) for span, period in smallest_period.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def kept_words(words, runs) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def assert_matches_brute_force(result, rows, *limits):
    expected = []
    for doc_id, text in normalize_rows(rows):
        words = split_words(text)
        runs = brute_force_runs(words, *limits)
        remaining = kept_words(words, runs)
        expected.append(
            (doc_id, remaining, len(words), len(words) - len(remaining), runs)
        )
    actual = [
        (
            row.doc_id,
            split_words(row.text),
            row.n_words,
            row.n_removed,
            list(map(tuple, row.runs)),
        )
        for row in result.collect()
    ]
    assert sorted(actual) == sorted(expected)


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate random words in nested repeats, where each final repetition may be truncated."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    body = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (body * 5)[: rng.randint(len(body), 5 * len(body))]


def closed(symbols) -> np.ndarray:
    return np.array([*symbols, -1], np.int64)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, min_lcp):
    text = [*symbols, -1]
    suffix_array, lcp = build_suffix_and_lcp_arrays(closed(symbols), min_lcp)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    for a, b, actual in zip(suffix_array, suffix_array[1:], lcp[1:]):
        length = next(
            i for i, pair in enumerate(zip(text[a:], text[b:])) if pair[0] != pair[1]
        )
        assert actual == (length if length >= min_lcp else 0)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=120), st.integers(1, 12), st.integers(2, 4))
def test_find_runs_matches_brute_force(symbols, min_words, min_repeats):
    actual = find_runs(closed(symbols), min_words, min_repeats)
    assert list(map(tuple, actual)) == brute_force_runs(symbols, min_words, min_repeats)


def test_finds_runs_at_every_scale_in_fibonacci_word():
    shorter, longer = [0], [0, 1]
    while len(longer) < 2500:
        shorter, longer = longer, longer + shorter
    runs = list(map(tuple, find_runs(closed(longer), 24, 3)))
    assert runs == brute_force_runs(longer)
    assert {period for *_, period in runs} >= {8, 13, 21, 34, 55, 89, 144, 233}


@pytest.mark.parametrize("limits", [(24, 3), (4, 2)])
def test_nested_repeats_and_edge_case_rows_match_brute_force(spark, limits):
    rng = random.Random(5)
    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(generate_nested_repeats(rng, 3)))
        for n in range(90)
    ]
    rows += [(doc_id, text and text[:20_000]) for doc_id, text in EDGE_CASE_ROWS]
    result = collapse_periodic_runs(make_documents_df(spark, rows), *limits)
    assert_matches_brute_force(result, rows, *limits)


def test_whitespace_is_preserved_and_runs_do_not_span_documents(spark):
    rows = [(1, "\tIntro:\n" + "buy  now\n" * 12 + "\nBye ")] + [
        (2, "ha " * 22 + "ha")
    ] * 2
    result = (
        collapse_periodic_runs(make_documents_df(spark, rows, 1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "\tIntro:\nbuy  now\n\nBye ",
        rows[1][1],
        rows[2][1],
    ]
    assert [list(map(tuple, row.runs)) for row in result] == [[(1, 24, 2)], [], []]


def test_long_documents_with_one_or_many_runs_are_fully_processed(spark):
    table_text = "".join(f"row{i} " + "0 " * 30 for i in range(6000))
    rows = [(1, "la " * 300_000), (2, table_text * 3)]
    single_run, multi_run = (
        collapse_periodic_runs(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert (single_run.text, list(map(tuple, single_run.runs))) == (
        "la ",
        [(0, 300_000, 1)],
    )
    assert len(multi_run.runs) == 3 * 6000 + 1 and tuple(multi_run.runs[0]) == (
        0,
        558_000,
        186_000,
    )
    assert multi_run.n_words - multi_run.n_removed == 2 * 6000


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    rows = [
        (1, "a b " * 12 + "x " + "c d e " * 13 + "y " + "f g " * 13),
        (2, "no run here"),
    ]
    runs = collapse_periodic_runs(make_documents_df(spark, rows)).orderBy("doc_id")
    first, second = (row[0] for row in runs.select(most_repeated_run("runs")).collect())
    assert (tuple(first), second) == ((25, 39, 3), None)


def test_accepts_empty_input_and_rejects_min_repeats_below_two(spark):
    assert collapse_periodic_runs(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two periods"):
        collapse_periodic_runs(make_documents_df(spark, []), min_repeats=1)


def test_job_matches_brute_force_without_shuffle(spark, small_dir):
    result = jobs.periodic_runs(spark, small_dir)
    assert_matches_brute_force(result, read_documents(small_dir))
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
