"""Tests for bin packing and for packed sequences containing every token exactly once."""

import zlib
from itertools import combinations, groupby, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.execution import literal_table
from feedpulse.llm import jobs
from feedpulse.llm.bins import best_fit_decreasing, improve_by_swaps
from feedpulse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from feedpulse.llm.tokens import TOKEN_ID_DTYPE, default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    sorted_rows,
    read_documents,
    with_conflicting_columns,
)
from tests.llm.test_tokens import ids_of


def expected_pieces(rows, capacity):
    expected = []
    for doc_id, text in normalize_rows(rows):
        ids = np.array(ids_of(text), TOKEN_ID_DTYPE)
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    return sorted(expected)


def get_bin_fills(packed, capacity):
    fills = []
    placements = sorted_rows(packed, "sequence_id", "offset", "length")
    for _, pieces in groupby(placements, lambda placement: placement[0]):
        fills.append(0)
        for _, offset, length in pieces:
            assert offset == fills[-1]
            fills[-1] += length
    assert max(fills) <= capacity
    return fills


def test_swaps_save_a_bin_over_best_fit():
    initial = best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)
    assert initial == [[5, 4], [4, 3, 2], [2]]
    assert sorted(map(sorted, improve_by_swaps(initial, 10))) == [[2, 3, 5], [2, 4, 4]]


def optimal_bin_count(lengths, capacity):
    """Return the optimal bin count by bitmask DP, minimizing (bins, last bin fill) per subset."""
    dp = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        previous = [
            (dp[subset ^ 1 << i], size)
            for i, size in enumerate(lengths)
            if subset >> i & 1
        ]
        same_bin = [
            (n, fill + size) for (n, fill), size in previous if fill + size <= capacity
        ]
        dp.append(min(same_bin + [(n + 1, size) for (n, _), size in previous]))
    return dp[-1][0]


def test_swaps_reduce_best_fit_optimality_gap():
    rng, gaps = np.random.default_rng(0), []
    for _ in range(200):
        lengths = rng.integers(15, 50, 10).tolist()
        initial = best_fit_decreasing(lengths, 100)
        optimum = optimal_bin_count(lengths, 100)
        gaps.append(
            (len(initial) - optimum, len(improve_by_swaps(initial, 100)) - optimum)
        )
    before, after = np.transpose(gaps)
    assert ((0 <= after) & (after <= before) & (after <= 1)).all()
    assert after.sum() <= before.sum() / 2 and before.sum() > 10


def test_swaps_improve_best_fit_worst_case():
    initial = best_fit_decreasing([51] * 60 + [27] * 60 + [26] * 60 + [23] * 120, 100)
    assert len(initial) == 110
    assert len(improve_by_swaps(initial, 100)) <= 100


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_swaps_preserve_items_and_reach_local_optimum(lengths):
    initial = best_fit_decreasing(lengths, 30)
    bins = improve_by_swaps(initial, 30)
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins) and len(bins) <= len(initial)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial
    )
    if len(bins) == -(-sum(lengths) // 30):
        return
    for target, source in permutations(bins, 2):
        for num_removed, num_added in [(0, 1), (1, 1), (1, 2), (2, 1)]:
            for removed in combinations(target, num_removed):
                for added in combinations(source, num_added):
                    assert (
                        not sum(source)
                        <= sum(target)
                        < sum(target) + sum(added) - sum(removed)
                        <= 30
                    )


def test_edge_case_rows_are_packed_losslessly_across_groups(spark):
    rows = EDGE_CASE_ROWS + [(i, " word" * (i % 150)) for i in range(400)]
    pieces = tokenize_and_split(
        make_documents_df(spark, rows), default_tokenizer_file(), 64
    )
    packed = pack_pieces(pieces, 64, pieces_per_task=700).checkpoint()
    assert sorted_rows(packed, *pieces.columns) == expected_pieces(rows, 64)
    fills = get_bin_fills(packed, 64)
    assert len(fills) <= 1.01 * sum(fills) / 64

    sequences = dict(
        assemble_sequences(packed).select("sequence_id", "token_ids").collect()
    )
    for row in packed.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
            == row.token_ids
        )


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    pieces = with_conflicting_columns(spark.range(500).toDF("doc_id"))
    pieces = pieces.withColumns(
        {"piece": pieces.doc_id * 0, "length": pieces.doc_id * 7 % 50 + 1}
    )
    single_partition, multi_partition = (
        pack_pieces(pieces.repartition(n), 50, 200) for n in (1, 5)
    )
    columns = ("doc_id", "sequence_id", "offset", "row", "group")
    assert sorted_rows(single_partition, *columns) == sorted_rows(
        multi_partition, *columns
    )


def test_sequences_follow_order_by_column(spark):
    rows = [(i, 0, i * 7 % 50 + 1, i * 77 % 600 or None) for i in range(600)]
    pieces = literal_table(
        spark, rows, "doc_id long, piece int, length long, rank long"
    )
    packed = (
        pack_pieces(pieces.repartition(4), 50, 200, order_by="rank")
        .fillna(0)
        .checkpoint()
    )
    placements = sorted_rows(packed, "sequence_id", "offset", "rank")
    assert [rank // 200 for *_, rank in placements] == [i // 200 for i in range(600)]
    first_ranks = [rank for _, offset, rank in placements if offset == 0]
    assert first_ranks == sorted(first_ranks)
    fills = get_bin_fills(packed, 50)
    assert len(fills) <= 1.01 * sum(fills) / 50


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    pieces = literal_table(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(pieces, 10)


def test_empty_input_returns_no_pieces(spark):
    pieces = tokenize_and_split(
        make_documents_df(spark, []), default_tokenizer_file(), 64
    )
    assert pack_pieces(pieces, 64).collect() == []


def test_job_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_dir):
    packed = jobs.packed_pieces(spark, sample_dir)
    pieces = expected_pieces(read_documents(sample_dir), 1024)
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert (
        sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    fills = get_bin_fills(packed, 1024)
    assert len(fills) <= 1.01 * sum(fills) / 1024
