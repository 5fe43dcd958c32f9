"""Tests for SimHash fingerprints, covering masks and near-duplicate groups against brute force."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from feedpulse.execution import literal_table
from feedpulse.llm import jobs
from feedpulse.llm.components import EDGE_SCHEMA, connected_components
from feedpulse.llm.simhash import covering_masks, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    components_of,
    make_documents_df,
    normalize_rows,
    sorted_rows,
    read_documents,
    split_words,
)


def reference_fingerprint(text, size):
    words = split_words(text.encode().lower().decode())
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def brute_force_groups(rows, size=3, distance=3):
    nodes = [
        (doc_id, reference_fingerprint(text, size))
        for doc_id, text in normalize_rows(rows)
    ]
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (a[1] ^ b[1]).bit_count() <= distance
    ]
    roots = components_of(nodes, edges)
    return sorted((*node, roots[node][0]) for node in nodes)


def collect_unsigned_fingerprints(result):
    return sorted(
        (doc_id, bits % 2**64, group) for doc_id, bits, group in result.collect()
    )


def generate_near_duplicates(num_docs, num_words):
    rng, rows = random.Random(num_words), []
    for doc_id in range(num_docs):
        words = [f"w{i}" for i in range(num_words)]
        for position in rng.sample(range(num_words), rng.randint(0, 3)):
            words[position] = f"x{rng.randrange(10**6)}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_every_combination_of_differing_bits(distance):
    for fixed_bits in (0, covering_masks(3)[6]):
        masks = covering_masks(distance, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert len(masks) == 2 ** (distance + 1) - 1
        assert all(
            (mask ^ fixed_bits).bit_count() >= len(free_bits) // 2 for mask in masks
        )
        for differing_bits in map(sum, combinations(free_bits, distance)):
            assert not all(mask & differing_bits for mask in masks)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(3, 1024), (3, 12), (2, 1), (0, 1024)]
)
def test_dense_near_duplicates_match_brute_force(spark, distance, bucket_limit):
    rows = generate_near_duplicates(400, 200)
    result = near_duplicate_groups(
        make_documents_df(spark, rows), 3, distance, bucket_limit
    )
    expected = brute_force_groups(rows, 3, distance)
    assert collect_unsigned_fingerprints(result) == expected
    assert 1 < len({group for *_, group in expected}) < 350


def test_edge_case_rows_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [(7, "two Words"), (8, "TWO\twords"), (9, "a tie of four")]
    assert collect_unsigned_fingerprints(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == brute_force_groups(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(-5000, 5000), 500)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[201:400]),
    ]
    edges += [*zip(nodes[400::2], nodes[401::2]), (nodes[0], nodes[0]), edges[0]]
    result = connected_components(
        literal_table(spark, edges, EDGE_SCHEMA), edges_per_task=120
    )
    expected = {
        node: root for node, root in components_of(nodes, edges).items() if node != root
    }
    assert sorted_rows(result, "node", "root") == sorted(expected.items())


def test_job_assigns_every_document_to_a_group(spark, sample_dir):
    groups = brute_force_groups(read_documents(sample_dir))
    expected = [(doc_id, f"{bits:016x}", group) for doc_id, bits, group in groups]
    result = jobs.near_duplicates(spark, sample_dir)
    assert sorted_rows(result, "doc_id", "fingerprint", "component_id") == expected
