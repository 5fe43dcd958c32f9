"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedpulse.execution import literal_table

Rows = Sequence[tuple[int | None, str | None]]

LONG_TEXT = "\n".join(f"line {number} of a very long text" for number in range(12_000))

EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (-(2**63), "The Least id of all"),
    (-3, None),
    (-2, ""),
    (-1, " \t\n\x0b\x0c\r "),
    (1001, "word"),
    (1002, "ÄÖ naïve not split 語 🙂 \x00 end"),
    (1003, "a row that\ncomes twice\nover three lines"),
    (1003, "a row that\ncomes twice\nover three lines"),
    (1004, LONG_TEXT),
    (1005, "  a row that\r\n\ncomes twice\nover three lines\n"),
    (2**63 - 1, "the least ID of all"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt block bucket content count digest document fingerprint given group length mask offset "
    "piece position rank root row run score shard size slot start statistics text_hash turn"
).split()


def make_documents_df(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal ones."""
    df = literal_table(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def normalize_rows(rows: Rows) -> list[tuple[int, str]]:
    """Drop null ids and treat null text as empty, as the operators do, then sort by id."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)


def read_documents(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return normalize_rows(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_overlapping_texts(
    seed: int, num_docs: int, vocab_size: int, separator: str
) -> list[tuple[int, str]]:
    """Generate texts that mix random tokens with spans copied from earlier texts, with random ids."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(num_docs):
        tokens = []
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            tokens += source[start : start + rng.randint(1, 30)]
            tokens += [
                f"w{rng.randrange(vocab_size)}" for _ in range(rng.randint(0, 9))
            ]
        texts.append(tokens)
    doc_ids = rng.sample(range(1000), num_docs)
    return [
        (doc_id, separator.join(tokens)) for doc_id, tokens in zip(doc_ids, texts[1:])
    ]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def components_of(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
