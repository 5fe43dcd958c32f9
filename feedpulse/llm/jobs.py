"""Corpus jobs. Each job applies one operator to a full table and returns per-row results.

The data directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from feedpulse.execution import materialize, resolve_output_dir
from feedpulse.llm import decontamination, mixing, neighbours, packing, quality, warc
from feedpulse.llm.captures import assemble_captures, resolve_revisits
from feedpulse.llm.exact_dedup import exact_duplicate_groups
from feedpulse.llm.frames import limit_arrow_batch_size
from feedpulse.llm.hard_negatives import mine_hard_negatives
from feedpulse.llm.line_dedup import remove_repeated_lines
from feedpulse.llm.periodic_runs import collapse_periodic_runs
from feedpulse.llm.simhash import near_duplicate_groups
from feedpulse.llm.substring_dedup import remove_repeated_passages
from feedpulse.llm.token_files import read_token_files, write_token_files
from feedpulse.llm.tokens import default_tokenizer_file
from feedpulse.sources.tables import table_path

__all__ = [
    "quality_scores",
    "exact_duplicates",
    "near_duplicates",
    "repeated_passages",
    "repeated_lines",
    "periodic_runs",
    "benchmark_contamination",
    "decontaminated_documents",
    "leaked_items",
    "source_mix",
    "packed_pieces",
    "token_file_inventory",
    "archived_pages",
    "nearest_neighbours",
    "hard_negatives",
]

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
BLOCK_DOCS = 8
TEMPERATURE = 2.0


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from the data directory without enforcing a schema."""
    if table in ("documents", "pages"):
        limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% holdout excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's quality from 0 to 1 and predict its label.

    Labels of ``held_out`` rows are excluded from training, so those rows can be used to evaluate
    the model.
    """
    features = materialize(quality.extract_features(read_corpus_table(spark, data_dir)))
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    score = quality.fit_quality_model(features, train_labels).score("statistics")
    scored = features.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id of the copy to keep."""
    groups = exact_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 13
) -> DataFrame:
    """List passages duplicated from earlier documents, with a digest of the remaining text.

    ``kept_sha256`` hashes the remaining words joined by single spaces, so whitespace differences
    do not affect it.
    """
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir), min_words
    )
    digest = words_sha256("text").alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "spans")


def repeated_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    min_lines: int = 3,
    min_words: int = 13,
    min_docs: int = 5,
) -> DataFrame:
    """Return each document with duplicate runs of lines removed, keeping first occurrences."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir), min_lines, min_words, min_docs
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, *, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """List each document's periodic runs and collapse each run to its first period."""
    return collapse_periodic_runs(
        read_corpus_table(spark, data_dir), min_words, min_repeats
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window_words: int = 10
) -> DataFrame:
    """Report each document's overlap with benchmark items, including the matching word spans.

    ``items_sha256`` hashes the item ids, sorted as strings and joined by commas, so documents
    contaminated by the same items have the same digest.
    """
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    joined_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, items, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(joined_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def decontaminated_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    window_words: int = 10,
    max_share: float = 0.5,
) -> DataFrame:
    """Remove benchmark passages and drop documents whose contamination exceeds ``max_share``."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.decontaminate(docs, items, window_words, max_share)


def leaked_items(
    spark: SparkSession, data_dir: str, *, window_words: int = 10
) -> DataFrame:
    """Count the contaminated documents per benchmark item and identify the first one."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = decontamination.find_contamination(docs, items, window_words)
    return decontamination.count_leaks_per_item(items, contamination)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] | None = None,
    temperature: float = TEMPERATURE,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Assign each document a position so that every prefix of the mix matches the target weights.

    With ``weights``, the mix continues until a source is exhausted. Otherwise, target weights are
    derived from source sizes, with large sources downsampled according to ``temperature``.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source")
    if weights is None:
        return mixing.tempered_mix(docs, temperature, block_docs)
    return mixing.longest_mix(docs, weights, block_docs)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack document pieces into training sequences; return each piece's placement and checksum."""
    docs = read_corpus_table(spark, data_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_file or default_tokenizer_file(), capacity
    )
    return packing.pack_pieces(with_checksum(pieces).drop("token_ids"), capacity)


def token_file_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write documents as bit-packed token files under ``tokens`` and list the records read back."""
    docs = read_corpus_table(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(docs, path, tokenizer_file or default_tokenizer_file())
    return with_checksum(read_token_files(spark, path)).drop("token_ids")


def archived_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files under ``warc`` and list the captures read back."""
    path = f"{resolve_output_dir(spark, output_dir)}/warc"
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    records = materialize(warc.read_warc(spark, path, payloads=False).drop("file"))
    return resolve_revisits(assemble_captures(records)).select(
        warc.page_id("metadata").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        warc.page_id("original.metadata").alias("refers_to"),
        "target_uri",
        "capture_id",
        col("requests.record_id").alias("request_ids"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k)


def hard_negatives(
    spark: SparkSession, data_dir: str, *, anchor_every: int = 50
) -> DataFrame:
    """Mine training triplets for labelled embeddings whose id is divisible by ``anchor_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(
        vectors, vectors.filter(col("vec_id") % anchor_every == 0)
    )


def words_sha256(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of the text's words joined by single spaces."""
    return sha2(trim(regexp_replace(text, r"\s{2,}|[\t-\r]", " ")), 256)


def with_checksum(rows: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of the ``token_ids`` column."""
    return rows.withColumn("ids_crc32", crc32("token_ids"))
