"""Pipeline stages from raw documents to training sequences, and a runner that checkpoints them.

A stage takes the session, the previous stage's output and the data directory. All stages except
``pack_documents`` return a subset of their input rows with all columns preserved, regardless of
column names. In every stage, rows with a null ``doc_id`` are dropped, null text is treated as empty
but stays null, long text is not truncated, and empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from feedpulse.execution import materialize, resolve_output_dir, union_by_name
from feedpulse.llm import jobs, mixing, packing, quality
from feedpulse.llm.exact_dedup import exact_duplicate_groups
from feedpulse.llm.frames import limit_arrow_batch_size, with_stored_order
from feedpulse.llm.hash_sets import BloomPrefilter
from feedpulse.llm.simhash import near_duplicate_groups
from feedpulse.llm.text_statistics import text_statistics
from feedpulse.llm.tokens import default_tokenizer_file
from feedpulse.sinks.folders import Folder, VersionedFolder
from feedpulse.sources.files import list_files
from feedpulse.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the rows accepted by a quality classifier trained on the ``labels`` table.

    Each row is scored on its own text, so duplicate rows are kept or dropped together. If the
    labels lack either good or bad examples, no quality filter is applied and a warning is logged.
    """
    limit_arrow_batch_size(spark)
    labels = jobs.read_corpus_table(spark, data_dir, "labels").filter(
        ~jobs.is_held_out()
    )
    model = quality.fit_quality_model(quality.extract_features(docs), labels)
    docs = docs.filter(col("doc_id").isNotNull())
    if not model.tells_apart:
        _log.warning(
            "the labels lack good or bad documents, so none is dropped for its quality"
        )
        return docs
    # Recomputing the statistics is cheaper than shuffling the texts to join them to their scores.
    return docs.filter(model.score(text_statistics("text")) >= jobs.QUALITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Identical rows are kept once. If an id has several texts, the one that sorts first is kept.
    """
    limit_arrow_batch_size(spark)
    return _filter_and_deduplicate_by_id(
        docs, exact_duplicate_groups(docs), col("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Identical rows are kept once. If an id has several texts, the one that sorts first is kept.
    """
    limit_arrow_batch_size(spark)
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return _filter_and_deduplicate_by_id(
        docs, groups, col("doc_id") == col("component_id")
    )


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources by temperature sampling and return the selected rows in mix order.

    A null source is treated as its own source, and duplicate rows each get a position. The schedule
    is computed from ids and sources only, without the texts.
    """
    key = struct("doc_id", "source").alias("key")
    mixed = mixing.tempered_mix(
        docs.select("doc_id", "source"), jobs.TEMPERATURE, jobs.BLOCK_DOCS
    )
    positions = sort_array(collect_list("position")).alias("positions")
    positions_by_key = mixed.filter("selected").groupBy(key).agg(positions)
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64("document.text"))
    )
    rows = docs.select(key, struct("*").alias("document")).withColumn(
        "turn", row_number
    )
    positioned = rows.join(positions_by_key, "key").withColumn(
        "position", try_element_at("positions", "turn")
    )
    return positioned.dropna(subset="position").orderBy("position").select("document.*")


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning each piece with its token ids and sequence position.

    Sequences are numbered in the rows' storage order, which is the mix order. Duplicate rows
    produce duplicate pieces, and only the id and text columns are read.
    """
    limit_arrow_batch_size(spark)
    docs = with_stored_order(docs, "order")
    capacity = jobs.SEQUENCE_TOKENS
    pieces = packing.tokenize_and_split(
        docs, default_tokenizer_file(), capacity, keep=["order"]
    )
    return packing.pack_pieces(
        jobs.with_checksum(pieces), capacity, order_by="order"
    ).drop("order")


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet for the next stage to read.

    Each output records its lineage: the input files, the settings and the upstream output. On a
    rerun with the same ``output_dir``, a stage is skipped only if all three are unchanged.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = jobs.read_corpus_table(spark, data_dir)
    lineage = {
        "files": _fingerprint_inputs(spark, data_dir),
        "settings": _get_settings(),
        "after": None,
    }
    for stage_number, (name, stage) in enumerate(stages, 1):
        versions = VersionedFolder(spark, f"{base_dir}/{stage_number}_{name}")
        version = versions.latest()
        if version is None or versions.notes(version) != lineage:
            version = versions.publish(stage(spark, docs, data_dir))
            versions.annotate(version, lineage)
        docs = spark.read.parquet(version)
        lineage = {**lineage, "after": _hash_file_listing(spark, version)}
    return docs


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    table_paths = (table_path(data_dir, name) for name in ("documents", "labels"))
    return _hash_file_listing(
        spark, *(path for path in table_paths if Folder(spark, path).exists())
    )


def _hash_file_listing(spark: SparkSession, *locations: str) -> str:
    """Hash the paths, sizes and modification times of all files under ``locations``."""
    files = list_files(spark, *locations)
    return str(files.agg(F.sum(xxhash64("*").cast("decimal(38, 0)"))).first()[0])


def _get_settings() -> dict:
    names = ("QUALITY_THRESHOLD", "TEMPERATURE", "BLOCK_DOCS", "SEQUENCE_TOKENS")
    return {
        "tokenizer": default_tokenizer_file(),
        **{name: getattr(jobs, name) for name in names},
    }


def _filter_and_deduplicate_by_id(
    docs: DataFrame, groups: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return one document for each id that satisfies ``keep_condition`` in any row of ``groups``.

    ``groups`` has one row per document. Most ids are unique and kept, so their texts go straight
    from the scan to the output without a shuffle.
    """
    per_id = groups.groupBy("doc_id")
    per_id = per_id.agg(bool_or(keep_condition).alias("stays"), count("*").alias("n"))
    flagged_ids = materialize(per_id.filter("n > 1 OR NOT stays"))
    prefilter = BloomPrefilter(flagged_ids, "doc_id")
    rows = docs.filter(col("doc_id").isNotNull())
    rows = rows.select(col("doc_id").cast("long"), struct("*").alias("document"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("document.text")
    )
    candidates = prefilter.passing(rows).join(
        flagged_ids.filter("NOT stays"), "doc_id", "left_anti"
    )
    candidates = candidates.withColumn("turn", row_number).filter("turn = 1")
    return union_by_name(prefilter.others(rows), candidates).select("document.*")
