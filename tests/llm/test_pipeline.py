"""Tests for the five pipeline stages, individually and end to end."""

import pytest
from pyspark.sql.functions import concat, lit, raise_error, when

import corpus_pipeline
from feedpulse.execution import literal_table
from feedpulse.llm import jobs, quality, stages
from feedpulse.llm.mixing import tempered_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    read_documents,
)
from tests.llm.test_packing import get_bin_fills, expected_pieces
from tests.llm.test_simhash import brute_force_groups as near_copy_groups

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "token_ids")


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, inputs, outputs):
    docs = jobs.read_corpus_table(spark, sample_dir)
    edits = {"doc_id": docs.doc_id + 5000, "text": concat("text", lit(" postscript"))}
    docs = docs.union(docs.filter("n_chars > 10000").withColumns(edits))
    docs = docs.withColumn(
        "source", when(docs.doc_id % 3 == 0, "hot").otherwise(docs.source)
    )
    docs.write.parquet(str(inputs / "documents.parquet"))
    (inputs / "labels.parquet").symlink_to(f"{sample_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(inputs), output_dir=str(outputs))
    stage_dfs = [
        spark.read.parquet(str(path / "version=1"))
        for path in sorted(outputs.iterdir())[:4]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        sorted_rows(df, "doc_id", "text") for df in stage_dfs
    )

    predicted = dict(
        sorted_rows(jobs.quality_scores(spark, str(inputs)), "doc_id", "predicted")
    )
    assert filtered == [row for row in read_documents(str(inputs)) if predicted[row[0]]]
    assert exact_deduped == sorted(
        {text.encode().lower(): (doc_id, text) for doc_id, text in filtered}.values()
    )
    canonical_ids = {group for *_, group in near_copy_groups(exact_deduped)}
    assert near_deduped == [row for row in exact_deduped if row[0] in canonical_ids]
    assert {doc_id % 3 for doc_id, _ in set(near_deduped) - set(mixed)} == {0}
    assert (
        1000 > len(filtered) > len(exact_deduped) > len(near_deduped) > len(mixed) > 500
    )
    assert sorted_rows(packed, *PIECE_COLUMNS) == expected_pieces(mixed, 1024)
    fills = get_bin_fills(packed, 1024)
    assert len(fills) <= 1.01 * sum(fills) / 1024


def test_sequences_preserve_mix_order(spark, small_dir, outputs, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Each document fills over half a sequence, so no two are packed together.
    rows = [
        (i, " word" * (520 + i * 37 % 400), "aabc"[i % 4], "extra") for i in range(96)
    ]
    docs = literal_table(
        spark, rows, "doc_id long, text string, source string, order string"
    )
    stages.mix_documents(spark, docs, small_dir).write.option(
        "maxRecordsPerFile", 7
    ).parquet(str(outputs))
    packed = stages.pack_documents(spark, spark.read.parquet(str(outputs)), small_dir)
    mixed = tempered_mix(docs, jobs.TEMPERATURE, jobs.BLOCK_DOCS).filter("selected")
    scheduled_ids = [doc_id for _, doc_id in sorted_rows(mixed, "position", "doc_id")]
    assert [
        doc_id for _, doc_id in sorted_rows(packed, "sequence_id", "doc_id")
    ] == scheduled_ids


def test_rerun_resumes_after_last_completed_stage(spark, small_dir, outputs):
    def keep_even_ids(spark, docs, data_dir):
        return docs.filter("doc_id % 2 = 0")

    def failing_stage(spark, docs, data_dir):
        return docs.withColumn("text", raise_error("lost").cast("string"))

    with pytest.raises(Exception, match="lost"):
        stages.run_stages(
            spark, small_dir, [("a", keep_even_ids), ("b", failing_stage)], str(outputs)
        )
    resumed = stages.run_stages(
        spark, small_dir, [("a", failing_stage), ("b", keep_even_ids)], str(outputs)
    )
    assert resumed.count() == 100


def test_changed_input_or_settings_invalidate_cached_results(
    spark, inputs, outputs, monkeypatch
):
    def filter_by_threshold(spark, docs, data_dir):
        return docs.filter(docs.doc_id >= jobs.QUALITY_THRESHOLD)

    def append_and_run(name, *ids):
        new_docs = make_documents_df(spark, [(doc_id, "text") for doc_id in ids], 1)
        if ids:
            new_docs.write.mode("append").parquet(
                str(inputs / name / "documents.parquet")
            )
        steps = [("a", filter_by_threshold), ("b", lambda spark, docs, data_dir: docs)]
        result = stages.run_stages(spark, str(inputs / name), steps, str(outputs))
        return sorted(row.doc_id for row in result.collect())

    assert append_and_run("first", 1) == [1]
    assert append_and_run("second", 2) == [2]
    assert append_and_run("second", 3) == [2, 3]
    monkeypatch.setattr(jobs, "QUALITY_THRESHOLD", 3)
    assert append_and_run("second") == [3]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (
            stages.drop_exact_duplicates,
            [-2, -1, 1001, 1002, 1003, 1004, 1005, 2**63 - 1],
        ),
        (stages.drop_near_duplicates, [-(2**63), -3, 1001, 1002, 1003, 1004]),
        (stages.mix_documents, sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS[1:])),
    ],
)
def test_stages_preserve_schema_and_values_of_edge_case_rows(
    spark, small_dir, stage, kept
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", lit(None).cast("string")
    )
    result = stage(spark, docs, small_dir)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert sorted(row.doc_id for row in rows) == kept


def test_edge_case_rows_are_scored_and_packed(spark, small_dir):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    # None of these ids has a label, so nothing can be rejected.
    filtered = stages.drop_low_quality(spark, docs, small_dir)
    assert (
        filtered.dtypes == docs.dtypes and filtered.count() == len(EDGE_CASE_ROWS) - 1
    )
    assert sorted_rows(
        stages.pack_documents(spark, docs, small_dir), *PIECE_COLUMNS
    ) == expected_pieces(EDGE_CASE_ROWS, 1024)


def test_fitted_classifier_filters_edge_case_rows_by_text(spark, sample_dir):
    # Include a very long synthetic spam document twice.
    rows = [
        *read_documents(sample_dir),
        *EDGE_CASE_ROWS,
        *[(2000, "BUY NOW!!! " * 20_000)] * 2,
    ]
    filtered = stages.drop_low_quality(
        spark, make_documents_df(spark, rows), sample_dir
    )
    labels = jobs.read_corpus_table(spark, sample_dir, "labels").filter(
        ~jobs.is_held_out()
    )
    features = quality.extract_features(make_documents_df(spark, rows))
    score = quality.fit_quality_model(features, labels).score("statistics")
    accepted = sorted_rows(features.filter(score >= jobs.QUALITY_THRESHOLD), "doc_id")
    assert (
        sorted_rows(filtered, "doc_id") == accepted
        and filtered.first().score == "extra"
    )
    assert (2000,) not in accepted and ((-3,) in accepted) == ((-2,) in accepted)


def test_single_class_labels_drop_nothing_and_log_warning(spark, inputs, caplog):
    labels = spark.range(9).selectExpr("id AS doc_id", "0 AS quality")
    labels.write.parquet(str(inputs / "labels.parquet"))
    docs = make_documents_df(spark, [(n, f"text {n}") for n in range(20)])
    assert stages.drop_low_quality(spark, docs, str(inputs)).count() == 20
    assert "none is dropped" in caplog.text


def test_empty_input_returns_no_sequences(spark, small_dir, inputs):
    empty_df = jobs.read_corpus_table(spark, small_dir).limit(0)
    empty_df.write.parquet(str(inputs / "documents.parquet"))
    (inputs / "labels.parquet").symlink_to(f"{small_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, str(inputs)).collect() == []
