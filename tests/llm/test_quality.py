"""Tests for the quality classifier's discriminant scores and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest

from feedpulse.execution import literal_table
from feedpulse.llm import jobs
from feedpulse.llm.quality import fit_quality_model, extract_features
from feedpulse.llm.text_statistics import STATISTICS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    sorted_rows,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, quality int")
    )


def collect_scores(model, features):
    return sorted_rows(
        features.withColumn("score", model.score("statistics")), "doc_id", "score"
    )


def test_scores_match_posteriors_under_shrunk_covariances(spark):
    labels = np.arange(300) % 3 > 0
    points = np.random.default_rng(0).normal(size=(300, len(STATISTICS)))
    points[~labels] = 1.3 * points[~labels] + 0.2 * points[~labels, :1]
    rows = list(enumerate(points.tolist()))
    features = literal_table(
        spark, rows, "doc_id long, statistics array<double>"
    ).repartition(4)
    labels_df = make_labels_df(spark, list(enumerate(labels.astype(int).tolist())))
    model = fit_quality_model(features, labels_df, pooling=0.25, shrinkage=0.1)

    priors = np.array([101, 201]) / 302
    classes = [points[~labels], points[labels]]
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    pooled = np.average(covariances, axis=0, weights=priors)
    densities = []
    for prior, samples, covariance in zip(priors, classes, covariances):
        shrunk = 0.9 * (0.75 * covariance + 0.25 * pooled) + 0.1 * np.diag(
            points.var(axis=0)
        )
        centered = points - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(shrunk) * centered).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk))
        )
    scores = [score for _, score in collect_scores(model, features)]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_edge_case_rows_with_few_labels_get_valid_scores(spark):
    features = extract_features(make_documents_df(spark, EDGE_CASE_ROWS))
    labels = make_labels_df(
        spark, [(-2, 0), (1003, 1), (1003, 1), (1001, None), (None, 1), (77, 0)]
    )
    scores = collect_scores(fit_quality_model(features, labels), features)
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in normalize_rows(EDGE_CASE_ROWS)
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[-3] == dict(scores)[-2] < 0.01 < 0.99 < dict(scores)[1003]


@pytest.mark.parametrize(
    ("labels", "share"),
    [
        ([], 0.5),
        ([(1001, 1), (1002, 1)], 0.75),
        ([(1001, 0), (1001, 1), (1002, 7)], 0.5),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    features = extract_features(make_documents_df(spark, EDGE_CASE_ROWS))
    scores = collect_scores(
        fit_quality_model(features, make_labels_df(spark, labels)), features
    )
    assert [score for _, score in scores] == pytest.approx([share] * len(scores))


def test_empty_input_returns_no_scores(spark):
    features = extract_features(make_documents_df(spark, []))
    assert (
        collect_scores(
            fit_quality_model(features, make_labels_df(spark, [(1, 1)])), features
        )
        == []
    )


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    scored = jobs.quality_scores(spark, sample_dir).orderBy("doc_id").toPandas()
    held_out = scored[scored.held_out].merge(labels)
    assert len(scored) == 1000 and len(held_out) > 60
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95

    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored = jobs.quality_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    pd.testing.assert_frame_equal(rescored, scored)


def test_text_statistics_match_hand_computed_values(spark):
    # 25 bytes, 7 words and 2 lines. Five words are distinct, and "go" appears three times in a row.
    (row,) = extract_features(
        make_documents_df(spark, [(1, "Go, go go go\nnow 42 #OK!?")])
    ).collect()
    sizes = np.expm1(row.statistics[:3])
    ratios = np.sin(row.statistics[3:]) ** 2
    assert sizes == pytest.approx([7, 25 / 7, 3.5])
    assert ratios[:3] * 17 == pytest.approx([15, 2, 2])
    assert ratios[3:] * 25 == pytest.approx([3, 2, 1, 2, 1])
