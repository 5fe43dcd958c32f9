"""Check significance tests against hand-computed values and brute-force results."""

from datetime import date

import numpy as np
import pytest

from feedpulse import execution
from feedpulse.execution import literal_table
from feedpulse.operators.experiment_plans import ArmPair
from feedpulse.operators.significance import mann_whitney_test, welch_test
from feedpulse.plans import experiments, experiments_sql, studies
from feedpulse.plans.common_sql import CTR, LOGS_CTE
from tests.builders import write_tables, unit_rows
from tests.compare import assert_matches_sql, run_sql

DAY = "2023-08-01"


@pytest.fixture
def two_arms(inputs):
    feed = unit_rows(1, [(1, 10), (2, 10), (3, 10), (4, 20), (0, 5)], DAY)
    feed += unit_rows(2, [(3, 10), (4, 10), (5, 10), (6, 20), (2, 5)], DAY)
    plan = ("trial", date.fromisoformat(DAY), date.fromisoformat(DAY), 1, 2, 1)
    return write_tables(inputs, feed_actions=feed, experiment_plans=[plan])


def make_samples_df(spark, **samples_by_test):
    rows = [
        (name, is_a, None if value is None else float(value))
        for name, arm_samples in samples_by_test.items()
        for is_a, values in zip((True, False), arm_samples)
        for value in values
    ]
    return literal_table(spark, rows, "test string, is_a boolean, value double")


def test_scorecard_methods_match_hand_computed_values(spark, two_arms):
    scores = {
        row.method: row[4:6]
        for row in experiments.ab_scorecard(spark, two_arms).collect()
    }
    assert scores["welch"] == pytest.approx((-3.478505, 0.009544), abs=1e-6)
    assert scores["mann_whitney"] == pytest.approx((1, 0.019244), abs=1e-6)
    assert scores["smoothed_welch"] == pytest.approx((-3.638891, 0.007468), abs=1e-6)
    assert scores["linearized_welch"] == pytest.approx((-3.616778, 0.006814), abs=1e-6)
    assert scores["bucket_mann_whitney"][1] < 0.05


def test_linearization_depends_on_control_arm(spark, two_arms, outputs):
    pairs = [ArmPair(1, 2, control_arm=1), ArmPair(2, 1, control_arm=2)]
    study_df = studies.ab_linearized_study(
        spark, two_arms, pairs=pairs, output_dir=str(outputs)
    )
    t_statistics = [row.linearized_t for row in sorted(study_df.collect())]
    assert t_statistics == pytest.approx([-3.616778, 3.142857], abs=1e-6)
    histograms_df = spark.read.parquet(str(outputs / "ab_linearized_histograms"))
    sizes = (
        histograms_df.groupBy("experiment", "metric", "exp_group")
        .sum("count")
        .collect()
    )
    assert [row[-1] for row in sizes] == [5] * 8
    with pytest.raises(ValueError, match="control"):
        ArmPair(1, 2, control_arm=3)


def test_ctr_study_reports_all_methods_and_writes_histograms(spark, two_arms, outputs):
    study = studies.ab_ctr_study(spark, two_arms, output_dir=str(outputs)).first()
    p_values = (study.welch_p, study.mann_whitney_p, study.smoothed_p)
    assert p_values == pytest.approx((0.009544, 0.019244, 0.007468), abs=1e-6)
    assert study.ctr_diff == pytest.approx(-10 / 55)
    assert study.diff_low < study.ctr_diff < study.diff_high < 0 and study.significant
    histograms_df = spark.read.parquet(str(outputs / "ab_ctr_histograms"))
    sizes = dict(histograms_df.groupBy("metric").sum("count").collect())
    assert sizes["ctr"] == sizes["smoothed_ctr"] == 10
    assert 2 <= sizes["bucket_ctr"] <= 10 and 3900 < sizes["bootstrap_ctr"] <= 4000


def test_ctr_study_p_values_match_reference_sql(spark, odd_dir):
    query = f"FROM ({experiments_sql.SCORECARD}) WHERE experiment = 'week'"
    expected = run_sql(query, odd_dir).to_pandas().set_index("method").p_value
    methods = ["welch", "mann_whitney", "bucket_mann_whitney", "smoothed_welch"]
    study = studies.ab_ctr_study(spark, odd_dir).first()
    assert study[:4] == pytest.approx(tuple(expected[methods]))


def test_ctr_study_returns_single_null_row_for_empty_arms(spark, two_arms):
    study_df = studies.ab_ctr_study(spark, two_arms, arm_a=7, arm_b=8)
    assert study_df.collect() == [(None,) * 7 + (False,)]


def test_rejects_plan_with_invalid_control_arm(spark, inputs):
    plan = ("astray", date(2023, 8, 1), date(2023, 8, 7), 1, 2, 3)
    with pytest.raises(ValueError, match="'astray' needs"):
        experiments.welch_ctr_test(spark, write_tables(inputs, experiment_plans=[plan]))


def test_u_statistic_matches_brute_force_pair_count(spark):
    rng = np.random.default_rng(3)
    samples = {
        "ties": rng.integers(-3, 4, (2, 300)),
        "one range": 0.2 + rng.integers(0, 50, (2, 200)) * 1e-9,
        "many ranges": rng.standard_cauchy((2, 400)) ** 5,
        "signed zeros": ([0.0, 1.0], [-0.0, -1.0]),
    }
    for row in mann_whitney_test(
        make_samples_df(spark, **samples), "value", ["test"]
    ).collect():
        diffs = np.subtract.outer(*samples[row.test])
        assert row.u == (diffs > 0).sum() + (diffs == 0).sum() / 2


def test_ctr_study_counts_every_user_in_a_cohort(spark, inputs, outputs):
    feed = unit_rows(1, [(1, 4)] * 3 + [(2, 4)], DAY) + unit_rows(2, [(2, 4)] * 2, DAY)
    data_dir = write_tables(inputs, feed_actions=feed)
    study = studies.ab_ctr_study(spark, data_dir, output_dir=str(outputs)).first()
    # U is 1 of 8 pairs, and two three-way ties give a variance of 3.6, so z is 2.5 / 1.897.
    assert study.mann_whitney_p == pytest.approx(0.18763, abs=1e-5)
    assert study.ctr_diff == pytest.approx(5 / 16 - 4 / 8)
    histograms_df = spark.read.parquet(str(outputs / "ab_ctr_histograms")).where(
        "metric = 'ctr'"
    )
    counts = sorted(histograms_df.select("exp_group", "bin", "count").collect())
    assert counts == [(1, 0, 3), (1, 49, 1), (2, 49, 2)]


def test_undefined_statistics_are_null(spark):
    samples_df = make_samples_df(
        spark,
        constant=([0.1] * 7, [0.1] * 3),
        lone=([1, None], [2, 3]),
        one_sided=([1, 2], []),
    )
    for row in welch_test(samples_df, "value", ["test"]).collect():
        assert (row.t, row.df, row.p_value) == (None, None, None)
    results = {
        row.test: row[1:]
        for row in mann_whitney_test(samples_df, "value", ["test"]).collect()
    }
    assert results["constant"] == (7, 3, 10.5, None, None)
    assert results["one_sided"] == (2, 0, None, None, None)


def test_mann_whitney_detects_bimodal_effect_that_welch_misses(spark):
    rng = np.random.default_rng(5)
    control = rng.normal(0.2, 0.02, 2000)
    treatment = np.concatenate(
        [rng.normal(0.15, 0.02, 1500), rng.normal(0.35, 0.02, 500)]
    )
    samples_df = make_samples_df(spark, humps=(control, treatment))
    assert welch_test(samples_df, "value", ["test"]).first().p_value > 0.05
    assert mann_whitney_test(samples_df, "value", ["test"]).first().p_value < 1e-50


def test_result_is_unchanged_when_plans_exceed_broadcast_limit(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result_df = experiments.linearized_likes_units(spark, small_dir)
        assert_matches_sql(result_df, experiments_sql.LINEARIZED_LIKES_UNITS, small_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir
):
    query = f"""
        WITH {LOGS_CTE} SELECT day, exp_group, list(ctr) AS ratios FROM (
            SELECT day, exp_group, user_id, {CTR} AS ctr FROM feed GROUP BY ALL
        ) WHERE exp_group IS NOT NULL AND user_id IS NOT NULL AND ctr IS NOT NULL GROUP BY ALL"""
    groups = run_sql(query, sample_dir).to_pylist()
    ratios_by_group = {
        (group["day"], group["exp_group"]): np.array(group["ratios"])
        for group in groups
    }
    rows = experiments.approx_ctr_quantiles(spark, sample_dir).collect()
    assert {row[:2]: row.units for row in rows} == {
        key: len(v) for key, v in ratios_by_group.items()
    }
    for row in rows:
        ratios = ratios_by_group[row[:2]]
        for percentile in (10, 25, 50, 75, 90):
            estimate = row[f"p{percentile}"]
            assert estimate in ratios
            assert 100 * (ratios < estimate).mean() <= percentile + 0.1
            assert 100 * (ratios <= estimate).mean() >= percentile - 0.1
