"""Test sampling, A/A runs and the bootstrap against sampling theory and NumPy references."""

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from feedpulse.execution import literal_table
from feedpulse.operators import bootstrap, sampling
from feedpulse.plans import experiments, experiments_sql, studies
from tests.compare import assert_tables_equal, run_sql, to_pandas


def make_users_df(spark, *arms):
    rows = [
        (arm, user, float(ctr))
        for arm, ctrs in enumerate(arms)
        for user, ctr in enumerate(ctrs)
    ]
    return literal_table(spark, rows, "exp_group int, user_id bigint, ctr double")


def aa_tests(users_df, runs, seed=1, sample_size=None):
    ctr_counts_df = sampling.count_units_by_ctr(users_df)
    return sampling.run_aa_tests(
        ctr_counts_df,
        sampling.build_arm_pair(ctr_counts_df, 0, 1, sample_size),
        seed,
        runs,
    )


def test_samples_are_exact_size_uniform_and_reproducible(spark):
    users_df = make_users_df(spark, range(20_000), range(100), range(2))
    sample = to_pandas(sampling.sample_arms(users_df, seed=1))
    assert sample.groupby("exp_group").user_id.nunique().to_dict() == {0: 500, 1: 33}
    assert len(sample) == 533
    assert abs(len(sample.query("exp_group == 0 and user_id < 10000")) - 250) < 45
    assert sample.equals(
        to_pandas(sampling.sample_arms(users_df.repartition(3), seed=1))
    )
    assert not sample.equals(to_pandas(sampling.sample_arms(users_df, seed=2)))


def test_sample_size_larger_than_arm_raises(spark, sample_dir):
    assert studies.arm_sample_exact(spark, sample_dir, sample_size=4).count() == 5 * 4
    with pytest.raises(ValueError, match="cannot draw 5000 users from arm"):
        studies.arm_sample_exact(spark, sample_dir, sample_size=5000)
    with pytest.raises(ValueError, match="cannot draw 5000 users from each arm"):
        studies.aa_split_check(spark, sample_dir, sample_size=5000)


def test_undersized_sample_raises(spark, monkeypatch):
    monkeypatch.setattr(sampling, "uniform", lambda *keys: lit(0.9))
    with pytest.raises(RuntimeError, match="drew only 0 of 5 users"):
        sampling.sample_arms(make_users_df(spark, range(1000)), seed=1, size=5)


def test_pairing_too_many_arms_raises(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_PAIRED_ARMS", 2)
    with pytest.raises(ValueError, match="3 arms are too many"):
        sampling.build_all_arm_pairs(
            sampling.count_units_by_ctr(make_users_df(spark, *[range(2)] * 3))
        )


@pytest.mark.parametrize("values_per_block", [250_000, 10])
def test_sample_mean_variance_matches_sampling_without_replacement(
    spark, monkeypatch, values_per_block
):
    monkeypatch.setattr(sampling, "_VALUES_PER_BLOCK", values_per_block)
    rng, runs = np.random.default_rng(2), 4100
    arms = [rng.exponential(0.2, size).round(2) for size in (150, 240)]
    results = to_pandas(aa_tests(make_users_df(spark, *arms), runs))

    assert results.run.tolist() == list(range(1, runs + 1)) and set(
        results.sample_size
    ) == {50}
    for side, ctrs in zip("ab", arms):
        variance = ctrs.var(ddof=1) / 50 * (1 - 50 / len(ctrs))
        means = results[f"mean_{side}"]
        assert abs(means.mean() - ctrs.mean()) < 4 * np.sqrt(variance / runs)
        assert means.var() == pytest.approx(variance, rel=4 * np.sqrt(2 / runs))
        assert results[f"var_{side}"].mean() == pytest.approx(
            ctrs.var(ddof=1), rel=0.03
        )
    assert abs(results.mean_a.corr(results.mean_b)) < 4 / np.sqrt(runs)


def test_full_sample_matches_arm_mean_and_variance(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_VALUES_PER_BLOCK", 2)
    ctrs = np.array([0.0, 0.0, 0.1, 0.25, 0.25, 0.5, 2.0])
    results = to_pandas(
        aa_tests(make_users_df(spark, ctrs, [0.1] * 7), runs=20, sample_size=7)
    )
    assert results.mean_a.to_numpy() == pytest.approx(ctrs.mean())
    assert results.var_a.to_numpy() == pytest.approx(ctrs.var(ddof=1))
    assert (results.var_b == 0).all()


def test_rejection_rate_is_alpha_for_equal_arms_and_high_for_shifted_arms(spark):
    ctrs = np.random.default_rng(4).beta(4, 16, 30_000)
    ctr_counts_df = sampling.count_units_by_ctr(
        make_users_df(spark, ctrs, ctrs, ctrs + 0.05, [0.3])
    )
    pairs = sampling.build_all_arm_pairs(ctr_counts_df)
    rates_df = sampling.compute_rejection_rates(
        pairs, sampling.run_aa_tests(ctr_counts_df, pairs, 1, 4000), 4000
    )
    rates_by_pair = {row[:2]: row.rejected_pct for row in rates_df.collect()}
    assert rates_by_pair == {
        (0, 1): pytest.approx(5, abs=1.3),
        (0, 2): 100,
        (1, 2): 100,
    }


def test_aa_runs_depend_on_seed_but_not_row_order(spark):
    users_df = make_users_df(spark, np.arange(30) / 7, np.arange(40) / 9)
    baseline = to_pandas(aa_tests(users_df, runs=50))
    assert baseline.equals(
        to_pandas(aa_tests(users_df.orderBy(desc("user_id")), runs=50))
    )
    assert not baseline.equals(to_pandas(aa_tests(users_df, runs=50, seed=2)))


def test_aa_jobs_produce_consistent_results(spark, sample_dir, outputs):
    summary = studies.aa_split_check(
        spark, sample_dir, runs=1000, output_dir=str(outputs)
    ).first()
    p_values = to_pandas(studies.aa_pvalues(spark, sample_dir, runs=1000)).p_value
    assert summary.sample_size == min(summary.units_a, summary.units_b) // 3
    assert summary.rejected == (p_values <= 0.05).sum()
    histogram = to_pandas(spark.read.parquet(str(outputs / "aa_p_value_histogram")))
    assert histogram.tests.tolist() == np.histogram(p_values, 20, (0, 1))[0].tolist()
    rates_df = studies.aa_all_arm_pairs(spark, sample_dir, runs=1000)
    rows_by_pair = {row[:2]: row for row in rates_df.collect()}
    assert (
        len(rows_by_pair) == 10
        and rows_by_pair[2, 3].rejected_pct == summary.rejected_pct
    )


def test_aa_check_on_empty_arms_has_no_rejections(spark, silent_dir):
    assert studies.aa_split_check(spark, silent_dir).collect() == [
        (0, 0, 2, 10_000, 0, 0.0)
    ]


def test_replicate_totals_have_poisson_moments(spark, odd_dir):
    units = run_sql(experiments_sql.EXPERIMENT_UNITS, odd_dir).to_pandas()
    replicates = to_pandas(experiments.poisson_bootstrap_replicates(spark, odd_dir))
    replicates_by_arm = replicates.groupby(["experiment", "exp_group"])
    units_by_arm = units.groupby(["experiment", "exp_group"])
    assert replicates_by_arm.groups.keys() == units_by_arm.groups.keys()
    for key, arm_units in units_by_arm:
        arm_replicates = replicates_by_arm.get_group(key)
        assert arm_replicates.replicate.tolist() == list(range(1, 2001))
        for metric in ("likes", "views"):
            variance = np.square(arm_units[metric]).sum()
            totals = arm_replicates[f"weighted_{metric}"]
            assert abs(totals.mean() - arm_units[metric].sum()) <= 4 * np.sqrt(
                variance / 2000
            )
            assert totals.var() == pytest.approx(variance, rel=0.15)


def test_bootstrap_interval_matches_per_user_weights_and_is_reproducible(spark):
    rng = np.random.default_rng(6)
    views = rng.poisson(4, (2, 600))
    likes = rng.binomial(views, [[0.2], [0.3]])
    rows = [
        ("trial", arm, arm == 0, int(like_count), int(view_count))
        for arm in (0, 1)
        for like_count, view_count in zip(likes[arm], views[arm])
    ]
    schema = (
        "experiment string, exp_group int, is_a boolean, likes bigint, views bigint"
    )
    units_df = literal_table(spark, rows, schema)
    replicates_df = bootstrap.draw_poisson_replicates(units_df, seed=1)
    result = bootstrap.compare_arms(units_df, replicates_df).first()

    weights = rng.poisson(1, (10_000, 2, 600))
    ctrs = (weights * likes).sum(axis=2) / (weights * views).sum(axis=2)
    diffs = ctrs[:, 0] - ctrs[:, 1]
    assert (diffs < result.diff_low).mean() == pytest.approx(0.025, abs=0.015)
    assert (diffs < result.diff_high).mean() == pytest.approx(0.975, abs=0.015)
    assert result.replicate_t == pytest.approx(
        diffs.mean() / diffs.std() * np.sqrt(2000), rel=0.1
    )
    assert result.significant
    assert_tables_equal(
        bootstrap.draw_poisson_replicates(units_df.repartition(3), seed=1),
        replicates_df,
    )


def test_only_experiments_with_views_in_both_arms_are_compared(spark, sample_dir):
    arms = (
        run_sql(experiments_sql.ARM_SUMMARY, sample_dir)
        .to_pandas()
        .groupby("experiment")
    )
    expected_diffs = (arms.pooled_ctr.max() - arms.pooled_ctr.min())[
        arms.views.min() > 0
    ]
    results = to_pandas(experiments.bootstrap_ctr_comparison(spark, sample_dir))
    assert results.experiment.tolist() == expected_diffs.index.tolist()
    assert results.ctr_diff.abs().to_numpy() == pytest.approx(expected_diffs.to_numpy())
    assert results.ctr_diff.between(results.diff_low, results.diff_high).all()
