"""A/A checks of the user split and full A/B analyses for selected arms and date ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from feedpulse.execution import materialize, resolve_output_dir, union_by_name
from feedpulse.operators import bootstrap, histograms, sampling, scorecard, units
from feedpulse.operators.experiment_plans import ArmPair, ExperimentPlans
from feedpulse.periods import DateRange
from feedpulse.plans import defaults
from feedpulse.sinks.tables import store_result
from feedpulse.sources.tables import read_feed

__all__ = [
    "arm_sample_exact",
    "aa_pvalues",
    "aa_split_check",
    "aa_all_arm_pairs",
    "ab_ctr_study",
    "ab_linearized_study",
]


def arm_sample_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.AA_WEEK,
    sample_size: int | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Draw a reproducible, exact-size sample of users with views from each arm.

    The default size is a third of the arm, capped at 500. Fails if any arm has fewer users than
    the requested size.
    """
    users = units.get_users_with_ctr(days.select(read_feed(spark, data_dir)))
    return sampling.sample_arms(users, seed, sample_size)


def aa_pvalues(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.AA_WEEK,
    arm_a: int = 2,
    arm_b: int = 3,
    runs: int = sampling.RUNS,
    sample_size: int | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Run Welch's t-test on repeated subsamples of two untreated arms and return every result.

    The default sample size is a third of the smaller arm, clamped to between 2 and 500 users.
    """
    ctr_frequencies = _read_ctr_frequencies(
        spark, data_dir, days, col("exp_group").isin(arm_a, arm_b)
    )
    pair = sampling.build_arm_pair(ctr_frequencies, arm_a, arm_b, sample_size)
    return sampling.run_aa_tests(ctr_frequencies, pair, seed, runs).drop(
        *sampling.PAIR_KEYS
    )


def aa_split_check(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.AA_WEEK,
    arm_a: int = 2,
    arm_b: int = 3,
    runs: int = sampling.RUNS,
    sample_size: int | None = None,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the user split by measuring the A/A false-positive rate of two untreated arms.

    A rate well above 5% means that the arms differ before any treatment. Stores the p-value
    distribution in ``aa_p_value_histogram``.
    """
    ctr_frequencies = _read_ctr_frequencies(
        spark, data_dir, days, col("exp_group").isin(arm_a, arm_b)
    )
    pair = sampling.build_arm_pair(ctr_frequencies, arm_a, arm_b, sample_size)
    test_results = materialize(sampling.run_aa_tests(ctr_frequencies, pair, seed, runs))
    path = f"{resolve_output_dir(spark, output_dir)}/aa_p_value_histogram"
    store_result(
        histograms.build_p_value_histogram(test_results),
        path,
        f"{days} {arm_a},{arm_b}",
    )
    return sampling.compute_rejection_rates(pair, test_results, runs).drop(
        *sampling.PAIR_KEYS
    )


def aa_all_arm_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.AA_WEEK,
    runs: int = sampling.RUNS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compute the A/A false-positive rate for every pair of arms."""
    ctr_frequencies = _read_ctr_frequencies(spark, data_dir, days, lit(True))
    pairs = sampling.build_all_arm_pairs(ctr_frequencies)
    test_results = sampling.run_aa_tests(ctr_frequencies, pairs, seed, runs)
    return sampling.compute_rejection_rates(pairs, test_results, runs).drop(
        "runs", "rejected"
    )


def ab_ctr_study(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.AB_WEEK,
    arm_a: int = 1,
    arm_b: int = 2,
    replicates: int = bootstrap.REPLICATES,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare two arms' CTR using four tests and a Poisson bootstrap, returning a single row.

    The tests are Welch, Mann-Whitney, Mann-Whitney on hash buckets and Welch on smoothed CTR.
    ``significant`` is based on the bootstrap. Stores each arm's distribution of user, bucket,
    smoothed and bootstrap CTR in ``ab_ctr_histograms``.
    """
    plans = ExperimentPlans.of_pairs(
        spark, days, [ArmPair(arm_a, arm_b, control_arm=arm_b)]
    )
    unit_metrics = _read_unit_metrics(spark, data_dir, plans)
    cohorts = materialize(units.group_into_cohorts(unit_metrics, "ctr", "smoothed_ctr"))
    buckets = materialize(units.aggregate_hash_buckets(unit_metrics))
    replicates_df = materialize(
        bootstrap.draw_poisson_replicates(cohorts, seed, replicates)
    )
    samples = {
        "ctr": cohorts,
        "bucket_ctr": buckets,
        "smoothed_ctr": cohorts,
        "bootstrap_ctr": replicates_df.withColumnRenamed("ctr", "bootstrap_ctr"),
    }
    path = f"{resolve_output_dir(spark, output_dir)}/ab_ctr_histograms"
    store_result(
        histograms.build_arm_histograms(samples, plans), path, f"{days} {arm_a},{arm_b}"
    )

    bootstrap_result = bootstrap.compare_arms(buckets, replicates_df)
    return union_by_name(
        scorecard.run_welch_tests(unit_metrics),
        scorecard.run_rank_tests(cohorts, buckets),
        bootstrap_result,
    ).agg(
        _pivot_method_value("welch", "p_value").alias("welch_p"),
        _pivot_method_value("mann_whitney", "p_value").alias("mann_whitney_p"),
        _pivot_method_value("bucket_mann_whitney", "p_value").alias("bucket_p"),
        _pivot_method_value("smoothed_welch", "p_value").alias("smoothed_p"),
        *(F.max(name).alias(name) for name in ("ctr_diff", "diff_low", "diff_high")),
        (count_if("significant") > 0).alias("significant"),
    )


def ab_linearized_study(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.AB_WEEK,
    pairs: Sequence[ArmPair] = (
        ArmPair(1, 2, control_arm=2),
        ArmPair(0, 3, control_arm=3),
    ),
    output_dir: str | None = None,
) -> DataFrame:
    """Test arm pairs on linearized likes and on raw CTR to compare the metrics' sensitivity.

    Stores each arm's distribution of both metrics in ``ab_linearized_histograms``.
    """
    plans = ExperimentPlans.of_pairs(spark, days, pairs)
    unit_metrics = _read_unit_metrics(spark, data_dir, plans)
    arm_histograms = histograms.build_arm_histograms(
        {"linearized_likes": unit_metrics, "ctr": unit_metrics}, plans
    )
    path = f"{resolve_output_dir(spark, output_dir)}/ab_linearized_histograms"
    store_result(arm_histograms, path, " ".join(map(str, (days, *pairs))))

    arm_sizes = unit_metrics.groupBy("experiment").agg(
        count_if("is_a").alias("units_a"),
        count_if(~col("is_a")).alias("units_b"),
        F.max("control_ctr").alias("control_ctr"),
    )
    results_by_method = scorecard.run_welch_tests(unit_metrics)
    test_results = results_by_method.groupBy("experiment").agg(
        _pivot_method_value("linearized_welch", "t").alias("linearized_t"),
        _pivot_method_value("linearized_welch", "p_value").alias("linearized_p"),
        _pivot_method_value("welch", "t").alias("ctr_t"),
        _pivot_method_value("welch", "p_value").alias("ctr_p"),
    )
    return (
        plans.table.select("experiment", "arm_a", "arm_b")
        .join(arm_sizes, "experiment", "left")
        .join(test_results, "experiment", "left")
        .fillna(0, subset=["units_a", "units_b"])
        .drop("experiment")
    )


def _read_ctr_frequencies(
    spark: SparkSession, data_dir: str, days: DateRange, arms: Column
) -> DataFrame:
    feed = days.select(read_feed(spark, data_dir)).filter(arms)
    return sampling.count_units_by_ctr(units.get_users_with_ctr(feed))


def _read_unit_metrics(
    spark: SparkSession, data_dir: str, plans: ExperimentPlans
) -> DataFrame:
    return units.with_unit_metrics(
        units.experiment_units(read_feed(spark, data_dir), plans), plans
    )


def _pivot_method_value(method: str, column: str) -> Column:
    return F.max(when(col("method") == method, col(column)))
