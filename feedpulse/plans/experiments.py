"""Unit-level metrics and significance tests for all experiments in ``experiment_plans``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedpulse.execution import materialize
from feedpulse.functions.segments import ATTRIBUTES
from feedpulse.operators import (
    bootstrap,
    guardrails,
    histograms,
    progress,
    ratio_tests,
    scorecard,
    units,
)
from feedpulse.operators.experiment_plans import ExperimentPlans
from feedpulse.operators.significance import (
    ALPHA,
    mann_whitney_test,
    sample_ratio_mismatch_test,
    welch_test,
)
from feedpulse.periods import yesterday
from feedpulse.plans import defaults
from feedpulse.plans.inputs import read_events, read_plans
from feedpulse.sources.tables import read_feed

__all__ = [
    "experiment_units",
    "smoothed_ctr_units",
    "linearized_likes_units",
    "hash_bucket_ctr",
    "arm_summary",
    "arm_crossover_audit",
    "sample_ratio_check",
    "ctr_histogram",
    "approx_ctr_quantiles",
    "welch_ctr_test",
    "smoothed_ctr_test",
    "linearized_likes_test",
    "pre_period_adjusted_test",
    "delta_method_ctr_test",
    "mann_whitney_ctr_test",
    "bucket_mann_whitney_test",
    "ab_scorecard",
    "ab_sensitivity",
    "ab_by_segment",
    "ab_day_by_day",
    "sequential_ctr_test",
    "experiment_guardrails",
    "poisson_bootstrap_replicates",
    "bootstrap_ctr_comparison",
]

_UNIT_COLUMNS = ("experiment", "exp_group", "user_id", "likes", "views")


def experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table for all tests: likes, views and CTR per experiment, arm and user."""
    _, units_df = _read_units(spark, data_dir)
    return units_df.select(*_UNIT_COLUMNS, "ctr")


def smoothed_ctr_units(
    spark: SparkSession, data_dir: str, *, smoothing: float = units.SMOOTHING
) -> DataFrame:
    """Shrink each user's CTR toward the arm CTR to reduce noise from users with few views."""
    _, units_df = _read_unit_metrics(spark, data_dir, smoothing)
    return units_df.select(*_UNIT_COLUMNS, "arm_ctr", "smoothed_ctr")


def linearized_likes_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearize CTR into an additive per-user metric: ``likes - control_ctr * views``."""
    _, units_df = _read_unit_metrics(spark, data_dir)
    return units_df.select(*_UNIT_COLUMNS, "control_ctr", "linearized_likes")


def hash_bucket_ctr(
    spark: SparkSession, data_dir: str, *, buckets: int = units.HASH_BUCKETS
) -> DataFrame:
    """Group each arm's users into deterministic hash buckets and compute pooled CTR per bucket."""
    _, units_df = _read_units(spark, data_dir)
    return units.aggregate_hash_buckets(units_df, buckets).drop("is_a")


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both arms of each experiment: sample size, pooled CTR and user CTR dispersion."""
    plans, units_df = _read_units(spark, data_dir)
    return units.arm_summary(units_df, plans)


def arm_crossover_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit arm assignment by listing users who appear in more than one arm of an experiment."""
    return units.find_crossover_users(
        read_feed(spark, data_dir), read_plans(spark, data_dir)
    )


def sample_ratio_check(
    spark: SparkSession, data_dir: str, *, share_a: float = 0.5
) -> DataFrame:
    """Test each experiment for sample ratio mismatch (SRM) against arm A's expected share.

    A very small p-value indicates dropped or misassigned users, which invalidates the other tests.
    """
    plans, units_df = _read_units(spark, data_dir)
    return plans.complete(sample_ratio_mismatch_test(units_df, ["experiment"], share_a))


def ctr_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = histograms.BINS
) -> DataFrame:
    """Bin user CTR per arm to reveal a bimodal response that a test of means would miss."""
    plans, units_df = _read_units(spark, data_dir)
    return histograms.ctr_histogram(units_df, plans, bins)


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of user CTR per arm and day."""
    user_ctr_df = units.get_users_with_ctr(
        read_feed(spark, data_dir), by=["event_date"]
    )
    return units.compute_ctr_quantiles(
        user_ctr_df, ["event_date", "exp_group"], percents=(10, 25, 50, 75, 90)
    )


def welch_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on mean user CTR for each experiment."""
    plans, units_df = _read_units(spark, data_dir)
    return plans.complete(welch_test(units_df, "ctr", ["experiment"]))


def smoothed_ctr_test(
    spark: SparkSession, data_dir: str, *, smoothing: float = units.SMOOTHING
) -> DataFrame:
    """Run Welch's t-test on smoothed CTR for each experiment, with the given smoothing weight."""
    plans, units_df = _read_unit_metrics(spark, data_dir, smoothing)
    return plans.complete(welch_test(units_df, "smoothed_ctr", ["experiment"]))


def linearized_likes_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on linearized likes per experiment; the effect is in likes per user."""
    plans, units_df = _read_unit_metrics(spark, data_dir)
    return plans.complete(welch_test(units_df, "linearized_likes", ["experiment"]))


def pre_period_adjusted_test(
    spark: SparkSession, data_dir: str, *, pre_days: int = 28
) -> DataFrame:
    """Test linearized likes with a CUPED adjustment for each user's pre-experiment behaviour.

    ``theta`` is the regression coefficient on the pre-period metric. The adjustment reduces
    variance, so smaller effects become detectable.
    """
    plans = read_plans(spark, data_dir)
    units_df = ratio_tests.units_with_pre_period(
        read_feed(spark, data_dir), plans, pre_days
    )
    return ratio_tests.adjusted_test(units_df, plans)


def delta_method_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pooled CTR using user-level delta-method variance, with a 95% CI for the difference.

    This is the closed-form counterpart of ``bootstrap_ctr_comparison``.
    """
    plans, units_df = _read_units(spark, data_dir)
    return ratio_tests.delta_method_test(units_df, plans)


def mann_whitney_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR for each experiment, using exact ranks."""
    plans, units_df = _read_units(spark, data_dir)
    return plans.complete(mann_whitney_test(units_df, "ctr", ["experiment"]))


def bucket_mann_whitney_test(
    spark: SparkSession, data_dir: str, *, buckets: int = units.HASH_BUCKETS
) -> DataFrame:
    """Run the Mann-Whitney U test on the pooled CTRs of each experiment's hash buckets."""
    plans, units_df = _read_units(spark, data_dir)
    buckets_df = units.aggregate_hash_buckets(units_df, buckets)
    return plans.complete(mann_whitney_test(buckets_df, "bucket_ctr", ["experiment"]))


def ab_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard comparing five test methods per experiment, from one scan of the feed."""
    plans, units_df = _read_unit_metrics(spark, data_dir)
    return scorecard.build_scorecard(units_df, plans)


def ab_sensitivity(
    spark: SparkSession, data_dir: str, *, power: float = 0.8
) -> DataFrame:
    """Compute each Welch method's minimum detectable CTR effect, to identify underpowered tests."""
    plans, units_df = _read_unit_metrics(spark, data_dir)
    return scorecard.compute_minimum_detectable_effects(units_df, plans, power)


def ab_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test per gender, OS, age and channel segment to find heterogeneous effects.

    The p-values are not corrected for multiple comparisons.
    """
    units_df = units.build_segment_units(
        read_feed(spark, data_dir), read_plans(spark, data_dir), ATTRIBUTES
    )
    return welch_test(units_df, "ctr", ["experiment", "dimension", "dimensions_value"])


def ab_day_by_day(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Run the linearized likes test on cumulative data after each complete day of an experiment."""
    feed = read_feed(spark, data_dir)
    plans = read_plans(spark, data_dir)
    return progress.linearized_test_by_day(feed, plans, yesterday(run_date))


def sequential_ctr_test(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    expected_gap: float = 0.02,
    min_users: int = 30,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a sequential test on pooled CTR that supports daily monitoring and early stopping.

    Stopping a fixed-horizon test on its first significant day inflates the false positive rate far
    above ``alpha``. This p-value and confidence interval stay valid under repeated peeking.
    ``expected_gap`` is the CTR difference the test is tuned to detect fastest. Days are evaluated
    only once both arms have ``min_users`` users.
    """
    feed = read_feed(spark, data_dir)
    plans = read_plans(spark, data_dir)
    last_day = yesterday(run_date)
    return progress.sequential_test_by_day(
        feed, plans, last_day, expected_gap, min_users, alpha
    )


def experiment_guardrails(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Run pre-rollout guardrail tests on feed usage, messaging, activity and retention.

    Users are included from their first exposure to an arm. Each experiment's four tests are
    corrected for multiple comparisons, and ``harmed`` flags metrics on which the control arm
    performs significantly better.
    """
    plans = read_plans(spark, data_dir)
    units_df = guardrails.compute_unit_metrics(
        read_events(spark, data_dir), plans, run_date
    )
    return guardrails.run_guardrail_tests(units_df, plans)


def poisson_bootstrap_replicates(
    spark: SparkSession,
    data_dir: str,
    *,
    replicates: int = bootstrap.REPLICATES,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Bootstrap each arm's pooled CTR with Poisson-weighted replicates of all its users."""
    _, units_df = _read_units(spark, data_dir)
    return bootstrap.draw_poisson_replicates(units_df, seed, replicates).drop("is_a")


def bootstrap_ctr_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    replicates: int = bootstrap.REPLICATES,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compute a bootstrap CI for the CTR difference in each experiment with views in both arms."""
    units_df = materialize(_read_units(spark, data_dir)[1])
    comparison_df = bootstrap.compare_arms(
        units_df, bootstrap.draw_poisson_replicates(units_df, seed, replicates)
    )
    return comparison_df.filter(col("ctr_diff").isNotNull())


def _read_units(
    spark: SparkSession, data_dir: str
) -> tuple[ExperimentPlans, DataFrame]:
    plans = read_plans(spark, data_dir)
    return plans, units.experiment_units(read_feed(spark, data_dir), plans)


def _read_unit_metrics(
    spark: SparkSession, data_dir: str, smoothing: float = units.SMOOTHING
) -> tuple[ExperimentPlans, DataFrame]:
    plans, units_df = _read_units(spark, data_dir)
    return plans, units.with_unit_metrics(units_df, plans, smoothing)
