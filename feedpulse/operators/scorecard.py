"""Experiment scorecard comparing five significance tests for CTR, using precomputed unit metrics."""

from __future__ import annotations

from collections.abc import Iterable
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, explode, lit, sqrt, try_divide, when

from feedpulse.execution import union_by_name
from feedpulse.functions.metrics import members
from feedpulse.operators.experiment_plans import ARM_KEYS, ExperimentPlans
from feedpulse.operators.significance import (
    ALPHA,
    is_significant,
    mann_whitney_test,
    side_moments,
    welch_test,
)
from feedpulse.operators.units import aggregate_hash_buckets

# Welch methods mapped to the unit metric each one tests, followed by the rank-based methods.
WELCH_METHODS = {
    "welch": "ctr",
    "smoothed_welch": "smoothed_ctr",
    "linearized_welch": "linearized_likes",
}
RANK_METHODS = ("mann_whitney", "bucket_mann_whitney")

_TEST_KEYS = ["experiment", "method"]


def run_welch_tests(units: DataFrame) -> DataFrame:
    """Run all Welch tests in a single aggregation, grouped by experiment and ``method``."""
    return welch_test(_unpivot_by_method(units), "value", _TEST_KEYS)


def compute_minimum_detectable_effects(
    units: DataFrame, plans: ExperimentPlans, power: float
) -> DataFrame:
    """Compute each Welch method's CTR difference and minimum detectable effect at ``power``.

    Linearized likes are divided by the treatment arm's mean views per unit, so all methods are on
    the CTR scale. ``detectable_gap`` uses the normal approximation, and is null for a plan with too
    few units to estimate it.
    """
    is_linearized = col("method") == "linearized_welch"
    avg_treatment_views = avg(when(~col("is_control"), col("views")))
    scale = when(is_linearized, avg_treatment_views).otherwise(1.0).alias("scale")
    moments = (
        _unpivot_by_method(units)
        .groupBy(*_TEST_KEYS)
        .agg(*side_moments("value"), scale)
    )
    standard_error = sqrt(try_divide("var_a", "n_a") + try_divide("var_b", "n_b"))
    mde_multiplier = NormalDist().inv_cdf(1 - ALPHA / 2) + NormalDist().inv_cdf(power)
    effects = moments.select(
        *_TEST_KEYS,
        "n_a",
        "n_b",
        try_divide(col("mean_a") - col("mean_b"), "scale").alias("ctr_gap"),
        try_divide(standard_error, "scale").alias("standard_error"),
    ).withColumn("detectable_gap", mde_multiplier * col("standard_error"))
    return _fill_missing_tests(effects, plans, WELCH_METHODS)


def run_rank_tests(units: DataFrame, buckets: DataFrame) -> DataFrame:
    """Run Mann-Whitney tests on unit (or cohort) and bucket CTR, per experiment and ``method``."""
    method_inputs = zip(RANK_METHODS, (units, buckets), ("ctr", "bucket_ctr"))
    method_dfs = (
        df.select(
            *ARM_KEYS,
            lit(method).alias("method"),
            col(value_col).alias("value"),
            members(df).alias("members"),
        )
        for method, df, value_col in method_inputs
    )
    return mann_whitney_test(union_by_name(*method_dfs), "value", _TEST_KEYS)


def build_scorecard(units: DataFrame, plans: ExperimentPlans) -> DataFrame:
    """Return one row per plan and method, with Welch's t or Mann-Whitney's U as ``statistic``."""
    tests = union_by_name(
        run_welch_tests(units).withColumnRenamed("t", "statistic"),
        run_rank_tests(units, aggregate_hash_buckets(units)).withColumnRenamed(
            "u", "statistic"
        ),
    ).select(*_TEST_KEYS, "n_a", "n_b", "statistic", "p_value")
    all_tests = _fill_missing_tests(tests, plans, [*WELCH_METHODS, *RANK_METHODS])
    return all_tests.withColumn("significant", is_significant())


def _fill_missing_tests(
    tests: DataFrame, plans: ExperimentPlans, methods: Iterable[str]
) -> DataFrame:
    expected_tests = plans.table.select(
        "experiment", explode(lit(list(methods))).alias("method")
    )
    return expected_tests.join(tests, _TEST_KEYS, "left").fillna(
        0, subset=["n_a", "n_b"]
    )


def _unpivot_by_method(units: DataFrame) -> DataFrame:
    metrics = [col(metric).alias(method) for method, metric in WELCH_METHODS.items()]
    return units.unpivot([*ARM_KEYS, "is_control", "views"], metrics, "method", "value")
