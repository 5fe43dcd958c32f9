"""Cumulative day-by-day significance tests for experiments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    least,
    lit,
    log1p,
    nullif,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedpulse.execution import union_by_name
from feedpulse.functions.metrics import sum_or_zero
from feedpulse.operators.experiment_plans import (
    ARM_KEYS,
    ARM_PERIOD_KEYS,
    ExperimentPlans,
)
from feedpulse.operators.significance import ALPHA, is_significant, with_welch
from feedpulse.operators.units import aggregate_user_totals

_SUM_COLUMNS = ("n", "likes", "views", "likes_likes", "likes_views", "views_views")

# A variance this small relative to the terms it was computed from is floating-point error.
_CANCELLATION_TOLERANCE = 1e-14


def linearized_test_by_day(
    feed: DataFrame, plans: ExperimentPlans, end_date: date
) -> DataFrame:
    """Run Welch's test on cumulative linearized likes per plan and day, through ``end_date``.

    The control CTR changes daily, and so does every unit's linearized value. The test only needs
    each arm's sums of likes, views and their products, so each user-day adds its delta to those
    sums once. The cost scales with the number of user-days rather than users times days.
    """
    cumulative_sums = _compute_cumulative_sums(feed, plans, end_date)
    moments = cumulative_sums.withColumns(
        {**_linearized_moments("a"), **_linearized_moments("b")}
    )
    return with_welch(moments).select(
        "experiment", "through_date", "n_a", "n_b", "control_ctr", "t", "df", "p_value"
    )


def sequential_test_by_day(
    feed: DataFrame,
    plans: ExperimentPlans,
    end_date: date,
    expected_effect: float,
    min_users: int,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run an always-valid test of the pooled CTR difference per plan and day, through ``end_date``.

    The standard error uses the delta method, with users as the sampling unit. It is null, and the
    test skips the day, while either arm has fewer than ``min_users`` users or no views.
    """

    def pooled_ctr(arm: str) -> Column:
        return try_divide(f"{arm}.likes", f"{arm}.views")

    def ctr_variance(arm: str) -> Column:
        sums = col(arm)
        variance = try_divide(
            sums.n * _linearized_variance(sums, pooled_ctr(arm)), sums.views**2
        )
        return when(sums.n >= min_users, variance)

    interim_estimates = _compute_cumulative_sums(feed, plans, end_date).select(
        "experiment",
        "through_date",
        *(col(f"{arm}.n").alias(f"n_{arm}") for arm in "ab"),
        (pooled_ctr("a") - pooled_ctr("b")).alias("ctr_diff"),
        sqrt(ctr_variance("a") + ctr_variance("b")).alias("se"),
    )
    return with_always_valid_inference(
        interim_estimates,
        "ctr_diff",
        ["experiment"],
        "through_date",
        expected_effect,
        alpha,
    )


def with_always_valid_inference(
    interim_estimates: DataFrame,
    effect_col: str,
    by: Sequence[str],
    order_col: str,
    expected_effect: float,
    alpha: float = ALPHA,
) -> DataFrame:
    """Add a ``p_value`` and confidence interval that stay valid under continuous monitoring.

    This is the mixture sequential probability ratio test of Johari et al., "Peeking at A/B tests"
    (2017). Each row is an interim analysis with an estimate in ``effect_col`` and its standard
    error ``se``; rows where ``se`` is null or 0 are skipped. ``expected_effect`` is the standard
    deviation of the mixing distribution over true effects. It determines which effect sizes are
    detected soonest, and must be chosen before the first analysis.

    The p-value never increases, and ``diff_low`` to ``diff_high`` never widens. If the bounds
    cross, no single effect fits all analyses: the effect has changed over time. ``stopped_at`` is
    the ``order_col`` value of the first ``significant`` analysis, and null until then.
    """
    if not (0 < expected_effect < math.inf and 0 < alpha < 1):
        raise ValueError("expected_gap must be positive, and alpha between 0 and 1")
    estimate = col(effect_col)
    std_error = nullif(col("se"), lit(0.0))
    variance_ratio = (expected_effect / std_error) ** 2
    shrinkage = variance_ratio / (1 + variance_ratio)
    penalty = log1p(variance_ratio)
    log_ratio = (shrinkage * (estimate / std_error) ** 2 - penalty) / 2
    margin = std_error * sqrt((penalty - 2 * math.log(alpha)) / shrinkage)

    cumulative_window = Window.partitionBy(*by).orderBy(order_col)
    max_log_ratio = F.max(log_ratio).over(cumulative_window)
    results = interim_estimates.withColumns(
        {
            "p_value": when(max_log_ratio <= 0, 1.0).otherwise(exp(-max_log_ratio)),
            "diff_low": F.max(estimate - margin).over(cumulative_window),
            "diff_high": F.min(estimate + margin).over(cumulative_window),
        }
    )
    stopped_at = F.min(when(is_significant(alpha), col(order_col))).over(
        cumulative_window
    )
    return results.withColumns(
        {"significant": is_significant(alpha), "stopped_at": stopped_at}
    )


def _compute_cumulative_sums(
    feed: DataFrame, plans: ExperimentPlans, end_date: date
) -> DataFrame:
    """Compute cumulative arm sums ``a`` and ``b`` and control CTR per plan and ``through_date``."""
    dates = sequence("start_date", least("end_date", lit(end_date)))
    started_arms = plans.arms().filter(col("start_date") <= end_date)
    calendar = started_arms.select(
        *ARM_KEYS, "is_control", explode(dates).alias("event_date")
    )
    arm_events = plans.rows_in_arms(feed.filter(col("event_date") <= end_date))
    daily = (
        union_by_name(plans.with_arms(_compute_daily_deltas(arm_events)), calendar)
        .groupBy(*ARM_KEYS, "event_date")
        .agg(
            F.max("is_control").alias("is_control"),
            *(sum_or_zero(s).alias(s) for s in _SUM_COLUMNS),
        )
    )
    cumulative_window = Window.partitionBy(*ARM_KEYS).orderBy("event_date")
    arm_sums = daily.repartition("experiment").withColumn(
        "sums",
        struct(
            *(F.sum(name).over(cumulative_window).alias(name) for name in _SUM_COLUMNS)
        ),
    )
    sums = col("sums")
    control_ctr = when(col("is_control"), try_divide(sums.likes, sums.views))
    return arm_sums.groupBy("experiment", col("event_date").alias("through_date")).agg(
        F.max(when(col("is_a"), sums)).alias("a"),
        F.max(when(~col("is_a"), sums)).alias("b"),
        F.max(control_ctr).alias("control_ctr"),
    )


def _compute_daily_deltas(arm_events: DataFrame) -> DataFrame:
    """Compute each user-day's delta to its arm's sums, in decimals as squared counts can be huge."""
    cumulative_window = Window.partitionBy(*ARM_PERIOD_KEYS, "user_id").orderBy(
        "event_date"
    )
    totals = {
        name: _to_decimal(F.sum(name).over(cumulative_window))
        for name in ("likes", "views")
    }
    prior_totals = {
        name: _to_decimal(F.sum(name).over(cumulative_window) - col(name))
        for name in totals
    }
    product_deltas = {
        f"{x}_{y}": totals[x] * totals[y] - prior_totals[x] * prior_totals[y]
        for x, y in (("likes", "likes"), ("likes", "views"), ("views", "views"))
    }
    is_first_day = (row_number().over(cumulative_window) == 1).cast("long")
    return aggregate_user_totals(
        arm_events, [*ARM_PERIOD_KEYS, "event_date"]
    ).withColumns({"n": is_first_day, **product_deltas})


def _linearized_moments(arm: str) -> dict[str, Column]:
    """Return one arm's sample size, mean and variance of ``likes - control_ctr * views``."""
    sums = col(arm)
    control_ctr = col("control_ctr")
    return {
        f"n_{arm}": sums.n,
        f"mean_{arm}": try_divide(sums.likes - control_ctr * sums.views, sums.n),
        f"var_{arm}": _linearized_variance(sums, control_ctr),
    }


def _linearized_variance(sums: Column, rate: Column) -> Column:
    """Return the sample variance of ``likes - rate * views`` over one arm's users."""

    def covariance(x: str, y: str) -> Column:
        numerator = _to_decimal(sums.n) * sums[f"{x}_{y}"] - _to_decimal(
            sums[x]
        ) * _to_decimal(sums[y])
        return try_divide(numerator.cast("double"), sums.n * (sums.n - 1.0))

    variance_terms = covariance("likes", "likes") + rate * rate * covariance(
        "views", "views"
    )
    variance = variance_terms - 2 * rate * covariance("likes", "views")
    return when(variance <= _CANCELLATION_TOLERANCE * variance_terms, 0.0).otherwise(
        variance
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18, 0)")
