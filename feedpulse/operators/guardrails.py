"""Guardrail metrics: test whether a feed experiment harms the rest of the app after users enter it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from feedpulse.execution import materialize, materialize_and_maybe_broadcast
from feedpulse.functions.metrics import VIEW, sum_or_zero, sum_columns
from feedpulse.functions.times import DAYS_PER_WEEK, midnight_literal, utc_date
from feedpulse.operators.audience import filter_known_users
from feedpulse.operators.experiment_plans import ARM_PERIOD_KEYS, ExperimentPlans
from feedpulse.operators.series import to_long
from feedpulse.operators.significance import ALPHA, welch_test, with_holm_correction
from feedpulse.periods import DateRange

METRICS = ("views", "messages_sent", "active_days", "returned")

_COUNT_METRICS = METRICS[:2]
_ENTRY_KEYS = ["user_id", "entry"]


def compute_unit_metrics(
    events: DataFrame, plans: ExperimentPlans, run_date: date
) -> DataFrame:
    """Compute ``METRICS`` per experiment unit from feed and message events before ``run_date``.

    A unit enters at its first feed event in the arm. The first three metrics cover the user's events
    from entry through the plan's end date, in any arm. ``returned`` indicates whether the user was
    active in the following week, and is null until that week is over.
    """
    events = filter_known_users(events.filter(col("time") < midnight_literal(run_date)))
    if plans.span:
        last_date = min(plans.span.last, run_date) + timedelta(days=DAYS_PER_WEEK)
        events = DateRange(min(plans.span.first, last_date), last_date).select(events)
    user_days = events.groupBy("user_id", "event_date", "exp_group")
    user_days = materialize(
        user_days.agg(F.min("time").alias("time"), *_count_aggregates())
    )
    entries = plans.rows_in_arms(user_days).groupBy(*ARM_PERIOD_KEYS, "user_id")
    entries = entries.agg(F.min("time").alias("entry"))

    days_after_end = date_diff("event_date", "end_date")
    in_experiment = days_after_end <= 0
    has_counts = greatest(*_COUNT_METRICS) > 0
    units = materialize(
        entries.join(user_days.drop("exp_group"), "user_id")
        .filter(
            (col("event_date") >= utc_date("entry")) & (days_after_end <= DAYS_PER_WEEK)
        )
        .groupBy(*ARM_PERIOD_KEYS, *_ENTRY_KEYS)
        .agg(
            *(
                sum_or_zero(when(in_experiment, col(name))).alias(name)
                for name in _COUNT_METRICS
            ),
            count_distinct(when(in_experiment, col("event_date"))).alias("active_days"),
            bool_or(~in_experiment).alias("returned"),
            bool_or(has_counts & (col("time") < col("entry"))).alias("began_earlier"),
        )
    )
    pre_entry_counts = _count_pre_entry_events(events, units.filter("began_earlier"))
    adjusted_metrics = {
        name: col(name) - zeroifnull(f"early_{name}") for name in _COUNT_METRICS
    }
    is_followup_complete = date_diff(lit(run_date), "end_date") > DAYS_PER_WEEK
    adjusted_metrics["returned"] = when(
        is_followup_complete, col("returned").cast("int")
    )
    return plans.with_arms(
        units.join(pre_entry_counts, _ENTRY_KEYS, "left").withColumns(adjusted_metrics)
    )


def run_guardrail_tests(units: DataFrame, plans: ExperimentPlans) -> DataFrame:
    """Run Welch's t-test for every plan and metric, with Holm correction within each plan.

    A metric is ``harmed`` if its difference is significant and in the control arm's favour.
    """
    test_keys = ["experiment", "metric"]
    results = welch_test(
        to_long(units, ["experiment", "is_a"], METRICS), "value", test_keys
    )
    plan_metrics = plans.table.withColumn("metric", explode(lit(list(METRICS))))
    mean_diff = col("mean_a") - col("mean_b")
    is_control_higher = (
        when(col("control_arm") == col("arm_a"), mean_diff).otherwise(-mean_diff) > 0
    )
    is_harmed = coalesce((col("p_adjusted") <= ALPHA) & is_control_higher, lit(False))
    return with_holm_correction(
        plan_metrics.join(results, test_keys, "left"), ["experiment"]
    ).select(
        *test_keys,
        *(zeroifnull(name).alias(name) for name in ("n_a", "n_b")),
        *("mean_a", "mean_b", "t", "p_value", "p_adjusted"),
        is_harmed.alias("harmed"),
    )


def _count_pre_entry_events(events: DataFrame, units: DataFrame) -> DataFrame:
    """Count each unit's pre-entry events on its entry date. Only this step needs timestamp granularity."""
    entries = materialize_and_maybe_broadcast(
        units.select(*_ENTRY_KEYS, utc_date("entry").alias("event_date")).distinct()
    )
    join_keys = ["user_id", "event_date"]
    per_timestamp = (
        events.join(entries, join_keys, "left_semi")
        .groupBy(*join_keys, "time")
        .agg(*_count_aggregates())
    )
    pre_entry = per_timestamp.join(entries, join_keys).filter(
        col("time") < col("entry")
    )
    counts = pre_entry.groupBy(*_ENTRY_KEYS).agg(*sum_columns(*_COUNT_METRICS))
    return counts.withColumnsRenamed({name: f"early_{name}" for name in _COUNT_METRICS})


def _count_aggregates() -> list[Column]:
    views = count_if(col("action") == VIEW)
    messages = count("receiver_id")
    return [views.alias("views"), messages.alias("messages_sent")]
