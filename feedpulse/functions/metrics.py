"""Core product metrics and the comparisons used in reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    var_samp,
    when,
)

# The two feed actions. Matching is exact, so values such as 'Like' and 'view ' are invalid.
LIKE = "like"
VIEW = "view"


def action_counts() -> list[Column]:
    """Return the ``likes`` and ``views`` aggregates over feed rows."""
    return _count_actions(col("action"))


def known_user_counts() -> list[Column]:
    """Return ``action_counts`` restricted to rows with a non-null ``user_id``."""
    return _count_actions(when(col("user_id").isNotNull(), col("action")))


def to_additive_counts(rows: DataFrame) -> DataFrame:
    """Convert log rows to additive count columns, leaving already converted rows unchanged.

    For feed rows, replace ``action`` with ``actions``, ``likes`` and ``views``. For message rows,
    add ``messages``, which is 0 when the receiver is null.
    """
    action, flags = col("action"), {}
    if "action" in rows.columns:
        flags["actions"] = action.isNotNull()
        flags["likes"] = action.eqNullSafe(LIKE)
        flags["views"] = action.eqNullSafe(VIEW)
    if "receiver_id" in rows.columns and "messages" not in rows.columns:
        flags["messages"] = col("receiver_id").isNotNull()
    counts = {name: flag.cast("long") for name, flag in flags.items()}
    return rows.withColumns(counts).drop("action")


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [sum_or_zero(name).alias(name) for name in names]


def members(rows: DataFrame) -> Column:
    """Return each row's frequency weight: ``members`` for a cohort table, otherwise 1."""
    return col("members") if "members" in rows.columns else lit(1)


def ctr() -> Column:
    """Return likes per view, or null without views. Lost view events can push it above 1."""
    return try_divide("likes", "views")


def pooled_ctr() -> Column:
    """Return a group's total likes over total views, which differs from the mean per-row CTR."""
    return try_divide(F.sum("likes"), F.sum("views"))


def smoothed_ctr(prior_ctr: Column, weight: float) -> Column:
    """Return the CTR smoothed toward ``prior_ctr`` with a pseudo-count of ``weight`` views."""
    return try_divide(col("likes") + weight * prior_ctr, col("views") + weight)


def linearized_likes(control_ctr: Column) -> Column:
    """Return actual likes minus the likes expected from the row's views at ``control_ctr``."""
    return col("likes") - control_ctr * col("views")


def pct_change(value: Column, previous: Column) -> Column:
    """Return the percent change, or null if either input is null or ``previous`` is 0."""
    return try_divide(100.0 * (value - previous), previous)


def trend_label(change: Column) -> Column:
    """Return a label for the direction of ``change``, or null if it is null."""
    return (
        when(change > 0, "growth")
        .when(change < 0, "fall")
        .when(change == 0, "no_change")
    )


def deviation(value: Column, mean: Column) -> Column:
    """Return the absolute difference over the larger input; doubling and halving both give 0.5."""
    return try_divide(F.abs(value - mean), greatest(value, mean))


def sample_variance(value: Column | str) -> Column:
    """Return the sample variance: exactly 0 for equal values and null for fewer than two.

    Merging partial variances leaves a floating-point error of about 1e-34 on equal values, which
    would produce a huge t-statistic or z-score.
    """
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(var_samp(value))


def _count_actions(action: Column) -> list[Column]:
    return [
        count_if(action == LIKE).alias("likes"),
        count_if(action == VIEW).alias("views"),
    ]
