"""Per-user aggregates used as input to the experiment tests.

A unit is one user in one arm of one experiment. A user seen in both arms is a separate unit in
each, aggregated from that arm's rows only. Unit tables include ``is_a``, which marks arm A rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    col,
    collect_list,
    count,
    min_by,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from feedpulse.execution import broadcast_if_small, materialize
from feedpulse.functions import metrics
from feedpulse.functions.hashing import hash_bucket
from feedpulse.functions.segments import explode_dimensions, age_or_null
from feedpulse.operators.audience import filter_known_users
from feedpulse.operators.experiment_plans import (
    ARM_KEYS,
    ARM_PERIOD_KEYS,
    PERIOD_KEYS,
    ExperimentPlans,
)

# Number of hash buckets per arm, and the pseudo-count of views added to each user for smoothing.
HASH_BUCKETS = 75
SMOOTHING = 0.5


def aggregate_user_totals(feed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate likes, views and CTR by the ``by`` columns and user."""
    counts = feed.groupBy(*by, "user_id").agg(*metrics.action_counts())
    return counts.withColumn("ctr", metrics.ctr())


def experiment_units(feed: DataFrame, plans: ExperimentPlans) -> DataFrame:
    """Build the units for all experiment plans in a single pass over the feed."""
    return plans.with_arms(
        aggregate_user_totals(plans.rows_in_arms(feed), ARM_PERIOD_KEYS)
    )


def build_segment_units(
    feed: DataFrame, plans: ExperimentPlans, dimensions: Sequence[str]
) -> DataFrame:
    """Build the units for all plans per segment, assigning each row by its own dimension values."""
    arm_events = plans.rows_in_arms(feed).withColumn("age", age_or_null())
    # Repartition by unit first so that the dimensions are exploded after the shuffle.
    user_totals = aggregate_user_totals(
        arm_events, [*ARM_PERIOD_KEYS, *dimensions]
    ).repartition(*ARM_PERIOD_KEYS, "user_id")
    return plans.with_arms(
        user_totals.select(
            *ARM_PERIOD_KEYS,
            "user_id",
            "likes",
            "views",
            explode_dimensions(dimensions),
        )
        .groupBy(*ARM_PERIOD_KEYS, "dimension", "dimensions_value", "user_id")
        .agg(metrics.pooled_ctr().alias("ctr"))
    )


def get_users_with_ctr(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-arm totals for users with views (and thus a CTR), ignoring experiment plans."""
    arm_events = filter_known_users(feed).filter(col("exp_group").isNotNull())
    return aggregate_user_totals(arm_events, [*by, "exp_group"]).filter(
        col("views") > 0
    )


def with_unit_metrics(
    units: DataFrame, plans: ExperimentPlans, smoothing: float = SMOOTHING
) -> DataFrame:
    """Add two more stable proxy metrics for unit CTR, and the pooled CTRs they are derived from.

    ``smoothed_ctr`` is shrunk toward the unit's own ``arm_ctr``. ``linearized_likes`` is the likes
    in excess of those predicted by ``control_ctr``. The units are materialized here, so the result
    is cheap to reuse.
    """
    units = materialize(units)
    arm_ctr = col("arm_ctr")
    control_ctr = F.max(when(col("is_control"), arm_ctr)).over(
        Window.partitionBy("experiment")
    )
    pooled_ctrs = (
        units.groupBy(*ARM_KEYS, "is_control")
        .agg(metrics.pooled_ctr().alias("arm_ctr"))
        .select(*ARM_KEYS, arm_ctr, control_ctr.alias("control_ctr"))
    )
    ctr_lookup = broadcast_if_small(materialize(pooled_ctrs), 2 * plans.count)
    return units.join(ctr_lookup, list(ARM_KEYS)).withColumns(
        {
            "smoothed_ctr": metrics.smoothed_ctr(arm_ctr, smoothing),
            "linearized_likes": metrics.linearized_likes(col("control_ctr")),
        }
    )


def group_into_cohorts(units: DataFrame, *unit_metrics: str) -> DataFrame:
    """Collapse each arm's units with equal likes and views into one row with a ``members`` count.

    Such units have identical unit metrics, so the weighted rows are sufficient for ranks,
    histograms and the bootstrap.
    """
    grouped = units.groupBy(*ARM_KEYS, "likes", "views", *unit_metrics)
    return grouped.agg(F.sum(metrics.members(units)).alias("members"))


def aggregate_hash_buckets(
    units: DataFrame, num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Aggregate each arm's units into deterministic hash buckets, with a pooled CTR per bucket."""
    return units.groupBy(
        *ARM_KEYS, hash_bucket(col("user_id"), num_buckets).alias("bucket")
    ).agg(
        count("*").alias("units"),
        *metrics.sum_columns("likes", "views"),
        metrics.pooled_ctr().alias("bucket_ctr"),
    )


def arm_summary(units: DataFrame, plans: ExperimentPlans) -> DataFrame:
    """Summarize sample size, pooled CTR and the user CTR distribution for both arms of each plan."""
    keys = ["experiment", "exp_group"]
    summary = units.groupBy(*keys).agg(
        count("*").alias("units"),
        count("ctr").alias("rated_units"),
        *metrics.sum_columns("likes", "views"),
        metrics.pooled_ctr().alias("pooled_ctr"),
        avg("ctr").alias("mean_ctr"),
        sqrt(metrics.sample_variance("ctr")).alias("sd_ctr"),
        F.min("ctr").alias("min_ctr"),
        F.max("ctr").alias("max_ctr"),
    )
    all_arms = plans.arms().select(*keys).join(summary, keys, "left")
    return all_arms.fillna(0, subset=["units", "rated_units", "likes", "views"])


def compute_ctr_quantiles(
    users: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute the user count and approximate CTR percentiles (0.01% rank error) per group."""
    quantiles = percentile_approx(
        "ctr", [percent / 100 for percent in percents], 10_000
    )
    return users.groupBy(*by).agg(
        count("*").alias("units"),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
    )


def find_crossover_users(feed: DataFrame, plans: ExperimentPlans) -> DataFrame:
    """Find each experiment's users who appeared in more than one arm during its date range."""
    arm, row_count = col("exp_group"), col("rows")
    per_arm = (
        plans.rows_during(feed.filter(arm.isNotNull()))
        .groupBy(*ARM_PERIOD_KEYS, "user_id")
        .agg(count("*").alias("rows"))
    )
    per_user = per_arm.groupBy(*PERIOD_KEYS, "user_id").agg(
        sort_array(collect_list(arm)).alias("arms"),
        F.sum(row_count).alias("row_count"),
        min_by(arm, struct(-row_count, arm)).alias("main_arm"),
        (F.sum(row_count) - F.max(row_count)).alias("stray_rows"),
    )
    in_arm_a, in_arm_b = (
        array_contains("arms", col(name)) for name in ("arm_a", "arm_b")
    )
    return (
        plans.with_plans(per_user.filter(size("arms") > 1))
        .filter(in_arm_a | in_arm_b)
        .select(
            "experiment",
            "user_id",
            array_join(col("arms").cast("array<string>"), ",").alias("arms"),
            "row_count",
            "main_arm",
            "stray_rows",
            (in_arm_a & in_arm_b).alias("in_both"),
        )
    )
