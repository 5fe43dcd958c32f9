"""Poisson bootstrap of each experiment arm's pooled CTR."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, try_divide, when

from feedpulse.execution import repartition_across_cores
from feedpulse.functions.hashing import derive_seed
from feedpulse.functions.metrics import pooled_ctr, sum_columns
from feedpulse.operators.experiment_plans import ARM_KEYS
from feedpulse.operators.significance import side_moments, with_welch
from feedpulse.operators.units import group_into_cohorts

REPLICATES = 2000

_PARTIAL_SCHEMA = (
    "experiment string, exp_group int, is_a boolean, "
    "replicate int, weighted_likes bigint, weighted_views bigint"
)


def draw_poisson_replicates(
    units: DataFrame, seed: int, num_replicates: int = REPLICATES
) -> DataFrame:
    """Compute each arm's totals and CTR per replicate, using independent Poisson(1) unit weights.

    The weights of m units with the same likes and views matter only through their sum, which is
    Poisson(m). One draw per such cohort is therefore exact, and the cost scales with the number of
    distinct (likes, views) pairs instead of the number of users. Each cohort has its own seed and
    the totals are integers, so results are independent of partitioning.
    """
    cohort_seed = derive_seed(seed, "experiment", "exp_group", "likes", "views")

    def compute_partial_totals(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for arm_key, arm_cohorts in batch.groupby(list(ARM_KEYS)):
                yield _compute_weighted_totals(arm_cohorts, num_replicates).assign(
                    **dict(zip(ARM_KEYS, arm_key))
                )

    return (
        repartition_across_cores(
            group_into_cohorts(units).withColumn("seed", cohort_seed)
        )
        .sortWithinPartitions(*ARM_KEYS)
        .mapInPandas(compute_partial_totals, _PARTIAL_SCHEMA)
        .groupBy(*ARM_KEYS, "replicate")
        .agg(*sum_columns("weighted_likes", "weighted_views"))
        .withColumn("ctr", try_divide("weighted_likes", "weighted_views"))
    )


def compare_arms(units: DataFrame, replicates: DataFrame) -> DataFrame:
    """Compute the difference in pooled CTR per experiment, with its 95% percentile interval.

    The interval determines significance. ``replicate_t``, Welch's t between the arms' replicates,
    is only descriptive because it grows with the number of replicates.
    """
    observed = _pivot_arms(
        units.groupBy(*ARM_KEYS).agg(pooled_ctr().alias("ctr")), "experiment"
    )
    paired_df = _pivot_arms(replicates, "experiment", "replicate").dropna()
    unpivoted_df = paired_df.unpivot(
        ["experiment", "ctr_diff"], ["ctr_a", "ctr_b"], "side", "ctr"
    )
    interval = percentile(when(col("is_a"), col("ctr_diff")), [0.025, 0.975])
    replicate_stats = (
        unpivoted_df.withColumn("is_a", col("side") == "ctr_a")
        .groupBy("experiment")
        .agg(
            interval[0].alias("diff_low"),
            interval[1].alias("diff_high"),
            *side_moments("ctr"),
        )
    )
    excludes_zero = (col("diff_low") > 0) | (col("diff_high") < 0)
    return observed.join(with_welch(replicate_stats), "experiment", "left").select(
        *observed.columns,
        "diff_low",
        "diff_high",
        coalesce(excludes_zero, lit(False)).alias("significant"),
        col("t").alias("replicate_t"),
    )


def _compute_weighted_totals(
    arm_cohorts: pd.DataFrame, num_replicates: int
) -> pd.DataFrame:
    likes, views = np.zeros((2, num_replicates), dtype=np.int64)
    for cohort in arm_cohorts.itertuples():
        weights = np.random.default_rng(cohort.seed).poisson(
            cohort.members, num_replicates
        )
        likes += cohort.likes * weights
        views += cohort.views * weights
    replicate_ids = np.arange(1, num_replicates + 1)
    return pd.DataFrame(
        {"replicate": replicate_ids, "weighted_likes": likes, "weighted_views": views}
    )


def _pivot_arms(df: DataFrame, *by: str) -> DataFrame:
    is_a, ctr = col("is_a"), col("ctr")
    pivoted_df = df.groupBy(*by).agg(
        F.max(when(is_a, ctr)).alias("ctr_a"), F.max(when(~is_a, ctr)).alias("ctr_b")
    )
    return pivoted_df.withColumn("ctr_diff", col("ctr_a") - col("ctr_b"))
