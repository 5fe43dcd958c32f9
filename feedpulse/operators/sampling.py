"""Exact-size sampling without replacement, and A/A tests based on repeated sampling.

The input has one row per arm (``exp_group``) and user, with that user's ``ctr``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from feedpulse.execution import broadcast_if_small, materialize
from feedpulse.functions.hashing import derive_seed, uniform
from feedpulse.functions.metrics import sum_or_zero, sum_columns
from feedpulse.operators.significance import is_significant, with_welch
from feedpulse.tasks import Columns, Task, map_tasks

# Default number of tests per A/A check, and the cap on the default sample size per arm.
RUNS = 10_000
MAX_SAMPLE_SIZE = 500
MAX_PAIRED_ARMS = 1000

PAIR_KEYS = ("arm_a", "arm_b")

_RUNS_PER_TASK = 500
_VALUES_PER_BLOCK = 250_000


def sample_arms(users: DataFrame, seed: int, size: int | None = None) -> DataFrame:
    """Sample exactly ``size`` users per arm; by default a third, capped at ``MAX_SAMPLE_SIZE``.

    Selects the users with the smallest seeded hashes, so the sample is uniform and reproducible.
    """
    users = materialize(users)
    arm_sizes = materialize(users.groupBy("exp_group").agg(count("*").alias("units")))
    target_size = _default_sample_size(col("units")) if size is None else lit(size)
    min_by_size = F.min(struct("units", "exp_group"))
    arm_count, smallest_arm, expected_count = arm_sizes.agg(
        count("*"), min_by_size, sum_or_zero(target_size)
    ).first()
    if size is not None and arm_count and smallest_arm.units < size:
        raise ValueError(
            f"cannot draw {size} users from arm {smallest_arm.exp_group}, which has {smallest_arm.units}"
        )
    # The probability that fewer than target_size hashes fall under this threshold is below 1e-20.
    threshold = (target_size + 10 * sqrt(target_size) + 100) / col("units")
    hash_window = Window.partitionBy("exp_group").orderBy("draw", "user_id")
    sample = materialize(
        users.join(broadcast_if_small(arm_sizes, arm_count), "exp_group")
        .withColumn("draw", uniform(seed, "exp_group", "user_id"))
        .filter(col("draw") <= threshold)
        .withColumn("place", row_number().over(hash_window))
        .filter(col("place") <= target_size)
        .select(*users.columns)
    )
    if (actual_count := sample.count()) != expected_count:
        raise RuntimeError(
            f"seed {seed} drew only {actual_count} of {expected_count} users; choose another"
        )
    return sample


def count_units_by_ctr(users: DataFrame) -> DataFrame:
    """Count ``units`` per arm and CTR value. This frequency table is sufficient for subsampling."""
    return materialize(users.groupBy("exp_group", "ctr").agg(count("*").alias("units")))


def build_arm_pair(
    ctr_counts: DataFrame, arm_a: int, arm_b: int, sample_size: int | None = None
) -> DataFrame:
    """Return a single row with the two arms, their sizes and the sample size for testing them."""
    if arm_a == arm_b:
        raise ValueError("an A/A check needs two different arms")

    def count_units(arm: int) -> Column:
        return sum_or_zero(when(col("exp_group") == arm, col("units")))

    pair = ctr_counts.agg(
        lit(arm_a).alias("arm_a"),
        lit(arm_b).alias("arm_b"),
        count_units(arm_a).alias("units_a"),
        count_units(arm_b).alias("units_b"),
    )
    return _with_sample_size(pair, sample_size)


def build_all_arm_pairs(
    ctr_counts: DataFrame, sample_size: int | None = None
) -> DataFrame:
    """Return a ``build_arm_pair`` row for every pair of arms with at least two users each."""
    arm_sizes = (
        ctr_counts.groupBy("exp_group")
        .agg(*sum_columns("units"))
        .filter(col("units") >= 2)
    )
    if (arm_count := arm_sizes.count()) > MAX_PAIRED_ARMS:
        raise ValueError(
            f"{arm_count} arms are too many to pair off; the most is {MAX_PAIRED_ARMS}"
        )
    sorted_arms = arm_sizes.agg(
        sort_array(collect_list(struct("exp_group", "units"))).alias("arms")
    )
    pairs = (
        sorted_arms.select("arms", posexplode("arms").alias("position", "a"))
        .select(
            "a",
            explode(F.slice("arms", col("position") + 2, F.size("arms"))).alias("b"),
        )
        .select("a.exp_group", "b.exp_group", "a.units", "b.units")
        .toDF(*PAIR_KEYS, "units_a", "units_b")
    )
    return _with_sample_size(pairs, sample_size)


def run_aa_tests(
    ctr_counts: DataFrame, pairs: DataFrame, seed: int, runs: int = RUNS
) -> DataFrame:
    """Run Welch's t-test ``runs`` times per pair, resampling both arms each time.

    Pairs in which either arm has fewer than two users produce no rows. Pairs with the same sample
    size reuse the samples of any arm they have in common.
    """
    sample_size = col("sample_size")
    pair_arms = pairs.filter(sample_size <= least("units_a", "units_b")).select(
        *PAIR_KEYS, sample_size, explode(array(*PAIR_KEYS)).alias("exp_group")
    )
    sample_keys = ["exp_group", "sample_size"]
    sample_moments = _compute_sample_moments(
        ctr_counts, pair_arms.select(*sample_keys).distinct(), seed, runs
    )
    is_a = col("exp_group") == col("arm_a")
    pair_moments = (
        sample_moments.join(pair_arms, sample_keys)
        .groupBy(*PAIR_KEYS, "run", sample_size)
        .agg(
            *(
                F.max(when(side_filter, col(name))).alias(f"{name}_{side}")
                for name in ("mean", "var")
                for side, side_filter in (("a", is_a), ("b", ~is_a))
            )
        )
    )
    return with_welch(
        pair_moments.withColumns({"n_a": sample_size, "n_b": sample_size})
    ).drop("n_a", "n_b")


def compute_rejection_rates(
    pairs: DataFrame, tests: DataFrame, runs: int = RUNS
) -> DataFrame:
    """Compute each pair's rejection rate. A properly randomized split gives about 5% or less."""
    rejection_counts = tests.groupBy(*PAIR_KEYS).agg(
        count_if(is_significant()).alias("rejected")
    )
    rejected = coalesce("rejected", lit(0))
    return pairs.join(rejection_counts, list(PAIR_KEYS), "left").select(
        *pairs.columns,
        lit(runs).alias("runs"),
        rejected.alias("rejected"),
        (100 * rejected / runs).alias("rejected_pct"),
    )


def _default_sample_size(unit_count: Column) -> Column:
    return least(floor(unit_count / 3), lit(MAX_SAMPLE_SIZE)).cast("int")


def _with_sample_size(pairs: DataFrame, sample_size: int | None) -> DataFrame:
    pairs = materialize(pairs)
    min_arm_size = least("units_a", "units_b")
    if sample_size is None:
        return pairs.withColumn(
            "sample_size", greatest(_default_sample_size(min_arm_size), lit(2))
        )
    if sample_size < 2:
        raise ValueError("a test needs samples of at least two users")
    if undersized_pair := pairs.filter(min_arm_size < sample_size).first():
        raise ValueError(
            f"cannot draw {sample_size} users from each arm of {undersized_pair.asDict()}"
        )
    return pairs.withColumn("sample_size", lit(sample_size))


def _compute_sample_moments(
    ctr_counts: DataFrame, requests: DataFrame, seed: int, runs: int
) -> DataFrame:
    """Compute the sample ``mean`` and ``var`` for each ``run``, requested arm and sample size.

    An arm's users are indexed consecutively and split into blocks of bounded size. Each run samples
    a seeded set of indices. Every block generates the same indices and computes partial sums for
    those in its range, so users are not replicated per run and no task has to load an entire arm.
    """
    first_run = col("first_run")
    tasks = (
        _split_into_blocks(ctr_counts)
        .join(requests, "exp_group")
        .withColumn("first_run", explode(lit(list(range(1, runs + 1, _RUNS_PER_TASK)))))
        .withColumn("runs", least(lit(_RUNS_PER_TASK), runs + 1 - first_run))
        .withColumn("seed", derive_seed(seed, "exp_group", "sample_size", first_run))
    )
    sample_keys = ["exp_group", "sample_size"]
    output_schema = (
        "run int, total double, squares double, least double, greatest double"
    )
    sample_size = col("sample_size")
    variance = (F.sum("squares") - F.sum("total") ** 2 / sample_size) / (
        sample_size - 1
    )
    return (
        map_tasks(tasks, sample_keys, _compute_block_sums, output_schema)
        .groupBy(*sample_keys, "run")
        .agg(
            (F.sum("total") / sample_size).alias("mean"),
            when(F.min("least") < F.max("greatest"), variance)
            .otherwise(0.0)
            .alias("var"),
        )
    )


def _split_into_blocks(ctr_counts: DataFrame) -> DataFrame:
    """Hash each arm's CTR counts into blocks, each with its ``offset`` in the ``population``."""
    block_counts = ctr_counts.groupBy("exp_group").agg(
        ceil(count("*") / _VALUES_PER_BLOCK).alias("blocks")
    )
    by_block = ctr_counts.join(block_counts, "exp_group").groupBy(
        "exp_group", pmod(xxhash64("ctr"), "blocks").alias("block")
    )
    arm_window = Window.partitionBy("exp_group")
    block_offsets = by_block.agg(*sum_columns("units")).select(
        "exp_group",
        "block",
        (F.sum("units").over(arm_window.orderBy("block")) - col("units")).alias(
            "offset"
        ),
        F.sum("units").over(arm_window).alias("population"),
    )
    entries = sort_array(collect_list(struct("ctr", "units")))
    block_values = by_block.agg(
        entries["ctr"].alias("values"), entries["units"].alias("counts")
    )
    return block_values.join(block_offsets, ["exp_group", "block"])


def _compute_block_sums(task: Task) -> Columns:
    rng = np.random.default_rng(task.seed)
    sampled_indices = [
        rng.choice(task.population, task.sample_size, replace=False, shuffle=False)
        for _ in range(task.runs)
    ]
    local_indices = np.stack(sampled_indices) - task.offset
    cumulative_counts = np.cumsum(task.counts)
    in_block = (local_indices >= 0) & (local_indices < cumulative_counts[-1])
    values = task.values[
        np.searchsorted(cumulative_counts[:-1], local_indices, side="right")
    ]
    return {
        "run": task.first_run + np.arange(task.runs),
        "total": values.sum(axis=1, where=in_block),
        "squares": np.square(values).sum(axis=1, where=in_block),
        "least": values.min(axis=1, where=in_block, initial=np.inf),
        "greatest": values.max(axis=1, where=in_block, initial=-np.inf),
    }
