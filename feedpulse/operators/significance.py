"""Two-sided, two-sample significance tests, computed for many comparisons at once.

Each test takes rows with an ``is_a`` flag, ignores null values, and returns one row per ``by``
group. Differences are side A minus side B. Undefined results are null, never NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    log1p,
    nullif,
    rank,
    signum,
    sqrt,
    try_divide,
    when,
)

from feedpulse.functions.metrics import members, sample_variance, sum_or_zero
from feedpulse.functions.tails import normal_p_value, student_t_p_value

ALPHA = 0.05

# Number of bins per unit of log(1 + value); values are ranked within each bin.
_RANK_RANGES = 2048


def is_significant(alpha: float = ALPHA) -> Column:
    """Return whether ``p_value`` is at most ``alpha``; a null p-value is not significant."""
    return coalesce(col("p_value") <= alpha, lit(False))


def side_moments(value_col: str) -> list[Column]:
    """Return the aggregates ``n_a``, ``n_b``, ``mean_a``, ``mean_b``, ``var_a`` and ``var_b``."""
    values_by_side = {
        "a": when(col("is_a"), col(value_col)),
        "b": when(~col("is_a"), col(value_col)),
    }
    agg_funcs = {"n": count, "mean": avg, "var": sample_variance}
    return [
        agg_func(values).alias(f"{name}_{side}")
        for name, agg_func in agg_funcs.items()
        for side, values in values_by_side.items()
    ]


def with_welch(moments: DataFrame) -> DataFrame:
    """Add Welch's ``t``, ``df`` and ``p_value``, computed from both sides' moments.

    They are null if a side has fewer than two values or both variances are 0.
    """
    squared_se_a = try_divide("var_a", "n_a")
    squared_se_b = try_divide("var_b", "n_b")
    squared_se = nullif(squared_se_a + squared_se_b, lit(0.0))
    dof_denominator = try_divide(squared_se_a**2, col("n_a") - 1) + try_divide(
        squared_se_b**2, col("n_b") - 1
    )
    return moments.withColumns(
        {
            "t": (col("mean_a") - col("mean_b")) / sqrt(squared_se),
            "df": try_divide(squared_se**2, dof_denominator),
        }
    ).withColumn("p_value", student_t_p_value(col("t"), col("df")))


def welch_test(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Run Welch's unequal-variance t-test. Only each task's partial aggregates are shuffled."""
    return with_welch(df.groupBy(*by).agg(*side_moments(value_col))).drop(
        "var_a", "var_b"
    )


def with_holm_correction(tests: DataFrame, family_keys: Sequence[str]) -> DataFrame:
    """Add ``p_adjusted``, the Holm-corrected p-value per test family, ignoring undefined tests."""
    family_window = Window.partitionBy(*family_keys)
    p_value = col("p_value")
    rank_window = family_window.orderBy(p_value.asc_nulls_last())
    remaining_tests = count(p_value).over(family_window) - rank().over(rank_window) + 1
    scaled = tests.withColumn("p_adjusted", remaining_tests * p_value)
    p_adjusted = least(F.max("p_adjusted").over(rank_window), lit(1.0))
    return scaled.withColumn("p_adjusted", when(p_value.isNotNull(), p_adjusted))


def welch_test_from_counts(
    value_counts: DataFrame, value: Column, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test on a frequency table, weighting each row by ``count_col``."""
    observations = value_counts.select(*by, "is_a", value.alias("x"), count_col).dropna(
        subset="x"
    )
    x = col("x")
    weight = col(count_col)
    side_keys = [*by, "is_a"]
    n = F.sum(weight)
    means = observations.groupBy(*side_keys).agg((F.sum(weight * x) / n).alias("mean"))
    sum_of_squares = when(
        F.min(x) < F.max(x), F.sum(weight * (x - col("mean")) ** 2)
    ).otherwise(0.0)
    side_stats = observations.join(means, side_keys).groupBy(*side_keys, "mean")
    side_stats = side_stats.agg(
        n.alias("n"), try_divide(sum_of_squares, n - 1).alias("var")
    )
    moment_aggs = (
        F.max(when(col("is_a") == is_a, col(name))).alias(f"{name}_{side}")
        for name in ("n", "mean", "var")
        for side, is_a in (("a", True), ("b", False))
    )
    return with_welch(side_stats.groupBy(*by).agg(*moment_aggs)).drop("var_a", "var_b")


def mann_whitney_test(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Run the Mann-Whitney U test on exact ranks, with tie and continuity corrections.

    ``u`` is the number of pairs in which side A is greater, with ties counting as half. To avoid
    sorting an entire sample in one task, equal values are aggregated into counts, ranked within
    narrow bins, and offset by the cumulative totals of the lower bins. Input rows may be cohorts.
    """
    x = col(value_col)
    count_a = col("a")
    count_b = col("b")
    value_bin = floor(signum(x) * log1p(F.abs(x)) * _RANK_RANGES).alias("value_range")
    tie_size = (count_a + count_b).cast("double")
    count_a_agg, count_b_agg = (
        sum_or_zero(when(col("is_a") == is_a, members(df))) for is_a in (True, False)
    )
    value_stats = (
        df.filter(x.isNotNull())
        .groupBy(*by, value_col)
        .agg(count_a_agg.alias("a"), count_b_agg.alias("b"))
        .select(
            "*",
            value_bin,
            (count_a.cast("double") * count_b / 2).alias("u"),
            (tie_size**3 - tie_size).alias("ties"),
            lit(1).alias("distinct"),
        )
    )
    bin_stats = _merge_rank_statistics(
        value_stats, [*by, "value_range"], order=value_col
    )
    group_stats = _merge_rank_statistics(bin_stats, by, order="value_range")

    pair_count = count_a.cast("double") * count_b
    n = (count_a + count_b).cast("double")
    variance = pair_count / 12 * (n + 1 - try_divide("ties", n * (n - 1)))
    u = when(pair_count > 0, col("u"))
    z = when(
        col("distinct") > 1, try_divide(F.abs(u - pair_count / 2) - 0.5, sqrt(variance))
    )
    result = group_stats.select(
        *by, count_a.alias("n_a"), count_b.alias("n_b"), u.alias("u"), z.alias("z")
    )
    return result.withColumn("p_value", normal_p_value(col("z")))


def sample_ratio_mismatch_test(
    df: DataFrame, by: Sequence[str], share_a: float = 0.5
) -> DataFrame:
    """Test whether side A's share of the rows equals ``share_a``, using a normal approximation."""
    if not 0 < share_a < 1:
        raise ValueError(f"a side's share must lie between 0 and 1, not {share_a}")
    n_a, n = count_if("is_a"), count("*")
    sample_sizes = df.groupBy(*by).agg(
        n_a.alias("n_a"),
        (n - n_a).alias("n_b"),
        ((n_a - n * share_a) / sqrt(n * (share_a * (1 - share_a)))).alias("z"),
    )
    return sample_sizes.withColumn("p_value", normal_p_value(F.abs("z")))


def _merge_rank_statistics(
    partial_stats: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Merge the partial rank statistics of disjoint, ordered value ranges.

    Every side A value exceeds every side B value in a preceding range, so those pairs add to ``u``.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_b_count = coalesce(F.sum("b").over(preceding_window), lit(0)).cast(
        "double"
    )
    return (
        partial_stats.withColumn("u", col("u") + col("a") * preceding_b_count)
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in ("a", "b", "u", "ties", "distinct")))
    )
