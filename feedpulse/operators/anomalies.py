"""Time series anomaly detection using bands computed from a rolling baseline.

A point's baseline is the non-null values among the previous ``n`` points. The ``iqr`` detector
allows ``a`` interquartile ranges beyond the baseline's quartiles, and the ``sigma`` detector ``a``
standard deviations around its mean. A null value or an undefined band never triggers an alert.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    format_string,
    lit,
    sort_array,
    stddev_samp,
    timestamp_seconds,
    try_divide,
    when,
)

from feedpulse.execution import (
    broadcast_if_small,
    literal_table,
    repartition_across_cores,
    with_columns_no_pushdown,
)
from feedpulse.functions.arrays import sorted_quantile
from feedpulse.functions.metrics import deviation
from feedpulse.functions.text import format_fixed_point, format_percent
from feedpulse.functions.times import (
    QUARTER_HOUR,
    format_time_of_day,
    period_index,
    utc_date,
)
from feedpulse.operators.buckets import COUNT_METRICS, METRICS
from feedpulse.operators.series import to_long

IQR = "iqr"
SIGMA = "sigma"

# A value must be outside its band by more than this, so rounding error never triggers an alert.
TOLERANCE = 1e-9

_RULE_SCHEMA = "metric string, detector string, n int, a double"


@dataclass(frozen=True)
class Rule:
    """Alert rule for ``metric``: a ``detector``, window size ``n`` and band multiplier ``a``."""

    metric: str
    detector: str
    n: int
    a: float

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"{self}: the metric must be one of {', '.join(METRICS)}")
        if self.detector not in (IQR, SIGMA):
            raise ValueError(f"{self}: the detector must be {IQR} or {SIGMA}")
        if self.n < 2 or not self.a > 0:
            raise ValueError(f"{self}: n must be at least 2, and a positive")


def parse_rules(rules_df: DataFrame) -> list[Rule]:
    """Parse alert rules from a config table, allowing at most one rule per metric."""
    rules = [Rule(**row.asDict()) for row in rules_df.take(len(METRICS) + 1)]
    if len({rule.metric for rule in rules}) < len(rules):
        raise ValueError("a metric has more than one alert rule")
    return rules


def join_rules(
    points: DataFrame, rules: Sequence[Rule], on: Sequence[str] = ("metric",)
) -> DataFrame:
    """Join each point to the ``detector``, ``n`` and ``a`` of every matching rule."""
    rules_df = literal_table(points.sparkSession, map(astuple, rules), _RULE_SCHEMA)
    return points.join(broadcast_if_small(rules_df, len(rules)), list(on))


def baseline_aggregates(value: Column) -> dict[str, Column]:
    """Return the baseline aggregates the detectors need, for use over a window or a group."""
    return {
        "baseline": collect_list(value),
        "mean": avg(value),
        "sd": stddev_samp(value),
    }


def with_quartiles(points: DataFrame) -> DataFrame:
    """Add the baseline's linearly interpolated quartiles, ``q25`` and ``q75``."""
    sorted_baseline = col("ordered")
    return with_columns_no_pushdown(points, ordered=sort_array("baseline")).withColumns(
        {
            "q25": sorted_quantile(sorted_baseline, 0.25),
            "q75": sorted_quantile(sorted_baseline, 0.75),
        }
    )


def with_baseline(
    points: DataFrame, by: Sequence[str], order_col: str, window_sizes: Collection[int]
) -> DataFrame:
    """Add each point's baseline and its statistics. ``window_sizes`` lists the values of ``n``."""
    window = Window.partitionBy(*by).orderBy(order_col)
    frames = {n: window.rowsBetween(-n, -1) for n in window_sizes or [1]}
    aggregates = baseline_aggregates(col("value"))
    statistics = {
        name: _aggregate_over_rule_frame(expr, frames)
        for name, expr in aggregates.items()
    }
    return with_quartiles(points.withColumns(statistics))


def with_verdict(points: DataFrame) -> DataFrame:
    """Add ``low``, ``up``, ``deviation`` and ``is_alert`` from the baseline statistics and rule."""
    value, q25, q75, mean = (col(name) for name in ("value", "q25", "q75", "mean"))
    is_iqr = col("detector") == IQR
    margin = col("a") * when(is_iqr, q75 - q25).otherwise(col("sd"))
    bands_df = points.withColumns(
        {
            "low": when(is_iqr, q25).otherwise(mean) - margin,
            "up": when(is_iqr, q75).otherwise(mean) + margin,
            "deviation": deviation(value, mean),
        }
    )
    is_outlier = (value < col("low") - TOLERANCE) | (value > col("up") + TOLERANCE)
    return bands_df.withColumn("is_alert", coalesce(is_outlier, lit(False)))


def score(
    buckets: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Score every bucket against every rule, separately for each ``by`` group."""
    return score_points(to_long(buckets, [*by, "ts"], METRICS), rules, by)


def score_points(
    points: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Like ``score``, but for long-format rows with ``metric``, ``ts`` and ``value`` columns."""
    series_keys = [*by, "metric"]
    points = repartition_across_cores(join_rules(points, rules), *series_keys)
    return with_verdict(
        with_baseline(points, series_keys, "ts", {rule.n for rule in rules})
    )


def aggregate_over_baseline(aggregate: Column, rules: Sequence[Rule]) -> Column:
    """Evaluate an aggregate over each point's baseline window in the output of ``score_points``."""
    window = Window.partitionBy("metric").orderBy("ts")
    window_sizes = {rule.n for rule in rules} or {1}
    return _aggregate_over_rule_frame(
        aggregate, {n: window.rowsBetween(-n, -1) for n in window_sizes}
    )


def score_series(
    points: DataFrame, rule: Rule, by: Sequence[str], order_col: str
) -> DataFrame:
    """Score many series of one metric, such as one per post or per user, against a single rule."""
    points = points.withColumn("value", col(rule.metric).cast("double"))
    rule_cols = {"detector": lit(rule.detector), "a": lit(rule.a)}
    return with_verdict(
        with_baseline(points, by, order_col, [rule.n]).withColumns(rule_cols)
    )


def with_display_bands(scored_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the bands shown on daily charts. Alerting always uses the unsmoothed bands.

    IQR bands are noisy, so they are averaged over ``n`` buckets of the same date: the lower bound
    with a trailing window, the upper bound with a centred one. Sigma bands are not smoothed.
    """
    daily_window = Window.partitionBy("metric", utc_date("ts")).orderBy("ts")
    window_sizes = {rule.n for rule in rules if rule.detector == IQR} or {1}
    frames = {
        "low": {n: daily_window.rowsBetween(1 - n, 0) for n in window_sizes},
        "up": {
            n: daily_window.rowsBetween(-(n // 2), (n - 1) // 2) for n in window_sizes
        },
    }

    def display_bound(bound: str) -> Column:
        smoothed = _aggregate_over_rule_frame(avg(bound), frames[bound])
        return when(col("detector") == IQR, smoothed).otherwise(col(bound))

    return scored_df.withColumns(
        {"display_low": display_bound("low"), "display_up": display_bound("up")}
    )


def outages(
    buckets: DataFrame, rules: Sequence[Rule], quarter_hours: range
) -> DataFrame:
    """Score the zero values of the count metrics, filling missing buckets with 0.

    A total outage produces no rows, so ``score`` alone cannot detect it. ``quarter_hours`` holds
    the indices of the expected buckets, counted from the epoch. ``silent_buckets`` is the number
    of consecutive buckets in which the metric has been 0.
    """
    calendar = buckets.sparkSession.range(quarter_hours.start, quarter_hours.stop)
    calendar = calendar.select(timestamp_seconds(col("id") * QUARTER_HOUR).alias("ts"))
    filled_df = calendar.join(buckets, "ts", "left").fillna(0, subset=COUNT_METRICS)
    scored_df = score(
        filled_df, [rule for rule in rules if rule.metric in COUNT_METRICS]
    )

    bucket_index = period_index("ts", QUARTER_HOUR)
    running_window = Window.partitionBy("metric").orderBy("ts")
    last_nonzero_index = F.max(when(col("value") != 0, bucket_index)).over(
        running_window
    )
    zero_run_length = bucket_index - coalesce(
        last_nonzero_index, lit(quarter_hours.start - 1)
    )
    return scored_df.withColumn("silent_buckets", zero_run_length.cast("int")).filter(
        col("value") == 0
    )


def compute_alert_rates(buckets: DataFrame, candidates: Sequence[Rule]) -> DataFrame:
    """Count the buckets each candidate rule can score and the alerts it would have triggered.

    Candidates that differ only in detector or band multiplier share their baseline statistics.
    """
    window_sizes = sorted({rule.n for rule in candidates})
    points = to_long(buckets, ["ts"], METRICS).withColumn(
        "n", explode(lit(window_sizes))
    )
    baseline_df = with_baseline(
        repartition_across_cores(points, "metric", "n"),
        ["metric", "n"],
        "ts",
        window_sizes,
    )
    rule_keys = ["metric", "detector", "n", "a"]
    counts = (
        with_verdict(join_rules(baseline_df, candidates, on=["metric", "n"]))
        .groupBy(*rule_keys)
        .agg(
            count_if(col("value").isNotNull() & col("low").isNotNull()).alias("judged"),
            count_if("is_alert").alias("alerts"),
        )
    )
    candidates_df = literal_table(
        buckets.sparkSession, map(astuple, candidates), _RULE_SCHEMA
    )
    rates = candidates_df.join(counts, rule_keys, "left").fillna(
        0, subset=["judged", "alerts"]
    )
    return rates.withColumn("alert_share", try_divide("alerts", "judged"))


def build_alert_messages(scored_df: DataFrame) -> DataFrame:
    """Return the alerting points with their outbox ``key`` and ``text``."""
    bucket_label = concat_ws(
        " ", utc_date("ts").cast("string"), format_time_of_day("ts")
    )
    text = format_string(
        "Metric %s at %s UTC\nCurrent value: %s\nDeviation from the recent mean: %s",
        "metric",
        bucket_label,
        format_fixed_point(col("value"), 2),
        format_percent(100 * col("deviation")),
    )
    message_cols = {"key": concat_ws(" ", "metric", bucket_label), "text": text}
    return scored_df.filter("is_alert").withColumns(message_cols)


def _aggregate_over_rule_frame(
    aggregate: Column, frames: Mapping[int, WindowSpec]
) -> Column:
    """Aggregate over the frame matching each row's ``n``, since frame bounds must be constants."""
    smallest_size, *other_sizes = sorted(frames)
    result = aggregate.over(frames[smallest_size])
    for n in other_sizes:
        result = when(col("n") == n, aggregate.over(frames[n])).otherwise(result)
    return result
