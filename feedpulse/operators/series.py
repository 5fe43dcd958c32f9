"""Gap-filled daily and hourly time series per audience segment.

Events are first aggregated to one row per segment and period, so the length of a series depends
only on the date range, not on the size of the logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from feedpulse.execution import (
    literal_table,
    materialize,
    materialize_and_maybe_broadcast,
    union_by_name,
)
from feedpulse.functions.metrics import (
    known_user_counts,
    pooled_ctr,
    sample_variance,
    sum_columns,
)
from feedpulse.functions.segments import ALL_SEGMENT, segment_name
from feedpulse.functions.times import (
    DAY,
    HOUR,
    epoch_seconds,
    add_hours,
    midnight_literal,
    period_index,
    period_start,
)
from feedpulse.periods import DateRange

DAILY_METRICS = ("posts", "ctr", "actions")
HOURS_PER_DAY = DAY // HOUR

_WORD_BITS = 64


def coalesce_metric_default(value: str) -> Column:
    """Replace a null ``value`` with 0 in a long-format metrics table; CTR stays null."""
    return coalesce(value, when(col("metric") != "ctr", 0.0))


def to_long(
    wide_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns into ``metric`` and ``value`` rows."""
    numeric_df = wide_df.select(*keys, *(col(name).cast("double") for name in metrics))
    return numeric_df.unpivot(list(keys), list(metrics), "metric", "value")


def fill_gaps(
    points: DataFrame, by: Sequence[str], index_col: str, first: Column, last: Column
) -> DataFrame:
    """Add a row to each series for every missing ``index_col`` value from ``first`` to ``last``.

    ``index_col`` is a date or integer column. Added rows are null in all non-key columns. Each
    point is exploded over the gap that follows it, so the input is scanned once and no join to a
    date spine is needed.
    """
    series_window = Window.partitionBy(*by).orderBy(index_col)
    current_index = col(index_col)
    start = when(lag(current_index).over(series_window).isNull(), first).otherwise(
        current_index
    )
    stop = coalesce(lead(current_index).over(series_window) - 1, last)
    spans = points.withColumn("span", sequence(start, stop))
    value_cols = [name for name in points.columns if name not in (*by, index_col)]
    return spans.withColumn("filled", explode("span")).select(
        *by,
        col("filled").alias(index_col),
        *(
            when(col("filled") == current_index, col(name)).alias(name)
            for name in value_cols
        ),
    )


def fill_days(points: DataFrame, by: Sequence[str], days: DateRange) -> DataFrame:
    """Apply ``fill_gaps`` to ``event_date`` over the given date range."""
    return fill_gaps(points, by, "event_date", lit(days.first), lit(days.last))


def compute_daily_metrics(feed: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Compute distinct posts, CTR of known users, and action count for each date with data.

    Returns one ``segment`` for all users and one for each value of each of the ``attributes``.
    """
    count_aggs = (count("action").alias("actions"), *known_user_counts())
    metric_aggs = (pooled_ctr().alias("ctr"), *sum_columns("actions"))
    if not attributes:
        post_counts = feed.groupBy("event_date", "post_id").agg(*count_aggs)
        daily_metrics = post_counts.groupBy("event_date").agg(
            count("post_id").alias("posts"), *metric_aggs
        )
        return daily_metrics.select(
            lit(ALL_SEGMENT).alias("segment"), "event_date", *DAILY_METRICS
        )
    attribute_counts = materialize(
        feed.groupBy("event_date", *attributes).agg(*count_aggs)
    )
    segment_counts = _explode_segments(attribute_counts, "segment", attributes)
    group_keys = ["segment", "event_date"]
    return (
        segment_counts.groupBy(*group_keys)
        .agg(*metric_aggs)
        .join(_count_daily_posts(feed, segment_counts, attributes), group_keys, "left")
        .fillna(0, subset="posts")
        .select(*group_keys, *DAILY_METRICS)
    )


def daily_metric_series(
    feed: DataFrame, days: DateRange, attributes: Sequence[str]
) -> DataFrame:
    """Return the daily metrics in long format for every date in ``days``.

    The all-users segment is included even if the feed is empty.
    """
    placeholder = literal_table(
        feed.sparkSession,
        [(ALL_SEGMENT, days.first)],
        "segment string, event_date date",
    )
    points = (
        union_by_name(compute_daily_metrics(days.select(feed), attributes), placeholder)
        .repartition("segment")
        .groupBy("segment", "event_date")
        .agg(*(F.max(name).alias(name) for name in DAILY_METRICS))
    )
    series = to_long(
        fill_days(points, ["segment"], days), ["segment", "event_date"], DAILY_METRICS
    )
    return series.select(
        "segment",
        "metric",
        "event_date",
        coalesce_metric_default("value").alias("value"),
    )


def count_daily_actions_by_segment(
    feed: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Count feed actions per attribute value and date, omitting dates with no actions."""
    attribute_counts = _count_actions(feed, col("event_date"), attributes)
    segment_counts = _explode_segments(
        attribute_counts, "segment", attributes, everyone=False
    )
    return segment_counts.groupBy("segment", "event_date").agg(*sum_columns("actions"))


def compute_hourly_load(
    feed: DataFrame,
    days: DateRange,
    attributes: Sequence[str] = (),
    always: Sequence[str] = (ALL_SEGMENT,),
) -> DataFrame:
    """Count feed actions for every hour in ``days``, overall and per attribute value.

    Returns ``series``, ``ts``, ``hour_index`` (zero-based) and ``actions``, partitioned by series.
    The series listed in ``always`` are included even if they have no actions.
    """
    hour_index = (period_index("time", HOUR) - epoch_seconds(days.first) // HOUR).cast(
        "int"
    )
    attribute_counts = _count_actions(
        days.select(feed), hour_index.alias("hour_index"), attributes
    )
    placeholders = literal_table(
        feed.sparkSession,
        [(name, 0) for name in always],
        "series string, hour_index int",
    )
    points = (
        union_by_name(
            _explode_segments(attribute_counts, "series", attributes), placeholders
        )
        .groupBy("series", "hour_index")
        .agg(*sum_columns("actions"))
    )
    last_hour = days.days * HOURS_PER_DAY - 1
    return fill_gaps(points, ["series"], "hour_index", lit(0), lit(last_hour)).select(
        "series",
        add_hours(midnight_literal(days.first), col("hour_index")).alias("ts"),
        "hour_index",
        coalesce("actions", lit(0)).alias("actions"),
    )


def with_z_scores(load: DataFrame) -> DataFrame:
    """Add z-scores per hourly series, keeping the mean and standard deviation to invert them."""
    series_window = Window.partitionBy("series")
    moments = load.withColumns(
        {
            "series_mean": avg("actions").over(series_window),
            "series_sd": stddev_samp("actions").over(series_window),
        }
    )
    centred = col("actions") - col("series_mean")
    return moments.withColumn("z", try_divide(centred, "series_sd"))


def collect_series(load: DataFrame) -> DataFrame:
    """Collect each hourly series into one row with its ``start`` and time-ordered ``counts``.

    This is the models' input format. A year of hourly data takes 70 KB regardless of traffic.
    """
    sorted_points = sort_array(collect_list(struct("hour_index", "actions")))
    return load.groupBy("series").agg(
        F.min("ts").alias("start"), sorted_points.getField("actions").alias("counts")
    )


def summarize_load(feed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute load statistics and the first, last and peak hour per group, ignoring empty hours."""
    hourly_counts = _count_actions(feed, period_start("time", HOUR).alias("ts"), by)
    return hourly_counts.groupBy(*by).agg(
        count("*").alias("hours"),
        F.min("actions").alias("min_actions"),
        F.max("actions").alias("max_actions"),
        avg("actions").alias("mean_actions"),
        sqrt(sample_variance("actions")).alias("sd_actions"),
        F.min("ts").alias("first_ts"),
        min_by("actions", "ts").alias("first_actions"),
        F.max("ts").alias("last_ts"),
        max_by("actions", "ts").alias("last_actions"),
        min_by("ts", struct(-col("actions"), "ts")).alias("peak_ts"),
    )


def _count_actions(
    feed: DataFrame, period: Column, attributes: Sequence[str]
) -> DataFrame:
    actions = feed.filter(col("action").isNotNull())
    return actions.groupBy(period, *attributes).agg(count("*").alias("actions"))


def _count_daily_posts(
    feed: DataFrame, segment_counts: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute the exact distinct count of ``posts`` per segment and date using bitmasks.

    ``segment_counts`` maps attribute values to segments. Each segment is assigned a bit in a 64-bit
    word, in descending order of actions. Each post and date then needs one row per word rather than
    one per segment or attribute combination, and those rows are combined before the shuffle.
    """
    segment_sizes = (
        segment_counts.groupBy("segment")
        .agg(*sum_columns("actions"))
        .sort(desc("actions"))
    )
    segment_id = col("number")
    bit_positions = materialize(
        segment_sizes.withColumn("number", monotonically_increasing_id())
    ).select(
        "segment",
        floor(segment_id / _WORD_BITS).alias("word"),
        (segment_id % _WORD_BITS).cast("int").alias("bit"),
    )
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), col("bit")))
    join_keys = (col(name).alias(f"mask_{name}") for name in attributes)
    masks = materialize_and_maybe_broadcast(
        segment_counts.join(bit_positions, "segment")
        .groupBy(*join_keys, "word")
        .agg(mask.alias("mask"))
    )
    return (
        feed.filter(col("post_id").isNotNull())
        .join(masks, [col(name).eqNullSafe(col(f"mask_{name}")) for name in attributes])
        .groupBy("event_date", "post_id", "word")
        .agg(bit_or("mask").alias("mask"))
        .withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .filter(bit_get("mask", "bit") == 1)
        .groupBy("event_date", "word", "bit")
        .agg(count("*").alias("posts"))
        .join(bit_positions, ["word", "bit"])
        .select("segment", "event_date", "posts")
    )


def _explode_segments(
    df: DataFrame, output_col: str, attributes: Sequence[str], everyone: bool = True
) -> DataFrame:
    """Explode each row into one row per segment it belongs to, named in ``output_col``."""
    segments = [
        *([lit(ALL_SEGMENT)] if everyone else []),
        *map(segment_name, attributes),
    ]
    return df.withColumn(output_col, explode(array(*segments))).filter(
        col(output_col).isNotNull()
    )
