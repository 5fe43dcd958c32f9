"""Estimate a campaign's effect on daily metrics against a counterfactual fit on the pre-period.

The input is one row per study and day, from ``pre_start`` through ``post_end``, with the metric's
``value`` and the study's four period dates. Null values are skipped. Days between the periods are
forecast to keep the seasonality aligned, but are not evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from feedpulse.execution import literal_table, union_by_name
from feedpulse.functions.hashing import derive_seed
from feedpulse.models import local_level
from feedpulse.models.local_level import DAYS_PER_WEEK
from feedpulse.operators import series
from feedpulse.periods import DateRange
from feedpulse.sources.schemas import CAMPAIGN_PERIODS, COLUMNS, to_ddl
from feedpulse.tasks import Columns, Task, map_tasks

DRAWS = 10_000

MESSENGER_CONTROLS = ("senders", "messages")

_EFFECT_COLUMNS = ("effect", "effect_low", "effect_high")


@dataclass(frozen=True)
class ImpactStudy:
    """A study that fits ``metric`` on the ``pre`` period and evaluates it on ``post``."""

    name: str
    metric: str
    pre: DateRange
    post: DateRange

    @classmethod
    def parse(cls, text: str) -> ImpactStudy:
        """Parse ``name,metric,pre_start..pre_end,post_start..post_end``."""
        name, metric, pre, post = text.split(",")
        return cls(name, metric, DateRange.parse(pre), DateRange.parse(post))


def build_periods_table(
    spark: SparkSession, studies: Sequence[ImpactStudy]
) -> DataFrame:
    """Convert the studies to a DataFrame with the ``campaign_periods`` schema."""
    if len({(study.name, study.metric) for study in studies}) < len(studies):
        raise ValueError("two studies of one metric have the same name")
    rows = (
        (s.name, s.metric, s.pre.first, s.pre.last, s.post.first, s.post.last)
        for s in studies
    )
    return literal_table(spark, rows, to_ddl(COLUMNS[CAMPAIGN_PERIODS]))


def compute_daily_study_metrics(feed: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute each study's daily metric values. Raise ``ValueError`` if a study is invalid."""
    is_valid = (
        col("metric").isin(*series.DAILY_METRICS)
        & (col("pre_start") <= col("pre_end"))
        & (col("pre_end") < col("post_start"))
        & (col("post_start") <= col("post_end"))
    )
    invalid_study, min_date, max_date = periods.agg(
        F.min(when(~is_valid, col("study"))), F.min("pre_start"), F.max("post_end")
    ).first()
    if invalid_study is not None:
        raise ValueError(
            f"study {invalid_study!r} needs a post-period that follows its pre-period, "
            f"and one of the metrics {', '.join(series.DAILY_METRICS)}"
        )
    daily = series.compute_daily_metrics(
        DateRange(min_date, max_date).select(feed) if min_date else feed
    )
    observed = series.to_long(daily, ["event_date"], series.DAILY_METRICS)
    return (
        periods.withColumn("event_date", explode(sequence("pre_start", "post_end")))
        .join(observed, ["metric", "event_date"], "left")
        .withColumn("value", series.coalesce_metric_default("value"))
    )


def count_daily_segment_actions(
    feed: DataFrame, attributes: Sequence[str], pre: DateRange, post: DateRange
) -> DataFrame:
    """Count daily feed actions for each segment that was active in the pre-period."""
    if post.first <= pre.last:
        raise ValueError(f"the post-period {post} must follow the pre-period {pre}")
    date_range = DateRange(pre.first, post.last)
    observed = series.count_daily_actions_by_segment(
        date_range.select(feed), attributes
    )
    first_active = F.min("event_date").over(Window.partitionBy("segment"))
    eligible = observed.withColumn("since", first_active).filter(
        col("since") <= pre.last
    )
    return series.fill_days(
        eligible.drop("since"), ["segment"], date_range
    ).withColumns(
        {
            "value": zeroifnull("actions").cast("double"),
            "pre_end": lit(pre.last),
            "post_start": lit(post.first),
        }
    )


def with_messenger_controls(study_days: DataFrame, messages: DataFrame) -> DataFrame:
    """Add daily ``MESSENGER_CONTROLS`` (0 without messages), reading only the input date range."""
    min_date, max_date = study_days.agg(
        F.min("event_date"), F.max("event_date")
    ).first()
    messages = (
        DateRange(min_date, max_date).select(messages)
        if min_date
        else messages.limit(0)
    )
    senders = messages.groupBy("event_date", "user_id").agg(
        count("receiver_id").alias("sent")
    )
    daily = senders.groupBy("event_date").agg(
        count("user_id").alias("senders"), F.sum("sent").alias("messages")
    )
    return study_days.join(daily, "event_date", "left").fillna(
        0, subset=MESSENGER_CONTROLS
    )


def estimate_pointwise_effects(
    study_days: DataFrame,
    by: Sequence[str],
    seed: int,
    draws: int = DRAWS,
    season_days: int = DAYS_PER_WEEK,
    controls: Sequence[str] = (),
) -> DataFrame:
    """Return each post-period day's ``actual``, counterfactual with a 95% interval, and effects.

    ``sum_low`` and ``sum_high`` bound the cumulative counterfactual's error up to that day, and
    ``p_value`` is the tail probability of the observed cumulative effect. They are computed from
    full simulated paths because errors are autocorrelated. ``weekly_season`` is false if the
    pre-period had too few values to fit seasonality, in which case the counterfactual has none.

    ``controls`` names covariate columns whose relation to the metric is fit on the pre-period. A
    study drops a control that is null on any of its days or is redundant with earlier controls.
    """
    _validate_season_days(season_days)

    def estimate_study(study: Task) -> Columns:
        rng = np.random.default_rng(study.seed)
        history = study.values[: study.pre_days]
        actual = study.values[-study.post_days :]
        horizon = len(study.values) - study.pre_days
        control_series = (getattr(study, f"control_{i}") for i in range(len(controls)))
        complete_controls = [
            values for values in control_series if np.isfinite(values).all()
        ]
        predicted, paths = local_level.predict_counterfactual(
            history, horizon, draws, rng, season_days, complete_controls
        )
        comparison = _compare_to_counterfactual(
            actual, predicted[-study.post_days :], paths[-study.post_days :]
        )
        is_seasonal = np.full(
            study.post_days, local_level.can_fit_seasonality(history, season_days)
        )
        return {**comparison, "weekly_season": is_seasonal}

    studies = _collect_series(study_days, by, seed, controls)
    output_schema = (
        "day int, actual double, predicted double, predicted_low double, predicted_high double, "
        "sum_low double, sum_high double, p_value double, weekly_season boolean"
    )
    effect = col("actual") - col("predicted")
    return map_tasks(
        studies, [*by, "post_start"], estimate_study, output_schema
    ).withColumns(
        {
            "event_date": date_add("post_start", "day"),
            "effect": effect,
            "cumulative_effect": F.sum(effect).over(
                Window.partitionBy(*by).orderBy("day")
            ),
        }
    )


def predict_pre_period(
    study_days: DataFrame,
    by: Sequence[str],
    seed: int,
    draws: int = DRAWS,
    season_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return each pre-period day's actual value and one-step-ahead prediction."""
    _validate_season_days(season_days)

    def predict_study(study: Task) -> Columns:
        history = study.values[: study.pre_days]
        rng = np.random.default_rng(study.seed)
        fitted, paths = local_level.predict_one_day_ahead(
            history, draws, rng, season_days
        )
        low, high = fitted + _compute_interval_offsets(paths - fitted[:, None])
        columns = {
            "actual": history,
            "fitted": fitted,
            "fitted_low": low,
            "fitted_high": high,
        }
        return {"day": np.arange(len(history)), **columns}

    output_schema = (
        "day int, actual double, fitted double, fitted_low double, fitted_high double"
    )
    actual = col("actual")
    return map_tasks(
        _collect_series(study_days, by, seed),
        [*by, "first_date"],
        predict_study,
        output_schema,
    ).select(
        *by,
        date_add("first_date", "day").alias("event_date"),
        actual,
        "fitted",
        "fitted_low",
        "fitted_high",
        (actual - col("fitted")).alias("residual"),
        actual.between(col("fitted_low"), col("fitted_high")).alias("inside"),
    )


def summarize_effects(pointwise_effects: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each study's total, average and relative effect, with a 95% interval and p-value."""
    actual = F.sum("actual")
    num_days = count("actual")
    predicted = F.sum(when(col("actual").isNotNull(), col("predicted")))
    effect = actual - predicted
    return pointwise_effects.groupBy(*by).agg(
        num_days.cast("int").alias("post_days"),
        actual.alias("actual_sum"),
        predicted.alias("predicted_sum"),
        effect.alias("effect"),
        try_divide(effect, num_days).alias("avg_effect"),
        try_divide(effect, predicted).alias("rel_effect"),
        (effect - max_by("sum_high", "day")).alias("effect_low"),
        (effect - max_by("sum_low", "day")).alias("effect_high"),
        when(num_days > 0, max_by("p_value", "day")).alias("p_value"),
    )


def summarize_daily_and_relative_effects(
    pointwise_effects: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each study's average daily effect and relative effect, with 95% intervals."""
    num_days = col("post_days")
    predicted = col("predicted_sum")
    return summarize_effects(pointwise_effects, by).select(
        *by,
        num_days,
        try_divide("actual_sum", num_days).alias("avg_actual"),
        try_divide(predicted, num_days).alias("avg_predicted"),
        *(try_divide(name, num_days).alias(f"avg_{name}") for name in _EFFECT_COLUMNS),
        *(
            when(predicted > 0, col(name) / predicted).alias(f"rel_{name}")
            for name in _EFFECT_COLUMNS
        ),
        _interval_excludes_zero().alias("significant"),
    )


def summarize_with_controls(
    study_days: DataFrame,
    by: Sequence[str],
    controls: Sequence[str],
    seed: int,
    season_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Summarize each study's effect adjusted for ``controls``, alongside its unadjusted effect.

    Controls adjust for confounders that affect both them and the metric, such as a holiday. If the
    campaign also affected a control, part of its effect is removed too. Each control is therefore
    also evaluated as a metric, and ``moved_controls`` counts those outside their own 95% interval.
    ``study_days`` is read several times, so it should be cheap to scan.
    """
    if not controls:
        raise ValueError("name at least one control")
    adjusted = summarize_effects(
        estimate_pointwise_effects(
            study_days, by, seed, season_days=season_days, controls=controls
        ),
        by,
    )

    def control_as_metric(name: str) -> DataFrame:
        return study_days.withColumns(
            {"control": lit(name), "value": col(name).cast("double")}
        )

    series_keys = [*by, "control"]
    is_metric = col("control").isNull()
    univariate = union_by_name(
        study_days, *map(control_as_metric, dict.fromkeys(controls))
    )
    univariate = summarize_effects(
        estimate_pointwise_effects(
            univariate, series_keys, seed, season_days=season_days
        ),
        series_keys,
    )
    unadjusted = univariate.groupBy(*by).agg(
        *(
            F.max(when(is_metric, col(name))).alias(f"plain_{name}")
            for name in _EFFECT_COLUMNS
        ),
        count_if(~is_metric & _interval_excludes_zero())
        .cast("int")
        .alias("moved_controls"),
    )
    return adjusted.withColumn("significant", _interval_excludes_zero()).join(
        unadjusted, list(by)
    )


def _interval_excludes_zero() -> Column:
    return coalesce((col("effect_low") > 0) | (col("effect_high") < 0), lit(False))


def _validate_season_days(season_days: int) -> None:
    if season_days < 1:
        raise ValueError(f"season_days must be at least 1, not {season_days}")


def _collect_series(
    study_days: DataFrame, by: Sequence[str], seed: int, controls: Sequence[str] = ()
) -> DataFrame:
    event_date = col("event_date")

    def collect_in_date_order(name: str) -> Column:
        dated_value = struct(event_date, col(name).cast("double").alias("value"))
        return sort_array(collect_list(dated_value))["value"]

    return study_days.groupBy(*by, "post_start").agg(
        collect_in_date_order("value").alias("values"),
        *(
            collect_in_date_order(name).alias(f"control_{i}")
            for i, name in enumerate(controls)
        ),
        F.min(event_date).alias("first_date"),
        count_if(event_date <= col("pre_end")).alias("pre_days"),
        count_if(event_date >= col("post_start")).alias("post_days"),
        derive_seed(seed, *by).alias("seed"),
    )


def _compare_to_counterfactual(
    actual: np.ndarray, predicted: np.ndarray, paths: np.ndarray
) -> Columns:
    is_observed = ~np.isnan(actual)
    errors = paths - predicted[:, None]
    cumulative_errors = np.where(is_observed[:, None], errors, 0).cumsum(axis=0)
    cumulative_effects = np.where(is_observed, actual - predicted, 0).cumsum()
    # Paths above the actual total minus those below it; the actual total counts as one more path.
    imbalance = np.abs(
        np.sign(cumulative_errors - cumulative_effects[:, None]).sum(axis=1)
    )
    low, high = _compute_interval_offsets(errors)
    sum_low, sum_high = _compute_interval_offsets(cumulative_errors)
    return {
        "day": np.arange(len(actual)),
        "actual": actual,
        "predicted": predicted,
        "predicted_low": predicted + low,
        "predicted_high": predicted + high,
        "sum_low": sum_low,
        "sum_high": sum_high,
        "p_value": (1 - imbalance / (paths.shape[1] + 1)) / 2,
    }


def _compute_interval_offsets(errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low, high = np.quantile(errors, [0.025, 0.975], axis=1)
    return np.minimum(low, 0), np.maximum(high, 0)
