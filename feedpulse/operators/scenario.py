"""Load forecasts with and without the estimated effect of a past campaign."""

from __future__ import annotations

from datetime import timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    hypot,
    lit,
    pmod,
    sqrt,
    var_samp,
    when,
    zeroifnull,
)

from feedpulse.execution import materialize
from feedpulse.functions.times import HOUR, DAYS_PER_WEEK, period_index, utc_date
from feedpulse.operators import forecast, series
from feedpulse.periods import DateRange

_SERIES_KEYS = ["series"]
_HOUR_OF_DAY_KEYS = [*_SERIES_KEYS, "hour_of_day"]


def forecast_campaign_scenarios(
    load: DataFrame, campaign: DateRange, seed: int, horizon: int
) -> DataFrame:
    """Forecast hourly load with and without a campaign, including 95% upper bounds.

    ``load`` is the output of ``series.compute_hourly_load``. The campaign effect for each hour of
    the day is the uplift over a baseline of the week before and the week after, which cancels out a
    linear trend. The effect is subtracted before fitting so that it biases neither trend nor
    seasonality. The campaign upper bound also accounts for uncertainty in the estimated effect and
    for any excess variance during the campaign.
    """
    day = utc_date("ts")
    week = timedelta(days=DAYS_PER_WEEK)
    in_campaign = day.between(campaign.first, campaign.last)
    in_baseline = (
        day.between(campaign.first - week, campaign.last + week) & ~in_campaign
    )
    hour_of_day = pmod(period_index("ts", HOUR), lit(series.HOURS_PER_DAY))
    hourly_load = materialize(load.withColumn("hour_of_day", hour_of_day))

    campaign_actions = when(in_campaign, col("actions"))
    baseline_actions = when(in_baseline, col("actions"))
    campaign_var = zeroifnull(var_samp(campaign_actions))
    baseline_var = zeroifnull(var_samp(baseline_actions))
    effect_var = campaign_var / count(campaign_actions) + baseline_var / count(
        baseline_actions
    )
    effects = hourly_load.groupBy(*_HOUR_OF_DAY_KEYS).agg(
        (avg(campaign_actions) - avg(baseline_actions)).alias("effect"),
        (effect_var + greatest(campaign_var - baseline_var, lit(0.0))).alias(
            "added_variance"
        ),
    )
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("hour_of_day")
    series_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    effects = effects.withColumn("observed_excess", avg("effect").over(series_window))

    adjusted_actions = col("actions") - when(in_campaign, col("effect")).otherwise(0)
    history = series.collect_series(
        hourly_load.join(effects, _HOUR_OF_DAY_KEYS).withColumn(
            "actions", adjusted_actions
        )
    )
    predictions = forecast.predict(
        forecast.fit(history, _SERIES_KEYS), _SERIES_KEYS, seed, horizon
    )
    campaign_prediction = col("prediction") + col("effect")
    margin = hypot(
        col("prediction_95") - col("prediction"),
        NormalDist().inv_cdf(0.95) * sqrt("added_variance"),
    )
    return (
        predictions.withColumn("hour_of_day", hour_of_day)
        .join(effects, _HOUR_OF_DAY_KEYS)
        .select(
            *_SERIES_KEYS,
            "ts",
            "prediction",
            "prediction_95",
            campaign_prediction.alias("campaign_prediction"),
            (campaign_prediction + margin).alias("campaign_prediction_95"),
            "observed_excess",
        )
    )
