"""Jobs that estimate a campaign's causal impact on daily feed metrics against a counterfactual.

In every job, ``season_days`` is the seasonal period in days: 7 by default, or 1 for no seasonality.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedpulse.execution import materialize, resolve_output_dir
from feedpulse.functions.segments import ATTRIBUTES
from feedpulse.models.local_level import DAYS_PER_WEEK
from feedpulse.operators import impact, series
from feedpulse.periods import DateRange
from feedpulse.plans import defaults
from feedpulse.sinks.tables import SnapshotTable
from feedpulse.sources.schemas import CAMPAIGN_PERIODS
from feedpulse.sources.tables import read_feed, read_messages, read_table

__all__ = [
    "daily_metric_series",
    "impact_pointwise",
    "campaign_impact_study",
    "impact_effect_intervals",
    "impact_pre_period_fit",
    "impact_placebo_check",
    "impact_by_segment",
    "impact_with_controls",
]

_DAILY_COLUMNS = (
    "study",
    "event_date",
    "actual",
    "predicted",
    "predicted_low",
    "predicted_high",
    "effect",
    "cumulative_effect",
)
_STUDY_KEYS = ["study", "metric"]

_log = logging.getLogger(__name__)


def daily_metric_series(
    spark: SparkSession, data_dir: str, *, days: DateRange = defaults.HISTORY
) -> DataFrame:
    """Build gap-filled daily series of posts, CTR and actions, overall and per segment."""
    return series.daily_metric_series(read_feed(spark, data_dir), days, ATTRIBUTES)


def impact_pointwise(
    spark: SparkSession,
    data_dir: str,
    *,
    studies: Sequence[impact.ImpactStudy] | None = None,
    season_days: int = DAYS_PER_WEEK,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return each study's daily counterfactual with the pointwise and cumulative effects.

    ``studies`` defaults to those in ``campaign_periods``.
    """
    return _estimate_daily_effects(spark, data_dir, studies, seed, season_days).select(
        *_DAILY_COLUMNS
    )


def campaign_impact_study(
    spark: SparkSession,
    data_dir: str,
    *,
    studies: Sequence[impact.ImpactStudy] | None = None,
    season_days: int = DAYS_PER_WEEK,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate a campaign's short- and long-term effect on daily posts, CTR and actions.

    ``studies`` defaults to those in ``campaign_periods``. A long-term study has a gap between its
    pre- and post-periods. Writes daily results to ``impact_by_day``, where ``weekly_season``
    indicates whether the pre-period had enough observations to estimate seasonality.
    """
    daily_effects = _estimate_daily_effects(spark, data_dir, studies, seed, season_days)
    output_df = daily_effects.select(*_DAILY_COLUMNS, "weekly_season")
    path = f"{resolve_output_dir(spark, output_dir)}/impact_by_day"
    SnapshotTable(spark, path, output_df.schema.toDDL()).publish(output_df)
    return impact.summarize_effects(daily_effects, _STUDY_KEYS)


def impact_effect_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    studies: Sequence[impact.ImpactStudy] | None = None,
    season_days: int = DAYS_PER_WEEK,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return each study's average daily effect and relative effect, with intervals."""
    return impact.summarize_daily_and_relative_effects(
        _estimate_daily_effects(spark, data_dir, studies, seed, season_days),
        _STUDY_KEYS,
    )


def impact_pre_period_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    studies: Sequence[impact.ImpactStudy] | None = None,
    season_days: int = DAYS_PER_WEEK,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compare each study's daily predictions with actuals in the pre-period to assess model fit."""
    daily_metrics = _read_study_days(spark, data_dir, studies)
    return impact.predict_pre_period(
        daily_metrics, _STUDY_KEYS, seed, season_days=season_days
    ).drop("metric")


def impact_placebo_check(
    spark: SparkSession,
    data_dir: str,
    *,
    quiet: DateRange = defaults.PRE_CAMPAIGN_PERIOD,
    min_pre_days: int = 28,
    post_days: int = 7,
    season_days: int = DAYS_PER_WEEK,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Run placebo tests on a period without a campaign, where the model should find no effect.

    Uses each date in ``quiet`` with long enough pre- and post-periods as a placebo campaign start.
    A high ``false_alarm`` rate means that the real study's intervals are too narrow.
    """
    studies = []
    for pre_days in range(min_pre_days, quiet.days - post_days + 1):
        pre = DateRange.starting(quiet.first, pre_days)
        post = DateRange.starting(quiet.first + timedelta(days=pre_days), post_days)
        studies += [
            impact.ImpactStudy(str(post), metric, pre, post)
            for metric in series.DAILY_METRICS
        ]
    daily_effects = _estimate_daily_effects(spark, data_dir, studies, seed, season_days)
    summary = impact.summarize_effects(daily_effects, ["metric", "post_start"])
    return summary.withColumn(
        "false_alarm", (col("effect_low") > 0) | (col("effect_high") < 0)
    )


def impact_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    pre: DateRange = defaults.PRE_CAMPAIGN_PERIOD,
    post: DateRange = defaults.CAMPAIGN_WEEK,
    season_days: int = DAYS_PER_WEEK,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Estimate the campaign's effect on feed actions by gender, OS, age and channel segment."""
    daily_actions = impact.count_daily_segment_actions(
        read_feed(spark, data_dir), ATTRIBUTES, pre, post
    )
    daily_effects = impact.estimate_pointwise_effects(
        daily_actions, ["segment"], seed, season_days=season_days
    )
    return impact.summarize_effects(daily_effects, ["segment"]).select(
        "segment",
        col("actual_sum").cast("long"),
        "predicted_sum",
        "effect",
        when(col("predicted_sum") > 0, col("rel_effect")).alias("rel_effect"),
        "effect_low",
        "effect_high",
        "p_value",
    )


def impact_with_controls(
    spark: SparkSession,
    data_dir: str,
    *,
    studies: Sequence[impact.ImpactStudy] | None = None,
    controls: Sequence[str] = impact.MESSENGER_CONTROLS,
    season_days: int = DAYS_PER_WEEK,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Estimate a campaign's effect on the feed, controlling for messenger traffic.

    The counterfactual uses daily ``senders`` and ``messages`` as covariates, so an app-wide lift is
    not attributed to a feed campaign. The ``plain_`` columns hold the effect without controls. A
    nonzero ``moved_controls`` means that messenger traffic also changed; if the campaign caused
    that change, the adjusted estimate understates its effect.
    """
    if unknown_controls := set(controls) - set(impact.MESSENGER_CONTROLS):
        raise ValueError(
            f"{sorted(unknown_controls)} are not among {impact.MESSENGER_CONTROLS}"
        )
    daily_metrics = materialize(_read_study_days(spark, data_dir, studies))
    daily_metrics = materialize(
        impact.with_messenger_controls(daily_metrics, read_messages(spark, data_dir))
    )
    return impact.summarize_with_controls(
        daily_metrics, _STUDY_KEYS, controls, seed, season_days
    )


def _estimate_daily_effects(
    spark: SparkSession,
    data_dir: str,
    studies: Sequence[impact.ImpactStudy] | None,
    seed: int,
    season_days: int,
) -> DataFrame:
    daily_metrics = _read_study_days(spark, data_dir, studies)
    daily_effects = materialize(
        impact.estimate_pointwise_effects(
            daily_metrics, _STUDY_KEYS, seed, season_days=season_days
        )
    )
    if (
        non_seasonal_row := daily_effects.filter(~col("weekly_season"))
        .orderBy("study")
        .first()
    ):
        _log.warning(
            "study %r has too few values before the campaign for a season",
            non_seasonal_row.study,
        )
    return daily_effects


def _read_study_days(
    spark: SparkSession, data_dir: str, studies: Sequence[impact.ImpactStudy] | None
) -> DataFrame:
    if studies is None:
        periods = read_table(spark, data_dir, CAMPAIGN_PERIODS)
    else:
        periods = impact.build_periods_table(spark, studies)
    return impact.compute_daily_study_metrics(read_feed(spark, data_dir), periods)
