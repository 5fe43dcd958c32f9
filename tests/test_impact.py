"""Tests for impact studies on synthetic series with a known effect."""

from datetime import date, timedelta

import numpy as np
import pytest

from feedpulse.execution import literal_table
from feedpulse.models import local_level
from feedpulse.operators import impact as operators
from feedpulse.periods import DateRange
from feedpulse.plans import defaults, impact, impact_sql
from tests.builders import write_tables, feed_row
from tests.compare import assert_tables_equal, run_sql, to_pandas

START = date(2023, 7, 3)
WEEKLY_SEASONALITY = np.resize([100.0, 96, 98, 104, 115, 130, 122], 65)


def estimate_impact(spark, post_start: int, **studies):
    """Fit each study on its first 41 days; return daily and total effects from ``post_start``."""
    periods = (START + timedelta(40), START + timedelta(post_start))
    rows = [
        (name, START + timedelta(day), None if np.isnan(value) else value, *periods)
        for name, values in studies.items()
        for day, value in enumerate(values)
    ]
    schema = (
        "study string, event_date date, value double, pre_end date, post_start date"
    )
    pointwise = operators.estimate_pointwise_effects(
        literal_table(spark, rows, schema), ["study"], seed=1
    )
    totals = to_pandas(operators.summarize_effects(pointwise, ["study"])).set_index(
        "study"
    )
    return to_pandas(pointwise).set_index("study"), totals


def test_recovers_known_lift_without_leaking_into_counterfactual(spark):
    baseline = WEEKLY_SEASONALITY[:48] + np.random.default_rng(1).normal(0, 2, 48)
    lifted = baseline * np.where(np.arange(48) >= 41, 1.4, 1.0)
    pointwise, totals = estimate_impact(spark, 41, quiet=baseline, lifted=lifted)

    assert totals.rel_effect["lifted"] == pytest.approx(0.4, abs=0.03)
    assert totals.effect_low["lifted"] > 0 and totals.p_value["lifted"] < 0.001
    assert totals.effect_low["quiet"] < 0 < totals.effect_high["quiet"]
    assert 0.025 < totals.p_value["quiet"] <= 0.5
    assert (
        pointwise.predicted["quiet"].tolist() == pointwise.predicted["lifted"].tolist()
    )
    assert pointwise.cumulative_effect["lifted"].iloc[-1] == pytest.approx(
        totals.effect["lifted"]
    )


def test_extrapolates_weekly_seasonality_across_gaps_and_nulls(spark):
    with_nulls = WEEKLY_SEASONALITY.copy()
    null_pre = WEEKLY_SEASONALITY.copy()
    null_post = WEEKLY_SEASONALITY.copy()
    with_nulls[[0, 9, 40, 55]], null_pre[:41], null_post[41:] = np.nan, np.nan, np.nan
    pointwise, totals = estimate_impact(
        spark,
        52,
        holes=with_nulls,
        unseen=null_pre,
        unjudged=null_post,
        zeros=np.zeros(65),
    )
    assert pointwise.predicted["holes"].to_numpy() == pytest.approx(
        WEEKLY_SEASONALITY[52:]
    )
    assert totals.post_days.to_dict() == {
        "holes": 12,
        "unjudged": 0,
        "unseen": 13,
        "zeros": 13,
    }
    assert totals.effect["holes"] == pytest.approx(0, abs=1e-6)
    assert totals.loc[["unseen", "unjudged"], "predicted_sum":].isna().all(axis=None)
    assert totals.effect["zeros"] == 0 and np.isnan(totals.rel_effect["zeros"])


def test_cumulative_intervals_have_nominal_coverage():
    rng, covered = np.random.default_rng(2), []
    for _ in range(300):
        values = (
            WEEKLY_SEASONALITY[:55]
            + rng.normal(0, 1.5, 55).cumsum()
            + rng.normal(0, 3, 55)
        )
        _, paths = local_level.predict_counterfactual(values[:41], 14, 1000, rng)
        low, high = np.quantile(paths.sum(axis=0), [0.025, 0.975])
        covered.append(low <= values[41:].sum() <= high)
    assert 0.88 <= np.mean(covered) <= 0.99


@pytest.mark.parametrize("known_days", [[3], [3, 4], [0, 7, 14], [0, 1, 2, 7, 8, 9]])
def test_sparse_history_gives_plausible_counterfactual(known_days):
    history = np.full(41, np.nan)
    history[known_days] = WEEKLY_SEASONALITY[known_days]
    predicted, _ = local_level.predict_counterfactual(
        history, 7, 100, np.random.default_rng(1)
    )
    assert ((95 < predicted) & (predicted < 116)).all()


def test_rejects_post_period_overlapping_pre_period(spark, odd_dir):
    overlapping = DateRange.parse("2023-08-12..2023-08-19")
    study = operators.ImpactStudy(
        "too early", "ctr", defaults.PRE_CAMPAIGN_PERIOD, overlapping
    )
    with pytest.raises(
        ValueError, match="'too early' needs a post-period that follows"
    ):
        impact.campaign_impact_study(spark, odd_dir, studies=[study])
    with pytest.raises(ValueError, match="must follow"):
        impact.impact_by_segment(spark, odd_dir, post=overlapping)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_study_totals_match_stored_daily_effects(spark, request, outputs, tables):
    data_dir = request.getfixturevalue(tables)
    totals = to_pandas(
        impact.campaign_impact_study(spark, data_dir, output_dir=str(outputs))
    )
    stored_df = spark.read.parquet(str(outputs / "impact_by_day" / "version=1"))
    seasonal_df = stored_df.where("weekly_season").drop("weekly_season")
    assert_tables_equal(seasonal_df, impact.impact_pointwise(spark, data_dir))
    daily = to_pandas(stored_df)
    assert daily.predicted.between(daily.predicted_low, daily.predicted_high).all()
    assert totals.effect.to_numpy() == pytest.approx(
        daily.groupby("study").effect.sum().to_numpy()
    )
    assert totals.effect.between(totals.effect_low, totals.effect_high).all()
    actuals_sql = f"""
        SELECT study, event_date, value AS actual
        FROM ({impact_sql.DAILY_METRIC_SERIES}) JOIN campaign_periods USING (metric)
        WHERE segment = 'all' AND event_date BETWEEN post_start AND post_end"""
    history_df = stored_df.where(stored_df.event_date <= defaults.HISTORY.last)
    assert_tables_equal(
        history_df.select("study", "event_date", "actual"),
        run_sql(actuals_sql, data_dir),
    )


def test_placebo_weeks_have_low_false_positive_rate(spark, sample_dir):
    placebos = to_pandas(impact.impact_placebo_check(spark, sample_dir))
    assert len(placebos) == 3 * 7 and placebos.post_start.max() == date(2023, 8, 6)
    assert placebos.false_alarm.mean() <= 0.2


def test_segment_totals_match_sql_and_large_segments_show_lift(spark, sample_dir):
    week = defaults.CAMPAIGN_WEEK
    statement = f"""
        SELECT segment, sum(value) FILTER (event_date >= '{week.first}')::BIGINT AS actual_sum
        FROM ({impact_sql.DAILY_METRIC_SERIES})
        WHERE metric = 'actions' AND segment <> 'all' AND event_date <= '{week.last}'
        GROUP BY segment HAVING sum(value) FILTER (event_date < '{week.first}') > 0"""
    effects = impact.impact_by_segment(spark, sample_dir).toArrow()
    assert_tables_equal(
        effects.select(["segment", "actual_sum"]), run_sql(statement, sample_dir)
    )
    large_segments = (
        to_pandas(effects).set_index("segment").loc[["os=Android", "source=organic"]]
    )
    assert (large_segments.effect_low > 0).all() and (
        large_segments.rel_effect > 0.5
    ).all()


def test_average_and_relative_effects_match_study_totals(spark, sample_dir):
    totals = to_pandas(impact.campaign_impact_study(spark, sample_dir))
    intervals = to_pandas(impact.impact_effect_intervals(spark, sample_dir))
    for name in ("effect", "effect_low", "effect_high"):
        np.testing.assert_allclose(
            intervals[f"avg_{name}"] * totals.post_days, totals[name]
        )
        np.testing.assert_allclose(
            intervals[f"rel_{name}"] * totals.predicted_sum, totals[name]
        )
    assert intervals.significant.equals(
        (totals.effect_low > 0) | (totals.effect_high < 0)
    )


def test_one_day_ahead_prediction_starts_once_weekday_is_observed():
    rng = np.random.default_rng(5)
    history = (
        np.resize(WEEKLY_SEASONALITY[:7], 300)
        + rng.normal(0, 2, 300)
        + rng.normal(0, 0.5, 300).cumsum()
    )
    history[[2, 50]] = np.nan
    fitted, paths = local_level.predict_one_day_ahead(history, 4000, rng)
    assert np.flatnonzero(np.isnan(fitted)).tolist() == [*range(7), 9]
    low, high = np.quantile(paths[60:], [0.025, 0.975], axis=1)
    assert ((low <= history[60:]) & (history[60:] <= high)).mean() == pytest.approx(
        0.95, abs=0.03
    )
    assert (
        np.abs(history - fitted)[60:].mean()
        < np.abs(history[67:] - history[60:-7]).mean()
    )


def test_pre_period_fit_tracks_actuals_for_every_study(spark, sample_dir):
    for _, daily in to_pandas(impact.impact_pre_period_fit(spark, sample_dir)).groupby(
        "study"
    ):
        assert daily.fitted[:7].isna().all() and daily.inside[7:].mean() >= 0.8
        assert daily.residual.abs().mean() <= 1.2 * daily.actual.diff(7).abs().mean()


def test_flags_and_logs_insufficient_data_for_seasonality(
    spark, inputs, outputs, caplog
):
    data_dir = write_tables(
        inputs, feed_actions=[feed_row(1, f"2023-07-0{day}") for day in (3, 4, 5)]
    )
    periods = "2023-07-03..2023-08-12,2023-08-13"
    studies = [
        operators.ImpactStudy.parse(f"{name},{name},{periods}")
        for name in ("ctr", "actions")
    ]
    impact.campaign_impact_study(
        spark, data_dir, studies=studies, output_dir=str(outputs)
    )
    stored_df = spark.read.parquet(str(outputs / "impact_by_day")).select(
        "study", "weekly_season"
    )
    assert dict(stored_df.collect()) == {"ctr": False, "actions": True}
    assert "study 'ctr' has too few values" in caplog.text
