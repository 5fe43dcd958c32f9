"""Tests for impact studies with control series and non-weekly seasonality."""

from datetime import date, timedelta

import numpy as np
import pytest

from feedpulse.execution import literal_table
from feedpulse.models import local_level
from feedpulse.operators import impact as operators
from feedpulse.plans import impact
from tests.builders import write_tables, feed_row, message_row
from tests.compare import to_pandas

START = date(2023, 7, 3)
PRE_DAYS, DAYS = 41, 48
IS_POST = np.arange(DAYS) >= PRE_DAYS


def make_study_days_df(spark, **studies):
    """Build one row per study and day from each study's (metric values, control values) pair."""
    periods = (START + timedelta(PRE_DAYS - 1), START + timedelta(PRE_DAYS))
    rows = [
        (
            name,
            START + timedelta(day),
            value,
            None if np.isnan(control) else control,
            *periods,
        )
        for name, series_pair in studies.items()
        for day, (value, control) in enumerate(zip(*series_pair))
    ]
    columns = "study string, event_date date, value double, other double"
    return literal_table(spark, rows, f"{columns}, pre_end date, post_start date")


def test_control_adjusts_for_confounder_and_detects_small_effect(spark):
    rng = np.random.default_rng(3)
    control = 500 + rng.normal(0, 30, DAYS)
    noise = rng.normal(0, 2, DAYS)
    shifted_control = control + 200 * IS_POST
    daily_df = make_study_days_df(
        spark,
        holiday=(2 * shifted_control + noise, shifted_control),
        small=(2 * control + noise + 10 * IS_POST, control),
        holed=(2 * control + noise, np.where(np.arange(DAYS) == 45, np.nan, control)),
    )
    result = to_pandas(
        operators.summarize_with_controls(daily_df, ["study"], ["other"], seed=1)
    )
    incomplete_control, holiday, small = result.itertuples()

    assert holiday.plain_effect_low > 0 and not holiday.significant
    assert (holiday.moved_controls, small.moved_controls) == (1, 0)
    assert small.significant and small.effect_low < 70 < small.effect_high
    assert small.plain_effect_low < 0 < small.plain_effect_high
    assert incomplete_control.effect == pytest.approx(incomplete_control.plain_effect)


def test_cumulative_intervals_with_control_have_nominal_coverage():
    rng, covered = np.random.default_rng(2), []
    for _ in range(300):
        control = rng.normal(0, 10, 55) + rng.normal(0, 3, 55).cumsum()
        values = (
            100 + 0.7 * control + rng.normal(0, 1.5, 55).cumsum() + rng.normal(0, 3, 55)
        )
        _, paths = local_level.predict_counterfactual(
            values[:41], 14, 1000, rng, controls=[control]
        )
        low, high = np.quantile(paths.sum(axis=0), [0.025, 0.975])
        covered.append(low <= values[41:].sum() <= high)
    assert 0.88 <= np.mean(covered) <= 0.99


def test_uninformative_controls_do_not_change_predictions():
    rng = np.random.default_rng(4)
    control = rng.normal(50, 5, DAYS)
    history = (3 * control + rng.normal(0, 1, DAYS))[:PRE_DAYS]
    history[[0, 17]] = np.nan
    redundant_controls = [
        np.full(DAYS, 0.1),
        2 * control + 1,
        np.resize(np.arange(7.0), DAYS),
        1.0 * IS_POST,
    ]

    def predict(values, controls):
        return local_level.predict_counterfactual(
            values, 7, 10, rng, controls=controls
        )[0]

    assert predict(history, [control, *redundant_controls]) == pytest.approx(
        predict(history, [control])
    )
    history[4:] = np.nan
    assert predict(history, [control]) == pytest.approx(predict(history, []))


@pytest.mark.parametrize("season_days", [1, 5, 14])
def test_extrapolates_seasonality_of_any_period(spark, season_days):
    values = np.resize(np.random.default_rng(1).uniform(50, 150, season_days), DAYS)
    daily_df = make_study_days_df(spark, only=(values, values))
    pointwise = to_pandas(
        operators.estimate_pointwise_effects(daily_df, ["study"], 1, 100, season_days)
    )
    assert pointwise.predicted.to_numpy() == pytest.approx(values[PRE_DAYS:])
    fitted = to_pandas(
        operators.predict_pre_period(daily_df, ["study"], 1, 100, season_days)
    ).fitted
    assert fitted[:season_days].isna().all()
    assert fitted[season_days:].to_numpy() == pytest.approx(
        values[season_days:PRE_DAYS]
    )


def test_job_estimates_effect_on_actions_controlling_for_messages(spark, inputs):
    message_counts = np.random.default_rng(5).integers(0, 9, DAYS) + 20 * IS_POST
    dates = [str(START + timedelta(day)) for day in range(DAYS)]
    data_dir = write_tables(
        inputs,
        feed_actions=[
            feed_row(1, day)
            for day in np.repeat(dates, 2 * message_counts + 1 + 3 * IS_POST)
        ],
        message_actions=[
            message_row(1, 2, day) for day in np.repeat(dates, message_counts)
        ],
    )
    study = operators.ImpactStudy.parse(
        f"s,actions,{dates[0]}..{dates[40]},{dates[41]}..{dates[-1]}"
    )
    (row,) = impact.impact_with_controls(spark, data_dir, studies=[study]).collect()
    assert row.avg_effect == pytest.approx(3) and row.plain_effect > 40 * 7
    assert row.moved_controls == 1


def test_unadjusted_effects_match_study_without_controls(spark, sample_dir):
    adjusted = to_pandas(impact.impact_with_controls(spark, sample_dir))
    unadjusted = to_pandas(impact.campaign_impact_study(spark, sample_dir))
    for name in ("effect", "effect_low", "effect_high"):
        np.testing.assert_allclose(adjusted[f"plain_{name}"], unadjusted[name])
    np.testing.assert_allclose(adjusted.actual_sum, unadjusted.actual_sum)


def test_no_studies_return_no_rows_and_empty_logs_show_no_effect(
    spark, inputs, silent_dir
):
    assert impact.impact_with_controls(spark, write_tables(inputs)).collect() == []
    assert not to_pandas(
        impact.impact_with_controls(spark, silent_dir)
    ).significant.any()


def test_rejects_unknown_control_and_invalid_season_days(spark, silent_dir):
    with pytest.raises(ValueError, match="not among"):
        impact.impact_with_controls(spark, silent_dir, controls=["weather"])
    with pytest.raises(ValueError, match="season_days"):
        impact.impact_pointwise(spark, silent_dir, season_days=0)
