"""Test always-valid sequential inference against its definition and on simulated experiments."""

import numpy as np
import pyarrow as pa
import pytest

from feedpulse.execution import literal_table
from feedpulse.operators.progress import with_always_valid_inference
from feedpulse.plans import experiments
from tests.compare import to_pandas

RUNS, DAYS, USERS = 400, 28, 300


def run_sequential_test(looks_df, expected_effect=0.02):
    result_df = with_always_valid_inference(
        looks_df, "gap", ["run"], "day", expected_effect
    )
    return to_pandas(result_df.select("run", "day", *result_df.columns[2:]))


def simulate_looks(spark, true_effect):
    """Simulate daily interim analyses of returning users with per-user view rates and CTRs."""
    rng = np.random.default_rng(11)

    def simulate_arm(lift):
        view_rate = rng.gamma(1, 2, (RUNS, 1, USERS))
        base_ctr = rng.beta(8, 32, (RUNS, 1, USERS))
        views = rng.poisson(view_rate, (RUNS, DAYS, USERS))
        likes = rng.binomial(views, base_ctr + lift).cumsum(axis=1)
        views = views.cumsum(axis=1)
        ctr = likes.sum(axis=2) / views.sum(axis=2)
        residual_var = (likes - ctr[:, :, None] * views).var(axis=2, ddof=1)
        return ctr.ravel(), (residual_var / USERS / views.mean(axis=2) ** 2).ravel()

    (ctr_a, var_a), (ctr_b, var_b) = simulate_arm(true_effect), simulate_arm(0)
    run, day = np.divmod(np.arange(RUNS * DAYS), DAYS)
    looks = {"run": run, "day": day, "gap": ctr_a - ctr_b, "se": np.sqrt(var_a + var_b)}
    return spark.createDataFrame(pa.table(looks))


def test_daily_peeking_keeps_false_positives_within_alpha_unlike_z_test(spark):
    looks = run_sequential_test(simulate_looks(spark, 0))
    assert looks.groupby("run").significant.any().mean() <= 0.05
    assert (looks.gap.abs() > 1.96 * looks.se).groupby(looks.run).any().mean() > 0.15


def test_true_effect_is_detected_early_and_covered_by_interval(spark):
    final_looks = run_sequential_test(simulate_looks(spark, 0.04)).query(
        f"day == {DAYS - 1}"
    )
    assert (
        final_looks.significant.mean() > 0.9
        and final_looks.stopped_at.median() < DAYS / 3
    )
    assert (
        (final_looks.diff_low <= 0.04) & (0.04 <= final_looks.diff_high)
    ).mean() >= 0.95


def test_p_value_is_inverse_of_running_max_mixture_likelihood_ratio(spark):
    estimates = [
        (None, None),
        (0.5, 0.0),
        (0.0, 0.02),
        (0.05, 0.01),
        (0.01, 0.01),
        (0.3, None),
    ]
    rows = [(1, day, *estimate) for day, estimate in enumerate(estimates)]
    looks = run_sequential_test(
        literal_table(spark, rows, "run int, day int, gap double, se double")
    )

    effects = np.linspace(-0.2, 0.2, 40_001)
    likelihood_ratios = np.exp((0.05**2 - (0.05 - effects) ** 2) / (2 * 0.01**2))
    mixture_ratio = np.average(
        likelihood_ratios, weights=np.exp(-((effects / 0.02) ** 2) / 2)
    )
    np.testing.assert_allclose(
        looks.p_value, [np.nan, np.nan, 1, *[1 / mixture_ratio] * 3]
    )
    np.testing.assert_array_equal(looks.stopped_at, [np.nan] * 3 + [3] * 3)
    assert looks.significant.equals(looks.diff_low > 0)


def test_final_look_matches_delta_method_test(spark, sample_dir):
    looks = to_pandas(experiments.sequential_ctr_test(spark, sample_dir))
    expected = to_pandas(
        experiments.delta_method_ctr_test(spark, sample_dir)
    ).set_index("experiment")
    final_looks = (
        looks.groupby("experiment").tail(1).set_index("experiment").dropna(subset="se")
    )
    completed = final_looks[final_looks.through_date < looks.through_date.max()]
    columns = ["n_a", "n_b", "ctr_diff", "se"]
    assert len(completed) >= 4
    np.testing.assert_allclose(
        completed[columns], expected.loc[completed.index, columns]
    )
    assert looks.significant.equals((looks.diff_low > 0) | (looks.diff_high < 0))


@pytest.mark.parametrize("settings", [{"expected_gap": 0}, {"alpha": 1}])
def test_invalid_settings_raise(spark, silent_dir, settings):
    with pytest.raises(ValueError, match="expected_gap must be positive"):
        experiments.sequential_ctr_test(spark, silent_dir, **settings)
