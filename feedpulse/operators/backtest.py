"""Backtesting: splitting series into folds, scoring held-out hours and selecting models.

Each fold is itself a packed series, so fitting is parallelized across both series and folds. The
functions that score models read their input more than once, so materialize it first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    explode,
    format_string,
    get,
    lit,
    posexplode,
    raise_error,
    row_number,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from feedpulse.execution import materialize, union_by_name
from feedpulse.functions.times import add_hours
from feedpulse.operators import forecast, posterior
from feedpulse.operators.series import HOURS_PER_DAY
from feedpulse.periods import DateRange

ROLLING = "rolling"
EXPANDING = "expanding"

# Names of the point and Bayesian models; tied scores are broken alphabetically.
POINT_MODEL = "map"
BAYESIAN_MODEL = "mcmc"

DAMPINGS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
FOLD_KEYS = ("series", "fold")


@dataclass(frozen=True)
class BacktestConfig:
    """Fold layout: fold k tests on the ``horizon`` hours starting at hour ``train + k * step``."""

    train: int = 20 * HOURS_PER_DAY
    step: int = 4 * HOURS_PER_DAY
    horizon: int = 4 * HOURS_PER_DAY

    def __post_init__(self) -> None:
        if self.train < 2 * HOURS_PER_DAY or self.step < 1 or self.horizon < 1:
            raise ValueError(
                f"{self!r} needs two days to train on and a positive step and horizon"
            )

    def __str__(self) -> str:
        return f"{self.train},{self.step},{self.horizon}"

    @classmethod
    def parse(cls, text: str) -> BacktestConfig:
        """Parse a ``train,step,horizon`` string, with values in hours."""
        return cls(*(int(hours) for hours in text.split(",")))

    def check(self, date_range: DateRange) -> DateRange:
        """Return ``date_range``, raising ``ValueError`` if it is too short for one fold."""
        if date_range.days * HOURS_PER_DAY < self.train + self.horizon:
            raise ValueError(
                f"the history {date_range} is too short for one fold of {self!r}"
            )
        return date_range


def folds(
    series: DataFrame, config: BacktestConfig, window_types: Sequence[str] = (ROLLING,)
) -> DataFrame:
    """Split each series into folds with training ``counts`` and held-out ``actuals``.

    A rolling fold trains on the ``config.train`` hours before its test period, an expanding fold on
    all earlier hours. A series that is too short for one fold raises an error.
    """
    extra_hours = size("counts") - config.train - config.horizon
    error_message = format_string(
        f"series %s is too short for one fold of {config!r}", "series"
    )
    extra_hours = when(extra_hours >= 0, extra_hours).otherwise(
        raise_error(error_message)
    )
    fold_offset = col("fold") * config.step
    train_offset = when(col("window_type") == ROLLING, fold_offset).otherwise(0)
    return (
        series.withColumn("window_type", explode(lit(list(window_types))))
        .withColumn(
            "fold", explode(sequence(lit(0), (extra_hours / config.step).cast("int")))
        )
        .withColumns(
            {
                "start": add_hours("start", train_offset),
                "counts": F.slice(
                    "counts",
                    train_offset + 1,
                    config.train + fold_offset - train_offset,
                ),
                "actuals": F.slice(
                    "counts", config.train + fold_offset + 1, config.horizon
                ),
            }
        )
    )


def describe_folds(folds_df: DataFrame) -> DataFrame:
    """Summarize each fold's train and test periods and their total action counts."""
    train_hours = size("counts")
    return folds_df.select(
        "series",
        "window_type",
        "fold",
        col("start").alias("train_start"),
        add_hours("start", train_hours).alias("test_start"),
        add_hours("start", train_hours + size("actuals")).alias("test_end"),
        train_hours.alias("train_hours"),
        _array_sum("counts", "long").alias("train_actions"),
        _array_sum("actuals", "long").alias("test_actions"),
    )


def held_out(folds_df: DataFrame) -> DataFrame:
    """Return each test hour's ``actual`` and a ``naive`` forecast repeating the last training day.

    ``mean_squared_step`` is the mean squared first difference of the hourly training counts.
    """
    num_diffs = size("counts") - 1
    squared_diffs = zip_with(
        F.slice("counts", 1, num_diffs),
        F.slice("counts", 2, num_diffs),
        lambda x, y: (y - x) ** 2,
    )
    prepared_df = folds_df.select(
        *FOLD_KEYS,
        "actuals",
        F.slice("counts", -HOURS_PER_DAY, HOURS_PER_DAY).alias("last_day"),
        (_array_sum(squared_diffs, "double") / num_diffs).alias("mean_squared_step"),
    )
    position = col("position")
    return prepared_df.select(
        "*", posexplode("actuals").alias("position", "actual")
    ).select(
        *FOLD_KEYS,
        (position + 1).alias("hours_ahead"),
        "actual",
        get("last_day", position % HOURS_PER_DAY).cast("double").alias("naive"),
        "mean_squared_step",
    )


def with_actuals(predictions: DataFrame, folds_df: DataFrame) -> DataFrame:
    """Join the ``held_out`` columns to each predicted test hour."""
    return predictions.join(held_out(folds_df), [*FOLD_KEYS, "hours_ahead"])


def predict_point(
    folds_df: DataFrame,
    config: BacktestConfig,
    dampings: Sequence[float] = (forecast.DAMPING,),
) -> DataFrame:
    """Predict each fold's test hours from a point fit to its training hours."""
    return forecast.point_forecast(
        forecast.fit(folds_df, FOLD_KEYS, dampings), config.horizon
    )


def predict_bayesian(
    folds_df: DataFrame, config: BacktestConfig, seed: int
) -> DataFrame:
    """Predict each fold's test hours, in counts, from a Bayesian fit to its training hours."""
    return posterior.predict(
        posterior.sample(folds_df, FOLD_KEYS, seed), FOLD_KEYS, seed, config.horizon
    )


def evaluate_forecast(predictions: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Join each forecast hour to its actual count and add per-series error metrics."""
    actual = zeroifnull("actions")
    hourly_errors = materialize(
        predictions.join(actuals_df, ["series", "ts"], "left").select(
            "series",
            "ts",
            actual.alias("actual"),
            "prediction",
            "prediction_5",
            "prediction_95",
            (actual - col("prediction")).alias("error"),
            actual.between(col("prediction_5"), col("prediction_95")).alias("inside"),
        )
    )
    series_metrics = hourly_errors.groupBy("series").agg(
        avg("error").alias("bias"),
        avg(F.abs("error")).alias("mae"),
        smape().alias("smape"),
        avg(col("inside").cast("double")).alias("coverage"),
    )
    return hourly_errors.join(series_metrics, "series")


def smape(predicted: str = "prediction") -> Column:
    """Return the symmetric mean absolute percentage error aggregate (0 to 2); 0/0 counts as 0."""
    actual = col("actual")
    prediction = col(predicted)
    relative_error = try_divide(
        2 * F.abs(actual - prediction), F.abs(actual) + F.abs(prediction)
    )
    # Decimal sums are order-independent, so identical forecasts tie exactly.
    return F.sum(zeroifnull(relative_error).cast("decimal(18, 17)")).cast(
        "double"
    ) / count("*")


def scores(
    predictions: DataFrame, by: Sequence[str], predicted: str = "prediction"
) -> DataFrame:
    """Compute six error metrics for the ``predicted`` column; undefined metrics are null."""
    abs_error = F.abs(col("actual") - col(predicted))
    mse = avg(abs_error * abs_error)
    return predictions.groupBy(*by).agg(
        smape(predicted).alias("smape"),
        try_divide(F.sum(abs_error), F.sum("actual")).alias("wmape"),
        avg(try_divide(abs_error, "actual")).alias("mape"),
        mse.alias("mse"),
        avg(abs_error).alias("mae"),
        sqrt(try_divide(mse, avg("mean_squared_step"))).alias("rmsse"),
    )


def tune_damping(
    series: DataFrame, config: BacktestConfig, dampings: Sequence[float] = DAMPINGS
) -> DataFrame:
    """Compute each series' SMAPE over expanding folds for every damping, and flag the best."""
    folds_df = folds(series, config, [EXPANDING])
    return _score_candidates(
        predict_point(folds_df, config, dampings), folds_df, "damping", "is_best"
    )


def choose_model(series: DataFrame, config: BacktestConfig, seed: int) -> DataFrame:
    """Select each series' model by SMAPE, comparing both in counts on the same rolling folds."""
    folds_df = folds(series, config)
    candidates = {
        POINT_MODEL: predict_point(folds_df, config),
        BAYESIAN_MODEL: predict_bayesian(folds_df, config, seed),
    }
    predictions = (
        df.select(*FOLD_KEYS, "hours_ahead", lit(model).alias("model"), "prediction")
        for model, df in candidates.items()
    )
    return _score_candidates(union_by_name(*predictions), folds_df, "model", "chosen")


def _score_candidates(
    predictions: DataFrame, folds_df: DataFrame, candidate_col: str, flag_col: str
) -> DataFrame:
    """Score candidates over all folds and flag each series' best; ties go to the smallest value."""
    scores_df = (
        with_actuals(predictions, folds_df)
        .groupBy("series", candidate_col)
        .agg(smape().alias("smape"), smape("naive").alias("naive_smape"))
    )
    rank = row_number().over(
        Window.partitionBy("series").orderBy("smape", candidate_col)
    )
    return scores_df.withColumn(flag_col, rank == 1)


def _array_sum(values: Column | str, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)
