"""Prediction intervals calibrated on backtest errors, independent of the model's noise assumptions.

Uses split conformal prediction, leaving out one fold at a time. Errors are measured relative to the
prediction, so intervals are wide during the evening peak and narrow at night.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    format_string,
    get,
    greatest,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from feedpulse.execution import materialize, union_by_name
from feedpulse.operators import backtest, forecast
from feedpulse.operators.backtest import FOLD_KEYS, BacktestConfig

# Tolerance on the interval bounds, so floating-point rounding alone never causes a miss.
_TOLERANCE = 1e-9


def backtest_and_forecast(
    series: DataFrame, config: BacktestConfig, horizon: int
) -> DataFrame:
    """Return each rolling fold's test hours, plus the forecast as an extra fold with null ``actual``."""
    fold_rows = backtest.folds(series, config)
    extra_hours = size("counts") - config.train - config.horizon
    full_series = series.withColumn("fold", (extra_hours / config.step).cast("int") + 1)
    backtest_predictions = backtest.with_actuals(
        backtest.predict_point(fold_rows, config), fold_rows
    )
    predictions = union_by_name(
        backtest_predictions,
        forecast.point_forecast(forecast.fit(full_series, FOLD_KEYS), horizon),
    )
    return predictions.select(*FOLD_KEYS, "ts", "hours_ahead", "actual", "prediction")


def with_prediction_intervals(predictions: DataFrame, level: float) -> DataFrame:
    """Add prediction intervals with target coverage ``level``, calibrated on the series' other folds.

    ``margin`` is the interval's half-width relative to ``max(prediction, 1)``.
    ``coverage`` is the fraction of the series' test hours that fall ``inside`` their intervals. The
    query fails if the other folds have too few test hours to calibrate the requested level.
    """
    if not 0 < level < 1:
        raise ValueError(f"a band's level must lie between 0 and 1, unlike {level}")
    predictions = materialize(predictions)
    actual = col("actual")
    prediction = col("prediction")
    scale = greatest(prediction, lit(1.0))
    score_struct = struct((F.abs(actual - prediction) / scale).alias("score"), "fold")
    per_series = predictions.groupBy("series").agg(
        sort_array(collect_list(when(actual.isNotNull(), score_struct))).alias(
            "scores"
        ),
        collect_set("fold").alias("folds"),
    )
    per_fold = per_series.withColumn("fold", explode("folds")).withColumn(
        "others", F.filter("scores", lambda x: x["fold"] != col("fold"))["score"]
    )
    quantile_rank = ceil(lit(Decimal(str(level))) * (size("others") + 1)).cast("int")
    error_message = format_string(
        f"series %s has too few test hours for the level {level}", "series"
    )
    margin = coalesce(
        get("others", quantile_rank - 1), raise_error(error_message)
    ).alias("margin")

    half_width = col("margin") * scale
    intervals = predictions.join(per_fold.select(*FOLD_KEYS, margin), list(FOLD_KEYS))
    intervals = intervals.withColumns(
        {"band_low": prediction - half_width, "band_high": prediction + half_width}
    )
    is_inside = actual.between(
        col("band_low") - _TOLERANCE, col("band_high") + _TOLERANCE
    )
    coverage = avg(col("inside").cast("double")).over(Window.partitionBy("series"))
    return intervals.withColumn("inside", is_inside).withColumn("coverage", coverage)
