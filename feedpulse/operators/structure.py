"""Grid search for the best season length and global trend form for each hourly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, explode, lit, row_number

from feedpulse.models.damped_trend import TREND_SHAPES
from feedpulse.operators import backtest, forecast
from feedpulse.operators.backtest import FOLD_KEYS, BacktestConfig
from feedpulse.operators.forecast import STRUCTURE_COLUMNS

# Daily and weekly seasonality.
SEASON_HOURS = (24, 168)
TREND_FORMS = tuple(TREND_SHAPES)
CANDIDATE_KEYS = ["series", *STRUCTURE_COLUMNS]


class CandidateGrid:
    """Candidate models for every combination of season length (in hours) and trend form."""

    def __init__(
        self,
        season_hours: Sequence[int],
        trend_forms: Sequence[str],
        design: BacktestConfig,
    ):
        self._seasons = sorted(set(season_hours))
        self._forms = list(dict.fromkeys(trend_forms))
        self._design = design
        if not self._forms or not set(self._forms) <= set(TREND_FORMS):
            raise ValueError(
                f"trend forms must be among {TREND_FORMS}, unlike {trend_forms}"
            )
        if (
            not self._seasons
            or self._seasons[0] < 1
            or 2 * self._seasons[-1] > design.train
        ):
            raise ValueError(
                f"{design.train} training hours must hold two of each {season_hours}"
            )

    def scores(self, series: DataFrame) -> DataFrame:
        """Compute the ``smape`` of each candidate and of the naive forecast over rolling folds.

        The candidate with the lowest sMAPE per series is flagged as ``chosen``. Ties are broken by
        the shorter season, then by the trend form listed first.
        """
        folds = backtest.folds(series, self._design)
        predictions = self._predictions(folds, FOLD_KEYS, self._design.horizon)
        results = backtest.with_actuals(predictions, folds).groupBy(*CANDIDATE_KEYS)
        results = results.agg(
            backtest.smape().alias("smape"),
            backtest.smape("naive").alias("naive_smape"),
        )
        trend_form_order = array_position(lit(self._forms), col("trend_form"))
        rank_window = Window.partitionBy("series").orderBy(
            "smape", "season_hours", trend_form_order
        )
        return results.withColumn("chosen", row_number().over(rank_window) == 1)

    def forecasts(self, series: DataFrame, horizon: int) -> DataFrame:
        """Return each candidate's forecast and its components, fitted on the full history."""
        predictions = self._predictions(series, ["series"], horizon)
        components = ("global_trend", "local_trend", "seasonality")
        return predictions.select(*CANDIDATE_KEYS, "ts", "prediction", *components)

    def _predictions(
        self, series: DataFrame, by: Sequence[str], horizon: int
    ) -> DataFrame:
        for name, values in zip(STRUCTURE_COLUMNS, (self._seasons, self._forms)):
            series = series.withColumn(name, explode(lit(values)))
        return forecast.point_forecast(
            forecast.fit(series, [*by, *STRUCTURE_COLUMNS]), horizon
        )
