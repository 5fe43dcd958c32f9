"""DuckDB reference queries for the backtest jobs that do not fit a model."""

from feedpulse.plans.forecasts_sql import HOURLY_LOAD

_FOLD_HOURS_CTE = f"""{HOURLY_LOAD},
fold_hours AS (
    SELECT *, hour_index - 480 - 96 * fold AS ahead
    FROM (SELECT *, unnest(range(11))::INT AS fold FROM hourly) WHERE ahead < 96
)"""

SPLITS = f"""{_FOLD_HOURS_CTE}
SELECT series, window_type, fold, min(ts) AS train_start,
       min(ts) FILTER (ahead >= 0) AS test_start, max(ts) + INTERVAL 1 HOUR AS test_end,
       (count(*) FILTER (ahead < 0))::INT AS train_hours,
       (sum(actions) FILTER (ahead < 0))::BIGINT AS train_actions,
       (sum(actions) FILTER (ahead >= 0))::BIGINT AS test_actions
FROM (SELECT *, unnest(['rolling', 'expanding']) AS window_type FROM fold_hours)
WHERE window_type = 'expanding' OR ahead >= -480 GROUP BY ALL
"""

SEASONAL_NAIVE_SCORES = f"""{_FOLD_HOURS_CTE},
errors AS (
    SELECT test.series, test.fold, test.actions AS actual, train.actions AS guess,
           abs(actual - guess) AS error
    FROM fold_hours AS test JOIN fold_hours AS train
      ON train.series = test.series AND train.fold = test.fold
     AND train.ahead = test.ahead % 24 - 24
    WHERE test.ahead >= 0
),
scales AS (
    SELECT series, fold, avg(step * step) AS scale FROM (
        SELECT *, actions - lag(actions) OVER (PARTITION BY series, fold ORDER BY ts) AS step
        FROM fold_hours WHERE ahead BETWEEN -480 AND -1
    ) GROUP BY ALL
)
SELECT series, fold, avg(if(error = 0, 0, 2 * error / (actual + guess))) AS smape,
       sum(error) / nullif(sum(actual), 0) AS wmape, avg(error / nullif(actual, 0)) AS mape,
       avg(error * error) AS mse, avg(error) AS mae, sqrt(mse / nullif(scale, 0)) AS rmsse
FROM errors JOIN scales USING (series, fold) GROUP BY series, fold, scale
"""
