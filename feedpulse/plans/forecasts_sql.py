"""DuckDB SQL reference queries for the hourly load series used as forecast input."""

from feedpulse.plans.common_sql import LOGS_CTE, explode_segments
from feedpulse.plans.defaults import HISTORY

HOURLY_LOAD = f"""
WITH {LOGS_CTE},
history AS (
    SELECT *, date_diff('hour', TIMESTAMP '{HISTORY.first}', time) AS hour_index FROM feed
    WHERE action IS NOT NULL AND day BETWEEN DATE '{HISTORY.first}' AND DATE '{HISTORY.last}'
),
members AS ({explode_segments("history", ("os", "source", "age"))}),
hourly AS MATERIALIZED (
    SELECT segment AS series, TIMESTAMP '{HISTORY.first}' + to_hours(hour_index) AS ts,
           hour_index::INT AS hour_index, count(action) AS actions
    FROM (
        SELECT segment, unnest(range({HISTORY.days * 24})) AS hour_index
        FROM (SELECT segment FROM members UNION SELECT 'all')
    ) LEFT JOIN members USING (segment, hour_index) GROUP BY ALL
)"""

HOURLY_LOAD_SERIES = f"""{HOURLY_LOAD}
SELECT *, avg(actions) OVER whole AS series_mean, stddev_samp(actions) OVER whole AS series_sd,
       (actions - series_mean) / nullif(series_sd, 0) AS z
FROM hourly WINDOW whole AS (PARTITION BY series)
"""

HOURLY_LOAD_SUMMARY = f"""
WITH {LOGS_CTE}
SELECT source, os, count(*) AS hours, min(n) AS min_actions, max(n) AS max_actions,
       avg(n) AS mean_actions, stddev_samp(n) AS sd_actions,
       min(ts) AS first_ts, first(n ORDER BY ts) AS first_actions,
       max(ts) AS last_ts, last(n ORDER BY ts) AS last_actions,
       first(ts ORDER BY n DESC, ts) AS peak_ts
FROM (
    SELECT source, os, date_trunc('hour', time) AS ts, count(*) AS n
    FROM feed WHERE action IS NOT NULL GROUP BY ALL
)
GROUP BY source, os
"""
