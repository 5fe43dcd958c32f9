"""DuckDB reference queries for the report jobs."""

from feedpulse.functions.segments import ATTRIBUTES
from feedpulse.plans import defaults
from feedpulse.plans.common_sql import (
    CHANGE_COLUMNS,
    CTR,
    KNOWN_USER_CTR,
    LIKES,
    LOGS_CTE,
    VIEWS,
    explode_dimensions,
)

_YESTERDAY = f"(DATE '{defaults.RUN_DATE}' - 1)"

FEED_REPORT = f"""
WITH {LOGS_CTE},
counts AS (
    SELECT count(DISTINCT user_id) AS dau, {LIKES} AS likes, {VIEWS} AS views
    FROM feed WHERE day = {_YESTERDAY}
)
SELECT {_YESTERDAY} AS date, dau,
       ((2000 * likes + views) // nullif(2 * views, 0)) / 1000 AS ctr, likes, views,
       concat_ws(chr(10), 'Feed report for ' || {_YESTERDAY}, 'DAU: ' || dau,
                 'CTR: ' || coalesce(printf('%.3f', ctr), 'n/a'),
                 'Likes: ' || likes, 'Views: ' || views) AS report_text
FROM counts
"""

DAILY_FEED_METRICS = f"""
WITH {LOGS_CTE}
SELECT day AS event_date, count(DISTINCT user_id) AS dau, count(DISTINCT post_id) AS posts,
       count(action) AS actions, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr,
       {KNOWN_USER_CTR} AS known_user_ctr
FROM feed GROUP BY ALL
"""


def build_daily_metrics_query(dates_sql: str) -> str:
    """Build a query of ``(date, metric, value)`` rows for the dates returned by ``dates_sql``."""
    return f"""
SELECT date, metric, value FROM (
    SELECT date,
           count(DISTINCT user_id) AS dau_all,
           count(DISTINCT user_id) FILTER (product = 'feed') AS dau_feed,
           count(DISTINCT user_id) FILTER (product = 'message') AS dau_message,
           count(DISTINCT user_id) FILTER (source = 'ads') AS dau_ads,
           count(DISTINCT user_id) FILTER (source = 'organic') AS dau_organic,
           count(action) AS actions_feed,
           count(receiver_id) AS actions_message,
           count(DISTINCT user_id) FILTER (product = 'feed' AND is_new) AS new_users_feed,
           count(DISTINCT user_id) FILTER (product = 'message' AND is_new) AS new_users_message,
           {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr
    FROM ({dates_sql}) LEFT JOIN (
        SELECT *, day = min(day) OVER (PARTITION BY product, user_id) AS is_new FROM both_logs
    ) ON day = date
    GROUP BY date
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (date))))"""


def _kpi_changes(dates_sql: str) -> str:
    return f"""
WITH {LOGS_CTE},
dates AS ({dates_sql}),
kpis AS ({build_daily_metrics_query("SELECT date FROM dates UNION SELECT date - 7 FROM dates")})
SELECT date, metric, value, previous, {CHANGE_COLUMNS}
FROM kpis JOIN (SELECT date + 7 AS date, metric, value AS previous FROM kpis) USING (date, metric)
WHERE date IN (FROM dates) AND metric NOT IN ('likes', 'views')
"""


APP_REPORT = _kpi_changes(f"SELECT {_YESTERDAY} AS date")
KPI_WEEK_OVER_WEEK = _kpi_changes("SELECT DISTINCT day AS date FROM both_logs")

CHART_SERIES = f"""
WITH {LOGS_CTE},
dates AS (SELECT {_YESTERDAY} - range::INT AS date FROM range(7)),
week AS (FROM both_logs WHERE day IN (FROM dates) AND source IS NOT NULL)
SELECT * FROM ({build_daily_metrics_query("FROM dates")})
WHERE metric NOT IN ('dau_ads', 'dau_organic', 'new_users_feed', 'new_users_message')
UNION ALL
SELECT date, 'dau_source=' || source, count(DISTINCT user_id) FILTER (day = date)
FROM (SELECT *, unnest((SELECT list(date) FROM dates)) AS date FROM week) GROUP BY ALL
"""

SEGMENT_WEEK_OVER_WEEK = f"""
WITH {LOGS_CTE},
audience AS (
    SELECT day AS event_date, dimension, dimensions_value, count(DISTINCT user_id) AS users
    FROM ({explode_dimensions("feed", ATTRIBUTES)}) WHERE user_id IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT event_date, dimension, dimensions_value,
           coalesce(audience.users, 0) AS value, coalesce(earlier.users, 0) AS previous
    FROM audience
    FULL JOIN (SELECT * REPLACE (event_date + 7 AS event_date) FROM audience) AS earlier
    USING (event_date, dimension, dimensions_value)
)
SELECT *, {CHANGE_COLUMNS} FROM pairs WHERE event_date IN (SELECT event_date FROM audience)
"""

USER_CTR_BY_CHANNEL_AND_OS = f"""
WITH {LOGS_CTE}
SELECT source, os, count(*) AS users, sum(l)::BIGINT AS likes, sum(v)::BIGINT AS views,
       likes / nullif(views, 0) AS pooled_ctr, avg(l / nullif(v, 0)) AS mean_user_ctr
FROM (
    SELECT source, os, user_id, {LIKES} AS l, {VIEWS} AS v
    FROM feed WHERE user_id IS NOT NULL AND day <= {_YESTERDAY} GROUP BY ALL
)
GROUP BY source, os
"""
