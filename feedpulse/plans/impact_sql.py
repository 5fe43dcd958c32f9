"""DuckDB SQL reference query for the daily metric series used as input to impact studies."""

from feedpulse.functions.segments import ATTRIBUTES
from feedpulse.plans.common_sql import KNOWN_USER_CTR, LOGS_CTE, explode_segments
from feedpulse.plans.defaults import HISTORY

DAILY_METRIC_SERIES = f"""
WITH {LOGS_CTE},
history AS (FROM feed WHERE day BETWEEN DATE '{HISTORY.first}' AND DATE '{HISTORY.last}'),
members AS ({explode_segments("history", ATTRIBUTES)}),
calendar AS (
    SELECT segment, DATE '{HISTORY.first}' + unnest(range({HISTORY.days}))::INT AS day
    FROM (SELECT segment FROM members UNION SELECT 'all')
)
SELECT segment, metric, day AS event_date, value FROM (
    SELECT segment, day, count(DISTINCT post_id) AS posts, {KNOWN_USER_CTR} AS ctr,
           count(action) AS actions
    FROM calendar LEFT JOIN members USING (segment, day) GROUP BY ALL
) UNPIVOT INCLUDE NULLS (value FOR metric IN (posts, ctr, actions))
"""
