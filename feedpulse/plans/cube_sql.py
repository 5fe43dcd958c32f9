"""DuckDB reference queries for the cube jobs."""

from datetime import datetime

from feedpulse.plans import defaults
from feedpulse.plans.common_sql import LIKES, LOGS_CTE, VIEWS, explode_dimensions

_MEASURE_SUMS = ", ".join(
    f"coalesce(sum({measure}), 0)::BIGINT AS {measure}"
    for measure in "views likes messages_received messages_sent users_received users_sent".split()
)


def _build_user_days_sql(known_at: datetime = datetime.max) -> str:
    return f"""
WITH {LOGS_CTE},
known AS (
    SELECT * REPLACE (nullif(age, 0) AS age) FROM both_logs
    WHERE loaded_at < TIMESTAMP '{known_at}' AND user_id IS NOT NULL
      AND (product = 'feed' OR receiver_id IS NOT NULL)
),
own AS (
    SELECT day, user_id, gender, age, os, product, max(time) AS time,
           {VIEWS} AS views, {LIKES} AS likes,
           count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM known GROUP BY ALL
),
inbox AS (
    SELECT day, receiver_id,
           count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM known WHERE product = 'message' GROUP BY ALL
),
received AS (
    SELECT inbox.day, receiver_id AS user_id, gender, age, os, messages_received, users_received
    FROM inbox LEFT JOIN own
      ON own.user_id = receiver_id AND own.day <= inbox.day
     AND (product = 'feed' OR own.day = inbox.day)
    QUALIFY row_number() OVER (
        PARTITION BY inbox.day, receiver_id
        ORDER BY product = 'message' DESC, time DESC,
                 gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST) = 1
)
SELECT day AS event_date, user_id, gender, age, os, {_MEASURE_SUMS}
FROM (FROM own UNION ALL BY NAME FROM received) GROUP BY ALL
"""


def _build_cube_sql(known_at: datetime = datetime.max) -> str:
    return f"""
WITH user_days AS MATERIALIZED ({_build_user_days_sql(known_at)})
SELECT event_date, dimension, dimensions_value, {_MEASURE_SUMS}
FROM ({explode_dimensions("user_days", ("gender", "os", "age"))}) GROUP BY ALL
"""


MESSAGE_ACTIVITY = f"""
WITH {LOGS_CTE},
addressed AS (FROM messages WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL),
sent AS (
    SELECT day, user_id AS who, count(*) AS n, count(DISTINCT receiver_id) AS users
    FROM addressed GROUP BY ALL
),
received AS (
    SELECT day, receiver_id AS who, count(*) AS n, count(DISTINCT user_id) AS users
    FROM addressed GROUP BY ALL
)
SELECT day AS event_date, who AS user_id,
       coalesce(sent.n, 0) AS messages_sent, coalesce(sent.users, 0) AS users_sent,
       coalesce(received.n, 0) AS messages_received, coalesce(received.users, 0) AS users_received
FROM sent FULL JOIN received USING (day, who)
"""

USER_DAY_ACTIVITY = _build_user_days_sql()
CUBE = _build_cube_sql()
CUBE_OF_YESTERDAY = (
    f"SELECT * FROM ({CUBE}) WHERE event_date = DATE '{defaults.RUN_DATE}' - 1"
)

CUBE_AS_REPORTED = " UNION ALL ".join(
    f"SELECT * FROM ({_build_cube_sql(run_time)}) WHERE event_date = DATE '{run_time.date()}' - 1"
    for run_time in defaults.NIGHTLY_RUNS
)

REPAIRED_CELLS = f"""
SELECT * FROM ({CUBE}) WHERE event_date < DATE '{defaults.DELIVERY_CUTOFF.date()}'
EXCEPT
SELECT * FROM ({_build_cube_sql(defaults.DELIVERY_CUTOFF)})
"""

WEEKLY_SEGMENTS = f"""
SELECT date_trunc('week', event_date)::DATE AS week_start, dimension, dimensions_value,
       count(*)::INT AS days, {_MEASURE_SUMS}, sum(likes) / nullif(sum(views), 0) AS ctr
FROM ({CUBE}) WHERE event_date < DATE '{defaults.RUN_DATE}' GROUP BY ALL
"""
