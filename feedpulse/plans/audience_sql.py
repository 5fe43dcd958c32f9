"""DuckDB reference queries for the audience jobs."""

from feedpulse.plans import defaults
from feedpulse.plans.common_sql import LOGS_CTE

USER_DAY_PRESENCE = f"""
WITH {LOGS_CTE}
SELECT day AS event_date, user_id, source,
       bool_or(product = 'feed') AS in_feed, bool_or(product = 'message') AS in_messages
FROM both_logs WHERE user_id IS NOT NULL GROUP BY ALL
"""

DAU_BY_PRODUCT = f"""
WITH {LOGS_CTE}
SELECT day AS event_date,
       count(DISTINCT user_id) FILTER (product = 'feed') AS dau_feed,
       count(DISTINCT user_id) FILTER (product = 'message') AS dau_message,
       count(DISTINCT user_id) AS dau_all,
       dau_feed + dau_message - dau_all AS dau_both
FROM both_logs GROUP BY day
"""

DAU_BY_SOURCE = f"""
WITH {LOGS_CTE}
SELECT day AS event_date, source, count(DISTINCT user_id) AS dau
FROM both_logs WHERE user_id IS NOT NULL GROUP BY ALL
"""

EXACT_DAILY_AND_WEEKLY_USERS = f"""
WITH {LOGS_CTE}
SELECT event_date,
       count(DISTINCT user_id) FILTER (day = event_date) AS dau,
       count(DISTINCT user_id) AS wau
FROM (SELECT DISTINCT day AS event_date FROM both_logs)
JOIN both_logs ON day BETWEEN event_date - 6 AND event_date
GROUP BY event_date
"""

NEW_USERS = f"""
WITH {LOGS_CTE}
SELECT product, start_date, count(*) AS new_users
FROM (SELECT product, user_id, min(day) AS start_date FROM both_logs GROUP BY ALL)
WHERE user_id IS NOT NULL GROUP BY ALL
"""

NEW_AND_TOTAL_USERS = f"""
SELECT *, (sum(new_users) OVER (PARTITION BY product ORDER BY start_date))::BIGINT AS total_users
FROM ({NEW_USERS})
"""

COHORT_RETENTION = f"""
WITH {LOGS_CTE},
members AS (
    SELECT DISTINCT ON (product, user_id) product, user_id, day AS start_date, source
    FROM both_logs WHERE user_id IS NOT NULL
    ORDER BY product, user_id, time, source DESC NULLS LAST
),
seen AS (SELECT DISTINCT product, user_id, day, true AS is_active FROM both_logs)
SELECT product, start_date, source, day AS event_date, (day - start_date)::INT AS days_since,
       count(*) AS cohort_users, count(is_active) AS active_users,
       active_users / cohort_users AS retention
FROM members JOIN (SELECT DISTINCT product, day FROM seen) USING (product)
LEFT JOIN seen USING (product, user_id, day)
WHERE day >= start_date AND day < DATE '{defaults.RUN_DATE}'
GROUP BY product, start_date, source, day
"""

FIRST_SEEN = f"""
WITH {LOGS_CTE}
SELECT user_id,
       min(day) FILTER (product = 'feed') AS feed_start,
       min(day) FILTER (product = 'message') AS message_start
FROM both_logs WHERE user_id IS NOT NULL GROUP BY ALL
"""

PROFILE_VARIANTS = f"""
WITH {LOGS_CTE}
SELECT *, count(*) OVER (PARTITION BY user_id) AS variants
FROM (
    SELECT user_id, gender, nullif(age, 0) AS age, os,
           min(time) AS first_time, max(time) AS last_time
    FROM feed WHERE user_id IS NOT NULL GROUP BY ALL
)
"""

LATEST_PROFILES = f"""
WITH {LOGS_CTE}
SELECT DISTINCT ON (user_id) user_id, gender, age, os, time AS profile_time
FROM (SELECT * REPLACE (nullif(age, 0) AS age) FROM feed WHERE user_id IS NOT NULL)
ORDER BY user_id, time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST
"""

WEEKLY_FLOW = f"""
WITH {LOGS_CTE},
active AS (
    SELECT DISTINCT product, user_id, date_trunc('week', day)::DATE AS week_start, true AS now
    FROM both_logs WHERE user_id IS NOT NULL
),
earlier AS (SELECT product, user_id, week_start + 7 AS week_start, true AS last FROM active),
starts AS (SELECT product, user_id, min(week_start) AS first_week FROM active GROUP BY ALL)
SELECT product, week_start, count(now) AS active_users,
       count(now) FILTER (week_start = first_week) AS new_users,
       count(now) FILTER (last) AS retained_users,
       active_users - new_users - retained_users AS returned_users,
       count(last) - retained_users AS gone_users,
       week_start + 6 < DATE '{defaults.RUN_DATE}' AS is_complete
FROM active FULL JOIN earlier USING (product, user_id, week_start)
     JOIN starts USING (product, user_id)
WHERE week_start <= DATE '{defaults.RUN_DATE}' GROUP BY product, week_start
"""
