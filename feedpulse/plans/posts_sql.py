"""DuckDB reference query for the post performance table."""

from feedpulse.plans.common_sql import CTR, LIKES, LOGS_CTE, VIEWS

POST_PERFORMANCE = f"""
WITH {LOGS_CTE},
aged AS (
    SELECT *, epoch_us(time) - min(epoch_us(time)) OVER (PARTITION BY post_id) AS micros
    FROM feed WHERE post_id IS NOT NULL
)
SELECT *, rank() OVER (PARTITION BY first_seen::DATE ORDER BY reach DESC) AS day_rank
FROM (
    SELECT post_id, min(time) AS first_seen, max(time) AS last_seen,
           {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr,
           count(DISTINCT user_id) FILTER (action = 'view') AS reach,
           count(DISTINCT user_id) FILTER (action = 'like') AS likers,
           count(*) FILTER (action = 'view' AND micros < 86400000000) AS first_day_views,
           list_sort(list(micros) FILTER (action = 'view'))[({VIEWS} + 1) // 2] // 1000000
               AS half_life_seconds
    FROM aged GROUP BY post_id
)
"""
