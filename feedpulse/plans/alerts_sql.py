"""DuckDB reference queries for the alert jobs."""

from feedpulse.functions.segments import ATTRIBUTES
from feedpulse.plans import defaults
from feedpulse.plans.common_sql import CTR, LIKES, LOGS_CTE, VIEWS, explode_dimensions

_POLL_END = f"time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{defaults.POLL_TIME}')"
_METRICS = "users_lenta, likes, views, ctr, users_mes, messages_sent"

EVENTS_CTE = f"""
WITH {LOGS_CTE},
events AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, time) AS ts FROM both_logs)"""


def buckets(events_table: str = "events", keys: str = "") -> str:
    """Build a query that computes the six metrics per bucket.

    ``keys`` lists additional grouping columns, each followed by a comma.
    """
    has_feed = "bool_or(product = 'feed')"
    has_messages = "bool_or(product = 'message')"
    return f"""
SELECT {keys} ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm,
       if({has_feed}, count(DISTINCT user_id) FILTER (product = 'feed'), NULL) AS users_lenta,
       if({has_feed}, {LIKES}, NULL) AS likes,
       if({has_feed}, {VIEWS}, NULL) AS views,
       {CTR} AS ctr,
       if({has_messages}, count(DISTINCT user_id) FILTER (product = 'message'), NULL) AS users_mes,
       if({has_messages}, count(receiver_id), NULL) AS messages_sent
FROM {events_table} GROUP BY {keys} ts"""


def _points(metrics_sql: str) -> str:
    return f"(FROM ({metrics_sql}) UNPIVOT INCLUDE NULLS (value FOR metric IN ({_METRICS})))"


def _build_verdict_sql(source_sql: str, partition_by: str, order: str = "ts") -> str:
    """Build a query that adds baseline statistics, bounds and an alert flag to each row.

    ``source_sql`` must provide the ``value``, ``detector``, ``n`` and ``a`` columns.
    """
    return f"""
SELECT *, if(detector = 'iqr', q25 - a * (q75 - q25), mean - a * sd) AS low,
       if(detector = 'iqr', q75 + a * (q75 - q25), mean + a * sd) AS up,
       abs(value - mean) / nullif(greatest(value, mean), 0) AS deviation,
       coalesce(low - value > 1e-9 OR value - up > 1e-9, false) AS is_alert
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER baseline AS q25,
           quantile_cont(value, 0.75) OVER baseline AS q75,
           avg(value) OVER baseline AS mean, stddev_samp(value) OVER baseline AS sd,
           count(value) OVER baseline AS size
    FROM {source_sql}
    WINDOW baseline AS (
        PARTITION BY {partition_by} ORDER BY {order} ROWS BETWEEN n PRECEDING AND 1 PRECEDING)
)"""


def build_scored_sql(metrics_sql: str, keys: str = "") -> str:
    """Build a query that scores every bucket in ``metrics_sql`` against every alert rule."""
    return _build_verdict_sql(
        f"{_points(metrics_sql)} JOIN alert_rules USING (metric)", f"{keys} metric"
    )


_SCORED_HISTORY = build_scored_sql(buckets())

QUARTER_HOUR_METRICS = EVENTS_CTE + buckets()

LATEST_VERDICTS = f"""{EVENTS_CTE},
recent AS (FROM events WHERE day >= {_POLL_END}::DATE - 1 AND time < {_POLL_END})
SELECT metric, ts, value, low, up, deviation, is_alert
FROM ({build_scored_sql(buckets("recent"))}) WHERE ts = (SELECT max(ts) FROM recent)
"""

IQR_HISTORY = f"""{EVENTS_CTE}
SELECT metric, ts, value, q25, q75, low, up, deviation, is_alert
FROM ({_SCORED_HISTORY}) WHERE detector = 'iqr'
"""

SIGMA_HISTORY = f"""{EVENTS_CTE}
SELECT metric, ts, value, mean, sd, low, up, deviation, is_alert
FROM ({_SCORED_HISTORY}) WHERE detector = 'sigma'
"""

CHART_BANDS = f"""{EVENTS_CTE}
SELECT metric, ts, value, low, up,
       if(detector = 'iqr', avg(low) OVER (one_day ROWS n - 1 PRECEDING), low) AS display_low,
       if(detector = 'iqr',
          avg(up) OVER (one_day ROWS BETWEEN n // 2 PRECEDING AND (n - 1) // 2 FOLLOWING),
          up) AS display_up
FROM ({_SCORED_HISTORY}) WINDOW one_day AS (PARTITION BY metric, date ORDER BY ts)
"""

ALL_ALERTS = f"""{EVENTS_CTE}
SELECT metric, ts, value, deviation FROM ({_SCORED_HISTORY}) WHERE is_alert
"""

REPLAYED_POLLS = f"""{EVENTS_CTE},
in_reach AS (
    SELECT *, unnest(range(ts + INTERVAL 15 MINUTE, day + INTERVAL 2 DAY, INTERVAL 15 MINUTE))
        AS poll
    FROM events
),
seen AS (FROM in_reach WHERE loaded_at < poll)
SELECT metric, ts, polled.value, low, up, is_alert, final.value AS final_value
FROM ({build_scored_sql(buckets("seen", "poll,"), "poll,")}) AS polled
JOIN {_points(buckets())} AS final USING (metric, ts)
WHERE poll = ts + INTERVAL 15 MINUTE
"""

_GAP_FILLED_CTE = f"""{EVENTS_CTE},
calendar AS (
    SELECT *, unnest(range(TIMESTAMP '{defaults.HISTORY_START}', {_POLL_END}, INTERVAL 15 MINUTE))
        AS ts
    FROM alert_rules WHERE metric <> 'ctr'
),
filled AS (
    SELECT calendar.*, coalesce(value, 0) AS value,
           count(nullif(value, 0)) OVER (PARTITION BY metric ORDER BY ts) AS spell
    FROM calendar LEFT JOIN {_points(buckets())} USING (metric, ts)
)"""

OUTAGES = f"""{_GAP_FILLED_CTE}
SELECT metric, ts, low, up, coalesce(low > 1e-9, false) AS is_alert,
       (row_number() OVER (PARTITION BY metric, spell ORDER BY ts))::INT AS silent_buckets
FROM ({_build_verdict_sql("filled", "metric")}) WHERE value = 0
"""

INCIDENTS = f"""{_GAP_FILLED_CTE},
finished AS (FROM events WHERE day >= DATE '{defaults.HISTORY_START}' AND time < {_POLL_END}),
down AS (
    SELECT metric, ts, 'outage' AS kind, 1::DOUBLE AS deviation
    FROM ({_build_verdict_sql("filled", "metric")}) WHERE value = 0
    QUALIFY bool_or(is_alert) OVER (PARTITION BY metric, spell ORDER BY ts)
),
signals AS (
    FROM down UNION ALL
    SELECT metric, ts, if(value < low, 'drop', 'surge'), deviation
    FROM ({build_scored_sql(buckets("finished"))}) ANTI JOIN down USING (metric, ts) WHERE is_alert
),
starts AS (
    SELECT ts AS started_at FROM (SELECT DISTINCT ts FROM signals)
    QUALIFY coalesce(ts - lag(ts) OVER (ORDER BY ts) > INTERVAL 30 MINUTE, true)
)
SELECT started_at, max(ts) + INTERVAL 15 MINUTE AS ended_at,
       date_diff('minute', started_at, ended_at) AS minutes,
       CASE WHEN bool_or(kind = 'outage') THEN 'outage'
            WHEN sum(if(kind = 'surge', 1, -1)) FILTER (ts = started_at) > 0 THEN 'surge'
            ELSE 'drop' END AS kind,
       first(metric ORDER BY ts, round(deviation, 9) DESC, metric) AS lead_metric,
       string_agg(DISTINCT metric, ', ' ORDER BY metric) AS metrics, count(*) AS signals,
       max(deviation) AS peak_deviation, ended_at + INTERVAL 30 MINUTE > {_POLL_END} AS is_open
FROM signals ASOF JOIN starts ON ts >= started_at GROUP BY started_at
"""

SEGMENT_ALERTS = f"""{EVENTS_CTE}
SELECT os, source, metric, ts, value, low, up
FROM ({build_scored_sql(buckets(keys="os, source,"), "os, source,")}) WHERE is_alert
"""

_SCORED_CANDIDATES = _build_verdict_sql(
    f"candidates LEFT JOIN {_points(buckets())} USING (metric)", "candidate"
)

RULE_SWEEP = f"""{EVENTS_CTE},
candidates AS (
    SELECT *, row_number() OVER () AS candidate FROM (
        SELECT *, unnest([3, 3.5, 5])::DOUBLE AS a FROM (
            SELECT *, unnest([3, 4, 16]) AS n FROM (
                SELECT *, unnest(['iqr', 'sigma']) AS detector FROM (
                    SELECT unnest(string_split('{_METRICS}', ', ')) AS metric))))
)
SELECT metric, detector, n, a, count(value + low) AS judged, count(*) FILTER (is_alert) AS alerts,
       alerts / nullif(judged, 0) AS alert_share
FROM ({_SCORED_CANDIDATES}) GROUP BY metric, detector, n, a
"""

POST_VIEW_ANOMALIES = f"""
WITH {LOGS_CTE},
points AS (
    SELECT post_id, date_trunc('hour', time) AS ts, count(*) AS value,
           'iqr' AS detector, 3 AS n, 5 AS a
    FROM feed WHERE action = 'view' AND post_id IS NOT NULL GROUP BY ALL
)
SELECT post_id, ts, value AS views, low, up, deviation
FROM ({_build_verdict_sql("points", "post_id")}) WHERE size = 3 AND value NOT BETWEEN low AND up
"""

USER_CTR_ANOMALIES = f"""
WITH {LOGS_CTE},
points AS (
    SELECT user_id, day, {CTR} AS value, 'sigma' AS detector, 16 AS n, 3 AS a
    FROM feed WHERE user_id IS NOT NULL GROUP BY user_id, day HAVING {VIEWS} > 0
)
SELECT user_id, day AS event_date, value AS ctr, size::INT AS baseline_days, low, up
FROM ({_build_verdict_sql("points", "user_id", order="day")}) WHERE is_alert
"""

SEGMENT_CHANGES = f"""{EVENTS_CTE},
history AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts) AS place FROM ({_SCORED_HISTORY})
),
used AS (
    SELECT metric, ts AS alert_ts, value - mean AS gap, size,
           unnest(range(place - n, place + 1)) AS place
    FROM history WHERE is_alert
),
members AS ({explode_dimensions("events", ATTRIBUTES)}),
segments AS (
    SELECT * REPLACE (likes / nullif(sum(views) OVER (PARTITION BY ts, dimension), 0) AS ctr)
    FROM ({buckets("members", "dimension, dimensions_value,")})
),
parts AS (
    SELECT metric, ts, dimension, dimensions_value, value AS part FROM {_points("FROM segments")}
),
changes AS (
    SELECT metric, alert_ts AS ts, dimension, dimensions_value, gap,
           coalesce(sum(part) FILTER (history.ts = alert_ts), 0) AS own,
           coalesce(sum(part) FILTER (history.ts < alert_ts), 0) / max(used.size) AS expected
    FROM used JOIN history USING (metric, place) JOIN parts USING (metric, ts)
    WHERE history.value IS NOT NULL AND part IS NOT NULL GROUP BY ALL
)
SELECT metric, ts, dimension, dimensions_value, own AS value, expected, own - expected AS change,
       if(abs(gap) >= 1e-9, change / gap, NULL) AS share
FROM changes
"""

WAIT_COMPARISON = f"""{EVENTS_CTE},
waits AS (SELECT unnest({list(defaults.BUCKET_WAIT_MINUTES)}) AS wait_minutes),
happened AS (FROM events WHERE time <= loaded_at),
accepted AS (FROM happened, waits WHERE loaded_at < ts + to_minutes(15 + wait_minutes)),
settled AS (SELECT metric, ts, value AS final, is_alert AS is_real
            FROM ({build_scored_sql(buckets("happened"))}))
SELECT wait_minutes, metric, count(final) AS buckets,
       count(*) FILTER (value = final) AS exact_buckets,
       sum(abs(coalesce(value, 0) - final)) / nullif(sum(final), 0) AS relative_error,
       count(*) FILTER (is_alert) AS alerts,
       count(*) FILTER (is_alert AND NOT is_real) AS false_alerts,
       count(*) FILTER (is_real AND is_alert IS NOT TRUE) AS missed_alerts
FROM settled CROSS JOIN waits
LEFT JOIN ({build_scored_sql(buckets("accepted", "wait_minutes,"), "wait_minutes,")})
USING (wait_minutes, metric, ts)
GROUP BY wait_minutes, metric
"""
