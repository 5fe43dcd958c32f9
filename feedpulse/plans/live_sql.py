"""DuckDB reference queries for the final output of streaming jobs with no batch equivalent."""

from feedpulse.periods import Clock
from feedpulse.plans import defaults
from feedpulse.plans.alerts_sql import EVENTS_CTE, buckets, build_scored_sql

_CLOSED_CTE = f"""{EVENTS_CTE},
accepted AS (FROM events WHERE time <= loaded_at AND loaded_at < ts + INTERVAL 45 MINUTE),
closed AS (FROM accepted WHERE ts + INTERVAL 45 MINUTE <= (SELECT max(time) FROM accepted))"""

CLOSED_BUCKETS = _CLOSED_CTE + buckets("closed")

CLOSED_BUCKET_VERDICTS = f"""{_CLOSED_CTE}
SELECT metric, ts, value, low, up, is_alert FROM ({build_scored_sql(buckets("closed"))})
"""


def build_outages_query(clock: Clock) -> str:
    """Build the query for each log's outages during a replay aligned to 15-minute boundaries."""
    bucket_interval = "INTERVAL 15 MINUTE"
    return f"""{EVENTS_CTE},
silent AS (
    SELECT product, ts
    FROM (VALUES ('feed'), ('message')) logs(product),
         range(TIMESTAMP '{clock.start}', TIMESTAMP '{clock.stop}', {bucket_interval}) quarters(ts)
    EXCEPT
    SELECT product, ts FROM events WHERE loaded_at < ts + {bucket_interval}
),
numbered AS (
    SELECT *, ts - row_number() OVER (PARTITION BY product ORDER BY ts) * {bucket_interval} AS run
    FROM silent
)
SELECT product || '_actions' AS log_name, min(ts) AS outage_start,
       min(ts) + {bucket_interval} AS alerted_at, count(*)::INT AS silent_buckets,
       nullif(max(ts) + {bucket_interval}, TIMESTAMP '{clock.stop}') + {bucket_interval} AS recovered_at
FROM numbered GROUP BY product, run
"""


OUTAGES = build_outages_query(defaults.REPLAY_CLOCK)
