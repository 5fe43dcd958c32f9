"""DuckDB reference query for the delivery job."""

from feedpulse.plans import defaults
from feedpulse.plans.common_sql import LOGS_CTE
from feedpulse.plans.ingest_sql import TYPED_FEED_LINES, TYPED_MESSAGE_LINES
from feedpulse.plans.reports_sql import build_daily_metrics_query


def with_extended_logs(query: str) -> str:
    """Wrap a query so that it reads each log unioned with its valid exported lines."""
    return f"""
WITH extended_feed AS (
    FROM feed_actions UNION ALL BY NAME SELECT * EXCLUDE (line_id) FROM ({TYPED_FEED_LINES})
),
extended_messages AS (
    FROM message_actions UNION ALL BY NAME SELECT * EXCLUDE (line_id) FROM ({TYPED_MESSAGE_LINES})
)
FROM (
    WITH feed_actions AS (FROM extended_feed), message_actions AS (FROM extended_messages)
    FROM ({query})
)"""


_DATES = f"SELECT DISTINCT day AS date FROM both_logs WHERE day < '{defaults.DELIVERY_RUN_DATE}'"

RESTATED_KPIS = f"""
WITH restated AS ({with_extended_logs(f"WITH {LOGS_CTE} {build_daily_metrics_query(_DATES)}")}),
{LOGS_CTE},
original AS ({build_daily_metrics_query(f"SELECT DISTINCT date FROM restated WHERE date < '{defaults.RUN_DATE}'")})
SELECT date, metric, restated.value, original.value AS old_value,
       CASE WHEN date >= '{defaults.RUN_DATE}' THEN 'new'
            WHEN restated.value IS NOT DISTINCT FROM old_value THEN 'unchanged'
            ELSE 'restated' END AS status
FROM restated LEFT JOIN original USING (date, metric)
WHERE metric NOT IN ('likes', 'views')
"""
