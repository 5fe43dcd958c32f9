"""DuckDB reference queries for the ingestion jobs."""

from feedpulse.plans.common_sql import LOGS_CTE
from feedpulse.sources.schemas import COLUMNS, FEED_ACTIONS, MESSAGE_ACTIONS

DAILY_INVENTORY = f"""
WITH {LOGS_CTE}
SELECT product || '_actions' AS log_name, day AS event_date, count(*) AS row_count,
       count(DISTINCT user_id) AS users, count(*) FILTER (coalesce(age, 0) = 0) AS missing_ages,
       min(time) AS first_time, max(time) AS last_time
FROM both_logs GROUP BY ALL
"""

DAILY_FAULTS = f"""
WITH {LOGS_CTE}
SELECT product || '_actions' AS log_name, day AS event_date, count(*) AS row_count,
       count(*) - count(user_id) AS null_users,
       count(*) - count(coalesce(post_id, receiver_id)) AS null_targets,
       count(*) FILTER (product = 'feed' AND coalesce(action, '') NOT IN ('view', 'like'))
           AS odd_actions,
       count(*) FILTER (coalesce(source, '') NOT IN ('ads', 'organic')) AS odd_sources,
       count(*) FILTER (coalesce(age, 0) = 0) AS missing_ages,
       count(*) - count(DISTINCT (user_id, post_id, receiver_id, action, time, exp_group,
                                  gender, age, os, source)) AS repeated_rows,
       count(*) FILTER (loaded_at > time + INTERVAL 15 MINUTE) AS late_rows,
       count(*) FILTER (loaded_at < time) AS early_rows
FROM both_logs GROUP BY ALL
"""


def _is_valid_field(field: str, data_type: str) -> str:
    if data_type == "timestamp":
        formatted = f"strftime(try_cast({field} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')"
        return f"coalesce(length({field}) = 19 AND {formatted} = {field}, false)"
    is_castable = f"try_cast({field} AS {data_type}) IS NOT NULL"
    return (
        rf"({field} = '\N' OR regexp_full_match({field}, '-?[0-9]+') AND {is_castable})"
    )


def _rejection_reason(log_name: str) -> str:
    checks = (
        f"WHEN NOT {_is_valid_field(f'f[{position}]', data_type)} THEN '{name}'"
        for position, (name, data_type) in enumerate(COLUMNS[log_name].items(), start=1)
        if data_type != "string"
    )
    return f"""CASE WHEN coalesce(raw_line, '') = '' THEN 'empty'
                    WHEN len(f) <> {len(COLUMNS[log_name])} THEN 'field_count' {" ".join(checks)} END"""


_VALIDATED_CTE = f"""
checked AS (
    SELECT *, CASE log_name WHEN '{FEED_ACTIONS}' THEN {_rejection_reason(FEED_ACTIONS)}
                            WHEN '{MESSAGE_ACTIONS}' THEN {_rejection_reason(MESSAGE_ACTIONS)}
                            ELSE 'unknown_log' END AS reason
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM export_lines)
)"""


def _typed_lines(log_name: str) -> str:
    fields = ", ".join(
        rf"try_cast(nullif(f[{position}], '\N') AS {data_type}) AS {name}"
        for position, (name, data_type) in enumerate(COLUMNS[log_name].items(), start=1)
    )
    return f"""
WITH {_VALIDATED_CTE}
SELECT line_id, {fields} FROM checked WHERE log_name = '{log_name}' AND reason IS NULL
"""


INVALID_LINES = f"""
WITH {_VALIDATED_CTE}
SELECT line_id, log_name, reason, raw_line FROM checked WHERE reason IS NOT NULL
"""
TYPED_FEED_LINES = _typed_lines(FEED_ACTIONS)
TYPED_MESSAGE_LINES = _typed_lines(MESSAGE_ACTIONS)
