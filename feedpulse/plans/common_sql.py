"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries expect each input table to be registered as a view with the same name. They use the
simplest formulation instead of mirroring the Spark job, so the two can be cross-checked.
"""

# Both logs with timezone-naive UTC timestamps and the event date as "day".
LOGS_CTE = """
feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                      make_timestamp(epoch_us(loaded_at)) AS loaded_at),
           make_timestamp(epoch_us(feed_actions.time))::DATE AS day
    FROM feed_actions
),
messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                      make_timestamp(epoch_us(loaded_at)) AS loaded_at),
           make_timestamp(epoch_us(message_actions.time))::DATE AS day
    FROM message_actions
),
both_logs AS (
    SELECT *, 'feed' AS product FROM feed
    UNION ALL BY NAME
    SELECT *, 'message' AS product FROM messages
)"""

LIKES = "count(*) FILTER (action = 'like')"
VIEWS = "count(*) FILTER (action = 'view')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"
KNOWN_USER_CTR = "count(user_id) FILTER (action = 'like') / nullif(count(user_id) FILTER (action = 'view'), 0)"

CHANGE_COLUMNS = """
    100 * (value - previous) / nullif(previous, 0) AS pct_change,
    CASE sign(pct_change) WHEN 1 THEN 'growth' WHEN -1 THEN 'fall' WHEN 0 THEN 'no_change' END
        AS trend"""


def explode_dimensions(table: str, dimensions: tuple[str, ...]) -> str:
    """Build SQL that repeats each row per dimension, with ``dimension``/``dimensions_value``."""
    value_exprs = {
        name: "nullif(age, 0)" if name == "age" else name for name in dimensions
    }
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS dimension, coalesce({value_expr}::VARCHAR, 'unknown') "
        f"AS dimensions_value FROM {table}"
        for name, value_expr in value_exprs.items()
    )


def explode_segments(table: str, attributes: tuple[str, ...]) -> str:
    """Build SQL that repeats each row per ``segment``: ``all`` and each non-null attribute."""
    segment_queries = (
        f"SELECT *, '{name}=' || {name} FROM {table} WHERE {name} IS NOT NULL"
        for name in attributes
    )
    return " UNION ALL ".join(
        [f"SELECT *, 'all' AS segment FROM {table}", *segment_queries]
    )
