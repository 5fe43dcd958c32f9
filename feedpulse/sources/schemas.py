"""Schemas of all input tables, with columns in storage order."""

from __future__ import annotations

from collections.abc import Mapping

FEED_ACTIONS = "feed_actions"
MESSAGE_ACTIONS = "message_actions"
EXPORT_LINES = "export_lines"
EXPERIMENT_PLANS = "experiment_plans"
ALERT_RULES = "alert_rules"
CAMPAIGN_PERIODS = "campaign_periods"

LOGS = (FEED_ACTIONS, MESSAGE_ACTIONS)

COLUMNS = {
    FEED_ACTIONS: {
        "user_id": "bigint",
        "post_id": "bigint",
        "action": "string",
        "time": "timestamp",
        "exp_group": "int",
        "gender": "int",
        "age": "int",
        "os": "string",
        "source": "string",
        "loaded_at": "timestamp",
    },
    MESSAGE_ACTIONS: {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "time": "timestamp",
        "gender": "int",
        "age": "int",
        "os": "string",
        "source": "string",
        "loaded_at": "timestamp",
    },
    EXPORT_LINES: {"line_id": "bigint", "log_name": "string", "raw_line": "string"},
    EXPERIMENT_PLANS: {
        "experiment": "string",
        "start_date": "date",
        "end_date": "date",
        "arm_a": "int",
        "arm_b": "int",
        "control_arm": "int",
    },
    ALERT_RULES: {"metric": "string", "detector": "string", "n": "int", "a": "double"},
    CAMPAIGN_PERIODS: {
        "study": "string",
        "metric": "string",
        "pre_start": "date",
        "pre_end": "date",
        "post_start": "date",
        "post_end": "date",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
