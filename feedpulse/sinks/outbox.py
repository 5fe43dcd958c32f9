"""Outbox table of messages awaiting delivery by a chat bot or mailer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sinks.tables import Table

ALERT = "alert"
OUTAGE = "outage"
INCIDENT = "incident"

_MESSAGE_SCHEMA = "key string, ts timestamp, text string"


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all outbox messages, with the columns ``kind``, ``key``, ``ts`` and ``text``."""
    return Table(
        spark, f"{output_dir}/outbox", f"kind string, {_MESSAGE_SCHEMA}", ["kind"]
    ).read()


def post(kind: str, messages: DataFrame, output_dir: str) -> None:
    """Append the messages whose ``key`` is new for this kind, so retries are idempotent.

    Each kind is written to its own partition, so report and alert jobs can run concurrently.
    """
    path = f"{output_dir}/outbox/kind={kind}"
    table = Table(messages.sparkSession, path, _MESSAGE_SCHEMA, bulky=True)
    if not messages.isEmpty():
        table.append_new(messages, key=["key"])
