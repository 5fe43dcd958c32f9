"""Streaming anomaly detection on closed buckets, using the same rules and scoring as in batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedpulse.operators import anomalies
from feedpulse.operators.buckets import METRICS
from feedpulse.operators.series import to_long
from feedpulse.sinks import outbox
from feedpulse.sinks.tables import Table
from feedpulse.streaming.runner import StreamRunner

_VERDICT_SCHEMA = (
    "metric string, ts timestamp, value double, low double, up double, deviation double, "
    "is_alert boolean, batch bigint"
)


def raise_alerts(
    runner: StreamRunner, buckets_df: DataFrame, rules: Sequence[anomalies.Rule]
) -> Table:
    """Write scored points to ``alert_verdicts`` and alerts to the outbox, each exactly once."""
    verdicts_table = Table(
        runner.spark, f"{runner.folder}/alert_verdicts", _VERDICT_SCHEMA, ["batch"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = anomalies.score_points(batch_df, rules).where("is_new")
        verdicts_table.replace_partitions(scored_df.withColumn("batch", lit(batch_id)))
        messages_df = anomalies.build_alert_messages(
            verdicts_table.read_partitions([batch_id])
        )
        outbox.post(outbox.ALERT, messages_df, runner.folder)

    if rules:
        points_df = _with_recent_history(buckets_df, rules)
        runner.start(
            "alert_verdicts", points_df.writeStream.foreachBatch(process_batch)
        )
    return verdicts_table


def _with_recent_history(
    buckets_df: DataFrame, rules: Sequence[anomalies.Rule]
) -> DataFrame:
    """Prepend the previous ``n`` points to each metric's new points. State holds only those ``n``."""
    window_sizes = {rule.metric: rule.n for rule in rules}

    def prepend_history(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> list[pd.DataFrame]:
        (metric,) = key
        seconds, values = state.get if state.exists else ([], [])
        new_pdf = pd.concat(pdf_iter).sort_values("second")
        is_new = [False] * len(seconds) + [True] * len(new_pdf)
        seconds = [*seconds, *new_pdf["second"].tolist()]
        values = [*values, *new_pdf["value"].tolist()]
        state.update(
            (seconds[-window_sizes[metric] :], values[-window_sizes[metric] :])
        )
        points = {
            "metric": metric,
            "second": seconds,
            "value": values,
            "is_new": is_new,
        }
        return [pd.DataFrame(points)]

    return (
        to_long(
            buckets_df.withColumn("second", unix_seconds("ts")), ["second"], METRICS
        )
        .where(col("metric").isin(list(window_sizes)))
        .groupBy("metric")
        .applyInPandasWithState(
            prepend_history,
            outputStructType="metric string, second bigint, value double, is_new boolean",
            stateStructType="seconds array<bigint>, values array<double>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .withColumn("ts", timestamp_seconds("second"))
    )
