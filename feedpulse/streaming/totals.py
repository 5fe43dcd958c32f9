"""Streaming results derived from per-user running totals: new users and experiment tests.

A streaming aggregation in update mode holds every user's totals, so a micro-batch reads and writes
only the state of its own users, all within the JVM. For each changed user, the old value is
retracted from a frequency table and the new value is added. Results are computed from these
frequencies, which are integers, so no rounding error accumulates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    date_from_unix_date,
    expr,
    inline,
    lit,
    shiftleft,
    shiftright,
    unix_date,
    unix_seconds,
)

from feedpulse.execution import broadcast_if_small, materialize, union_by_name
from feedpulse.functions.metrics import LIKE, VIEW, ctr, sum_columns
from feedpulse.operators.audience import filter_known_users, product_name
from feedpulse.operators.experiment_plans import ARM_KEYS, ExperimentPlans
from feedpulse.operators.significance import welch_test_from_counts
from feedpulse.streaming.runner import StreamRunner
from feedpulse.streaming.stores import BatchStateTable, PartialAggregateStore

# The ``sighting`` column packs the event day with the micro-batch time (seconds) in these low bits.
_SECOND_BITS = 32
# Start dates are stored in partitions of 2**5 days.
_PART_BITS = 5


class RunningTotals:
    """A streaming aggregation that also reports each micro-batch's own contribution.

    Update mode emits only the updated totals, so the batch's input rows are unioned with them and
    the two are combined in ``of_batch``. A row count, ``rows``, is always included in the totals.
    """

    def __init__(
        self, keys: Sequence[str], **aggregates: Callable[[Column | str], Column]
    ):
        self._keys = keys
        self._aggregates = {**aggregates, "rows": F.sum}

    def stream(self, df: DataFrame) -> DataFrame:
        """Build the update-mode stream from input with the keys and one column per aggregate."""
        df = df.withColumn("rows", lit(1)).select(*self._keys, *self._aggregates)
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._aggregates.items()
        )
        passthrough_df = df.withColumnsRenamed(
            {name: f"own_{name}" for name in self._aggregates}
        )
        return union_by_name(df.groupBy(*self._keys).agg(*agg_exprs), passthrough_df)

    def of_batch(self, batch_df: DataFrame) -> DataFrame:
        """Return running totals, batch-only ``own_`` totals and ``is_new`` per key in the batch."""
        agg_exprs = (
            agg_func(column).alias(column)
            for name, agg_func in self._aggregates.items()
            for column in (name, f"own_{name}")
        )
        totals_df = batch_df.groupBy(*self._keys).agg(*agg_exprs)
        return totals_df.withColumn("is_new", col("rows") == col("own_rows"))


def count_new_users(runner: StreamRunner, events_df: DataFrame) -> BatchStateTable:
    """Maintain ``new_users``; a late-arriving older event moves its user to the earlier date.

    A minimum is not invertible, so every counted start date is also stored in ``user_starts``.
    That table is read only for users whose start date changes, and only from the new date onward.
    """
    user_keys = ["is_feed", "user_id"]
    running_totals = RunningTotals(user_keys, sighting=F.min)
    starts_table = runner.ledger(
        "user_starts", "is_feed boolean, user_id bigint, day int"
    )
    frequency_table = runner.ledger(
        "new_users_tally", "is_feed boolean, day int, users bigint"
    )
    result_table = runner.ledger(
        "new_users", "product string, start_date date, new_users bigint"
    )

    def get_first_days(df: DataFrame) -> DataFrame:
        return df.groupBy(*user_keys).agg(F.min("day").alias("day"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        starts_store = PartialAggregateStore(
            starts_table,
            batch_id,
            shiftright("day", _PART_BITS),
            ["user_id"],
            get_first_days,
        )
        day = shiftright("sighting", _SECOND_BITS).cast("int").alias("day")
        changed_df = running_totals.of_batch(batch_df).filter("sighting = own_sighting")
        changed_df = materialize(changed_df.select(*user_keys, day, "is_new"))
        deltas_df = changed_df.withColumn("users", lit(1))
        backdated_df = changed_df.filter("NOT is_new")
        backdated_count, min_day = backdated_df.agg(count("*"), F.min("day")).first()
        if backdated_count:
            history_df = starts_store.since(min_day >> _PART_BITS)
            old_starts_df = get_first_days(
                history_df.join(
                    broadcast_if_small(backdated_df, backdated_count),
                    user_keys,
                    "left_semi",
                )
            )
            deltas_df = union_by_name(
                deltas_df, old_starts_df.withColumn("users", lit(-1))
            )
        start_date = date_from_unix_date("day").alias("start_date")
        counts_df = _update_frequencies(
            frequency_table, batch_id, deltas_df
        ).withColumnRenamed("users", "new_users")
        starts_store.commit(changed_df)
        result_table.commit(
            batch_id, counts_df.select(product_name(), start_date, "new_users")
        )

    # The batch time breaks ties, so a later row from a user's first day is not a new minimum.
    # Clock skew only causes an unnecessary lookup for that user.
    batch_seconds = unix_seconds(current_timestamp()) % 2**_SECOND_BITS
    packed_day = (
        shiftleft(unix_date("event_date").cast("long"), _SECOND_BITS) + batch_seconds
    )
    updates_df = running_totals.stream(
        filter_known_users(events_df).withColumn("sighting", packed_day)
    )
    runner.start(
        "new_users",
        updates_df.writeStream.outputMode("update").foreachBatch(merge_batch),
    )
    return result_table


def monitor_experiments(
    runner: StreamRunner, feed_df: DataFrame, plans: ExperimentPlans
) -> BatchStateTable:
    """Maintain ``experiment_results`` with Welch's t-test on per-user CTR for each plan."""
    # The state is keyed by the plan's name, not its dates, so a running plan can be extended.
    running_totals = RunningTotals([*ARM_KEYS, "user_id"], likes=F.sum, views=F.sum)
    frequency_table = runner.ledger(
        "experiment_results_tally",
        "experiment string, exp_group int, is_a boolean, likes bigint, views bigint, users bigint",
    )
    result_table = runner.ledger(
        "experiment_results",
        "experiment string, n_a bigint, n_b bigint, mean_a double, mean_b double, "
        "t double, df double, p_value double",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        retraction_sql = "named_struct('likes', likes - own_likes, 'views', views - own_views, 'users', -1)"
        delta_expr = inline(
            expr(f"array(struct(likes, views, 1 AS users), {retraction_sql})")
        )
        deltas_df = running_totals.of_batch(batch_df).select(
            *ARM_KEYS, "is_new", delta_expr
        )
        frequencies_df = _update_frequencies(
            frequency_table, batch_id, deltas_df.filter("users = 1 OR NOT is_new")
        )
        results_df = welch_test_from_counts(
            frequencies_df, ctr(), "users", ["experiment"]
        )
        result_table.commit(batch_id, plans.complete(results_df))

    actions_df = plans.with_arms(plans.rows_in_arms(feed_df)).withColumns(
        {
            "likes": col("action").eqNullSafe(LIKE).cast("long"),
            "views": col("action").eqNullSafe(VIEW).cast("long"),
        }
    )
    writer = running_totals.stream(actions_df).writeStream.outputMode("update")
    runner.start("experiment_results", writer.foreachBatch(merge_batch))
    return result_table


def _update_frequencies(
    frequency_table: BatchStateTable, batch_id: int, deltas_df: DataFrame
) -> DataFrame:
    """Apply a batch's deltas to the ``users`` count of each value and commit the result."""
    previous_df = frequency_table.before(batch_id)[0]
    grouped = union_by_name(
        previous_df, deltas_df.select(*previous_df.columns)
    ).groupBy(*previous_df.columns[:-1])
    return frequency_table.commit(
        batch_id, grouped.agg(*sum_columns("users")).filter("users != 0")
    )
