"""Experiment plans and the joins that match feed rows to them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    floor,
    sequence,
    unix_date,
    when,
)

from feedpulse.execution import broadcast_if_small, literal_table
from feedpulse.functions.metrics import sum_or_zero
from feedpulse.operators.audience import filter_known_users
from feedpulse.periods import DateRange
from feedpulse.sources.schemas import COLUMNS, EXPERIMENT_PLANS, to_ddl

ARM_KEYS = ("experiment", "exp_group", "is_a")
PERIOD_KEYS = ("start_date", "end_date")
ARM_PERIOD_KEYS = (*PERIOD_KEYS, "exp_group")

# Dates are binned into blocks of this many days, turning the range join on plans into an equi-join.
_BLOCK_DAYS = 32


@dataclass(frozen=True)
class ArmPair:
    """Two arms to compare (a minus b) and the arm that supplies the control CTR."""

    arm_a: int
    arm_b: int
    control_arm: int

    def __post_init__(self) -> None:
        if self.arm_a == self.arm_b or self.control_arm not in (self.arm_a, self.arm_b):
            raise ValueError(
                f"{self!r} needs two different arms, one of them the control"
            )

    def __str__(self) -> str:
        return f"{self.arm_a},{self.arm_b},{self.control_arm}"

    @classmethod
    def parse(cls, text: str) -> ArmPair:
        """Parse a string of the form ``arm_a,arm_b,control_arm``."""
        return cls(*(int(arm) for arm in text.split(",")))


@dataclass(frozen=True)
class ExperimentPlans:
    """A table of experiment plans with its size statistics.

    The size bounds every per-experiment table, so it determines whether joins broadcast or
    shuffle. ``span`` is the date range of all plans and is used to prune the log scan.

    Feed rows are joined to distinct plan periods, and only the aggregates are joined to the plans.
    Plans with the same dates therefore share work, and the heaviest stage avoids string keys.
    """

    table: DataFrame
    count: int
    blocks: int
    span: DateRange | None

    @classmethod
    def measure(cls, table: DataFrame) -> ExperimentPlans:
        """Compute a plan table's size statistics, raising ``ValueError`` if any plan is invalid."""
        arm_a, arm_b = col("arm_a"), col("arm_b")
        is_valid = (
            (col("start_date") <= col("end_date"))
            & (arm_a != arm_b)
            & col("control_arm").isin(arm_a, arm_b)
        )
        count, blocks, min_date, max_date, invalid_experiment = table.agg(
            F.count("*"),
            sum_or_zero(_block("end_date") - _block("start_date") + 1),
            F.min("start_date"),
            F.max("end_date"),
            F.min(when(~is_valid, col("experiment"))),
        ).first()
        if invalid_experiment is not None:
            raise ValueError(
                f"experiment {invalid_experiment!r} needs dates in order and two arms, one of them the control"
            )
        return cls(
            table, count, blocks, DateRange(min_date, max_date) if count else None
        )

    @classmethod
    def of_pairs(
        cls, spark: SparkSession, date_range: DateRange, pairs: Sequence[ArmPair]
    ) -> ExperimentPlans:
        """Build one plan per distinct arm pair over the same date range, named after the pair."""
        rows = {
            (str(p), date_range.first, date_range.last, p.arm_a, p.arm_b, p.control_arm)
            for p in pairs
        }
        table = literal_table(spark, sorted(rows), to_ddl(COLUMNS[EXPERIMENT_PLANS]))
        return cls(
            table,
            len(rows),
            len(rows) * (date_range.days // _BLOCK_DAYS + 2),
            date_range,
        )

    def days_before(self, num_days: int) -> ExperimentPlans:
        """Return the plans over their pre-experiment period: the ``num_days`` days before each start."""
        if num_days < 1:
            raise ValueError(
                f"a period before the start needs at least one day, not {num_days}"
            )
        start = col("start_date")
        pre_period = {
            "start_date": date_sub(start, num_days),
            "end_date": date_sub(start, 1),
        }
        return ExperimentPlans.measure(self.table.withColumns(pre_period))

    def arms(self) -> DataFrame:
        """Explode each plan into one row per arm, with ``exp_group``, ``is_a`` and ``is_control``."""
        arm = col("exp_group")
        return self.table.withColumn(
            "exp_group", explode(array("arm_a", "arm_b"))
        ).withColumns(
            {"is_a": arm == col("arm_a"), "is_control": arm == col("control_arm")}
        )

    def rows_during(self, feed: DataFrame) -> DataFrame:
        """Join known users' feed rows to every plan period that contains them, regardless of arm."""
        return self._match(feed, self.table.select(*PERIOD_KEYS), [])

    def rows_in_arms(self, feed: DataFrame) -> DataFrame:
        """Join known users' feed rows to every containing period in which a plan tests their arm."""
        return self._match(feed, self.arms().select(*ARM_PERIOD_KEYS), ["exp_group"])

    def with_plans(self, per_period: DataFrame) -> DataFrame:
        """Join each row to every plan with the same period."""
        return per_period.join(
            broadcast_if_small(self.table, self.count), list(PERIOD_KEYS)
        )

    def with_arms(self, per_arm_period: DataFrame) -> DataFrame:
        """Join each row to every plan that tests its arm in its period."""
        arms = self.arms().select(*PERIOD_KEYS, *ARM_KEYS, "is_control")
        joined = per_arm_period.join(
            broadcast_if_small(arms, 2 * self.count), list(ARM_PERIOD_KEYS)
        )
        return joined.drop(*PERIOD_KEYS)

    def complete(self, tests: DataFrame) -> DataFrame:
        """Return one test per plan; experiments without units get zero sample sizes and null results."""
        all_tests = self.table.select("experiment").join(tests, "experiment", "left")
        return all_tests.fillna(0, subset=["n_a", "n_b"])

    def _match(
        self, feed: DataFrame, periods: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        feed_rows = filter_known_users(self.span.select(feed) if self.span else feed)
        blocks = explode(sequence(_block("start_date"), _block("end_date")))
        period_blocks = broadcast_if_small(
            periods.distinct().withColumn("block", blocks), 2 * self.blocks
        )
        return (
            feed_rows.withColumn("block", _block("event_date"))
            .join(period_blocks, ["block", *join_keys])
            .filter(col("event_date").between(col("start_date"), col("end_date")))
        )


def _block(date_col: str) -> Column:
    return floor(unix_date(date_col) / _BLOCK_DAYS).cast("int")
