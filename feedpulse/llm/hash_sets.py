"""Bloom filters small enough to broadcast, for filtering rows map-side without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 32 MB at 16 bytes per row.
MAX_ROWS = 2**21

# Four members per row gives a false positive rate of about 1%.
_MEMBERS_PER_ROW = 4


class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes, stored as a table of at most ``rows`` rows.

    There are no false negatives. Each member sets three bits in one row, so the false positive rate
    grows with the number of members per row. If ``rows`` is None, each hash gets its own row and
    membership is exact; the caller must ensure that the table is small enough to broadcast.
    """

    def __init__(self, members: DataFrame, value: Column, rows: int | None):
        self._rows = rows
        by_slot = members.groupBy(self._slot(value).alias("_set_slot"))
        self._table = by_slot.agg(bit_or(_bloom_bit_mask(value)).alias("_set_bits"))

    def probe(self, rows: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether ``value`` may be in the filter."""
        join_condition = self._slot(value) == col("_set_slot")
        joined = rows.join(broadcast(self._table), join_condition, "left")
        stored_bits = col("_set_bits")
        mask = _bloom_bit_mask(value)
        may_be_member = stored_bits.isNotNull() & (stored_bits.bitwiseAND(mask) == mask)
        return joined.withColumn(output_col, may_be_member).drop(
            "_set_slot", "_set_bits"
        )

    def _slot(self, value: Column) -> Column:
        return pmod(shiftright(value, 18), lit(self._rows)) if self._rows else value


class BloomPrefilter:
    """Splits rows by whether their ``key`` may be in ``members``, without shuffling them.

    A subsequent exact join then shuffles little more than the matching rows. ``members`` is read
    once for a count and again on each use, so it should be cheap to scan.
    """

    def __init__(self, members: DataFrame, key: str):
        self._value = xxhash64(key)
        self._count = members.count()
        num_rows = min(self._count // _MEMBERS_PER_ROW + 1, MAX_ROWS)
        self._set = BloomFilter(members, self._value, num_rows)

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows plus some false positives. An empty filter skips the scan."""
        # Catalyst would push a later semi or anti join below this filter and shuffle every row.
        # The nondeterministic predicate blocks that pushdown.
        condition = "_passes AND spark_partition_id() >= 0"
        return self._where(rows, condition) if self._count else rows.limit(0)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match, the complement of ``passing``."""
        return self._where(rows, "NOT _passes") if self._count else rows

    def _where(self, rows: DataFrame, condition: str) -> DataFrame:
        return (
            self._set.probe(rows, self._value, "_passes")
            .filter(condition)
            .drop("_passes")
        )


def _bloom_bit_mask(value: Column) -> Column:
    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(value, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    return bit_mask(0).bitwiseOR(bit_mask(6)).bitwiseOR(bit_mask(12))
