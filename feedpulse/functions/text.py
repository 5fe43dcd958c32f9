"""Number formatting for report and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, when

NOT_AVAILABLE = "n/a"


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a number to the given number of decimal places."""
    return _format_or_na(f"%.{decimals}f", value)


def format_percent(value: Column, signed: bool = False) -> Column:
    """Format a value that is already a percentage to two decimal places."""
    return _format_or_na("%+.2f%%" if signed else "%.2f%%", value)


def _format_or_na(pattern: str, value: Column) -> Column:
    formatted = format_string(pattern, value.cast("double"))
    return when(value.isNotNull(), formatted).otherwise(NOT_AVAILABLE)
