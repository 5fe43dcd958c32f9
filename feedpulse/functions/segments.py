"""Column expressions that assign rows to audience segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    ifnull,
    inline,
    lit,
    nullif,
    struct,
)

ALL_SEGMENT = "all"
UNKNOWN = "unknown"

ATTRIBUTES = ("gender", "os", "age", "source")

# The acquisition channels expected in the source column.
CHANNELS = ("ads", "organic")


def age_or_null() -> Column:
    """Return the age, or null if it is 0, the value the logs use for a missing age."""
    return nullif(col("age"), lit(0))


def explode_dimensions(dimensions: Sequence[str]) -> Column:
    """Unpivot into one ``(dimension, dimensions_value)`` row per dimension, with string values."""
    return inline(
        array(
            *(
                struct(
                    lit(name).alias("dimension"),
                    ifnull(col(name).cast("string"), lit(UNKNOWN)).alias(
                        "dimensions_value"
                    ),
                )
                for name in dimensions
            )
        )
    )


def segment_name(attribute: str) -> Column:
    """Return the row's segment label, such as ``os=iOS``, or null if the attribute is null."""
    return concat(lit(f"{attribute}="), col(attribute).cast("string"))
