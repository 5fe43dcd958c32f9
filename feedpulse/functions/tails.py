"""Two-sided tail probabilities, computed with the special functions bundled with Spark.

Small tail probabilities are computed directly rather than as ``1 - CDF``, so p-values keep their
relative precision down to 1e-300.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, when

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    return reflect(lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *args).cast(
        "double"
    )


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom."""
    t_sq, half = t * t, lit(0.5)
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_sq), dof / 2, half
    )
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_sq / (dof + t_sq), half, dof / 2
    )
    # With billions of degrees of freedom, dof / (dof + t_sq) loses precision for small t.
    return when(dof > 0, when(t_sq < 1, 1 - central_prob).when(t_sq >= 1, tail_prob))


def normal_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return when(z <= 0, 1.0).when(
        z > 0, _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )
