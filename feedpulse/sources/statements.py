"""Run analyst-supplied SQL statements against a given set of tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Quoted text and comments are also matched so that placeholders inside them are skipped.
_TABLE_PLACEHOLDER = re.compile(
    r"""
    \b[rR](?:'[^']*'|"[^"]*") | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*`
    | --[^\n]* | /\*.*?\*/
    | \{db\}\.(\w+)
    """,
    re.VERBOSE | re.DOTALL,
)


def find_referenced_tables(statement: str) -> set[str]:
    """Return the names of the tables that a statement references as ``{db}.name``."""
    return set(filter(None, _TABLE_PLACEHOLDER.findall(statement)))


def run_statement(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL in which ``{db}.name`` is one of ``tables`` and ``:name`` is a parameter.

    Parameters are bound as values after parsing, which prevents SQL injection. The tables are
    registered as uniquely named temporary views for this statement and dropped afterwards.
    """
    unknown_tables = find_referenced_tables(statement) - tables.keys()
    if unknown_tables:
        raise ValueError(
            f"the statement reads {sorted(unknown_tables)}, but was given {sorted(tables)}"
        )
    views = {
        name: f"{name}_{uuid.uuid4().hex}" for name in find_referenced_tables(statement)
    }
    try:
        for name, view in views.items():
            tables[name].select("*").createTempView(view)
        resolved_sql = _TABLE_PLACEHOLDER.sub(
            lambda match: views.get(match[1], match[0]), statement
        )
        return spark.sql(resolved_sql, args=dict(parameters or {}))
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
