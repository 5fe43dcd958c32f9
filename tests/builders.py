"""Builders for small test input tables. All data is synthetic."""

from __future__ import annotations

import os
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedpulse.execution import literal_table
from feedpulse.sources.schemas import COLUMNS, FEED_ACTIONS, MESSAGE_ACTIONS

SERIES_START = datetime(2023, 7, 3)

RULES = [
    ("users_lenta", "iqr", 3, 5.0),
    ("likes", "iqr", 3, 5.0),
    ("views", "iqr", 3, 5.0),
    ("ctr", "sigma", 16, 3.0),
    ("users_mes", "iqr", 4, 3.5),
    ("messages_sent", "iqr", 4, 3.5),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_PROFILE = {"gender": 0, "age": 20, "os": "iOS", "source": "ads"}


def to_datetime(value: str | datetime) -> datetime:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def feed_row(user_id, time, action="view", **columns) -> dict:
    return _row(
        user_id, time, {"post_id": 1, "action": action, "exp_group": 1, **columns}
    )


def message_row(user_id, receiver_id, time, **columns) -> dict:
    return _row(user_id, time, {"receiver_id": receiver_id, **columns})


def unit_rows(
    exp_group: int, counts: Sequence[tuple[int, int]], time: str
) -> list[dict]:
    """Build feed rows for one user per ``(likes, views)`` pair."""
    return [
        feed_row(1000 * exp_group + user_index, time, action, exp_group=exp_group)
        for user_index, (likes, views) in enumerate(counts)
        for action in ["like"] * likes + ["view"] * views
    ]


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append one Parquet file to each given table, and create any other missing table as empty."""
    for name, columns in COLUMNS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            input_rows = tables.get(name, [])
            rows = [
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in input_rows
            ]
            schema = pa.schema(
                (column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()
            )
            path.mkdir(parents=True, exist_ok=True)
            # Write to a hidden file and rename it, so a running stream never reads a partial file.
            pq.write_table(pa.Table.from_pylist(rows, schema), path / "_incoming")
            (path / "_incoming").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def data_files(folder: Path) -> set[Path]:
    """List the Parquet files under a folder. Spark's unique file names make rewrites detectable."""
    return set(folder.rglob("part-*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt files so that any read fails, preserving their size and timestamps."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(b"x" * file_stat.st_size)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def packed_series(spark: SparkSession, **counts: Sequence[float]) -> DataFrame:
    """Build one row per named hourly series, in the models' input format."""
    rows = [
        (name, SERIES_START, np.rint(c).astype(int).tolist())
        for name, c in counts.items()
    ]
    return literal_table(
        spark, rows, "series string, start timestamp, counts array<bigint>"
    )


def edge_case_tables() -> dict[str, list]:
    """Sample logs from a few edge-case values to cover combinations of ties, nulls and duplicates."""
    rng = random.Random(7)
    user_ids = [None, 0, -5, 2**63 - 1, -(2**63), *range(1, 60), *[1001] * 30]
    summer_days = [
        datetime(2023, 7, 1) + timedelta(days=day) for day in range(72) if day % 11
    ]
    peak_days = [
        to_datetime(f"2023-{day}")
        for day in ("07-25", "08-01", "08-30", "09-05", "09-06", "09-07")
    ]
    days = [
        *summer_days,
        *peak_days * 8,
        to_datetime("1969-12-31"),
        to_datetime("1970-01-01"),
        to_datetime("2099-01-01"),
    ]
    seconds = [
        0,
        1,
        899,
        900,
        1800,
        2700,
        3599,
        3600,
        63_000,
        63_900,
        64_799,
        64_800,
        86_399,
    ]
    delays = [
        0,
        0,
        0,
        1,
        5,
        5,
        899,
        900,
        901,
        1800,
        2700,
        20_000,
        90_000,
        400_000,
        -1,
        -4000,
    ]

    def sample_common_fields() -> dict:
        time = rng.choice(days) + timedelta(seconds=rng.choice(seconds))
        base_load_time = time if time.year == 2023 else rng.choice(summer_days)
        return {
            "user_id": rng.choice(user_ids),
            "time": time,
            "loaded_at": base_load_time + timedelta(seconds=rng.choice(delays)),
            "gender": rng.choice([0, 0, 1, 1, None, -1]),
            "age": rng.choice([20, 20, 9, 100, 0, None]),
            "os": rng.choice(
                ["iOS"] * 4 + ["iOS ", "", "unknown", "￯", "\U0001f4f1", None]
            ),
            "source": rng.choice(
                ["ads"] * 3 + ["organic"] * 3 + ["Ads", "x" * 1500, None]
            ),
        }

    actions = ["view"] * 9 + ["like"] * 4 + ["Like", "", None]
    feed = [
        {
            **sample_common_fields(),
            "post_id": rng.choice([None, 1, 2, 77, 77, 77]),
            "action": rng.choice(actions),
            "exp_group": rng.choice([0, 1, 1, 2, 2, 3, 3, 4, -9, None]),
        }
        for _ in range(5000)
    ]
    messages = [
        {**sample_common_fields(), "receiver_id": rng.choice([*user_ids, 70, 71])}
        for _ in range(1200)
    ]
    for log in (feed, messages):
        log += rng.sample(log, 150)
        log += [
            {**row, "loaded_at": to_datetime("2023-09-05 12:00")}
            for row in rng.sample(log, 30)
        ]

    day = date.fromisoformat
    return {
        FEED_ACTIONS: feed,
        MESSAGE_ACTIONS: messages,
        "export_lines": _edge_case_lines(
            rng, {FEED_ACTIONS: feed, MESSAGE_ACTIONS: messages}
        ),
        "experiment_plans": [
            ("week", day("2023-07-30"), day("2023-08-05"), 1, 2, 2),
            ("swapped", day("2023-07-30"), day("2023-08-05"), 2, 1, 2),
            ("", day("2023-08-10"), day("2023-08-10"), 0, 4, 0),
            ("empty control", day("2023-08-01"), day("2023-08-03"), 1, 7, 7),
            ("both empty", day("2023-08-01"), day("2023-08-02"), 7, 8, 7),
            ("open ended", day("2023-06-20"), day("9999-12-31"), -9, 3, 3),
            ("not started", day("2024-01-01"), day("2024-01-07"), 1, 2, 1),
        ],
        "alert_rules": [
            ("users_lenta", "sigma", 2, 0.5),
            ("views", "iqr", 5, 1.0),
            ("ctr", "iqr", 2, 1.5),
            ("users_mes", "iqr", 6, 0.25),
            ("messages_sent", "sigma", 300, 2.0),
        ],
        "campaign_periods": [
            (
                metric,
                metric,
                day("2023-07-01"),
                day("2023-08-05"),
                day("2023-08-10"),
                day(end_date),
            )
            for metric, end_date in [("ctr", "2023-09-20"), ("posts", "2023-08-10")]
        ],
    }


def _row(user_id, time, columns: dict) -> dict:
    row = {"user_id": user_id, "time": to_datetime(time), **_PROFILE, **columns}
    return {**row, "loaded_at": to_datetime(columns.get("loaded_at", time))}


def _edge_case_lines(rng: random.Random, logs: dict[str, list[dict]]) -> list[tuple]:
    # Synthetic values used to deliberately corrupt fields.
    corrupt_values = [
        "",
        " 1",
        "+1",
        "1.0",
        "1e3",
        "٣",
        "7\n",
        "2147483648",
        str(2**63),
        "007",
        r"\N",
    ]
    corrupt_values += [
        "2023-02-30 10:00:00",
        "2023-09-08T07:05:00",
        "2023-09-08 24:00:00",
        "a\tb",
    ]
    lines = [
        ("clicks", "1\t2"),
        (FEED_ACTIONS, None),
        (MESSAGE_ACTIONS, ""),
        ("Feed_actions", ""),
    ]
    for log_name, rows in logs.items():
        for row in [row for row in rows if row["time"].month == 9][:300]:
            fields = [
                r"\N" if row[name] is None else str(row[name])
                for name in COLUMNS[log_name]
            ]
            for _ in range(rng.choice([0, 0, 1, 2])):
                fields[rng.randrange(len(fields))] = rng.choice(corrupt_values)
            lines.append((log_name, "\t".join(fields)))
    return [(line_id, *line) for line_id, line in enumerate(lines + lines[:20])]
