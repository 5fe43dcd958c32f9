"""Apply a NumPy function to a DataFrame of tasks, such as one row per series and fold."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.execution import repartition_across_cores

Task = SimpleNamespace
Columns = Mapping[str, np.ndarray]

_TASKS_PER_CALL = 32


def map_tasks(
    tasks_df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[Task], Columns],
    result_ddl: str,
) -> DataFrame:
    """Like ``map_task_batches``, but call ``func`` on one task at a time."""
    return map_task_batches(
        tasks_df, keep_cols, lambda batch: [func(task) for task in batch], result_ddl
    )


def map_task_batches(
    tasks_df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[list[Task]], list[Columns]],
    result_ddl: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Expand each task into the rows ``func`` returns for it, carrying over its ``keep_cols``.

    ``func`` receives a small batch of tasks, with columns exposed as attributes and arrays as NumPy
    arrays. For each task it returns equal-length columns matching the schema ``result_ddl``; a
    two-dimensional result becomes an array column. Nulls are converted to NaN on input, and NaN to
    null on output. Tasks with equal ``sort_cols`` values are batched together where possible.
    """
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType(
        [*(tasks_df.schema[name] for name in keep_cols), *result_schema]
    ).toNullable()
    result_fields = list(to_arrow_schema(result_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TASKS_PER_CALL):
                chunk = batch.slice(start, _TASKS_PER_CALL)
                outputs = func(_as_tasks(chunk))
                lengths = [len(output[result_fields[0].name]) for output in outputs]
                task_indices = np.repeat(np.arange(chunk.num_rows), lengths)
                columns = {name: chunk[name].take(task_indices) for name in keep_cols}
                for field in result_fields:
                    arrays = [np.asarray(output[field.name]) for output in outputs]
                    values = (
                        np.concatenate(arrays)
                        if arrays[0].ndim == 1
                        else list(chain(*arrays))
                    )
                    columns[field.name] = pa.array(values, field.type, from_pandas=True)
                yield pa.record_batch(columns)

    tasks_df = (
        repartition_across_cores(tasks_df).sortWithinPartitions(*sort_cols)
        if sort_cols
        else repartition_across_cores(tasks_df)
    )
    return tasks_df.mapInArrow(process_batches, output_schema)


def _as_tasks(batch: pa.RecordBatch) -> list[Task]:
    def to_python(scalar: pa.Scalar):
        if isinstance(scalar, pa.ListScalar):
            return scalar.values.to_numpy(zero_copy_only=False)
        return scalar.as_py()

    rows = zip(*batch.columns)
    return [Task(**dict(zip(batch.schema.names, map(to_python, row)))) for row in rows]
