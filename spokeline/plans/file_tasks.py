"""Distributed file operations, driven by a DataFrame with one row per file.

Used where Spark has no data source: downloading, listing, unzipping and reading header lines. Python is
called once per file or byte range, and records are never read this way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RANGE_BYTES_SETTING = "spark.spokeline.fileRangeBytes"
DEFAULT_RANGE_BYTES = 16 << 20
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20


def split_into_byte_ranges(
    files: DataFrame, max_ranges_per_file: int = 1 << 24, work: int | None = None
) -> DataFrame:
    """Split files by ``n_bytes`` into rows with ``range_start`` and ``range_end``, repartitioned across tasks.

    Large files span many tasks and small files are packed together. Unless the read cost is passed as
    ``work``, ``files`` is scanned twice, so it should be stored or materialized.

    Args:
        max_ranges_per_file: A file that would exceed this limit is split into larger ranges instead.
    """
    range_bytes = int(
        files.sparkSession.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
    )
    step = f"greatest({range_bytes}L, n_bytes DIV {max_ranges_per_file} + 1)"
    return (
        files.selectExpr(
            "*",
            f"explode(sequence(0L, greatest(n_bytes - 1, 0), {step})) AS range_start",
        )
        .selectExpr("*", f"range_start + {step} AS range_end")
        .repartition(estimate_task_count(files, work))
    )


def read_cost_sql(predicate: str = "true") -> str:
    """Return SQL for the total read cost of files matching ``predicate``: ``n_bytes`` plus a per-file open cost."""
    return f"coalesce(sum(IF({predicate}, n_bytes + {_OPEN_COST_BYTES}, 0)), 0)"


def estimate_task_count(files: DataFrame, work: int | None = None) -> int:
    """Estimate the task count for ``files``, scanning them unless ``work`` (see :func:`read_cost_sql`) is given."""
    if work is None:
        work = files.selectExpr(read_cost_sql()).first()[0]
    parallelism = min(
        files.sparkSession.sparkContext.defaultParallelism, work // _OPEN_COST_BYTES
    )
    return max(1, parallelism, math.ceil(work / _TASK_BYTES))


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    arg_exprs: Sequence[str],
    keep: Sequence[str],
    adds: str,
) -> DataFrame:
    """Apply ``func`` to each row, emitting one output row per yielded tuple.

    Args:
        arg_exprs: SQL expressions whose values are passed to ``func``.
        keep: Columns of ``df`` to pass through to each output row.
        adds: Schema of the yielded tuples, as a DDL string.
    """
    added_schema = StructType.fromDDL(adds)
    added_types = to_arrow_schema(added_schema).types
    n_passthrough = len(keep)
    input_df = df.selectExpr(
        *keep, *(f"{sql} AS argument_{i}" for i, sql in enumerate(arg_exprs))
    )
    schema = StructType(input_df.schema.fields[:n_passthrough] + added_schema.fields)
    column_names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (row_index, values)
                for row_index, args in enumerate(zip(*batch.columns[n_passthrough:]))
                for values in func(*(arg.as_py() for arg in args))
            )
            for chunk in _bounded_chunks(results):
                row_indices, values = zip(*chunk)
                passthrough_columns = [
                    column.take(pa.array(row_indices))
                    for column in batch.columns[:n_passthrough]
                ]
                added_columns = [
                    pa.array(column, dtype)
                    for column, dtype in zip(zip(*values), added_types)
                ]
                yield pa.record_batch(
                    passthrough_columns + added_columns, names=column_names
                )

    return input_df.mapInArrow(map_batches, schema)


def _bounded_chunks(
    results: Iterable[tuple[int, tuple]],
) -> Iterator[list[tuple[int, tuple]]]:
    chunk, chunk_bytes = [], 0
    for row_index, values in results:
        chunk.append((row_index, values))
        chunk_bytes += sum(
            len(value) if isinstance(value, (str, bytes)) else 8 for value in values
        )
        if chunk_bytes >= _BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
