"""Read and write partitioned CSV files with common columns followed by source-specific columns.

Spark's CSV format supports one header per write and one column count per scan, and the number of distinct
headers grows with the sources. Instead, Spark formats, sorts and distributes the lines, and its tasks read
and write the files through Arrow batches. The query plan is the same for one header as for thousands, each
row has only its own source's columns, and the file list is never collected to the driver.
"""

from __future__ import annotations

import csv
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType, StringType, StructField, StructType

from spokeline.functions import csv_text
from spokeline.functions.sql import exprs, literal, quoted
from spokeline.plans.file_tasks import flat_map_rows, estimate_task_count
from spokeline.plans.workspace import materialize, qualify_path, scratch_folder
from spokeline.settings import SOURCE_KEY
from spokeline.sinks import csv_folders
from spokeline.sources import file_tree, storage, text_lines

_BLOCK_BYTES = 4 << 20


def write_sources(
    rows: DataFrame, common_columns: Sequence[str], path: str, chunk_size: int | None
) -> DataFrame:
    """Overwrite the files of the sources in ``rows`` and return ``n_rows`` per source.

    No partition changes until every task has finished. Replaced files are moved to ``_<name>.replaced``
    next to ``path``. The rows are not shuffled, so ``rows`` should already be partitioned by source.

    Args:
        rows: The source key and ``common_columns``, followed by the source-specific ``further_values``
            array and the matching header suffix, ``further_header``.
    """
    csv_folders.validate_chunk_size(chunk_size)
    spark = rows.sparkSession
    types = dict(rows.dtypes)
    path = qualify_path(spark, path)
    parent, name = posixpath.split(path)
    fields = [
        csv_text.format_field(quoted(column), types[column])
        for column in common_columns
    ]
    line_sql = f"concat(concat_ws(',', {', '.join(fields)}), {csv_text.format_trailing_fields('further_values')}, '\\n')"
    lines = rows.selectExpr(
        *SOURCE_KEY, "further_header", f"{line_sql} AS line"
    ).fillna("", SOURCE_KEY)
    with scratch_folder(spark, f"_{name}.new", parent) as staging_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_id, written_files = uuid.uuid4().hex, []
            for (system_tag, source_id, extra_header, _), slices in groupby(
                _split_at_file_boundaries(batches, chunk_size), itemgetter(0)
            ):
                location = f"{staging_dir}/{task_id}/part-{len(written_files):05d}-{task_id}.csv"
                n_rows = 0
                with storage.create_file(location) as output:
                    output.write(f"{','.join(common_columns)}{extra_header}\n".encode())
                    for _, line_slice in slices:
                        (text,) = pc.binary_join(
                            pa.ListArray.from_arrays([0, len(line_slice)], line_slice),
                            "",
                        )
                        output.write(text.as_buffer())
                        n_rows += len(line_slice)
                written_files.append(
                    {
                        "system_tag": system_tag,
                        "source_id": source_id,
                        "location": location,
                        "n_rows": n_rows,
                    }
                )
            if written_files:
                yield pa.RecordBatch.from_pylist(written_files)

        output_schema = (
            "system_tag string, source_id string, location string, n_rows bigint"
        )
        files = materialize(
            lines.sortWithinPartitions(*SOURCE_KEY).mapInArrow(
                write_partition, output_schema
            )
        )
        return _commit_files(
            files, path, f"{parent}/_{name}.replaced/{uuid.uuid4().hex[:12]}"
        )


def read_sources(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    with_own: bool = True,
    only: Sequence[str] = (),
) -> DataFrame:
    """Read all partitions in one pass, returning the common columns in ``schema`` and a map ``own`` of the rest.

    The map has a key for each source-specific column in the header of the row's file.

    Args:
        only: Common columns to read; defaults to all. Spark cannot push a later ``select`` down to this reader.
    """
    return _read_files(_list_data_files(spark, path), schema, with_own, only)


def read_merged_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all partitions with a merged schema. Columns missing from a source are null."""
    files = _list_data_files(spark, path)
    extra_names_sql = f"filter({csv_text.parse_header_names('header')}, (name, i) -> i >= {len(schema) - len(SOURCE_KEY)})"
    headers = text_lines.with_headers(files.select("location"))
    names = sorted(
        row[0]
        for row in headers.selectExpr(f"explode({extra_names_sql})")
        .distinct()
        .collect()
    )
    extra_exprs = [f"own[{literal(name)}]" for name in names]
    return (
        _read_files(files, schema, True)
        .selectExpr(*map(quoted, schema.names), *extra_exprs)
        .toDF(*schema.names, *names)
    )


def _split_at_file_boundaries(
    batches: Iterable[pa.RecordBatch], chunk_size: int | None
) -> Iterator[tuple[tuple, pa.Array]]:
    """Split sorted lines at output file boundaries, keying each slice by source, header and file index."""
    current_source = None
    n_rows = 0
    max_rows = chunk_size or 1 << 62
    for batch in batches:
        run_ends = {
            end
            for key in SOURCE_KEY
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        start = 0
        for end in sorted(run_ends):
            source = tuple(
                batch[name][start].as_py() for name in (*SOURCE_KEY, "further_header")
            )
            if source != current_source:
                current_source, n_rows = source, 0
            while start < end:
                length = min(end - start, max_rows - n_rows % max_rows)
                yield (*source, n_rows // max_rows), batch["line"].slice(start, length)
                start, n_rows = start + length, n_rows + length


def _commit_files(files: DataFrame, path: str, backup_dir: str) -> DataFrame:
    """Replace each source's existing files with its staged files. Tasks are safe to retry at any point."""

    def commit_source(
        system_tag: str, source_id: str, staged_paths: list[str]
    ) -> Iterator[tuple]:
        partition = csv_folders.get_partition_path(system_tag, source_id)
        staged_by_name = {
            posixpath.basename(staged_path): staged_path for staged_path in staged_paths
        }
        existing_names = {
            name for name, _ in storage.list_folder(f"{path}/{partition}")
        }
        for name in existing_names - staged_by_name.keys():
            storage.move_file(
                f"{path}/{partition}/{name}", f"{backup_dir}/{partition}/{name}"
            )
        for name in staged_by_name.keys() - existing_names:
            storage.move_file(staged_by_name[name], f"{path}/{partition}/{name}")
        yield (len(staged_by_name),)

    sources = (
        files.repartition(
            files.sparkSession.sparkContext.defaultParallelism, *SOURCE_KEY
        )
        .groupBy(*SOURCE_KEY)
        .agg(*exprs("collect_list(location) AS drafts", "sum(n_rows) AS n_rows"))
    )
    return materialize(
        flat_map_rows(
            sources,
            commit_source,
            [*SOURCE_KEY, "drafts"],
            [*SOURCE_KEY, "n_rows"],
            "n_files int",
        )
    )


def _list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a snapshot of the data files and their source keys. The listing runs on the executors."""
    files = file_tree.list_files(spark, path).where(
        "path RLIKE '^system_tag=[^/]*/source_id=[^/]*/[^._][^/]*$'"
    )
    return materialize(
        files.selectExpr(*csv_folders.source_key_sql("path"), "location", "n_bytes")
    )


def _read_files(
    files: DataFrame, schema: StructType, with_own: bool, only: Sequence[str] = ()
) -> DataFrame:
    common_columns = schema.names[len(SOURCE_KEY) :]
    arrow_schema = to_arrow_schema(schema)
    if unknown := set(only) - set(common_columns):
        raise ValueError(f"Not among the common columns: {', '.join(sorted(unknown))}")
    selected_types = {
        common_columns.index(name): arrow_schema.field(name).type
        for name in only or common_columns
    }
    schema = StructType(
        [
            *schema[: len(SOURCE_KEY)],
            *(schema[common_columns[index]] for index in selected_types),
        ]
    )
    if with_own:
        schema = StructType(
            [*schema, StructField("own", MapType(StringType(), StringType()))]
        )
    names = schema.names

    def read_file(file: dict) -> Iterator[pa.Table]:
        with storage.open_file(file["location"]) as stream:
            extra_names = next(csv.reader([stream.readline().decode()]))[
                len(common_columns) :
            ]
            types = (
                selected_types
                | {
                    len(common_columns) + i: pa.string()
                    for i in range(len(extra_names))
                }
                if with_own
                else selected_types
            )
            for block in _iter_record_blocks(stream):
                table = _parse_block(block, types)
                key_arrays = [
                    pa.repeat(pa.scalar(file[key], pa.string()), len(table))
                    for key in SOURCE_KEY
                ]
                extra_arrays = (
                    [
                        _to_map_array(
                            extra_names,
                            table.columns[len(selected_types) :],
                            len(table),
                        )
                    ]
                    if with_own
                    else []
                )
                yield pa.Table.from_arrays(
                    [*key_arrays, *table.columns[: len(selected_types)], *extra_arrays],
                    names,
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for table in (
            table
            for batch in batches
            for file in batch.to_pylist()
            for table in read_file(file)
        ):
            buffer.append(table)
            n_bytes += table.get_total_buffer_size()
            if n_bytes >= _BLOCK_BYTES:
                yield from pa.concat_tables(buffer).combine_chunks().to_batches()
                buffer, n_bytes = [], 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()

    return files.repartition(estimate_task_count(files)).mapInArrow(
        read_partition, schema
    )


def _iter_record_blocks(file: IO[bytes]) -> Iterator[bytes]:
    """Yield the rest of an output file in blocks that end on a record boundary, never inside a quoted field."""
    while block := file.read(_BLOCK_BYTES) + file.readline():
        parts, n_quotes = [block], block.count(b'"')
        while n_quotes % 2 and (line := file.readline()):
            parts.append(line)
            n_quotes += line.count(b'"')
        yield b"".join(parts)


def _parse_block(block: bytes, types: Mapping[int, pa.DataType]) -> pa.Table:
    """Parse a CSV block, returning the columns at the positions in ``types``, in that order."""
    columns = {f"f{i}": data_type for i, data_type in types.items()}
    # Prepend an empty line so the start of the first value is not mistaken for a byte-order mark.
    return arrow_csv.read_csv(
        pa.BufferReader(b"\n" + block),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=len(block) + 2, autogenerate_column_names=True
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=columns,
            include_columns=list(columns),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )


def _to_map_array(
    names: Sequence[str], columns: Sequence[pa.ChunkedArray], n_rows: int
) -> pa.MapArray:
    row_indices, column_indices = np.indices((n_rows, len(names))).reshape(2, -1)
    values = pa.chunked_array(
        [chunk for column in columns for chunk in column.chunks], pa.string()
    ).combine_chunks()
    offsets = np.arange(n_rows + 1, dtype=np.int32) * len(names)
    keys = pa.array(names, pa.string()).take(column_indices)
    return pa.MapArray.from_arrays(
        offsets, keys, values.take(column_indices * n_rows + row_indices)
    )
