"""Read the lines of stored CSV files with Spark's text source.

The text source exposes a line's file but not its line number. That is enough for nearly all files: exactly
one line matches the header, and every other line is a record. :func:`inspect_files` detects the few files
where line order matters, because the header is repeated or a quoted field spans a line break. Only the
lines of those files are sorted.

Spark also runs one listing task per path and holds all paths on the driver. When there are many small files,
executors therefore first compact them into a few bundles, prefixing each line with its file's key. The files
are inspected in the same pass. A bundle is always scanned in full, so lines needed by different reads are
written to separate bundles.
"""

from __future__ import annotations

import codecs
import re
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spokeline.functions import csv_text
from spokeline.functions.sql import exprs, literal
from spokeline.plans.columns import with_pushdown_barrier
from spokeline.plans.file_tasks import flat_map_rows, estimate_task_count, read_cost_sql
from spokeline.plans.joins import choose_join_strategy
from spokeline.plans.workspace import new_app_scoped_folder, materialize
from spokeline.sources import storage

# Bundle files up to this size when there are enough of them for Spark to launch a listing job.
_SMALL_FILE_BYTES, _FEW_FILES = 4 << 20, 32
# File names that Spark's file sources skip, decompress or cannot parse, plus the reserved bundle extension.
_UNREADABLE_NAME_PATTERN = re.compile(
    r"\A[._]|:|\.(_COPYING_|bundle|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\Z",
    re.IGNORECASE,
)
_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")
# Characters that are percent-encoded in a scan's ``_metadata.file_path``.
_URI_ENCODED_CHARACTERS = r"""\p{Cc}\p{Z}"#%<>?\[\\\]^`{|}"""
# Approximate upper bound on the ratio of a value's in-memory size to its JSON size.
_BYTES_PER_CHARACTER = 4
# Per-file inspection results. ``_scanned`` is the path to the file's lines; ``_suspects`` to its reject candidates.
_INSPECTION_SCHEMA = pa.schema(
    {
        "_scanned": "string",
        "_suspects": "string",
        "needs_order": "bool",
        "has_rejects": "bool",
    }
)


def read_header(location: str) -> str | None:
    """Return the first non-empty line of a file, or None if there is none."""
    with storage.open_file(location) as file:
        return read_through_header(file)[1]


def read_through_header(file: IO[bytes]) -> tuple[bytes, str | None]:
    """Read through the first non-empty line and return the bytes consumed and that line, if any."""
    consumed = bytearray()
    for line in file:
        text = (
            (line if consumed else line.removeprefix(codecs.BOM_UTF8))
            .removesuffix(b"\n")
            .removesuffix(b"\r")
        )
        consumed += line
        if text:
            return bytes(consumed), text.decode(errors="replace")
    return bytes(consumed), None


def is_readable(location: str) -> bool:
    """Return whether Spark can read the file as is under its current name."""
    return not _UNREADABLE_NAME_PATTERN.search(location.rpartition("/")[2])


def ensure_readable_location(location: str, folder: str) -> str:
    """Return ``location`` if it is readable; otherwise copy the file to ``folder`` and return the new location."""
    if is_readable(location):
        return location
    copy_location = f"{folder}/{uuid.uuid4().hex}"
    with storage.open_file(location) as source, storage.create_file(
        copy_location
    ) as output:
        shutil.copyfileobj(source, output)
    return copy_location


def with_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` (null for an empty file) and ensure Spark can read its ``location``."""
    folder = new_app_scoped_folder(files.sparkSession, "renamed")

    def prepare_file(location: str) -> Iterator[tuple]:
        yield ensure_readable_location(location, folder), read_header(location)

    passthrough_columns = [name for name in files.columns if name != "location"]
    return flat_map_rows(
        files,
        prepare_file,
        ["location"],
        passthrough_columns,
        "location string, header string",
    )


def file_stats_sql() -> list[str]:
    """Return the SQL aggregates :func:`inspect_files` needs: small file count, total file count and read cost."""
    return [
        f"count_if({_is_small_file_sql()})",
        "count(*)",
        read_cost_sql(_is_small_file_sql()),
    ]


def inspect_files(
    files: DataFrame,
    scratch: str | None = None,
    filter_columns: Sequence[str] = (),
    file_stats: Sequence[int] = (),
) -> DataFrame:
    """Scan each file once and record the metadata that later reads need.

    Requires the ``header`` and ``column_names`` columns. Adds ``needs_order`` and ``has_rejects``; the
    latter flags files with lines that may need to be quarantined.

    Args:
        scratch: Directory for bundles, which must outlive those reads. Defaults to an application-scoped one.
        filter_columns: Boolean columns that those reads filter on. Files with different values never share a bundle.
        file_stats: Precomputed results of :func:`file_stats_sql`, if available.
    """
    is_small = _is_small_file_sql()
    n_small, n_files, read_cost = (
        file_stats or files.selectExpr(*file_stats_sql()).first()
    )
    if n_small <= _FEW_FILES:
        return _inspect_in_place(files)
    bundled = _bundle_and_inspect(
        files.where(is_small), scratch, filter_columns, read_cost
    )
    return (
        bundled
        if n_small == n_files
        else bundled.unionByName(_inspect_in_place(files.where(f"NOT ({is_small})")))
    )


def read_lines(files: DataFrame, file_exprs: Mapping[str, str]) -> DataFrame:
    """Return one row per non-empty ``line`` after the header of each inspected file.

    ``is_broken`` flags the lines of a quoted field that is not closed on the line where it opens.
    """
    return (
        _read_file_lines(files, file_exprs, "needs_order")
        .where("NOT is_header")
        .drop("_key", "is_header")
    )


def filter_reject_candidates(files: DataFrame) -> DataFrame:
    """Return the inspected files that may have rejected lines. Reading the result may skip their valid lines."""
    return files.where("has_rejects").selectExpr(
        "* EXCEPT (_scanned)", "_suspects AS _scanned"
    )


def _is_small_file_sql() -> str:
    return f"(header IS NOT NULL AND n_bytes <= {_SMALL_FILE_BYTES}) IS TRUE"


def _inspect_in_place(files: DataFrame) -> DataFrame:
    """Scan files without bundling, adding the join key ``_key`` and the ``_INSPECTION_SCHEMA`` columns."""
    files = files.selectExpr(
        "*",
        f"{file_uri_sql('location')} AS _key",
        "location AS _scanned",
        "location AS _suspects",
    )
    lines = _read_file_lines(
        files, {"_width": "size(column_names)"}, order_matters="false"
    )
    file_flags = lines.groupBy("_key").agg(
        *exprs(
            f"count_if(is_header) != 1 OR bool_or({csv_text.opens_quotes('line')}) AS needs_order",
            f"bool_or({csv_text.has_more_fields('line', '_width')}) AS is_overlong",
        )
    )
    assert_empty_sql = "IF(header IS NULL, false, raise_error(concat('Spark found no line in ', location)))"
    return materialize(
        files.join(file_flags, "_key", "left").selectExpr(
            *files.columns,
            f"coalesce(needs_order, {assert_empty_sql}) AS needs_order",
            "(needs_order OR is_overlong) IS TRUE AS has_rejects",
        )
    )


def _bundle_and_inspect(
    files: DataFrame, scratch: str | None, filter_columns: Sequence[str], work: int
) -> DataFrame:
    """Compact small files into bundles, adding a short ``_key`` and the ``_INSPECTION_SCHEMA`` columns."""
    folder = scratch or new_app_scoped_folder(files.sparkSession, "bundles")

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.select(
                ["_key", "location", "header", "column_names", *filter_columns]
            ).columns
            with _BundleWriter(folder) as writer:
                results = [
                    _add_to_bundles(writer, *(value.as_py() for value in row))
                    for row in zip(*columns)
                ]
            result_columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*results), _INSPECTION_SCHEMA)
            ]
            yield pa.record_batch(
                batch.columns + result_columns,
                names=batch.schema.names + _INSPECTION_SCHEMA.names,
            )

    # Colocate files from the same directory so that each source's rows span few tasks.
    partitioned = files.repartitionByRange(
        estimate_task_count(files, work), "location"
    ).sortWithinPartitions("location")
    keyed = partitioned.selectExpr("*", "hex(monotonically_increasing_id()) AS _key")
    return materialize(
        keyed.mapInArrow(
            bundle_partition,
            StructType([*keyed.schema, *from_arrow_schema(_INSPECTION_SCHEMA)]),
        )
    )


class _BundleWriter(ExitStack):
    """Context manager that writes one bundle per ``kind`` to ``folder`` and commits them all on exit."""

    def __init__(self, folder: str):
        super().__init__()
        self._folder, self._open = folder, {}

    def add(self, kind: tuple, key: str, lines: Sequence[str]) -> str:
        """Append one file's lines to the bundle for ``kind`` and return the bundle's location."""
        if kind not in self._open:
            location = f"{self._folder}/{uuid.uuid4().hex}.bundle"
            self._open[kind] = location, self.enter_context(
                storage.create_file(location)
            )
        location, output = self._open[kind]
        output.write(f"\n{key} ".join(["", *lines]).encode())
        return location


def _add_to_bundles(
    writer: _BundleWriter,
    key: str,
    location: str,
    header: str,
    column_names: list[str],
    *flags: bool,
) -> tuple:
    """Add a small file to the bundles and return its ``_INSPECTION_SCHEMA`` values."""
    with storage.open_file(location) as file:
        lines = file.read().decode("utf-8-sig", errors="replace").split("\n")
    n_headers = 0
    has_unclosed_quote = False
    overlong_lines = []
    for raw_line in lines:
        line = raw_line.removesuffix("\r")
        n_headers += line == header
        has_unclosed_quote = has_unclosed_quote or csv_text.py_opens_quotes(line)
        if csv_text.py_has_more_fields(line, len(column_names)):
            overlong_lines.append(raw_line)
    needs_order = n_headers != 1 or has_unclosed_quote
    bundle_location = writer.add((needs_order, *flags), key, lines)
    if needs_order:
        return bundle_location, bundle_location, True, True
    if overlong_lines:
        return (
            bundle_location,
            writer.add(("overlong",), key, overlong_lines),
            False,
            True,
        )
    return bundle_location, None, False, False


def _read_file_lines(
    files: DataFrame, file_exprs: Mapping[str, str], order_matters: str
) -> DataFrame:
    """Read lines, join them to their file's metadata, and add ``is_header`` and ``is_broken``.

    As with any file source, the list of paths is held on the driver. The lines are never collected.
    """
    files = files.where("header IS NOT NULL")
    columns = [
        "_key",
        "header AS _header",
        *(f"{sql} AS {name}" for name, sql in file_exprs.items()),
    ]
    size_sql = (
        f"{_BYTES_PER_CHARACTER} * octet_length(to_json(struct({', '.join(columns)})))"
    )
    metadata_sizes = files.selectExpr(
        "_scanned", f"{order_matters} AS in_order", f"{size_sql} AS n_bytes"
    )
    path_stats = metadata_sizes.groupBy("_scanned", "in_order").sum("n_bytes").collect()
    line_dfs = []
    for needs_order in sorted({row[1] for row in path_stats}) or [False]:
        size_by_path = {
            path: n_bytes
            for path, ordered, n_bytes in path_stats
            if ordered == needs_order
        }
        metadata = files.where(f"{order_matters} = {needs_order}").selectExpr(*columns)
        lines = _scan_lines(files.sparkSession, sorted(size_by_path))
        flag_exprs = (
            _ordered_line_flags_sql() if needs_order else ["line = _header", "false"]
        )
        if needs_order:
            lines = lines.selectExpr("*", "monotonically_increasing_id() AS _place")
        line_dfs.append(
            lines.join(
                metadata.hint(
                    choose_join_strategy(files.sparkSession, sum(size_by_path.values()))
                ),
                "_key",
            )
            .selectExpr(*file_exprs, "_key", "line", *flag_exprs)
            .toDF(*file_exprs, "_key", "line", "is_header", "is_broken")
        )
    return reduce(DataFrame.union, line_dfs)


def _scan_lines(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read each non-empty ``line`` from files and bundles, along with its file's ``_key``."""
    escaped_paths = [
        _GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", location) for location in locations
    ]
    is_bundle = "endswith(_metadata.file_name, '.bundle')"
    raw_lines = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        f"IF({is_bundle}, substring_index(value, ' ', 1), _metadata.file_path) AS _key",
        "_metadata.file_block_start AS _split_start",
        f"IF({is_bundle}, substring(value, instr(value, ' ') + 1), value) AS text",
    )
    lines = with_pushdown_barrier(
        raw_lines, line=r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    return lines.where("line != ''").drop("text")


def _ordered_line_flags_sql() -> list[str]:
    """Return SQL window expressions that flag the header and the lines of a multiline quoted field."""
    window_asc = "PARTITION BY _key ORDER BY _split_start, _place"
    window_desc = "PARTITION BY _key ORDER BY _split_start DESC, _place DESC"
    has_odd_quotes = csv_text.has_odd_quotes("line")
    opens_quotes = csv_text.opens_quotes("line")
    was_opened = f"lag(IF({has_odd_quotes}, {opens_quotes}, NULL)) IGNORE NULLS OVER ({window_asc})"
    will_close = f"last(IF({has_odd_quotes}, {csv_text.closes_quotes('line')}, NULL), true) OVER ({window_desc})"
    return [
        f"row_number() OVER ({window_asc}) = 1",
        f"{opens_quotes} OR ({was_opened} AND {will_close}) IS TRUE",
    ]


def file_uri_sql(location: str) -> str:
    """Return SQL that percent-encodes ``location`` to match a scan's ``_metadata.file_path``."""
    tokens_sql = f"regexp_extract_all({location}, {literal(f'[{_URI_ENCODED_CHARACTERS}]|[^{_URI_ENCODED_CHARACTERS}]+')}, 0)"
    encoded_sql = f"IF(piece RLIKE {literal(f'[{_URI_ENCODED_CHARACTERS}]')}, replace(url_encode(piece), '+', '%20'), piece)"
    return f"array_join(transform({tokens_sql}, piece -> {encoded_sql}), '')"
