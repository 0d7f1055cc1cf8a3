"""Read any number of CSV files in a single scan, parsing each with its own header.

Spark's CSV source applies one header to all files by position, but publishers reorder and rename
columns from month to month. This module joins each line to its own file's column indices, so the query
plan is the same for one header as for thousands.

The input DataFrame either holds each file's text in a ``body`` column or points to it with ``location``.
Each record must be on a single line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spokeline.functions import csv_text
from spokeline.functions.sql import literal
from spokeline.plans.columns import with_pushdown_barrier
from spokeline.plans.workspace import materialize
from spokeline.sources import text_lines

_BLOCK_CHARACTERS = 1 << 20
_HEADER_LINE = r"\A\uFEFF?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def describe_files(
    files: DataFrame, aliases: Mapping[str, str], scratch: str | None = None
) -> DataFrame:
    """Add each file's ``header`` line (null for an empty file) and its ``column_names``.

    The result is the input to this module's readers. It is materialized for files on storage.
    """
    if "body" not in files.columns:
        return text_lines.inspect_files(
            materialize(with_column_names(text_lines.with_headers(files), aliases)),
            scratch,
        )
    header_sql = f"nullif(regexp_extract(body, {literal(_HEADER_LINE)}, 1), '')"
    return with_column_names(with_pushdown_barrier(files, header=header_sql), aliases)


def with_column_names(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Add ``column_names``: the canonical name of each field of ``header``, in order."""
    canonical_name_sql = csv_text.canonicalize_name("written", aliases)
    column_names_sql = f"transform({csv_text.parse_header_names('header')}, written -> {canonical_name_sql})"
    return with_pushdown_barrier(files, column_names=column_names_sql)


def read_lines(files: DataFrame, file_exprs: Mapping[str, str]) -> DataFrame:
    """Return one row per non-empty ``line`` after the header.

    ``is_broken`` flags lines with a quoted field that spans a line break.

    Args:
        file_exprs: Additional output columns, as a mapping of name to SQL expression. Evaluated once per file.
    """
    if "body" not in files.columns:
        return text_lines.read_lines(files, file_exprs)
    records_sql = f"regexp_replace(body, {literal(_HEADER_LINE)}, '')"
    block_pattern = literal(rf"(?s).{{1,{_BLOCK_CHARACTERS}}}+[^\n]*+\n?")
    return (
        files.selectExpr(
            *(f"{sql} AS {name}" for name, sql in file_exprs.items()), "body"
        )
        .selectExpr(
            *file_exprs,
            f"explode(regexp_extract_all({records_sql}, {block_pattern}, 0)) AS block",
        )
        .hint("rebalance")
        .selectExpr(
            *file_exprs, r"explode(split(replace(block, '\r\n', '\n'), '\n')) AS line"
        )
        .filter("line != ''")
        .selectExpr("*", f"{csv_text.opens_quotes('line')} AS is_broken")
    )


def read_fields(files: DataFrame, file_exprs: Mapping[str, str]) -> DataFrame:
    """Parse each record into a ``fields`` array, dropping those with broken quoting or too many fields."""
    lines = read_lines(files, {**file_exprs, "_width": "size(column_names)"}).filter(
        "NOT is_broken"
    )
    records = with_pushdown_barrier(lines, fields=csv_text.parse_field_values("line"))
    return records.filter("size(fields) <= _width").drop("line", "is_broken", "_width")


def read_records(
    files: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    others: str | None = None,
) -> DataFrame:
    """Return one row per record, with its file's ``keep`` columns and the requested ``columns`` as strings.

    Null tokens and columns missing from the file or from a short record are read as null. Malformed
    lines are skipped; use :func:`read_rejected_lines` to retrieve them.

    Args:
        others: A column of ``files`` that lists extra column names. Their values are appended as the
            array column ``others``, in the same order.
    """

    def column_index_sql(name_sql: str) -> str:
        return f"CAST(array_position(column_names, {name_sql}) - 1 AS INT)"

    index_exprs = {
        f"_at_{i}": column_index_sql(literal(name)) for i, name in enumerate(columns)
    }
    value_exprs = [f"get(fields, {index_column})" for index_column in index_exprs]
    output_columns = [*keep, *columns]
    if others:
        index_exprs["_rest"] = (
            f"transform({others}, label -> {column_index_sql('label')})"
        )
        value_exprs.append("transform(_rest, at -> get(fields, at))")
        output_columns.append("others")
    return (
        read_fields(files, {**{name: name for name in keep}, **index_exprs})
        .selectExpr(
            *keep, *(f"{sql} AS _value_{i}" for i, sql in enumerate(value_exprs))
        )
        .toDF(*output_columns)
    )


def read_rejected_lines(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each raw line with broken quoting or more fields than its header, as ``record``."""
    candidate_files = (
        files if "body" in files.columns else text_lines.filter_reject_candidates(files)
    )
    lines = read_lines(
        candidate_files,
        {**{name: name for name in keep}, "_width": "size(column_names)"},
    )
    rejected = lines.filter(
        f"is_broken OR {csv_text.has_more_fields('line', '_width')}"
    )
    return rejected.selectExpr(*keep, "line AS record")
