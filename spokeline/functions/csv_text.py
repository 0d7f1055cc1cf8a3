"""Parsing and formatting of the fields and header names in a single CSV line.

``from_csv`` requires a fixed schema and does not report a line's field count. Files with varying
headers need dynamic columns and field counts, so lines are split into arrays instead.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from spokeline.functions.sql import is_in, literal, lookup

# Tokens that represent missing values in published files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")
# Characters replaced with underscores in header names.
NAME_SEPARATORS = " -."

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_REGEX = re.compile(rf'("{_QUOTED_TEXT}"|[^,]*+),')
_UNCLOSED_QUOTE_REGEX = re.compile(
    rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}'
)
_FIELD_SQL = literal(_FIELD_REGEX.pattern)
_UNCLOSED_QUOTE_SQL = literal(rf"\A{_UNCLOSED_QUOTE_REGEX.pattern}\z")
_UNOPENED_QUOTE_SQL = literal(rf'\A{_QUOTED_TEXT}"(?:,|\z)')


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving their quotes."""
    return (
        f"IF(contains({line}, '\"'), regexp_extract_all(concat({line}, ','), {_FIELD_SQL}, 1), "
        f"split({line}, ','))"
    )


def has_more_fields(line: str, max_fields: str) -> str:
    """Check whether a line has more than ``max_fields`` fields."""
    return f"({_count_occurrences(line, ',')} >= {max_fields} AND size({split_raw_fields(line)}) > {max_fields})"


def has_odd_quotes(line: str) -> str:
    """Check whether a line has an odd number of quotes."""
    return f"""({_count_occurrences(line, '"')} % 2 = 1)"""


def opens_quotes(line: str) -> str:
    """Check whether a line ends inside a quoted field. A quote in an unquoted field does not open one."""
    return f"({has_odd_quotes(line)} AND {line} RLIKE {_UNCLOSED_QUOTE_SQL})"


def closes_quotes(line: str) -> str:
    """Check whether a line could close a quoted field opened on an earlier line."""
    return f"{line} RLIKE {_UNOPENED_QUOTE_SQL}"


def py_has_more_fields(line: str, max_fields: int) -> bool:
    """Pure-Python equivalent of :func:`has_more_fields`, for use in Python tasks."""
    return (
        line.count(",") >= max_fields
        and len(_FIELD_REGEX.findall(f"{line},")) > max_fields
    )


def py_opens_quotes(line: str) -> bool:
    """Pure-Python equivalent of :func:`opens_quotes`, for use in Python tasks."""
    return (
        line.count('"') % 2 == 1 and _UNCLOSED_QUOTE_REGEX.fullmatch(line) is not None
    )


def _count_occurrences(line: str, character: str) -> str:
    return (
        f"(octet_length({line}) - octet_length(replace({line}, {literal(character)})))"
    )


def unquote(field: str) -> str:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""


def parse_field_values(line: str) -> str:
    """Parse a line into values, mapping quoted or unquoted ``NULL_TOKENS`` to null.

    Values are cleaned in a single ``transform`` over the array. Cleaning each column separately
    generates a method too large to JIT-compile, which is several times slower. Spark interprets
    ``transform``, so it is skipped for lines with no quotes and no field that starts like a null token.
    """
    null_variants = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    is_null = f"octet_length(raw) <= {max(len(token.encode()) for token in null_variants)} AND {is_in('raw', null_variants)}"
    cleaned = f"transform({split_raw_fields(line)}, raw -> IF({is_null}, NULL, {unquote('raw')}))"
    prefixes = sorted({f",{token},"[:2] for token in NULL_TOKENS})
    may_have_null = " OR ".join(
        f"contains(concat(',', {line}, ','), {literal(prefix)})" for prefix in prefixes
    )
    return f"""IF(contains({line}, '"') OR {may_have_null}, {cleaned}, split({line}, ','))"""


def parse_header_names(header: str) -> str:
    """Parse a header line into raw column names. A null header (empty file) yields an empty array."""
    return f"coalesce(transform({split_raw_fields(header)}, raw -> {unquote('raw')}), array())"


def format_field(value: str, data_type: str = "string") -> str:
    """Format a value of SQL type ``data_type`` as a CSV field, quoted if needed and empty if null."""
    if data_type != "string":
        return f"coalesce(STRING({value}), '')"
    has_special_chars = " OR ".join(
        f"contains({value}, {literal(character)})" for character in ',"\r\n'
    )
    quoted = f"""concat('"', replace({value}, '"', '""'), '"')"""
    return f"IF({value} = '' OR {has_special_chars}, {quoted}, coalesce({value}, ''))"


def format_trailing_fields(values: str) -> str:
    """Format a string array as trailing CSV fields, each preceded by a comma."""
    return f"array_join(transform({values}, text -> concat(',', {format_field('text')})), '')"


def normalize_name(name: str) -> str:
    """Lowercase a name and replace each separator with an underscore, without trimming or collapsing."""
    return f"translate(lower({name}), {literal(NAME_SEPARATORS)}, '{'_' * len(NAME_SEPARATORS)}')"


def canonicalize_name(name: str, aliases: Mapping[str, str]) -> str:
    """Normalize a name and map it through ``aliases`` (non-recursively)."""
    return f"coalesce({lookup(normalize_name(name), aliases)}, {normalize_name(name)})"
