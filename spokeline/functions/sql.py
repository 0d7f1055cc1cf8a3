"""Safe embedding of Python values in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

NULL_TEXT = "CAST(NULL AS STRING)"


def literal(text: str | None) -> str:
    """Build an escaped string literal. Also escapes ``${`` to prevent Spark variable substitution."""
    if text is None:
        return NULL_TEXT
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string literals, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def text_array(values: Iterable[str]) -> str:
    """Build an array literal that is typed as ``ARRAY<STRING>`` even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def lookup(key: str, mapping: Mapping[str, str | None]) -> str:
    """Look up ``key`` in a map literal built from ``mapping``, returning null if it is missing."""
    pairs = [f"{literal(k)}, {literal(v)}" for k, v in mapping.items() if v is not None]
    return f"try_element_at(map({', '.join(pairs)}), {key})" if pairs else NULL_TEXT


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def nulls_last_sort_key(*values: str) -> str:
    """Build struct fields that sort by ``values`` ascending with nulls last, for ``min`` and ``min_by``."""
    return ", ".join(f"{value} IS NULL, {value}" for value in values)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for DataFrame methods that do not accept SQL, such as ``agg``."""
    return [expr(expression) for expression in expressions]
