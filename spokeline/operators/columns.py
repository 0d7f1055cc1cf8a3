"""Column name canonicalization for trip and station DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from spokeline.functions.csv_text import NAME_SEPARATORS
from spokeline.settings import DEFAULT_ALIASES

_TO_UNDERSCORES = str.maketrans(dict.fromkeys(NAME_SEPARATORS, "_"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces, hyphens and dots with underscores."""
    return rename(
        df, {name: name.lower().translate(_TO_UNDERSCORES) for name in df.columns}
    )


def canonicalize_columns(
    df: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Normalize the column names, then apply ``aliases`` in a single pass."""
    return rename(normalize_columns(df), aliases)


def rename(df: DataFrame, rename_map: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once. Unlike ``withColumnsRenamed``, this never chains renames."""
    names = [rename_map.get(name, name) for name in df.columns]
    duplicates = sorted(name for name, n in Counter(names).items() if n > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Missing {', '.join(missing)} among the columns {df.columns}")


def resolve_name_collisions(
    source_cols: Collection[str], added_cols: Collection[str], suffix: str = "_trip"
) -> dict[str, str]:
    """Map each of ``source_cols`` that collides with ``added_cols`` to a unique name ending in ``suffix``.

    This keeps the meaning of derived columns stable regardless of how a publisher names its columns.
    """
    used_names = {*source_cols, *added_cols}
    rename_map = {}
    for name in source_cols:
        if name in added_cols:
            candidate = name
            while candidate in used_names:
                candidate += suffix
            used_names.add(candidate)
            rename_map[name] = candidate
    return rename_map
