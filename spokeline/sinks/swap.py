"""Commit protocol for overwriting a table, or some of its partitions, without data loss on failure.

New files are staged next to the table in ``_<name>.changes/<number>/new``. Once they are complete, the files
they replace move to the sibling ``old`` directory and the new files move into place. A failed write leaves
the table unchanged, and the next writer completes an interrupted swap. The table itself remains plain
Parquet at a fixed path. Nothing is deleted; cleanup of ``old`` files is left to the storage retention policy.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from spokeline.plans.workspace import (
    exists,
    move,
    list_folder_names,
    qualify_path,
    touch,
)

# A change has one of these marker files from the end of staging until its swap completes.
_REPLACES_TABLE = "replaces-table"
_REPLACES_PARTITIONS = "replaces-partitions"
_MOVING_IN = "moving-in"


@contextmanager
def replacing(spark: SparkSession, path: str, *, whole_table: bool) -> Iterator[str]:
    """Yield the directory to write to. On successful exit, its files replace those at ``path``."""
    if not exists(spark, path):
        yield path
        return
    complete_swap(spark, path)
    change = _get_change_folder(spark, path, offset=1)
    yield f"{change}/new"
    touch(spark, f"{change}/{_REPLACES_TABLE if whole_table else _REPLACES_PARTITIONS}")
    complete_swap(spark, path)


def complete_swap(spark: SparkSession, path: str) -> None:
    """Complete the latest swap if it is pending. Both phases are safe to retry at any point."""
    change = _get_change_folder(spark, path)
    marker = _find_pending_marker(spark, change)
    if not marker:
        return
    staged_entries = list(_iter_leaf_paths(spark, f"{change}/new"))
    if marker != _MOVING_IN:
        for entry in (
            _list_data_entries(spark, path)
            if marker == _REPLACES_TABLE
            else staged_entries
        ):
            if exists(spark, f"{path}/{entry}"):
                move(spark, f"{path}/{entry}", f"{change}/old/{entry}")
        move(spark, f"{change}/{marker}", f"{change}/{_MOVING_IN}")
    for entry in staged_entries:
        move(spark, f"{change}/new/{entry}", f"{path}/{entry}")
    move(spark, f"{change}/{_MOVING_IN}", f"{change}/finished")


def require_no_pending_swap(spark: SparkSession, path: str) -> None:
    """Raise RuntimeError if the table has a pending swap, since a read could miss rows."""
    if _find_pending_marker(spark, _get_change_folder(spark, path)):
        raise RuntimeError(
            f"{path} is being replaced; if its writer has stopped, run it again"
        )


def _find_pending_marker(spark: SparkSession, change: str) -> str | None:
    names = list_folder_names(spark, change)
    return next(
        (
            marker
            for marker in (_REPLACES_TABLE, _REPLACES_PARTITIONS, _MOVING_IN)
            if marker in names
        ),
        None,
    )


def _get_change_folder(spark: SparkSession, path: str, offset: int = 0) -> str:
    """Return the directory of the table's latest change, or of the next one with ``offset=1``."""
    parent, name = posixpath.split(qualify_path(spark, path))
    folder = f"{parent.rstrip('/')}/_{name}.changes"
    latest = max(
        (
            int(version)
            for version in list_folder_names(spark, folder)
            if version.isdecimal()
        ),
        default=0,
    )
    return f"{folder}/{latest + offset:06d}"


def _list_data_entries(spark: SparkSession, folder: str) -> list[str]:
    """List partition directories and data files. Other entries are not part of the table."""
    return [
        name
        for name in list_folder_names(spark, folder)
        if name.startswith("part-") or "=" in name
    ]


def _iter_leaf_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the leaf partition directories, or the data files of an unpartitioned table."""
    for name in _list_data_entries(spark, folder):
        if "=" in name:
            yield from sorted(
                {
                    f"{name}/{child}" if "=" in child else name
                    for child in _iter_leaf_paths(spark, f"{folder}/{name}")
                }
            )
        else:
            yield name
