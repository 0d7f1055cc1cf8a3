"""List and export extracted sources in the directory layout ``<root>/<system_tag>/<source_id>/<file_path>``."""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from spokeline.functions import urls
from spokeline.functions.sql import literal
from spokeline.plans.file_tasks import flat_map_rows
from spokeline.plans.workspace import materialize, qualify_path
from spokeline.settings import SOURCE_KEY, System, system_setting_sql
from spokeline.sources import storage

JUNK_FOLDER = "__MACOSX/"


def list_files(spark: SparkSession, root: str, shared_levels: int = 2) -> DataFrame:
    """List all files under ``root`` with their relative ``path``, ``location``, ``n_bytes`` and ``modified_at``.

    Listing runs on executors, with the directories in the top ``shared_levels`` levels distributed
    across them. Unlike Spark's file sources, this includes empty files and names that start with a
    dot or an underscore, and never collects the paths on the driver.
    """
    root = qualify_path(spark, root)

    def expand_entry(
        path: str, n_bytes: int | None, modified_at, recursive: bool
    ) -> Iterator[tuple]:
        """Yield a file unchanged, or the contents of a directory (identified by a null size)."""
        if n_bytes is not None:
            yield path, n_bytes, modified_at
            return
        for name, entry in storage.list_folder(f"{root}/{path}", recursive=recursive):
            if entry.is_file:
                yield path + name, entry.size, entry.mtime.astimezone(
                    datetime.timezone.utc
                )
            elif entry.type == fs.FileType.Directory and not recursive:
                yield f"{path}{name}/", None, None

    entries = spark.sql(
        "SELECT '' path, BIGINT(NULL) n_bytes, CAST(NULL AS TIMESTAMP_NTZ) modified_at"
    )
    for level in range(shared_levels + 1):
        entries = flat_map_rows(
            (
                entries.repartition(spark.sparkContext.defaultParallelism)
                if level
                else entries
            ),
            expand_entry,
            ["path", "n_bytes", "modified_at", str(level == shared_levels)],
            keep=[],
            adds="path string, n_bytes bigint, modified_at timestamp_ntz",
        )
    return entries.selectExpr(
        "path",
        f"concat({literal(root + '/')}, path) AS location",
        "n_bytes",
        "modified_at",
    )


def list_sources(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files of all sources under ``root``; see :func:`with_tree_names`."""
    return with_tree_names(list_files(spark, root, shared_levels=3))


def with_tree_names(files: DataFrame) -> DataFrame:
    """Split the relative ``path`` into ``system_tag``, ``source_id`` and ``file_path``.

    Files above the source directory level belong to no source and are dropped.
    """
    return (
        files.selectExpr("split(path, '/', 3) AS steps", "location", "n_bytes")
        .filter("size(steps) = 3")
        .selectExpr(
            "get(steps, 0) AS system_tag",
            "get(steps, 1) AS source_id",
            "get(steps, 2) AS file_path",
            "location",
            "n_bytes",
        )
    )


def drop_junk_files(files: DataFrame) -> DataFrame:
    """Drop the resource forks that macOS adds to an archive."""
    return files.filter(f"NOT contains(file_path, {literal(JUNK_FOLDER)})")


def with_roles(files: DataFrame, systems: Sequence[System]) -> DataFrame:
    """Add ``is_trip`` and ``is_station`` based on tokens in the file name; both or neither may be true."""

    def has_token_sql(setting_name: str) -> str:
        file_name_sql = urls.file_name("file_path")
        return f"contains(lower({file_name_sql}), lower({system_setting_sql(systems, setting_name)}))"

    return files.selectExpr(
        "*",
        f"coalesce({has_token_sql('trip_token')}, file_path IS NOT NULL) AS is_trip",
        f"coalesce({has_token_sql('station_token')}, false) AS is_station",
    )


def export_sources(files: DataFrame, root: str) -> DataFrame:
    """Write each row to a file under ``root``, replacing ``body`` with ``location`` and ``n_bytes``.

    Names come from the data, so each path segment is escaped and each file gets its own ``file_id``
    directory. This prevents path traversal, name collisions and files that Spark treats as hidden.
    Use :func:`decode_exported_names` to restore the original names in a listing of the output.
    """
    root = qualify_path(files.sparkSession, root)

    def write_file(
        system_tag: str, source_id: str, file_id: int, path: str, body: bytes
    ) -> Iterator[tuple]:
        segments = [system_tag, source_id, str(file_id), *path.split("/")]
        location = "/".join(
            [
                root,
                *(storage.encode_path_segment(segment) or "=" for segment in segments),
            ]
        )
        with storage.create_file(location) as output:
            output.write(body)
        yield location, len(body)

    exported_files = flat_map_rows(
        files,
        write_file,
        [*SOURCE_KEY, "file_id", "file_path", "CAST(body AS BINARY)"],
        keep=[name for name in files.columns if name != "body"],
        adds="location string, n_bytes bigint",
    )
    return materialize(exported_files)


def decode_exported_names(files: DataFrame) -> DataFrame:
    """Reverse the path encoding of :func:`export_sources`, where ``=`` represents an empty segment."""

    def decode_sql(encoded_sql: str) -> str:
        return f"url_decode(replace({encoded_sql}, '='))"

    path_without_id_sql = "substring(file_path, instr(file_path, '/') + 1)"
    return files.selectExpr(
        f"{decode_sql('system_tag')} AS system_tag",
        f"{decode_sql('source_id')} AS source_id",
        f"{decode_sql(path_without_id_sql)} AS file_path",
        "* EXCEPT (system_tag, source_id, file_path)",
    )
