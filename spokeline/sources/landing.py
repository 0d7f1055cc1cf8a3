"""Store downloaded files in the landing zone and build their manifest.

A manifest has one row per download, with ``archive_id``, ``system_tag``, ``url``, ``landed_at``,
and the file's ``location`` and ``n_bytes``. Files can be at any depth under ``<folder>/<system_tag>/``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from spokeline.functions import urls
from spokeline.plans.file_tasks import flat_map_rows
from spokeline.plans.workspace import materialize, qualify_path
from spokeline.sources import file_tree, storage


def land_table(archives: DataFrame, folder: str, only: str = "true") -> DataFrame:
    """Write each archive's ``content`` to a file and return the manifest.

    Args:
        only: SQL predicate selecting the rows to write. Other rows get a null ``location``.
    """
    folder = qualify_path(archives.sparkSession, folder)

    def write_archive(
        system_tag: str, archive_id: int, name: str, content: bytes | None
    ) -> Iterator[tuple]:
        if content is None:
            yield None, 0
            return
        location = f"{folder}/{storage.encode_path_segment(system_tag)}/{storage.make_numbered_filename(archive_id, name)}"
        with storage.create_file(location) as output:
            output.write(content)
        yield location, len(content)

    manifest = flat_map_rows(
        archives,
        write_archive,
        [
            "system_tag",
            "archive_id",
            urls.file_name("url"),
            f"IF({only}, content, NULL)",
        ],
        keep=["archive_id", "system_tag", "url", "landed_at"],
        adds="location string, n_bytes bigint",
    )
    return materialize(manifest)


def find_landed_files(links: DataFrame, folder: str) -> DataFrame:
    """Build a manifest of the files in ``folder`` that match ``links`` by system and file name.

    Use this for files downloaded by another tool. ``landed_at`` is the file's modification time, and
    ``archive_id`` is stable across runs until the file is modified again.
    """
    files = file_tree.list_files(links.sparkSession, folder).selectExpr(
        "*",
        "substring_index(path, '/', 1) AS system_tag",
        f"{urls.file_name('path')} AS file_name",
    )
    expected_files = links.selectExpr(
        "system_tag", "url", f"{urls.file_name('url')} AS file_name"
    ).distinct()
    manifest = files.join(expected_files, ["system_tag", "file_name"]).selectExpr(
        "shiftrightunsigned(xxhash64(path, url, modified_at), 1) AS archive_id",
        "system_tag",
        "url",
        "modified_at AS landed_at",
        "location",
        "n_bytes",
    )
    return materialize(manifest)
