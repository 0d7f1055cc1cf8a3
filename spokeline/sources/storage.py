"""File I/O on shared storage for Python tasks.

Locations use the format that Spark prints: an optional scheme and authority, followed by a path
that is not percent-encoded.
"""

from __future__ import annotations

import errno
import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_TEMP_FILE_NAME = re.compile(r"\.[0-9a-f]{32}\.unfinished")
_LOCATION = re.compile(r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?(?=/))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs")
_UNSAFE_NAME_PATTERN = re.compile(r"\A[._]|[\x00-\x1f%+/:\\*?\[\]{}=]")
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def encode_path_segment(text: str) -> str:
    """Percent-encode ``text`` as a single, non-hidden path segment. Spark's ``url_decode`` reverses this."""
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", text)


def make_numbered_filename(number: int, name: str) -> str:
    """Build a file name from ``number`` (for uniqueness) and the end of ``name`` (for readability)."""
    return f"{number}-{encode_path_segment(name[-50:])}"


class _SeekableFile(io.BufferedReader):
    """A reader that raises ``OSError`` on a seek before the start, as ``zipfile`` expects of local files."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(errno.EINVAL, str(error)) from error


def open_file(location: str) -> io.BufferedReader:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(location)
    return _SeekableFile(filesystem.open_input_file(path), buffer_size=1 << 18)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a task can safely fail or run twice.

    Object stores only expose a file once it is closed. On other filesystems, a temporary file is
    written and then renamed into place.
    """
    filesystem, path = _resolve_filesystem(location)
    write_path = path
    if filesystem.type_name not in _OBJECT_STORES:
        folder = path.rpartition("/")[0]
        filesystem.create_dir(folder, recursive=True)
        write_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    output = filesystem.open_output_stream(write_path, compression=None)
    try:
        with output:
            yield output
    except BaseException:
        filesystem.delete_file(write_path)
        raise
    if write_path != path:
        filesystem.move(write_path, path)


def move_file(origin: str, destination: str) -> None:
    """Move a file within the same filesystem."""
    filesystem, path = _resolve_filesystem(destination)
    if filesystem.type_name not in _OBJECT_STORES:
        filesystem.create_dir(path.rpartition("/")[0], recursive=True)
    filesystem.move(_resolve_filesystem(origin)[1], path)


def create_folder(location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path, recursive=True)


def list_folder(
    location: str, *, recursive: bool = False
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the relative path and file info of each entry, or nothing if the directory does not exist."""
    filesystem, path = _resolve_filesystem(location.rstrip("/"))
    selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    for entry in filesystem.get_file_info(selector):
        if not _TEMP_FILE_NAME.fullmatch(entry.base_name):
            yield entry.path[len(path) + 1 :], entry


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _LOCATION.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root_uri not in _connections:
        _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, root = _connections[root_uri]
    return filesystem, root.rstrip("/") + path
