"""Extract landed archives, for which Spark has no built-in data source.

An archive is split into byte ranges like any other file. Each task extracts the members that start
in its range, streaming them to shared storage in constant memory. Only the decompression of a single
member is sequential; its records are parsed in parallel afterwards.
"""

from __future__ import annotations

import codecs
import errno
import hashlib
import lzma
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial
from itertools import chain
from typing import IO, NamedTuple
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame

from spokeline.functions import urls
from spokeline.plans.file_tasks import split_into_byte_ranges, flat_map_rows
from spokeline.plans.workspace import qualify_path
from spokeline.settings import SOURCE_KEY
from spokeline.sources import storage, text_lines
from spokeline.sources.file_tree import JUNK_FOLDER

# Each range reads the archive's entire central directory, so cap the number of ranges.
_MAX_RANGES = 16_384
_BLOCK_BYTES = 1 << 20
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_MEMBER_COLUMNS = """file_path string, location string, n_bytes bigint, is_utf8 boolean,
    header string, sha256 string, fault string"""


class _Member(NamedTuple):
    """Metadata for one archive member, matching the ``_MEMBER_COLUMNS`` schema."""

    file_path: str | None = None
    location: str | None = None
    n_bytes: int | None = None
    is_utf8: bool | None = None
    header: str | None = None
    sha256: str | None = None
    fault: str | None = None


def unpack(
    archives: DataFrame,
    staging: str,
    *,
    only: str = "true",
    with_digests: bool = False,
    work: int | None = None,
) -> DataFrame:
    """Extract the members of each supported archive to ``<staging>/<archive_id>/``.

    Returns one row per member: ``archive_id``, the source key, ``file_path`` as stored in the archive,
    ``location``, ``n_bytes``, ``sha256``, ``is_utf8`` and ``header``. An invalid archive also gets a row
    with only the error in ``fault``. The result is lazy and every evaluation repeats the extraction, so
    materialize it.

    Directories and junk files are skipped. A nested ``.zip`` is unwrapped to the single file it contains.

    Args:
        archives: A landing manifest with the source key columns.
        only: SQL predicate selecting the archives to extract. The others are still read in full,
            but their members have a null ``location``.
        with_digests: Compute ``sha256``, and also stage plain CSV files instead of leaving them in place.
        work: Read cost of the supported archives, if known; see :func:`~spokeline.plans.file_tasks.read_cost_sql`.
    """
    staging = qualify_path(archives.sparkSession, staging)

    def unpack_range(
        archive_id, name, ext, location, n_bytes, start, end, should_extract
    ) -> Iterator[_Member]:
        output_dir = f"{staging}/{archive_id}" if should_extract else None
        if ext == "zip":
            yield from _unzip_range(
                location, n_bytes, range(start, end), output_dir, with_digests
            )
        elif not with_digests:
            # The first range always emits a row for the file; later ranges only do so to report invalid UTF-8.
            is_utf8 = _is_utf8(
                _read_utf8_aligned_range(location, start, min(end, n_bytes))
            )
            if start == 0 or not is_utf8:
                readable_location = (
                    text_lines.ensure_readable_location(location, output_dir)
                    if should_extract and is_utf8
                    else None
                )
                yield _Member(
                    name,
                    readable_location,
                    n_bytes,
                    is_utf8,
                    text_lines.read_header(location),
                )
        elif start == 0:
            with storage.open_file(location) as stream:
                yield _stage_member(stream, name, 0, output_dir, with_digests)

    return flat_map_rows(
        split_into_byte_ranges(
            archives.filter(urls.is_supported("ext")), _MAX_RANGES, work
        ),
        unpack_range,
        [
            "archive_id",
            "file_name",
            "ext",
            "location",
            "n_bytes",
            "range_start",
            "range_end",
            only,
        ],
        keep=["archive_id", *SOURCE_KEY],
        adds=_MEMBER_COLUMNS,
    )


def filter_valid_members(members: DataFrame) -> DataFrame:
    """Return the members of archives that had no extraction errors."""
    invalid_archives = members.filter("fault IS NOT NULL").select("archive_id")
    return members.join(invalid_archives, "archive_id", "left_anti").drop("fault")


def _unzip_range(
    location: str,
    n_bytes: int,
    offsets: range,
    output_dir: str | None,
    with_digests: bool,
) -> Iterator[_Member]:
    try:
        with storage.open_file(location) as file, ZipFile(file) as archive:
            members = _list_file_members(archive)
            for member in members:
                path = member.filename
                if path.startswith("/") or ".." in path.split("/"):
                    raise BadZipFile(f"The path {path!r} leaves the archive")
                if not 0 <= member.header_offset < n_bytes:
                    raise BadZipFile(f"The member {path!r} lies outside the file")
            for index, member in enumerate(members):
                if member.header_offset in offsets:
                    with _open_member(archive, member) as stream:
                        yield _stage_member(
                            stream, member.filename, index, output_dir, with_digests
                        )
    except Exception as error:
        if not _is_content_error(error):
            raise
        yield _Member(fault=f"{type(error).__name__}: {error}")


def _is_content_error(error: Exception) -> bool:
    """Return whether the error comes from corrupt, encrypted or unsupported content rather than from storage.

    A storage error must fail the task so that Spark retries it, instead of rejecting the archive.
    """
    if isinstance(error, OSError):
        return error.errno == errno.EINVAL or str(error) == "Invalid data stream"
    content_errors = (
        BadZipFile,
        EOFError,
        RuntimeError,
        ValueError,
        lzma.LZMAError,
        struct.error,
        zlib.error,
    )
    return isinstance(error, content_errors)


def _list_file_members(archive: ZipFile) -> list[ZipInfo]:
    last_per_path = {member.filename: member for member in archive.infolist()}
    return [
        m
        for path, m in last_per_path.items()
        if not m.is_dir() and JUNK_FOLDER not in path
    ]


@contextmanager
def _open_member(archive: ZipFile, member: ZipInfo) -> Iterator[IO[bytes]]:
    with archive.open(member) as stream:
        if not member.filename.endswith(".zip"):
            yield stream
            return
        with ZipFile(stream) as nested_archive:
            nested_members = _list_file_members(nested_archive)
            if len(nested_members) != 1:
                raise BadZipFile(
                    f"{member.filename!r} holds {len(nested_members)} files instead of one"
                )
            with nested_archive.open(nested_members[0]) as nested_stream:
                yield nested_stream


def _stage_member(
    stream: IO[bytes], path: str, index: int, output_dir: str | None, with_digests: bool
) -> _Member:
    """Compute a member's metadata, copying it to ``output_dir`` in the same pass if one is given."""
    location = (
        output_dir
        and f"{output_dir}/{storage.make_numbered_filename(index, path.rpartition('/')[2])}"
    )
    if location and not text_lines.is_readable(location):
        location += ".txt"
    first_block, header = text_lines.read_through_header(stream)
    digest, n_bytes = hashlib.sha256(), 0

    def copy_blocks() -> Iterator[bytes]:
        nonlocal n_bytes
        for block in chain(
            [first_block], iter(partial(stream.read, _BLOCK_BYTES), b"")
        ):
            n_bytes += len(block)
            if location:
                output.write(block)
            if with_digests:
                digest.update(block)
            yield block

    with storage.create_file(location) if location else nullcontext() as output:
        is_utf8 = _is_utf8(copy_blocks())
    return _Member(
        path,
        location,
        n_bytes,
        is_utf8,
        header,
        digest.hexdigest() if with_digests else None,
    )


def _read_utf8_aligned_range(location: str, start: int, end: int) -> Iterator[bytes]:
    """Yield the blocks of a byte range, advancing both boundaries past any UTF-8 continuation bytes."""
    with storage.open_file(location) as file:

        def find_char_boundary(offset: int) -> int:
            file.seek(offset)
            lookahead = file.read(3)
            return offset + len(lookahead) - len(lookahead.lstrip(_CONTINUATION_BYTES))

        end = find_char_boundary(end)
        file.seek(start and find_char_boundary(start))
        while block := file.read(max(0, min(_BLOCK_BYTES, end - file.tell()))):
            yield block


def _is_utf8(blocks: Iterable[bytes]) -> bool:
    """Return whether the concatenated blocks are valid UTF-8. Always consumes every block."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    valid = True
    for block in blocks:
        try:
            decoder.decode(block)
        except UnicodeDecodeError:
            valid = False
    pending_bytes, _ = decoder.getstate()
    return valid and not pending_bytes
