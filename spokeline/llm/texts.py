"""NumPy-backed text blocks for vectorized byte- and word-level processing without Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SLICE = 32


class Slices(NamedTuple):
    """Byte ranges within a block, in text order, with the row index of each range."""

    start: np.ndarray
    stop: np.ndarray
    row: np.ndarray


class TextBuffer:
    """Contiguous UTF-8 buffer for a text column. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each byte position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def per_row(self, row_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each row index."""
        return np.bincount(row_indices, minlength=len(self))

    def runs(self, mask: np.ndarray) -> Slices:
        """Return the maximal runs of bytes selected by ``mask`` within each row."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        start = np.flatnonzero(mask & ~continues_run[:-1])
        return Slices(
            start, np.flatnonzero(mask & ~continues_run[1:]) + 1, self.rows_at(start)
        )

    def spaces(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
        return (self.bytes == 0x20) | (self.bytes - np.uint8(0x09) <= 0x0D - 0x09)

    def words(self) -> tuple[Slices, np.ndarray]:
        """Split on whitespace and return the byte range and hash of each word."""
        words = self.runs(~self.spaces())
        return words, hash_slices(self.bytes, words.start, words.stop)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows. It must return the columns declared in ``schema_ddl``."""
    return map_partitions(
        df, lambda batches: map(func, iter_blocks(batches, column)), schema_ddl
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, casting the columns it yields to the types in ``schema_ddl``.

    Unless the session already sets an Arrow batch size, it is lowered from Spark's default of
    64 MB, because the JVM and the worker each hold several copies of a batch.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, 8 * BLOCK_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``size`` bytes or list items in ``column``, plus at most one row."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
        bounds = find_run_bounds((np.cumsum(lengths) - lengths) // size)
        for start, stop in zip(bounds, bounds[1:]):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        last_group_start = find_run_bounds(keys)[-2]
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(32))
    for shift in (29, 32):
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    windows = read_uint64_windows(data)
    lengths = stop - start
    hashes = mix64(
        windows[start] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SLICE, 8):
        remaining = lengths[pending] - offset
        chunk = (
            windows[start[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] * _HASH_MULTIPLIER + chunk)
        pending = pending[remaining > 8]
    view = memoryview(data)
    ranges = zip(start[pending].tolist(), stop[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in ranges), np.uint64
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(start - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(start: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any range."""
    deltas = np.bincount(start, minlength=size + 1) - np.bincount(
        stop, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def salt_hashes_by_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that they match only within the same row."""
    return hashes + mix64(row_indices.astype(np.uint64))


def is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate values, excluding the first occurrence of each."""
    mask = np.ones(len(values), bool)
    mask[np.unique(values, return_index=True)[1]] = False
    return mask


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the values found in ``value_set``, using a hash table lookup."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def is_in_row_list(
    hashes: np.ndarray, row_indices: np.ndarray, lists: pa.Array
) -> np.ndarray:
    """Return a mask of the hashes found in their own row's list. Null lists are treated as empty."""
    items, item_rows = flatten_lists(lists)
    return is_in(
        salt_hashes_by_row(hashes, row_indices),
        salt_hashes_by_row(items.to_numpy().view(np.uint64), item_rows),
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column, returning its items and their parent row indices."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and per-row lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
