"""Exact substring deduplication using a distributed suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* identifies its minimizer, the short
seed with the smallest hash, so identical windows have the same anchor regardless of position. Adjacent windows
with the same anchor form a *tile* shorter than twice ``min_bytes``. As a result:

1. A tile whose anchor occurs only once contains no repeat, so its bytes are never shuffled.
2. Tiles are partitioned by anchor, so one task's suffix array contains every occurrence of their windows.
   Tiles of a rare anchor are shuffled with their locations, so the task can locate each repeat directly.
3. Identical tiles of a frequent anchor are pre-aggregated before the shuffle, so a passage costs that task
   the same whether it occurs in two documents or a billion. If an anchor still has too many distinct tiles,
   they are split again using longer seeds until, in the worst case, each window is its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.llm import suffix_array
from spokeline.llm.staging import (
    select_id_and_text,
    stage_lookup,
    stage_for_shuffle_join,
    stage,
)
from spokeline.llm.texts import (
    Slices,
    TextBuffer,
    to_binary_array,
    to_list_array,
    iter_blocks,
    coverage_mask,
    hash_slices,
    salt_hashes_by_row,
    flatten_lists,
    is_in_row_list,
    map_blocks,
    map_partitions,
    lengths_to_offsets,
    expand_ranges,
    find_run_bounds,
    align_batches_to_groups,
)

MIN_BYTES = 100
MAX_TILES_PER_ANCHOR = 1024
_SHORT_BLOCK_BYTES = 1 << 16
_LONG_BLOCK_BYTES = 1 << 23
_MIN_ANCHOR_BUCKETS = 4096
_SPAN_START_UNIT = 1 << 32
_LOCATION_TYPE = "struct<doc_id: bigint, text_hash: bigint, start: int>"
# A 64-bit id would risk collisions given the number of tiles in a large corpus.
_TILE_ID_EXPR = "unhex(md5(tile)) AS tile_id"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    max_tiles_per_anchor: int = MAX_TILES_PER_ANCHOR,
) -> DataFrame:
    """Remove all but the first occurrence of each repeated substring of at least ``min_bytes`` UTF-8 bytes.

    A byte is removed if it falls in a window of ``min_bytes`` that also occurs earlier, either under a smaller
    ``doc_id`` or at an earlier position in the same text. Occurrences may overlap, never cross text boundaries
    and are evaluated on the original input.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges as ``start`` and
    ``stop``, and the ``kept`` bytes, which may end inside a multi-byte character. Null text is treated as
    empty. Rows with the same id and text count as one document and get identical results; different texts
    with the same id are ordered by hash. Rows with a null id are excluded from matching and keep their text.
    """
    # Pack each span into an integer, since collect_set is much cheaper on numbers than on structs.
    spans = (
        _find_repeat_occurrences(docs, min_bytes, max_tiles_per_anchor, nested=False)
        .filter("(doc_id, text_hash, start) > group_first")
        .selectExpr(
            "doc_id", "text_hash", f"start * {_SPAN_START_UNIT} + length AS span"
        )
        .repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash")
        .agg(*exprs("collect_set(span) AS spans"))
    )
    joined = _with_text_hash(docs).join(
        stage_for_shuffle_join(spans), ["doc_id", "text_hash"], "left"
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, stop: int>>, kept binary"
    return map_blocks(joined, _remove_spans, schema)


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    max_tiles_per_anchor: int = MAX_TILES_PER_ANCHOR,
) -> DataFrame:
    """Find maximal repeats, with no upper limit on length, and return one row per occurrence.

    The columns are ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``. No group can be
    extended by a byte without losing an occurrence, and every repeated window belongs to a group with exactly
    the same occurrences. A repeat may be omitted only if each of its windows also occurs elsewhere; the number
    of such repeats is quadratic in the number of near-duplicates. Nulls and duplicate ids are handled as in
    :func:`remove_repeats`.
    """
    occurrences = stage(
        _find_repeat_occurrences(
            docs, min_bytes, max_tiles_per_anchor, nested=True
        ).distinct()
    )
    # Fragments of a repeat in consecutive tiles have the same occurrences, up to a constant offset.
    fingerprint_expr = (
        "bit_xor(xxhash64(doc_id, text_hash, start - group_first.start)) AS copies"
    )
    window_prefix = "PARTITION BY copies ORDER BY group_first.start, length DESC ROWS BETWEEN UNBOUNDED PRECEDING"
    prev_stop_expr = (
        f"max(group_first.start + length) OVER ({window_prefix} AND 1 PRECEDING)"
    )
    groups = (
        occurrences.groupBy("group_first", "length")
        .agg(*exprs(fingerprint_expr, "count(*) AS n_occurrences"))
        .filter("n_occurrences > 1")
        .selectExpr(
            "*",
            f"coalesce(group_first.start + {min_bytes - 1} > {prev_stop_expr}, true) AS opens",
        )
        .selectExpr(
            "*", f"count_if(opens) OVER ({window_prefix} AND CURRENT ROW) AS stretch"
        )
        .selectExpr(
            "*",
            "max(group_first.start + length) OVER (PARTITION BY copies, stretch) AS stop",
        )
        .filter("opens")
    )
    fragments = occurrences.join(
        stage_for_shuffle_join(groups), ["group_first", "length"]
    ).selectExpr(
        "xxhash64(group_first, stop, copies) AS piece",
        "copies",
        "n_occurrences",
        "doc_id",
        "text_hash",
        "start - group_first.start AS shift",
        "start",
        "stop - group_first.start AS length",
    )
    return (
        _extend_repeats(stage(fragments), _with_text_hash(docs), reach=4 * min_bytes)
        .selectExpr(
            "xxhash64(copies, start - shift, length) AS group_id",
            "* EXCEPT (piece, copies, shift)",
        )
        .distinct()
        .select("group_id", "length", "n_occurrences", "doc_id", "start")
    )


def _extend_repeats(fragments: DataFrame, docs: DataFrame, reach: int) -> DataFrame:
    """Extend repeat fragments past tile boundaries, in growing steps, while all their occurrences match.

    The common prefix of all contexts equals that of their min and max, which allows partial aggregation.
    """

    def build_lcp_expr(side: str) -> str:
        matches_expr = f"zip_with(split(min({side}), ''), split(max({side}), ''), (a, b) -> a <=> b AND a != '')"
        return f"int(array_position(array_append({matches_expr}, false), false) - 1) AS {side}"

    ranges = fragments.groupBy("doc_id", "text_hash").agg(
        *exprs("collect_list(struct(piece, start, length)) AS wanted")
    )
    left_context_expr = (
        f"substring(data, greatest(start - {reach}, 0) + 1, least(start, {reach}))"
    )
    extensions = (
        docs.join(stage_for_shuffle_join(ranges), ["doc_id", "text_hash"])
        .selectExpr("binary(text) AS data", "inline(wanted)")
        .selectExpr(
            "piece",
            f"reverse(decode({left_context_expr}, 'ISO-8859-1')) AS before",
            f"decode(substring(data, start + length + 1, {reach}), 'ISO-8859-1') AS after",
        )
        .groupBy("piece")
        .agg(*exprs(build_lcp_expr("before"), build_lcp_expr("after")))
    )
    extended = fragments.join(stage_for_shuffle_join(extensions), "piece").selectExpr(
        "* EXCEPT (start, length, before, after)",
        "start - before AS start",
        "before + length + after AS length",
        f"{reach} IN (before, after) AS goes_on",
    )
    finished, pending = (
        extended.filter(f"goes_on = {may_extend}").drop("goes_on")
        for may_extend in (False, True)
    )
    return (
        finished
        if pending.isEmpty()
        else finished.unionByName(_extend_repeats(stage(pending), docs, 8 * reach))
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).selectExpr("*", "xxhash64(text) AS text_hash")


def _find_repeat_occurrences(
    docs: DataFrame, min_bytes: int, max_tiles: int, *, nested: bool
) -> DataFrame:
    """Return the ``start`` and ``length`` of tile-level maximal repeats in each text, with their first locations.

    If ``nested`` is false, return only enough repeats to cover the same bytes as all non-first occurrences.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte")
    seed_bytes = max(min(min_bytes, 8), min_bytes * 8 // 25)
    locations = _find_shared_tiles(
        _with_text_hash(docs).filter("doc_id IS NOT NULL"), min_bytes, seed_bytes
    )
    hot_keys = stage_lookup(
        locations.groupBy("anchor")
        .agg(*exprs("sum(size(starts)) AS n"))
        .filter(f"n > {max_tiles}")
    )
    rare_tiles = (
        locations.join(hot_keys, "anchor", "left_anti")
        .selectExpr("*", "explode(starts) AS start", "binary(NULL) AS tile_id")
        .selectExpr(
            "anchor",
            "tile",
            "tile_id",
            "1L AS copies",
            "struct(doc_id, text_hash, start) AS first",
        )
    )
    repeat_cols = ["offset", "length", "group_first"]
    occurrences = _scan_maximal_repeats(rare_tiles, min_bytes, nested).select(
        "first.*", *repeat_cols
    )
    if not hot_keys.isEmpty():
        locations = stage(locations.join(hot_keys, "anchor", "left_semi"))
        first_location_expr = (
            "struct(doc_id, text_hash, array_min(starts) AS start) AS first"
        )
        tiles = locations.selectExpr(
            "anchor", "tile", "size(starts) AS copies", first_location_expr
        )
        tile_repeats = _members(tiles, min_bytes, seed_bytes, max_tiles, nested)
        if not nested:
            occurrences = occurrences.union(
                tile_repeats.select("first.*", *repeat_cols)
            )
            # The repeats of a duplicated tile cover the entire tile, so they can be collapsed into one row.
            tile_aggs = exprs(
                "min(offset) AS offset",
                "max(offset + length) AS length",
                "min(first) AS group_first",
            )
            tile_repeats = (
                tile_repeats.filter("copies > 1").groupBy("tile_id").agg(*tile_aggs)
            )
        occurrences = occurrences.union(
            locations.selectExpr(_TILE_ID_EXPR, "doc_id", "text_hash", "starts")
            .join(
                stage_for_shuffle_join(tile_repeats.select("tile_id", *repeat_cols)),
                "tile_id",
            )
            .selectExpr("doc_id", "text_hash", "explode(starts) AS start", *repeat_cols)
        )
    return occurrences.selectExpr(
        "group_first", "length", "doc_id", "text_hash", "start + offset AS start"
    )


def _members(
    tiles: DataFrame, min_bytes: int, seed_bytes: int, max_tiles: int, nested: bool
) -> DataFrame:
    """Deduplicate tiles and run :func:`_scan_maximal_repeats`, recursively splitting tiles of skewed anchors."""
    tiles = stage(
        tiles.groupBy("anchor", "tile").agg(
            *exprs("sum(copies) AS copies", "min(first) AS first")
        )
    )
    hot_keys = stage_lookup(
        tiles.groupBy("anchor").count().filter(f"count > {max_tiles}")
    )
    tiles = tiles.selectExpr("*", _TILE_ID_EXPR)
    if seed_bytes == min_bytes or hot_keys.isEmpty():
        return stage(_scan_maximal_repeats(tiles, min_bytes, nested))
    tile_repeats = stage(
        _scan_maximal_repeats(
            tiles.join(hot_keys, "anchor", "left_anti"), min_bytes, nested
        )
    )
    next_seed_bytes = min(2 * seed_bytes, min_bytes)

    def split_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in iter_blocks(batches, "tile", _SHORT_BLOCK_BYTES):
            texts = TextBuffer(block["tile"])
            (start, stop, row), anchor = _split_into_tiles(
                texts, min_bytes, next_seed_bytes
            )
            content = to_binary_array(
                texts.bytes[expand_ranges(start, stop - start)], stop - start
            )
            parents = block.select(["tile_id", "copies", "first"]).take(row)
            yield [
                *parents.columns,
                start - texts.offsets[row],
                anchor.view(np.int64),
                content,
            ]

    schema = f"whole_id binary, copies bigint, first {_LOCATION_TYPE}, shift int, anchor bigint, tile binary"
    subtiles = stage_for_shuffle_join(
        map_partitions(tiles.join(hot_keys, "anchor", "left_semi"), split_tiles, schema)
    )
    first_location_expr = (
        "struct(first.doc_id, first.text_hash, first.start + shift AS start) AS first"
    )
    next_tiles = subtiles.selectExpr("anchor", "tile", "copies", first_location_expr)
    subtile_repeats = _members(
        next_tiles, min_bytes, next_seed_bytes, max_tiles, nested
    )
    return tile_repeats.union(
        subtiles.selectExpr(_TILE_ID_EXPR, "whole_id", "copies", "first", "shift")
        .join(
            stage_for_shuffle_join(subtile_repeats.drop("copies", "first")), "tile_id"
        )
        .selectExpr(
            "whole_id", "copies", "first", "shift + offset", "length", "group_first"
        )
    )


def _find_shared_tiles(docs: DataFrame, min_bytes: int, seed_bytes: int) -> DataFrame:
    """Return each text's distinct tiles with their ``starts``, excluding tiles whose anchor occurs only once."""

    def extract_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in iter_blocks(batches, size=_SHORT_BLOCK_BYTES):
            texts = TextBuffer(block["text"])
            tiles, anchor = _split_into_tiles(texts, min_bytes, seed_bytes)
            shared_idx = np.flatnonzero(
                is_in_row_list(anchor, tiles.row, block["anchors"])
            )
            for chunk_start in range(0, len(shared_idx), _SHORT_BLOCK_BYTES // 8):
                chunk = shared_idx[chunk_start : chunk_start + _SHORT_BLOCK_BYTES // 8]
                start = tiles.start[chunk]
                length = (tiles.stop - tiles.start)[chunk]
                row = tiles.row[chunk]
                content = to_binary_array(
                    texts.bytes[expand_ranges(start, length)], length
                )
                key = row * len(chunk) + content.dictionary_encode().indices.to_numpy()
                order = np.argsort(key)
                bounds = find_run_bounds(key[order])
                starts = to_list_array(
                    (start - texts.offsets[row])[order], np.diff(bounds)
                )
                distinct_idx = order[bounds[:-1]]
                doc_keys = block.select(["doc_id", "text_hash"]).take(row[distinct_idx])
                yield [
                    *doc_keys.columns,
                    anchor[chunk][distinct_idx].view(np.int64),
                    content.take(distinct_idx),
                    starts,
                ]

    # A text's anchors are spread across many tasks, so map-side aggregation would barely reduce the shuffle.
    grouped_by_doc = (
        _find_shared_anchors(docs, min_bytes, seed_bytes)
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    doc_anchors = stage_for_shuffle_join(
        grouped_by_doc.agg(*exprs("collect_set(anchor) AS anchors"))
    )
    schema = (
        "doc_id bigint, text_hash bigint, anchor bigint, tile binary, starts array<int>"
    )
    return stage(
        map_partitions(docs.join(doc_anchors, "doc_id"), extract_tiles, schema)
    )


def _find_shared_anchors(docs: DataFrame, min_bytes: int, seed_bytes: int) -> DataFrame:
    """Return each ``anchor`` shared by multiple tiles, with the ``doc_id`` of every text that contains it.

    There are too many anchors to shuffle as individual rows, so each block of texts emits one list per bucket.
    An anchor repeated within a block is flagged as ``known`` to be shared. To avoid skew, only one of its
    occurrences goes to the anchor's hash bucket and the rest are distributed round-robin, so even the most
    frequent anchor is routed to its hash bucket only once per block.
    """
    n_buckets = max(
        _MIN_ANCHOR_BUCKETS,
        4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def extract_anchors(
        block: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tiles, anchor = _split_into_tiles(
            TextBuffer(block["text"]), min_bytes, seed_bytes
        )
        bounds = find_run_bounds(salt_hashes_by_row(anchor, tiles.row))
        run_starts = bounds[:-1]
        return (
            anchor[run_starts].view(np.int64),
            block["doc_id"].to_numpy()[tiles.row[run_starts]],
            np.diff(bounds) > 1,
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in iter_blocks(batches, size=_LONG_BLOCK_BYTES):
            chunks = map(extract_anchors, iter_blocks([block], size=_SHORT_BLOCK_BYTES))
            anchor, doc_id, is_shared = map(np.concatenate, zip(*chunks))
            distinct_idx, is_repeat = _find_distinct_and_repeated(anchor)
            bucket = np.arange(len(anchor)) % n_buckets
            bucket[distinct_idx] = anchor[distinct_idx] % n_buckets
            order = np.argsort(bucket)
            bounds = find_run_bounds(bucket[order])
            lists = (
                to_list_array(values[order], np.diff(bounds))
                for values in (anchor, doc_id, is_shared | is_repeat)
            )
            yield [bucket[order[bounds[:-1]]], *lists]

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in align_batches_to_groups(
            iter_blocks(batches, "anchor", _SHORT_BLOCK_BYTES), "bucket"
        ):
            anchor, doc_id, known = (
                np.asarray(block[name].flatten())
                for name in ("anchor", "doc_id", "known")
            )
            is_shared = known | _find_distinct_and_repeated(anchor)[1]
            yield [anchor[is_shared], doc_id[is_shared]]

    schema = "bucket bigint, anchor array<bigint>, doc_id array<bigint>, known array<boolean>"
    bucketed = map_partitions(
        docs.select("doc_id", "text"), assign_buckets, schema
    ).repartition("bucket")
    return map_partitions(
        bucketed.sortWithinPartitions("bucket"),
        filter_shared,
        "anchor bigint, doc_id bigint",
    )


def _find_distinct_and_repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value and a mask of the values that occur more than once."""
    order = np.argsort(values)
    bounds = find_run_bounds(values[order])
    distinct_idx = order[bounds[:-1]]
    is_repeat = np.ones(len(values), bool)
    is_repeat[distinct_idx] = np.diff(bounds) > 1
    return distinct_idx, is_repeat


def _split_into_tiles(
    texts: TextBuffer, min_bytes: int, seed_bytes: int
) -> tuple[Slices, np.ndarray]:
    """Split texts into tiles and return each with its anchor, a 64-bit hash of its windows' minimizer seed."""
    seed_pos = _sliding_window_argmin(
        suffix_array.window_hashes(texts.bytes, seed_bytes), min_bytes - seed_bytes + 1
    )
    is_boundary = np.ones(len(seed_pos) + 1, bool)
    is_boundary[1:-1] = seed_pos[1:] != seed_pos[:-1]
    is_boundary[np.minimum(texts.offsets, len(seed_pos))] = True
    bounds = np.flatnonzero(is_boundary)
    start = bounds[:-1]
    row = texts.rows_at(start)
    stop = np.minimum(bounds[1:] + min_bytes - 1, texts.offsets[row + 1])
    valid = stop - start >= min_bytes
    seed_pos = seed_pos[start[valid]].astype(np.int64)
    return Slices(start[valid], stop[valid], row[valid]), hash_slices(
        texts.bytes, seed_pos, seed_pos + seed_bytes
    )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing only the high bits.

    The low bits store the offset from the window start, so a plain minimum also yields the position.
    """
    offset_mask = np.uint32((1 << (width - 1).bit_length()) - 1)
    minima = hashes & ~offset_mask
    buffer = np.empty_like(hashes)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        left = minima[:-step]
        right = np.add(minima[step:], np.uint32(step), out=buffer[: len(left)])
        minima, buffer, covered = (
            np.minimum(left, right, out=right),
            minima,
            covered + step,
        )
    minima &= offset_mask
    minima += np.arange(len(minima), dtype=np.uint32)
    return minima


def _scan_maximal_repeats(
    tiles_df: DataFrame, min_bytes: int, nested: bool
) -> DataFrame:
    """Return a row for each maximal repeat in each input row, with the repeat's earliest location overall.

    Identical tiles are added to the suffix array once. If ``nested`` is false, a repeat shorter than its tile is
    emitted only for the tile's earliest row, and only if it occurred earlier and is not inside another such repeat.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in align_batches_to_groups(iter_blocks(batches, "tile"), "anchor"):
            encoded = block["tile"].dictionary_encode()
            tiles = TextBuffer(encoded.dictionary)
            row_to_tile = encoded.indices.to_numpy()
            location_fields = [field.to_numpy() for field in block["first"].flatten()]
            rows = np.lexsort((*reversed(location_fields), row_to_tile))
            bounds = find_run_bounds(row_to_tile[rows])
            counts = np.add.reduceat(block["copies"].to_numpy()[rows], bounds[:-1])
            array = suffix_array.build_suffix_array(tiles, counts, min_bytes)
            repeats = list(suffix_array.iter_maximal_repeats(array, counts, min_bytes))
            if not repeats:
                continue
            length, low, high = np.array(repeats).T
            doc_id, text_hash, start = (
                field[rows[bounds[array.string]]] for field in location_fields
            )
            start = start + array.offset
            by_location = np.lexsort((start, text_hash, doc_id))
            rank = expand_ranges(low, high - low)
            sizes = high - low
            earliest = by_location[
                np.minimum.reduceat(
                    np.argsort(by_location)[rank], lengths_to_offsets(sizes)[:-1]
                )
            ]
            locations = pa.StructArray.from_arrays(
                [doc_id, text_hash, start], ["doc_id", "text_hash", "start"]
            )
            tile_idx = array.string[rank]
            length = np.repeat(length, sizes)
            earliest = np.repeat(earliest, sizes)
            offset = array.offset[rank]
            n_rows = np.diff(bounds)[tile_idx]
            if not nested:
                is_outermost = _outermost_range_mask(
                    tiles.offsets[tile_idx] + offset,
                    np.where(rank == earliest, 0, length),
                )
                n_rows = np.where(
                    length == np.diff(tiles.offsets)[tile_idx], n_rows, is_outermost
                )
            yield [
                *block.select(["tile_id", "copies", "first"])
                .take(rows[expand_ranges(bounds[tile_idx], n_rows)])
                .columns,
                np.repeat(offset, n_rows),
                np.repeat(length, n_rows),
                locations.take(np.repeat(earliest, n_rows)),
            ]

    schema = f"tile_id binary, copies bigint, first {_LOCATION_TYPE}, offset int, length int, group_first {_LOCATION_TYPE}"
    return map_partitions(
        tiles_df.repartition("anchor").sortWithinPartitions("anchor"),
        scan_partition,
        schema,
    )


def _outermost_range_mask(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Return a mask of the non-empty ranges that are not contained in another range."""
    order = np.lexsort((-length, start))
    extends_coverage = np.empty(len(order), bool)
    extends_coverage[order] = (
        np.diff(np.maximum.accumulate((start + length)[order]), prepend=0) > 0
    )
    return extends_coverage & (length > 0)


def _remove_spans(block: pa.RecordBatch) -> list:
    texts = TextBuffer(block["text"])
    spans, row = flatten_lists(block["spans"])
    start, length = np.divmod(spans.to_numpy(), _SPAN_START_UNIT)
    start += texts.offsets[row]
    removal_mask = coverage_mask(start, start + length, len(texts.bytes))
    runs = texts.runs(removal_mask)
    n_bytes = np.diff(texts.offsets)
    text_offset = texts.offsets[runs.row]
    ranges = pa.StructArray.from_arrays(
        [runs.start - text_offset, runs.stop - text_offset], ["start", "stop"]
    )
    remaining = to_binary_array(
        texts.bytes[~removal_mask], n_bytes - texts.count(removal_mask)
    )
    return [
        block["doc_id"],
        n_bytes,
        to_list_array(ranges, texts.per_row(runs.row)),
        remaining,
    ]
