"""Inner-product search with randomly rotated one-bit codes (Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated and quantized to its sign bits. With two
scalars per vector, this code gives an unbiased estimate of any inner product and an error bound. Only
vectors whose upper bound reaches the current top-k threshold are scored exactly.

The index is searched in rounds of random blocks, each several times larger than all previous rounds
combined. A query uses its current k-th best score as the threshold for the next round, which prunes most
candidates. The number of rows reranked and shuffled per query therefore grows logarithmically with the
index size rather than linearly with the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.llm.staging import stage_for_shuffle_join, stage
from spokeline.llm.texts import TextBuffer, to_binary_array, flatten_lists, map_blocks

MAX_DIMENSIONS = 4096
_BLOCK_VALUES = 1 << 21
_QUERY_BATCH_SIZE = 128
_ROUND_GROWTH_FACTOR = 8


class QuantizedIndex(NamedTuple):
    """A materialized table of ``vec_id``, ``embedding``, ``code`` and the code's correction factors.

    ``space`` broadcasts the centroid and the rotation matrix, which has at most ``MAX_DIMENSIONS`` rows.
    """

    table: DataFrame
    space: Broadcast
    n_vectors: int


def build_index(
    vectors: DataFrame, *, min_bits: int = 256, seed: int = 0
) -> QuantizedIndex:
    """Quantize all valid rows of ``vec_id`` and ``embedding`` relative to their centroid.

    A row is dropped if its id is null, or its vector is null, empty, all zeros or has a null or non-finite
    component. Duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded.

    Args:
        min_bits: Minimum code length. Vectors with fewer dimensions are projected up to this many, which
            tightens the error bounds.
    """
    valid_df = _filter_valid_vectors(vectors)
    axis_sums = (
        valid_df.selectExpr("posexplode(embedding) AS (axis, value)")
        .groupBy("axis")
        .agg(*exprs("sum(value) AS total", "count(*) AS n"))
        .take(MAX_DIMENSIONS + 1)
    )
    if len(axis_sums) > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have {MAX_DIMENSIONS} dimensions at most")
    n_vectors = max((row.n for row in axis_sums), default=0)
    centroid = np.array([row.total / n_vectors for row in sorted(axis_sums)] or [0.0])
    n_bits = -(-max(len(centroid), min_bits) // 64) * 64
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, len(centroid)))
    )[0].T
    space = vectors.sparkSession.sparkContext.broadcast(
        (centroid, rotation.astype(np.float32))
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        centroid, rotation = space.value
        residuals = _to_matrix(batch["embedding"], len(centroid)) - centroid
        directions, norms = _normalize_and_rotate(residuals, rotation)
        alignment = np.where(
            norms > 0, np.abs(directions).sum(axis=1) / np.sqrt(n_bits), 1
        )
        codes = to_binary_array(
            np.packbits(directions > 0).ravel(), np.full(len(batch), n_bits // 8)
        )
        scale = norms / (alignment * np.sqrt(n_bits))
        error = (
            norms * np.sqrt(np.maximum(1 - alignment**2, 0) / (n_bits - 1)) / alignment
        )
        return [*batch.columns, codes, scale, error, residuals @ centroid]

    schema = f"{valid_df.schema.toDDL()}, code binary, scale double, error double, along_centroid double"
    return QuantizedIndex(
        stage(map_blocks(valid_df, encode_batch, schema, "embedding")), space, n_vectors
    )


def search(
    index: QuantizedIndex,
    queries: DataFrame,
    k: int,
    *,
    confidence: float = 3.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Queries are validated and deduplicated as in :func:`build_index`. The row with a query's own id is
    excluded, ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all. Each
    task compares one query block with one index block, so identical vectors do not cause skew.

    Args:
        confidence: The error bound in standard deviations. At 3, about one in a thousand borderline
            neighbours is missed.
        block_rows: Number of vectors per block. Defaults to about two million bits of codes per block.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    block_rows = block_rows or _BLOCK_VALUES // index.space.value[1].shape[1]
    queries = stage(_filter_valid_vectors(queries))
    n_query_blocks = queries.count() // block_rows + 1
    n_index_blocks = index.n_vectors // block_rows + 1
    queries = queries.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {n_query_blocks})) AS query_block"
    )
    index_df = index.table.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {n_index_blocks})) AS index_block"
    )

    def search_round(asked: DataFrame, first_block: int, last_block: int) -> DataFrame:
        asked = asked.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS index_block"
        )
        round_df = index_df.filter(
            f"index_block BETWEEN {first_block} AND {last_block}"
        )
        round_df = round_df.selectExpr(
            "*", f"explode(sequence(0, {n_query_blocks - 1})) AS query_block"
        )
        return _compare_blocks(asked, round_df, index.space, k, confidence)

    top_k = _select_top_k(
        search_round(
            queries.selectExpr("*", "double(NULL) AS floor", "0L AS floor_id"), 0, 0
        ),
        k,
    )
    next_block = 1
    while next_block < n_index_blocks:
        top_k = stage_for_shuffle_join(top_k)
        thresholds = (
            top_k.filter(f"rank = {k}")
            .select("query_id", "score", "vec_id")
            .toDF("vec_id", "floor", "floor_id")
        )
        candidates = search_round(
            queries.join(thresholds, "vec_id", "left"),
            next_block,
            min(next_block * _ROUND_GROWTH_FACTOR, n_index_blocks) - 1,
        )
        top_k = _select_top_k(candidates.unionByName(top_k.drop("rank")), k)
        next_block *= _ROUND_GROWTH_FACTOR
    return top_k


def _compare_blocks(
    asked: DataFrame, coded: DataFrame, space: Broadcast, k: int, confidence: float
) -> DataFrame:
    """For each query and index block, return up to ``k`` vectors that beat the query's threshold (``floor``)."""

    def compare(asked: pa.Table, coded: pa.Table) -> pa.Table:
        results = list(
            _find_nearest_in_block(asked, coded, *space.value, k, confidence)
        )
        fields = [
            ("query_id", pa.int64()),
            ("ids", pa.list_(pa.int64())),
            ("scores", pa.list_(pa.float64())),
        ]
        return pa.table(list(zip(*results)) or [[], [], []], schema=pa.schema(fields))

    return (
        asked.groupBy("query_block", "index_block")
        .cogroup(coded.groupBy("query_block", "index_block"))
        .applyInArrow(
            compare, "query_id bigint, ids array<bigint>, scores array<double>"
        )
        .selectExpr("query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def estimate_inner_products(
    queries: np.ndarray, coded: pa.Table, centroid: np.ndarray, rotation: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's estimated inner products with the quantized vectors, and their standard errors."""
    packed = TextBuffer(coded["code"].combine_chunks()).bytes
    signs = (
        np.unpackbits(packed).reshape(len(coded), rotation.shape[1]).astype(np.float32)
        * 2
        - 1
    )
    scale, error, along_centroid = (
        coded[name].to_numpy() for name in ("scale", "error", "along_centroid")
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        directions, norms = _normalize_and_rotate(batch - centroid, rotation)
        for centroid_score, norm, code_scores in zip(
            batch @ centroid, norms, directions @ signs.T
        ):
            yield centroid_score + along_centroid + norm * scale * code_scores, norm * error


def _find_nearest_in_block(
    asked: pa.Table,
    coded: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    ids = coded["vec_id"].to_numpy()
    vectors = _to_matrix(coded["embedding"].combine_chunks(), len(centroid))
    queries = _to_matrix(asked["embedding"].combine_chunks(), len(centroid))
    thresholds = zip(
        asked["floor"].fill_null(-np.inf).to_pylist(),
        asked["floor_id"].fill_null(0).to_pylist(),
    )
    estimates = estimate_inner_products(queries, coded, centroid, rotation)
    for query_id, query, (threshold, threshold_id), (estimate, error) in zip(
        asked["vec_id"].to_pylist(), queries, thresholds, estimates
    ):
        upper_bounds = estimate + confidence * error
        candidates = np.flatnonzero(
            _may_reach_score(upper_bounds, threshold) & (ids != query_id)
        )
        if len(candidates) > k:
            approx_top_k = candidates[np.argpartition(estimate[candidates], -k)[-k:]]
            upper_bounds[approx_top_k] = np.inf
            candidates = candidates[
                _may_reach_score(
                    upper_bounds[candidates], (vectors[approx_top_k] @ query).min()
                )
            ]
        # Sum from left to right so that identical vectors get identical scores in any block.
        scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        top_ids = ids[candidates[top_k]]
        scores = scores[top_k]
        beats_threshold = (scores > threshold) | (
            (scores == threshold) & (top_ids < threshold_id)
        )
        if beats_threshold.any():
            yield query_id, top_ids[beats_threshold], scores[beats_threshold]


def _may_reach_score(upper_bounds: np.ndarray, score: float) -> np.ndarray:
    """Return a mask of the upper bounds that are at least ``score``, within floating-point tolerance."""
    return upper_bounds >= score - 1e-9 * abs(score)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    return (
        vectors.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value != 0)"
        )
        .groupBy(*exprs("CAST(vec_id AS bigint) AS vec_id"))
        .agg(*exprs("min(embedding) AS embedding"))
    )


def _to_matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one vector per row.

    Components beyond the index's dimensions are truncated, since they would only be multiplied by zero.
    """
    values, row = flatten_lists(column)
    axis = np.arange(len(row)) - np.searchsorted(row, np.arange(len(column)))[row]
    in_bounds = axis < dimensions
    matrix = np.zeros((len(column), dimensions))
    matrix[row[in_bounds], axis[in_bounds]] = values.to_numpy()[in_bounds]
    return matrix


def _normalize_and_rotate(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotated unit vectors and the original L2 norms."""
    norms = np.linalg.norm(residuals, axis=1)
    return (residuals / np.where(norms > 0, norms, 1)[:, None]).astype(
        np.float32
    ) @ rotation, norms
