"""Per-language n-gram models with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Tokens are UTF-8 bytes, so no tokenizer is needed and scripts without spaces are supported. This also
bounds group sizes during estimation: a context has at most 256 continuations, however frequent it is.

Each n-gram is packed into an integer with the predicted byte highest. With ``share`` as its discounted count
and ``backoff`` as the discounted mass of its context, both normalized by the context's total count,

    p(byte | context) = share + backoff * p(byte | context without its oldest byte)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.llm.staging import (
    broadcast_limit,
    stage_lookup,
    stage_for_shuffle_join,
    stage,
)
from spokeline.llm.texts import (
    TextBuffer,
    iter_blocks,
    read_uint64_windows,
    map_blocks,
    map_partitions,
    lengths_to_offsets,
    mix64,
)

MAX_ORDER = 7
# Start-of-text padding and end-of-text marker. Neither byte occurs in valid UTF-8.
_BEFORE_TEXT, _END_OF_TEXT = b"\xff", b"\xfe"
_UNIFORM_PROBABILITY = 1 / 256
_ENTRY_BYTES = 12
_COMBINER_MAX_NGRAMS = 1 << 20


class LanguageModel(NamedTuple):
    """A materialized table of ``language``, ``n``, ``gram``, ``share``, ``context``, ``backoff`` and ``usage``.

    ``language`` is the hash of the language name, and ``usage`` is the n-gram's occurrence count. Each context's
    ``backoff`` is stored only in its highest-usage row, so filtering by a minimum usage keeps everything needed
    to compute the probabilities of the remaining n-grams.
    """

    table: DataFrame
    order: int


class DerivedColumns(NamedTuple):
    """Extra columns to ``derive`` from the texts during scoring, which avoids a second Python worker."""

    derive: Callable[[pa.Array], Sequence]
    returns: str


def train(
    docs: DataFrame, order: int = 5, *, scores_itself: bool = False
) -> LanguageModel:
    """Count all n-grams in ``text`` for each ``lang`` and estimate the model.

    Texts can be strings or binary with all bytes below 254. A null ``lang`` is treated as a separate language and
    a null text as empty. If there is too little data to estimate an order's discounts, they default to 0.5, 1 and 1.5.

    Args:
        scores_itself: Whether the model will score its own training data. If so, singleton n-grams are fully
            discounted; otherwise the model would memorize noise and rate it as the most predictable text.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {MAX_ORDER}")
    counts = stage(_compute_adjusted_counts(_count_ngrams(docs, order), order))
    context_window = "OVER (PARTITION BY language, n, context)"
    table = (
        counts.join(stage_lookup(_estimate_discounts(counts)), ["language", "n"])
        .selectExpr(
            "*",
            "gram & (shiftleft(1L, 8 * (n - 1)) - 1) AS context",
            f"IF({scores_itself} AND usage = 1, 1, CASE count WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END) AS discount",
        )
        .selectExpr(
            "language",
            "n",
            "gram",
            f"float((count - discount) / sum(count) {context_window}) AS share",
            "context",
            f"""IF(gram = (max(struct(usage, gram)) {context_window}).gram,
                   float(sum(discount) {context_window} / sum(count) {context_window}), NULL) AS backoff""",
            "usage",
        )
    )
    return LanguageModel(stage(table), order)


def score(
    docs: DataFrame, model: LanguageModel, extra_columns: DerivedColumns | None = None
) -> DataFrame:
    """Replace each row's ``text`` with ``bits_per_byte``, the base-2 logarithm of its perplexity.

    The end-of-text marker counts as one byte, and unknown languages score eight bits per byte. The most frequent
    n-grams are broadcast as sorted hash arrays, up to the broadcast limit. The rest are looked up with a join,
    which gives the same result. Texts and frequent n-grams are never shuffled.
    """
    spark = docs.sparkSession
    order = model.order
    passthrough_schema = docs.drop("text").schema
    usage_cutoff = _find_broadcast_usage_cutoff(model)
    lookup_arrays = spark.sparkContext.broadcast(
        _build_lookup_arrays(model.table.filter(f"usage > {usage_cutoff}"))
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        lookup = _NgramLookup(*lookup_arrays.value)
        bits = np.empty(len(batch))
        n_bytes = np.empty(len(batch))
        rare_ngrams = [None] * len(batch)
        for language, rows, ngrams, lengths in _iter_ngrams_by_language(batch, order):
            distinct = ngrams.dictionary.to_numpy()
            indices = ngrams.indices.to_numpy()
            starts = lengths_to_offsets(lengths)[:-1]
            ngram_bits = -np.log2(lookup.probability(language, distinct, order))
            if usage_cutoff:
                is_rare = (
                    lookup.search(_hash_entry_key(language, order, distinct), 0.0) == 0
                )
                ngram_bits[is_rare] = 0
                for row, ngram_indices in zip(rows, np.split(indices, starts[1:])):
                    rare_ngrams[row] = distinct[
                        ngram_indices[is_rare[ngram_indices]]
                    ].view(np.int64)
            bits[rows], n_bytes[rows] = (
                np.add.reduceat(ngram_bits[indices], starts),
                lengths,
            )
        derived = extra_columns.derive(batch["text"]) if extra_columns else []
        return [
            *batch.select(passthrough_schema.names).columns,
            *derived,
            bits,
            n_bytes,
            rare_ngrams,
        ]

    ddl_parts = [
        passthrough_schema.toDDL(),
        extra_columns and extra_columns.returns,
        "bits double, n_bytes double, rare array<bigint>",
    ]
    scored = map_blocks(
        docs.selectExpr("*", "xxhash64(lang) AS language"),
        score_batch,
        ", ".join(filter(None, ddl_parts)),
    )
    if usage_cutoff:
        scored = _add_rare_bits(scored, model)
    return scored.selectExpr(
        "* EXCEPT (bits, n_bytes, rare)", "bits / n_bytes AS bits_per_byte"
    )


def _iter_ngrams_by_language(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[int, np.ndarray, pa.DictionaryArray, np.ndarray]]:
    """Yield each language in the batch with its row indices, n-grams (one per byte) and n-gram count per row."""
    languages = batch["language"].to_numpy()
    texts = batch["text"].cast(pa.binary()).fill_null(b"")
    padded = pc.binary_join_element_wise(
        _BEFORE_TEXT * (order - 1), texts, _END_OF_TEXT, b""
    )
    for language in np.unique(languages):
        rows = np.flatnonzero(languages == language)
        buffer = TextBuffer(padded.take(rows))
        within_text = np.ones(len(buffer.bytes), bool)
        within_text[buffer.offsets[1:, None] - np.arange(1, order)] = False
        ngrams = read_uint64_windows(buffer.bytes)[:-1][within_text] & np.uint64(
            (1 << 8 * order) - 1
        )
        yield language, rows, pa.array(ngrams).dictionary_encode(), np.diff(
            buffer.offsets
        ) - (order - 1)


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def merge_counts(parts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(parts).group_by(
            ["language", "gram"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        parts = []
        for block in iter_blocks(batches):
            for language, _, ngrams, _ in _iter_ngrams_by_language(block, order):
                counts = np.bincount(ngrams.indices.to_numpy())
                columns = [np.full(len(counts), language), ngrams.dictionary, counts]
                parts.append(pa.table(columns, ["language", "gram", "count"]))
            if sum(map(len, parts)) > _COMBINER_MAX_NGRAMS:
                parts = [merge_counts(parts)]
                if len(parts[0]) > _COMBINER_MAX_NGRAMS // 2:
                    yield from (batch.columns for batch in parts.pop().to_batches())
        if parts:
            yield from (batch.columns for batch in merge_counts(parts).to_batches())

    rows = docs.selectExpr("xxhash64(lang) AS language", "text")
    partial_counts = map_partitions(
        rows, count_partition, "language bigint, gram bigint, count bigint"
    )
    return stage(
        partial_counts.groupBy("language", "gram").agg(*exprs("sum(count) AS count"))
    )


def _compute_adjusted_counts(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    extended = highest_order_counts.selectExpr(
        "*", f"explode(sequence(1, {order - 1})) AS n"
    ).selectExpr(
        "language", "n", "count", f"shiftright(gram, 8 * ({order - 1} - n)) AS extended"
    )
    continuation_counts = (
        extended.groupBy("language", "n", "extended")
        .agg(*exprs("sum(count) AS usage"))
        .groupBy("language", "n", *exprs("shiftright(extended, 8) AS gram"))
        .agg(*exprs("count(*) AS count", "sum(usage) AS usage"))
    )
    return continuation_counts.unionByName(
        highest_order_counts.selectExpr("*", f"{order} AS n", "count AS usage")
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts ``d1``, ``d2`` and ``d3`` for each language and order from its counts of counts."""
    count_bins = (1, 2, 3)
    estimates = [
        f"{k} - {k + 1} * try_divide(t1, t1 + 2 * t2) * try_divide(t{k + 1}, t{k}) AS d{k}"
        for k in count_bins
    ]
    is_valid = " AND ".join(f"d{k} > 0 AND d{k} < {k}" for k in count_bins)
    return (
        counts.groupBy("language", "n")
        .agg(*exprs(*(f"count_if(count = {k}) AS t{k}" for k in (*count_bins, 4))))
        .selectExpr("language", "n", *estimates)
        .selectExpr(
            "language",
            "n",
            *(f"IF({is_valid}, d{k}, {k} / 2) AS d{k}" for k in count_bins),
        )
    )


def _hash_entry_key(
    language: np.ndarray, kind: np.ndarray | int, value: np.ndarray
) -> np.ndarray:
    """Compute an entry's lookup key. ``kind`` is ``n`` for an n-gram and ``-n`` for its context."""
    tagged = value.view(np.int64) | (np.asarray(kind, np.int64) << 56)
    return mix64(tagged.view(np.uint64)).view(np.int64) ^ language


def _build_lookup_arrays(model_table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted keys and values for all ``share`` and ``backoff`` entries. A sentinel keeps searches in bounds."""

    def hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                _hash_entry_key(*(column.to_numpy() for column in batch.columns[:3])),
                batch["weight"],
            ]

    entries = model_table.selectExpr(
        "language",
        "stack(2, n, gram, share, -n, context, backoff) AS (kind, value, weight)",
    ).filter("weight IS NOT NULL")
    table = (
        map_partitions(entries, hash_entries, "key bigint, weight float")
        .toArrow()
        .sort_by("key")
    )
    keys = np.append(table["key"].to_numpy(), np.iinfo(np.int64).max)
    return keys, np.append(table["weight"].to_numpy(), np.float32(0))


class _NgramLookup(NamedTuple):
    keys: np.ndarray
    weights: np.ndarray

    def search(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        distinct, inverse = np.unique(query_keys, return_inverse=True)
        positions = np.searchsorted(self.keys, distinct)
        return np.where(
            self.keys[positions] == distinct, self.weights[positions], default
        )[inverse]

    def probability(self, language: int, ngrams: np.ndarray, n: int) -> np.ndarray:
        if n == 0:
            return np.full(len(ngrams), _UNIFORM_PROBABILITY)
        suffixes, inverse = np.unique(ngrams >> np.uint64(8), return_inverse=True)
        discounted_prob = self.search(_hash_entry_key(language, n, ngrams), 0.0)
        backoff = self.search(
            _hash_entry_key(language, -n, ngrams & np.uint64((1 << 8 * (n - 1)) - 1)),
            1.0,
        )
        return (
            discounted_prob
            + backoff * self.probability(language, suffixes, n - 1)[inverse]
        )


def _find_broadcast_usage_cutoff(model: LanguageModel) -> int:
    """Return a cutoff such that rows with a higher ``usage`` fit the broadcast limit, or 0 if all rows fit."""
    usage_histogram = model.table.groupBy(*exprs("floor(4 * log2(usage))")).agg(
        *exprs("max(usage) AS usage", "count(share) + count(backoff) AS n_entries")
    )
    remaining_capacity = broadcast_limit(model.table.sparkSession) // _ENTRY_BYTES
    for _, usage, n_entries in sorted(usage_histogram.collect(), reverse=True):
        remaining_capacity -= n_entries
        if remaining_capacity < 0:
            return usage
    return 0


def _add_rare_bits(scored: DataFrame, model: LanguageModel) -> DataFrame:
    order = model.order
    numbered = stage(
        scored.selectExpr("*", "monotonically_increasing_id() AS row_number")
    )
    occurrences = numbered.selectExpr(
        "row_number", "xxhash64(lang) AS language", "explode(rare) AS longest"
    )
    discounted_probs = model.table.select("language", "n", "gram", "share")
    backoffs = model.table.select("language", "n", "context", "backoff").filter(
        "backoff IS NOT NULL"
    )
    backoff_chains = (
        occurrences.select("language", "longest")
        .distinct()
        .selectExpr("*", f"explode(sequence(1, {order})) AS n")
        .selectExpr("*", f"shiftright(longest, 8 * ({order} - n)) AS gram")
        .selectExpr("*", "gram & (shiftleft(1L, 8 * (n - 1)) - 1) AS context")
        .join(discounted_probs, ["language", "n", "gram"], "left")
        .join(backoffs, ["language", "n", "context"], "left")
    )
    bits_expr = f"""-log2(aggregate(array_sort(collect_list(struct(n, share, backoff))), {_UNIFORM_PROBABILITY}D,
                    (lower, step) -> coalesce(step.share, 0) + coalesce(step.backoff, 1) * lower)) AS bits"""
    ngram_bits = stage_for_shuffle_join(
        backoff_chains.groupBy("language", "longest").agg(*exprs(bits_expr))
    )
    totals = (
        occurrences.join(ngram_bits, ["language", "longest"])
        .groupBy("row_number")
        .agg(*exprs("sum(bits) AS rare_bits"))
    )
    return numbered.join(totals, "row_number", "left").selectExpr(
        "* EXCEPT (row_number, bits, rare_bits)",
        "bits + coalesce(rare_bits, 0) AS bits",
    )
