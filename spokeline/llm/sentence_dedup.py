"""Passage deduplication using sliding spans of whole sentences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.llm.staging import select_id_and_text, stage_for_shuffle_join, stage
from spokeline.llm.texts import (
    Slices,
    TextBuffer,
    to_binary_array,
    coverage_mask,
    salt_hashes_by_row,
    is_in_row_list,
    map_blocks,
    expand_ranges,
    mix64,
    is_duplicate,
)

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
_HASH_BASE = 0xD6E8FEB86659FD93


class SpanRule(NamedTuple):
    """Minimum size of a span of consecutive sentences, to avoid matching by chance or on stock phrases.

    A span needs either at least ``sentences`` sentences totalling at least ``min_words`` words, or at
    least ``long_words`` words in any number of sentences.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30


class _Spans(NamedTuple):
    """The sentences (byte ranges), spans (sentence ranges) and span hashes of a block."""

    sentences: Slices
    spans: Slices
    hashes: np.ndarray


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence in a span that also occurs earlier in the corpus.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?``, optionally followed by
    a closing quote or bracket. Spans are compared by a 64-bit hash of their words. "Earlier" means a
    smaller ``doc_id`` or an earlier position in the same text, evaluated on the original input. Trailing
    whitespace is removed with the sentence, except for a line break needed to terminate a retained line.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_sentences``,
    ``n_removed_sentences`` and ``n_removed`` (in bytes). Null and empty texts are unchanged. Rows with the
    same id are not deduplicated against each other, and a row with a null id is only deduplicated internally.
    """
    return _rewrite_texts(select_id_and_text(docs), rule)


def with_deduplicated_text(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeated_spans`, preserving all rows and columns of ``docs``."""
    aliases = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        _rewrite_texts(docs.toDF(*aliases), rule).select(*aliases).toDF(*docs.columns)
    )


def _rewrite_texts(docs: DataFrame, rule: SpanRule) -> DataFrame:
    column_names = docs.columns

    def deduplicate_block(block: pa.RecordBatch) -> list:
        texts = TextBuffer(block["text"])
        sentences, spans, hashes = _find_spans(texts, rule)
        is_repeat = is_duplicate(
            salt_hashes_by_row(hashes, spans.row)
        ) | is_in_row_list(hashes, spans.row, block["spans"])
        drop_mask = coverage_mask(
            spans.start[is_repeat], spans.stop[is_repeat], len(sentences.row)
        )
        removal_mask = _build_removal_mask(texts, sentences, drop_mask)
        n_removed = texts.count(removal_mask)
        remaining = to_binary_array(
            texts.bytes[~removal_mask], np.diff(texts.offsets) - n_removed
        )
        is_null = block["text"].is_null().to_numpy(zero_copy_only=False)
        remaining = remaining.view(pa.large_string()).take(
            pa.array(np.arange(len(texts)), mask=is_null)
        )
        columns = [
            remaining if name == "text" else block[name] for name in column_names
        ]
        return [
            *columns,
            texts.per_row(sentences.row),
            texts.per_row(sentences.row[drop_mask]),
            n_removed,
        ]

    counts_schema = "n_sentences bigint, n_removed_sentences bigint, n_removed bigint"
    joined = docs.join(
        _find_cross_document_duplicates(select_id_and_text(docs), rule),
        "doc_id",
        "left",
    )
    return map_blocks(
        joined, deduplicate_block, f"{docs.schema.toDDL()}, {counts_schema}"
    )


def _find_cross_document_duplicates(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """For each document, collect into ``spans`` the span hashes that also occur under a smaller ``doc_id``."""

    def hash_distinct_spans(block: pa.RecordBatch) -> list:
        _, spans, hashes = _find_spans(TextBuffer(block["text"]), rule)
        is_first = ~is_duplicate(salt_hashes_by_row(hashes, spans.row))
        return [
            hashes[is_first].view(np.int64),
            block["doc_id"].take(spans.row[is_first]),
        ]

    spans = stage(
        map_blocks(
            docs.filter("doc_id IS NOT NULL"),
            hash_distinct_spans,
            "span bigint, doc_id bigint",
        )
    )
    shared_spans = (
        spans.groupBy("span")
        .agg(*exprs("min(doc_id) AS first_id", "count(*) AS n_documents"))
        .filter("n_documents > 1")
        .drop("n_documents")
    )
    duplicates = spans.join(stage_for_shuffle_join(shared_spans), "span").filter(
        "doc_id > first_id"
    )
    return stage_for_shuffle_join(
        duplicates.groupBy("doc_id").agg(*exprs("collect_set(span) AS spans"))
    )


def _find_spans(texts: TextBuffer, rule: SpanRule) -> _Spans:
    """Find and hash the shortest span starting at each sentence and the shortest span ending at it.

    Each sentence of a longer span is covered by one of these sub-spans, so longer spans need not be hashed.
    """
    words, word_hashes = texts.words()
    bounds = _find_sentence_bounds(texts, words)
    first_word = bounds[:-1]
    index = np.arange(len(bounds) - 1)
    sentences = Slices(
        words.start[first_word], words.stop[bounds[1:] - 1], words.row[first_word]
    )

    def find_stop(n_words: int) -> np.ndarray:
        return np.searchsorted(bounds, first_word + max(n_words, 1))

    stop = np.minimum(
        np.maximum(index + rule.sentences, find_stop(rule.min_words)),
        find_stop(rule.long_words),
    )
    missing_stops = np.setdiff1d(index + 1, stop)
    start = np.concatenate([index, np.searchsorted(stop, missing_stops) - 1])
    stop = np.concatenate([stop, missing_stops])
    valid_idx = np.flatnonzero((start >= 0) & (stop <= len(index)))
    valid_idx = valid_idx[
        sentences.row[start[valid_idx]] == sentences.row[stop[valid_idx] - 1]
    ]
    valid_idx = valid_idx[np.argsort(start[valid_idx], kind="stable")]
    start, stop = start[valid_idx], stop[valid_idx]

    sentence_hashes = _hash_ranges(word_hashes, first_word, bounds[1:])
    spans = Slices(start, stop, sentences.row[start])
    return _Spans(sentences, spans, _hash_ranges(sentence_hashes, start, stop))


def _find_sentence_bounds(texts: TextBuffer, words: Slices) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_pos = words.stop - 1
    last_pos -= _IS_CLOSING_PUNCTUATION[texts.bytes[last_pos]] & (
        last_pos > words.start
    )
    starts_sentence = np.concatenate([[True], _ENDS_SENTENCE[texts.bytes[last_pos]]])
    for breaks in (np.flatnonzero(texts.bytes == ord("\n")), texts.offsets):
        starts_sentence[np.searchsorted(words.start, breaks)] = True
    return np.flatnonzero(starts_sentence)


def _hash_ranges(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each range using prefix sums."""
    powers, inv_powers = (
        np.cumprod(np.full(len(hashes), pow(_HASH_BASE, e, 1 << 64), np.uint64))
        for e in (1, -1)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[stop] - prefix_sums[start]) * inv_powers[start])


def _build_removal_mask(
    texts: TextBuffer, sentences: Slices, drop_mask: np.ndarray
) -> np.ndarray:
    """Build a byte mask covering each run of dropped sentences, up to the next sentence or required line break."""
    same_row_as_prev = np.zeros(len(drop_mask) + 1, bool)
    same_row_as_prev[1:-1] = sentences.row[1:] == sentences.row[:-1]
    first = np.flatnonzero(drop_mask & ~(np.roll(drop_mask, 1) & same_row_as_prev[:-1]))
    last = np.flatnonzero(drop_mask & ~(np.roll(drop_mask, -1) & same_row_as_prev[1:]))
    has_next = same_row_as_prev[last + 1]
    start = sentences.start[first]
    stop = np.where(
        has_next,
        np.roll(sentences.start, -1)[last],
        texts.offsets[sentences.row[last] + 1],
    )

    breaks = np.append(np.flatnonzero(texts.bytes == ord("\n")), len(texts.bytes))
    starts_mid_line = same_row_as_prev[first] & (
        breaks[np.searchsorted(breaks, sentences.stop[first - 1])] > start
    )
    next_break = breaks[np.searchsorted(breaks, sentences.stop[last])]
    stop = np.where(starts_mid_line & has_next, np.minimum(stop, next_break), stop)

    removal_mask = np.zeros(len(texts.bytes), bool)
    removal_mask[expand_ranges(start, stop - start)] = True
    return removal_mask
