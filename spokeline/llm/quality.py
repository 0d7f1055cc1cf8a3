"""Quality filtering based on text statistics and per-language perplexity bands.

Each text is scored twice: as a sequence of bytes and as a sequence of word shapes. The byte model detects
noise, but it is trained on the corpus itself, so it also learns any recurring boilerplate. The shape model
still detects menus, tables and keyword lists by their repetitive word shapes.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeline.functions.sql import exprs
from spokeline.llm import language_model
from spokeline.llm.staging import stage_lookup, stage_for_shuffle_join, stage
from spokeline.llm.texts import (
    TextBuffer,
    is_in,
    to_binary_array,
    coverage_mask,
    hash_slices,
    hash_windows,
    salt_hashes_by_row,
    is_duplicate,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
# Characters typical of markup, tables and price lists.
SYMBOLS = "#*$%&|<>"

_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_VIEWS = ("byte", "shape")
_IQR_IN_STDDEVS = 1.349
_LONG_WORD_BYTES = 7
# A word's shape is its length and the character classes of its first and last byte. Unlisted bytes are class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase + string.digits,
    ".!?",
    ",;:",
    string.punctuation,
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)


class PerplexityBands(NamedTuple):
    """Allowed deviation of a document's log perplexity from the median for its language.

    Attributes:
        below, above: Limits in standard deviations, estimated from the IQR of the rows that pass the base
            rules. Texts shorter than the median vary more, so their limits widen by the square root of
            the length ratio.
        min_spread: Minimum standard deviation in bits, for languages with very uniform texts.
        min_documents: Minimum number of passing rows per language. Below it, only the base rules apply.
    """

    below: float = 6.0
    above: float = 8.0
    min_spread: float = 0.08
    min_documents: int = 30


def evaluate_quality(
    docs: DataFrame,
    bands: PerplexityBands = PerplexityBands(),
    *,
    byte_order: int = 5,
    shape_order: int = 3,
) -> DataFrame:
    """Evaluate whether each row of ``doc_id``, ``text`` and ``lang`` is suitable for training.

    A row is flagged ``base_failed`` if it has fewer than 20 words, or if more than 30 percent of them are in
    8-word windows repeated within the text. Other rows are ``kept`` if ``byte_perplexity`` is between
    ``byte_lower`` and ``byte_upper``, and likewise for ``shape``. ``byte_order`` and ``shape_order`` set the
    orders of the two n-gram models.

    A null text is treated as empty and fails. A null ``lang`` is treated as a separate language. Every row
    is evaluated, including those with null or duplicate ids; ``text_hash`` distinguishes them. Band limits
    are inclusive.
    """
    df = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "CAST(lang AS string) AS lang",
        "CAST(text AS string) AS text",
        "xxhash64(text) AS text_hash",
    )
    features = language_model.DerivedColumns(
        _extract_text_features, f"{' bigint, '.join(_STATISTICS)} bigint, shapes binary"
    )
    byte_model = language_model.train(df, byte_order, scores_itself=True)
    df = stage(language_model.score(df, byte_model, features))
    df = df.withColumnsRenamed({"bits_per_byte": "byte_bits", "shapes": "text"})
    shape_model = language_model.train(df, shape_order, scores_itself=True)
    scored_df = stage(language_model.score(df, shape_model)).selectExpr(
        "*",
        "bits_per_byte AS shape_bits",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words AS base_failed",
        "xxhash64(lang) AS language",
    )
    # Rounding limits the exact percentile's histogram to a few thousand bins, regardless of corpus size.
    quartile_exprs = [
        f"percentile(round({view}_bits, 3), array(0.25, 0.5, 0.75)) AS {view}"
        for view in _VIEWS
    ]
    median_words_expr = "exp(percentile(round(ln(n_words), 2), 0.5)) AS usual_words"
    baselines_df = (
        scored_df.filter("NOT base_failed")
        .groupBy("language")
        .agg(*exprs(*quartile_exprs, median_words_expr, "count(*) AS n_documents"))
        .filter(f"n_documents >= {bands.min_documents}")
        .selectExpr(
            "language",
            "usual_words",
            *(sql for view in _VIEWS for sql in _baseline_exprs(view, bands)),
        )
    )
    in_bands = " AND ".join(
        f"{view}_perplexity BETWEEN {view}_lower AND {view}_upper" for view in _VIEWS
    )
    metric_exprs = {
        name: sql
        for view in _VIEWS
        for name, sql in _perplexity_exprs(view, bands).items()
    }
    return (
        scored_df.join(stage_lookup(baselines_df), "language", "left")
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in metric_exprs.items()))
        .selectExpr("*", f"NOT base_failed AND coalesce({in_bands}, true) AS kept")
        .select(
            "doc_id",
            *_STATISTICS,
            "base_failed",
            "kept",
            "lang",
            *metric_exprs,
            "text_hash",
        )
    )


def drop_rejected(
    docs: DataFrame, bands: PerplexityBands = PerplexityBands()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    rejected_df = (
        evaluate_quality(docs, bands)
        .filter("NOT kept")
        .select("doc_id", "lang", "text_hash")
        .distinct()
    )
    join_condition = """docs.doc_id <=> rejected.doc_id AND docs.lang <=> rejected.lang
                  AND xxhash64(docs.text) = rejected.text_hash"""
    return docs.alias("docs").join(
        stage_for_shuffle_join(rejected_df).alias("rejected"),
        expr(join_condition),
        "left_anti",
    )


def _baseline_exprs(view: str, bands: PerplexityBands) -> list[str]:
    stddev_expr = (
        f"greatest(({view}[2] - {view}[0]) / {_IQR_IN_STDDEVS}D, {bands.min_spread}D)"
    )
    return [f"{view}[1] AS {view}_median", f"{stddev_expr} AS {view}_spread"]


def _perplexity_exprs(view: str, bands: PerplexityBands) -> dict[str, str]:
    stddev_expr = f"{view}_spread * sqrt(greatest(try_divide(usual_words, n_words), 1))"
    return {
        f"{view}_perplexity": f"pow(2, {view}_bits)",
        f"{view}_lower": f"pow(2, {view}_median - {bands.below}D * {stddev_expr})",
        f"{view}_upper": f"pow(2, {view}_median + {bands.above}D * {stddev_expr})",
    }


def _extract_text_features(column: pa.Array) -> list:
    """Compute each text's statistics and its word shapes, encoded as one byte per word."""
    texts = TextBuffer(column)
    words, hashes = texts.words()
    is_char_start = (texts.bytes & 0xC0) != 0x80

    lines = texts.runs(texts.bytes != ord("\n"))
    has_word = np.searchsorted(words.start, lines.stop) > np.searchsorted(
        words.start, lines.start
    )
    is_duplicate_line = is_duplicate(
        salt_hashes_by_row(hash_slices(texts.bytes, lines.start, lines.stop), lines.row)
    )

    window_hashes = hash_windows(hashes, REPEAT_WINDOW_WORDS)
    window_starts = np.flatnonzero(
        words.row[: len(window_hashes)] == words.row[REPEAT_WINDOW_WORDS - 1 :]
    )
    window_hashes = salt_hashes_by_row(
        window_hashes[window_starts], words.row[window_starts]
    )
    sorted_hashes = np.sort(window_hashes)
    window_starts = window_starts[
        is_in(window_hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ]
    in_repeated_window = coverage_mask(
        window_starts, window_starts + REPEAT_WINDOW_WORDS, len(hashes)
    )

    first_class, last_class = (
        _CHAR_CLASS_BY_BYTE[texts.bytes[offsets]]
        for offsets in (words.start, words.stop - 1)
    )
    length = np.minimum(words.stop - words.start, _LONG_WORD_BYTES)
    shapes = (
        first_class * (len(_CHAR_CLASSES) + 1) + last_class
    ) * _LONG_WORD_BYTES + length
    return [
        texts.per_row(words.row),
        np.bincount(words.row, words.stop - words.start, len(texts)).astype(np.int64)
        - texts.count(~is_char_start),
        texts.count(_IS_SYMBOL[texts.bytes]),
        texts.per_row(lines.row[is_duplicate_line & has_word]),
        texts.per_row(words.row[in_repeated_window]),
        to_binary_array(shapes.astype(np.uint8), texts.per_row(words.row)),
    ]
