import math
import random
from collections import Counter, defaultdict

import pytest

from spokeline.llm import language_model, quality
from spokeline.plans.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    words,
)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the Kneser-Ney n-gram model."""

    def __init__(self, texts, order, scores_itself):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        suffix_counts = Counter(
            ngram[start:] for ngram in counts.elements() for start in range(order)
        )
        self.continuations = defaultdict(dict)
        for _ in range(order):
            discounts = self.discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                discount = (
                    1
                    if scores_itself and suffix_counts[ngram] == 1
                    else discounts[min(count, 3) - 1]
                )
                self.continuations[ngram[:-1]][ngram[-1]] = count, discount
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discounts(count_freqs):
        if all(count_freqs[k] for k in (1, 2, 3, 4)):
            estimates = [
                k
                - (k + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[k + 1]
                / count_freqs[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return estimates
        return [0.5, 1, 1.5]

    def grams(self, text):
        symbols = (
            ("start",) * (self.order - 1) + tuple((text or "").encode()) + ("end",)
        )
        return [
            symbols[i : i + self.order] for i in range(len(symbols) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        continuations = self.continuations.get(ngram[:-1])
        if not continuations:
            return lower_order_prob
        total_count, discount_mass = map(sum, zip(*continuations.values()))
        count, discount = continuations.get(ngram[-1], (0, 0))
        return (count - discount + discount_mass * lower_order_prob) / total_count

    def bits_per_byte(self, text):
        ngrams = self.grams(text)
        return -sum(math.log2(self.probability(ngram)) for ngram in ngrams) / len(
            ngrams
        )


def plain_statistics(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.mark.parametrize(
    ("order", "scores_itself", "limit"),
    [(5, False, 64 << 20), (4, True, 9000), (3, False, 0)],
    ids=["searched", "both", "joined"],
)
def test_scores_match_reference_kneser_ney(
    spark, configure, order, scores_itself, limit
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    rows = [
        (i, generate_text(i, 150, lang), lang)
        for i, lang in enumerate(["en", "ru"] * 4)
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + rows[:1]
    unseen = [
        (20, generate_text(20, 50), "en"),
        (21, generate_text(21, 50, "de"), "en"),
        (22, "any text", "unknown"),
    ]
    model = language_model.train(
        make_documents_df(spark, rows), order, scores_itself=scores_itself
    )
    scored_df = language_model.score(
        make_documents_df(spark, rows + unseen).selectExpr(
            "text", "lang", "text AS copy"
        ),
        model,
    )
    reference_models = {
        lang: ReferenceKneserNey(
            [text for _, text, row_lang in rows if row_lang == lang],
            order,
            scores_itself,
        )
        for lang in ("en", "ru", "unknown", None)
    }
    actual = scored_df.collect()
    assert len(actual) == len(rows + unseen)
    for lang, text, bits_per_byte in actual:
        assert bits_per_byte == pytest.approx(
            reference_models[lang].bits_per_byte(text), rel=1e-5
        )


def test_quality_statistics_and_filter_decisions(spark):
    rng = random.Random(1)
    clean_rows = [
        (i, generate_text(i, rng.randint(60, 400), lang), lang)
        for i, lang in enumerate(["en", "de"] * 60)
    ]
    clean_rows += [
        (200, generate_text(200, 200_000), "en"),
        clean_rows[0],
        (None, generate_text(201, 90), "en"),
    ]
    # Synthetic low-quality text that passes the base rules: navigation menus and random noise.
    low_quality_rows = [
        (
            300 + i,
            " | ".join(w + "ement" for w in words(generate_text(300 + i, 150).lower())),
            "en",
        )
        for i in range(4)
    ]
    low_quality_rows += [
        (310, " ".join(rng.randbytes(4).hex() for _ in range(200)), "en")
    ]
    null_lang_rows = [
        (400 + i, text, None)
        for i, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a b c " * 30,
                generate_text(1, 40),
                low_quality_rows[0][1],
            ]
        )
    ]
    rows = clean_rows + low_quality_rows + null_lang_rows
    actual = quality.evaluate_quality(make_documents_df(spark, rows)).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (i, *plain_statistics(text)) for i, text, _ in rows
    )
    assert sort_rows([row.doc_id] for row in actual if row.kept) == sort_rows(
        row[:1] for row in clean_rows + null_lang_rows[-2:]
    )
    rows_by_id = {row.doc_id: row for row in actual}
    assert rows_by_id[300].shape_perplexity < rows_by_id[300].shape_lower
    assert rows_by_id[310].byte_perplexity > rows_by_id[310].byte_upper


def test_drop_rejected_keeps_valid_rows_with_same_id(spark):
    rows = [
        (1, generate_text(1, 50), "en"),
        (1, "short", "en"),
        (None, None, None),
        (None, generate_text(2, 50), None),
    ]
    filtered_df = quality.drop_rejected(make_documents_df(spark, rows * 2))
    assert sort_rows(filtered_df.collect()) == sort_rows(
        make_documents_df(spark, rows[::3] * 2).collect()
    )


def test_empty_input(spark):
    assert quality.drop_rejected(make_documents_df(spark, [])).collect() == []
