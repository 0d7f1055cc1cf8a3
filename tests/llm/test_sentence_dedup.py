import random
import re

import pytest

from spokeline.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_spans,
    with_deduplicated_text,
)
from spokeline.plans.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    words,
)


def sentences(text):
    lines = re.sub(r"([.!?][\"')\]]?)[ \t-\r]", r"\1\n", text or "").split("\n")
    return [tuple(words(line)) for line in lines if words(line)]


def reference_remaining_words(texts, rule):
    """Deduplicate by brute force, checking sentence spans of every length."""
    seen = set()
    for text in texts:
        doc_sentences, removed = sentences(text), set()
        for start in range(len(doc_sentences)):
            for stop in range(start + 1, len(doc_sentences) + 1):
                span = tuple(doc_sentences[start:stop])
                n_words = sum(map(len, span))
                if n_words >= rule.long_words or (
                    n_words >= rule.min_words and len(span) >= rule.sentences
                ):
                    removed.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        yield [
            word
            for i, sentence in enumerate(doc_sentences)
            if i not in removed
            for word in sentence
        ], len(doc_sentences), len(removed)


@pytest.mark.parametrize(
    ("rule", "limit"), [(SpanRule(), 64 << 20), (SpanRule(2, 0, 7), 0)]
)
def test_removes_all_repeated_spans(spark, configure, rule, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    rng = random.Random(2)
    sentence_pool = [
        " ".join([f"w{n}"] * n) + end
        for n, end in zip((1, 2, 5, 9, 14, 31), (".", "!", '?"', "\n", ".", "."))
    ]
    texts = [
        rng.choice(" \n").join(rng.choices(sentence_pool, k=rng.randint(1, 14)))
        for _ in range(120)
    ] + EDGE_CASE_TEXTS
    rows = (
        remove_repeated_spans(make_documents_df(spark, enumerate(texts)), rule)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (words(row.text), row.n_sentences, row.n_removed_sentences) for row in rows
    ]
    assert actual == list(reference_remaining_words(texts, rule))
    for row, text in zip(rows, texts):
        assert row.n_removed == len((text or "").encode()) - len(
            (row.text or "").encode()
        )
        assert row.n_removed_sentences or row.text == text


def test_preserves_line_breaks_columns_and_duplicate_or_null_ids(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 200_000)
    cases = [
        (1, f"First. {passage}", f"First. {passage}"),
        (1, f"First. {passage}", f"First. {passage}"),
        (1, f"Same id. {passage}", f"Same id. {passage}"),
        (2, f"Line.\n{passage}\nNext.", "Line.\nNext."),
        (3, f"Open. {passage}\nLast.", "Open. \nLast."),
        (4, passage, ""),
        (5, f"{long_text} {passage} End.", f"{long_text} End."),
        (6, None, None),
        (None, f"{passage} {passage}", f"{passage} "),
    ]
    deduplicated_df = with_deduplicated_text(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    expected_df = make_documents_df(spark, [case[::2] for case in cases])
    assert deduplicated_df.columns == expected_df.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(expected_df.collect())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " ")]])
def test_input_without_sentences(spark, rows):
    assert sort_rows(
        remove_repeated_spans(make_documents_df(spark, rows)).collect()
    ) == [(*row, 0, 0, 0) for row in rows]
