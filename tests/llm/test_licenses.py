import re

from hypothesis import given, settings
from hypothesis import strategies as st

from spokeline.llm import licenses
from spokeline.llm.license_templates import PHRASES, TEMPLATES
from spokeline.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
)


def tokenize_license(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_mentions(text):
    tokens = tokenize_license(text)
    return sorted(
        (start, start + len(phrase.split()), label, 1.0)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    for stop, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        match_lengths = [
            n
            for n in range(1, stop + 1)
            if any(text[stop - n : stop] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)
        assert sorted(automaton.ends[state]) == [
            (index, end)
            for index, sequence in enumerate(sequences)
            for end in range(len(sequence) + 1)
            if length and sequence[:end].endswith(text[stop - length : stop])
        ]


def test_finds_every_phrase_occurrence(spark):
    texts = [
        "Released UNDER the MIT-License; under the under the mit license",
        "cc by cc by nc_nc CC\nBY\tNC 4.0, under the Apache License, Version 2.0",
        "under the MİT license, écc by nc, apache license version 20, under the mit",
        "license",
        f"{generate_text(1, 200_000)} cc by nc",
        *(template.text for template in TEMPLATES),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    actual = licenses.scan_licenses(
        make_documents_df(spark, rows, partitions=1)
    ).collect()
    assert sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.mentions))) for row in actual
    ) == sort_rows(
        (doc_id, len(tokenize_license(text)), reference_mentions(text))
        for doc_id, text in rows
    )


def test_distinguishes_similar_templates(spark):
    texts = [
        f"{generate_text(1, 10)}\n# {template.text.upper()} {generate_text(2, 10)}"
        for template in TEMPLATES
    ]
    actual = sorted(
        licenses.scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [list(map(tuple, row.spans)) for row in actual] == [
        [(10, 10 + len(tokenize_license(template.text)), template.label, 1.0)]
        for template in TEMPLATES
    ]


def test_matches_are_chained_across_edits_but_not_across_gaps_or_out_of_order(spark):
    mit_tokens = next(
        tokenize_license(template.text)
        for template in TEMPLATES
        if template.label == "mit"
    )
    mid = len(mit_tokens) // 2
    edited = [
        *mit_tokens[:10],
        "elm",
        "inc",
        *mit_tokens[10:30],
        *mit_tokens[33:50],
        "changed",
        *mit_tokens[51:],
    ]
    texts = [
        edited,
        edited * 2,
        mit_tokens[:mid] + ["filler"] * 40 + mit_tokens[mid:],
        mit_tokens[mid:] + mit_tokens[:mid],
    ]
    actual = sorted(
        licenses.scan_licenses(
            make_documents_df(spark, enumerate(map(" ".join, texts)))
        ).collect()
    )
    spans = [
        (
            n * len(edited),
            (n + 1) * len(edited),
            "mit",
            (len(mit_tokens) - 4) / len(mit_tokens),
        )
        for n in (0, 1)
    ]
    assert [list(map(tuple, row.spans)) for row in actual] == [spans[:1], spans, [], []]


def test_empty_input(spark):
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []
