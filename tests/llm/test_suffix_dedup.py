import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeline.llm import suffix_array
from spokeline.llm.suffix_dedup import remove_repeats, find_repeat_groups
from spokeline.llm.texts import TextBuffer
from spokeline.plans.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
)


def reference_suffix_dedup(texts, window_size):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        removed_spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield len(data), removed_spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.text("ab\x00", max_size=12), st.integers(1, 2)), min_size=1),
    st.integers(1, 4),
)
def test_maximal_repeats_match_brute_force(text_counts, min_length):
    occurrences_by_substring = defaultdict(list)
    for index, (text, copies) in enumerate(text_counts):
        for start in range(len(text)):
            for stop in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:stop]] += [
                    (index, start, text[:start][-1:], text[stop:][:1])
                ] * copies

    def is_diverse(adjacent_chars):
        return "" in adjacent_chars or len(adjacent_chars) > 1

    expected = [
        (len(substring), sorted({occurrence[:2] for occurrence in occurrences}))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and all(
            is_diverse({occurrence[side] for occurrence in occurrences})
            for side in (2, 3)
        )
    ]
    texts, copies = zip(*text_counts)
    suffixes = suffix_array.build_suffix_array(
        TextBuffer(pa.array(texts)), np.array(copies), min_length
    )
    actual = [
        (
            length,
            sorted(
                zip(
                    suffixes.string[low:high].tolist(),
                    suffixes.offset[low:high].tolist(),
                )
            ),
        )
        for length, low, high in suffix_array.iter_maximal_repeats(
            suffixes, np.array(copies), min_length
        )
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("width", "most_tiles", "limit"),
    [(100, 1024, 64 << 20), (100, 2, 0), (12, 3, 64 << 20)],
)
def test_remove_repeats_matches_sliding_window_reference(
    spark, configure, width, most_tiles, limit
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    rng = random.Random(3)
    passage = generate_text("passage", 80, "de")
    long_text = generate_text("long", 40_000)
    texts = [
        f"{generate_text(i, 9)}{passage[rng.randrange(60) : rng.randrange(120, 600)]}{generate_text(-i, 9)}"
        for i in range(40)
    ]
    texts += [
        f"<{long_text[500:599]}>",
        f"<{long_text[900:1000]}>",
        long_text,
        long_text[:150_000] + "!" + long_text[150_000:],
        passage,
    ]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 30_000,
        "ab é " * 300,
        passage[:60],
        passage[60:130],
        passage,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["".join(rng.choices("ab\x00", (12, 1, 1), k=400)) for _ in range(10)]
    deduplicated_df = remove_repeats(
        make_documents_df(spark, enumerate(texts)),
        width,
        max_tiles_per_anchor=most_tiles,
    )
    actual = [
        (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in sorted(deduplicated_df.collect())
    ]
    assert actual == list(reference_suffix_dedup(texts, width))


def test_duplicate_and_null_ids(spark):
    text = generate_text(1, 50)
    rows = [(1, text), (1, text), (2, text), (2, text), (2, "other"), (None, text)]
    actual = [
        (row.doc_id, row.kept.decode())
        for row in remove_repeats(make_documents_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows([*rows[:2], (2, ""), (2, ""), *rows[4:]])


def test_repeat_groups_list_all_occurrences_of_maximal_repeats(spark):
    long_text = generate_text("long", 500)
    short_text = generate_text("short", 30)
    rows = [
        (1, f"1{long_text}1"),
        (2, f"22{long_text}2{short_text}2"),
        (3, f"{short_text}3{short_text}"),
        (4, long_text),
        (5, generate_text(5, 99)),
    ]
    groups = defaultdict(list)
    for row in find_repeat_groups(make_documents_df(spark, rows + rows[-2:])).collect():
        groups[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert sorted(
        (*key[1:], sorted(occurrences)) for key, occurrences in groups.items()
    ) == [
        (
            len(short_text),
            3,
            [(2, len(long_text) + 3), (3, 0), (3, len(short_text) + 1)],
        ),
        (len(long_text), 3, [(1, 1), (2, 2), (4, 0)]),
    ]


def test_repeat_groups_in_near_duplicates_are_maximal_and_cover_all_repeated_windows(
    spark,
):
    rng = random.Random(5)
    base_text = generate_text("base", 150)
    window_size = 20
    edit_positions = [rng.randrange(len(base_text)) for _ in range(4)]
    texts = [
        f"{base_text[:pos]}é{base_text[pos:]}"[
            rng.randrange(30) : -rng.randrange(1, 30)
        ]
        for pos in edit_positions * 2
    ]
    texts = [text.encode() for text in [*texts, base_text, "ab" * 40]]

    def find_occurrences(repeat):
        return [
            (i, pos)
            for i, text in enumerate(texts)
            for pos in range(len(text))
            if text.startswith(repeat, pos)
        ]

    groups, covered_windows = defaultdict(list), set()
    docs_df = make_documents_df(spark, enumerate(text.decode() for text in texts))
    for row in find_repeat_groups(
        docs_df, window_size, max_tiles_per_anchor=2
    ).collect():
        groups[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    repeats = [
        texts[occurrences[0][0]][occurrences[0][1] :][:length]
        for (_, length, _), occurrences in groups.items()
    ]
    assert len(set(repeats)) == len(repeats)
    for repeat, ((_, length, n_occurrences), occurrences) in zip(
        repeats, groups.items()
    ):
        assert (
            sorted(occurrences) == find_occurrences(repeat)
            and len(occurrences) == n_occurrences > 1
        )
        for adjacent_bytes in (
            {texts[i][:pos][-1:] for i, pos in occurrences},
            {texts[i][pos + length :][:1] for i, pos in occurrences},
        ):
            assert b"" in adjacent_bytes or len(adjacent_bytes) > 1
        covered_windows |= {
            (repeat[pos : pos + window_size], len(occurrences))
            for pos in range(length - window_size + 1)
        }
    window_counts = Counter(
        text[pos : pos + window_size]
        for text in texts
        for pos in range(len(text) - window_size + 1)
    )
    assert {
        (window, n) for window, n in window_counts.items() if n > 1
    } <= covered_windows


def test_empty_input(spark):
    assert (
        remove_repeats(make_documents_df(spark, [])).collect()
        == find_repeat_groups(make_documents_df(spark, [])).collect()
        == []
    )
