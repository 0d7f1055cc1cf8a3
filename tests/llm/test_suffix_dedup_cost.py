"""Test the shuffle volume of suffix deduplication and the correctness of its optimizations. All texts are synthetic."""

import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeline.llm import suffix_array
from spokeline.llm.suffix_dedup import (
    MAX_TILES_PER_ANCHOR,
    _find_repeat_occurrences,
    _split_into_tiles,
    remove_repeats,
)
from spokeline.llm.texts import TextBuffer
from tests.llm.corpus import make_documents_df, generate_text
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.support.work import task_metrics


def run_suffix_dedup(docs_df, **options):
    rows = sorted(remove_repeats(docs_df, **options).collect())
    return [
        (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ]


@pytest.mark.parametrize(("copies", "rows_per_tile"), [(1, 0.5), (2, 3.5)])
def test_shuffle_records_per_tile_are_bounded(spark, tmp_path, copies, rows_per_tile):
    texts = [generate_text(seed, 2000) for seed in range(120 // copies)] * copies
    docs_df = make_documents_df(spark, enumerate(texts))
    with task_metrics(spark, tmp_path) as tasks:
        actual = run_suffix_dedup(docs_df)
    assert actual == list(reference_suffix_dedup(texts, 100))
    n_tiles = len(_split_into_tiles(TextBuffer(pa.array(texts)), 100, 32)[1])
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < rows_per_tile * n_tiles
    )


def test_deduplicates_rare_and_frequent_passages_consistently(spark):
    rng = random.Random(7)
    passages = [
        generate_text(f"passage {copies}", 60)
        for copies in range(1, 12)
        for _ in range(copies)
    ]
    rng.shuffle(passages)
    texts = [
        generate_text(i, 5).join(passages[i : i + 3])[rng.randrange(40) :]
        for i in range(0, len(passages), 3)
    ]
    docs_df = make_documents_df(spark, enumerate(texts, -10), partitions=7)
    assert run_suffix_dedup(docs_df, max_tiles_per_anchor=5) == list(
        reference_suffix_dedup(texts, 100)
    )


def test_skips_repeats_nested_in_removed_spans(spark):
    passage = generate_text("passage", 80)
    texts = [f"{passage[:length]}#{length}" for length in range(100, 400)]
    docs_df = make_documents_df(spark, enumerate(texts))
    n_tiles = len(_split_into_tiles(TextBuffer(pa.array(texts)), 100, 32)[1])
    assert (
        _find_repeat_occurrences(
            docs_df, 100, MAX_TILES_PER_ANCHOR, nested=False
        ).count()
        <= n_tiles
    )
    assert run_suffix_dedup(docs_df) == list(reference_suffix_dedup(texts, 100))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\x00", max_size=40), min_size=1),
    st.integers(1, 5),
    st.integers(0, 9),
    st.booleans(),
)
def test_identical_windows_share_anchor_despite_hash_collisions(
    strings, seed_bytes, extra_bytes, force_collisions
):
    buffer = TextBuffer(pa.array(strings))
    window_size = seed_bytes + extra_bytes
    original_hash_fn = suffix_array.window_hashes
    with patch.object(
        suffix_array,
        "window_hashes",
        lambda *args: original_hash_fn(*args) << 31 * force_collisions,
    ):
        tiles, anchors = _split_into_tiles(buffer, window_size, seed_bytes)
    starts, anchor_by_window = [], {}
    for start, stop, anchor in zip(tiles.start, tiles.stop, anchors):
        assert stop - start < 2 * window_size
        for pos in range(start, stop - window_size + 1):
            starts.append(pos)
            assert (
                anchor_by_window.setdefault(
                    buffer.bytes[pos : pos + window_size].tobytes(), anchor
                )
                == anchor
            )
    assert starts == [
        pos
        for low, high in zip(buffer.offsets, buffer.offsets[1:])
        for pos in range(low, high - window_size + 1)
    ]
