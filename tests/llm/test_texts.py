import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeline.llm.texts import TextBuffer, iter_blocks, align_batches_to_groups
from tests.llm.corpus import words

TEXTS = st.lists(st.none() | st.text("ab \n\x00é", max_size=60), min_size=2, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    texts = [*texts, "a" * 40 + "b " + "a" * 40 + "c " + "a" * 40 + "b"]
    word_spans, hashes = TextBuffer(pa.array(texts, pa.string())[1:]).words()
    expected = [
        (row_index, word)
        for row_index, text in enumerate(texts[1:])
        for word in words(text)
    ]
    assert word_spans.row.tolist() == [row_index for row_index, _ in expected]
    expected_words = [word for _, word in expected]
    assert (
        len(set(zip(expected_words, hashes.tolist())))
        == len(set(expected_words))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 80))
def test_blocks_contain_each_row_exactly_once(texts, block_size):
    blocks = list(
        iter_blocks(
            [pa.record_batch([pa.array(texts, pa.string())], ["text"])], size=block_size
        )
    )
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
    assert all(
        len(TextBuffer(block["text"][:-1]).bytes) < block_size for block in blocks
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 8))
def test_groups_are_not_split_across_batches(keys, n_batches):
    chunks = np.array_split(np.array(sorted(keys), np.int64), n_batches)
    aligned_keys = [
        b["key"].to_pylist()
        for b in align_batches_to_groups(
            (pa.record_batch([chunk], ["key"]) for chunk in chunks), "key"
        )
    ]
    assert sum(aligned_keys, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in aligned_keys) == len(set(keys))
