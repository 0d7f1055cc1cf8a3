import random
import string
import unicodedata

import duckdb
import pytest
import tiktoken

from spokeline.llm import bpe
from spokeline.sources.tables import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    sort_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_ranks()


def make_reference_encoder(vocabulary):
    ranks = dict(
        zip(
            vocabulary.tokens["piece"].to_pylist(),
            vocabulary.tokens["token"].to_pylist(),
        )
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(10)
    characters = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, 300, lang) for lang in SYLLABLES),
        "It's   they'LL we've\n\n  x \x1c\x85 y 1234567 ½ <|endoftext|>  ",
        *("".join(rng.choices("ae '\n1.sé ", k=60)) for _ in range(100)),
        *(char * n for char in "a 0=" for n in (2, 3, 7, 128, 129, 20_001)),
        "".join(rng.choices(string.ascii_lowercase, k=20_000)),
        "".join(rng.choices("日本語の文章は空白なしで続く", k=3000)),
        "".join(rng.choice("aeot") * rng.randint(1, 150) for _ in range(100)),
        "".join(rng.choices(["a", "aa", "n", "an"], k=3000)),
        " ".join("".join(rng.choices(characters, k=3)) for _ in range(5000)),
        generate_text(2, 400_000),
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, "no id")]
    reference_encode = make_reference_encoder(vocabulary)
    encoded_df = bpe.encode(make_documents_df(spark, rows), vocabulary)
    expected = [(doc_id, reference_encode(text or "")) for doc_id, text in rows]
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    decoded_rows = bpe.decode(encoded_df, vocabulary).collect()
    assert sort_rows(decoded_rows) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_word_cache_eviction_does_not_change_token_ids(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 100)
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 1000)
    texts = [generate_text(i, 150) for i in range(12)]
    actual = sorted(
        bpe.encode(
            make_documents_df(spark, enumerate(texts), partitions=1), vocabulary
        ).collect()
    )
    assert [row.ids for row in actual] == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_both_merge_queries_rebuild_every_token_from_its_bytes(vocabulary):
    """This holds for a trained vocabulary and allows many merges to be applied to a long word at once."""
    pieces = vocabulary.tokens["piece"].combine_chunks()
    with duckdb.connect() as connection:
        codec = bpe.Codec(connection, *vocabulary)
        for query in (bpe.MERGE_LEFTMOST_PAIR_SQL, codec.merge_long_words):
            assert (
                codec.merge(pieces, query).flatten().to_pylist()
                == vocabulary.tokens["token"].to_pylist()
            )


def test_decode_handles_null_empty_and_invalid_ids(spark, vocabulary):
    id_lists = [None, [], [0, 1], [0, None], [0, -1], [10**6]]
    decoded_df = bpe.decode(
        create_inline_table(
            spark, enumerate(id_lists), "doc_id bigint, ids array<int>"
        ),
        vocabulary,
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        b"",
        b"",
        b'!"',
        None,
        None,
        None,
    ]


def test_read_ranks_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.read_ranks(str(tmp_path / "ranks"))


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
