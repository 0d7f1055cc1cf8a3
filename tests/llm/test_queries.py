"""Test the built-in queries on generated tables against the reference implementations in other test modules."""

import hashlib
import os
import struct
import zlib

import pyarrow.parquet as pq
import pytest

from spokeline.llm import bpe, queries
from tests.llm.corpus import words
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_jaccard import reference_clusters
from tests.llm.test_licenses import tokenize_license, reference_mentions
from tests.llm.test_neighbours import reference_nearest_neighbours
from tests.llm.test_quality import plain_statistics
from tests.llm.test_suffix_dedup import reference_suffix_dedup


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()


def result(df, schema_ddl):
    """Assert that the leading columns match the given names and types, then return the sorted rows."""
    expected_dtypes = [tuple(column.split()) for column in schema_ddl.split(",")]
    assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
    return sorted(df.collect())


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    schema_ddl = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, base_failed boolean, kept boolean"""
    rows = result(queries.perplexity_quality(spark, sample_dir), schema_ddl)
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert [row[1:7] for row in rows] == list(map(plain_statistics, texts))
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labelled_rows = [(label["quality"], rows[label["doc_id"]]) for label in labels]
    good_kept_flags = [
        row.kept for is_good, row in labelled_rows if is_good and not row.base_failed
    ]
    bad_kept_flags = [row.kept for is_good, row in labelled_rows if not is_good]
    assert sum(good_kept_flags) >= 0.99 * len(good_kept_flags) and sum(
        bad_kept_flags
    ) <= 0.1 * len(bad_kept_flags)


def test_sentence_dedup_empties_duplicates_and_preserves_unique_texts(
    spark, data_dir, docs
):
    rows = result(
        queries.sentence_span_dedup(spark, data_dir), "doc_id bigint, text string"
    )
    for row, text, (_, repeats, _) in zip(
        rows, docs["text"], reference_suffix_dedup(docs["text"], 50), strict=True
    ):
        if docs["text"].index(text) < row.doc_id and len(words(text)) >= 30:
            assert row.text == ""
        elif not repeats:
            assert row.text == text


def test_suffix_dedup_matches_reference(spark, data_dir, docs):
    schema_ddl = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert result(queries.suffix_array_dedup(spark, data_dir), schema_ddl) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes),
        )
        for doc_id, (n_bytes, removed_spans, kept_bytes) in enumerate(
            reference_suffix_dedup(docs["text"], 100)
        )
    ]


def test_license_scan_matches_reference(spark, data_dir, docs):
    schema_ddl = """doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,
        base_labels string, labels string, score double"""
    for row, text in zip(
        result(queries.license_scan(spark, data_dir), schema_ddl),
        docs["text"],
        strict=True,
    ):
        mentions = reference_mentions(text)
        starts = [m[0] for m in mentions] or [None]
        labels = sorted({m[2] for m in mentions})
        assert row[1:6] == (
            len(tokenize_license(text)),
            len(mentions),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert ("gpl-3" in row.labels) == ("General Public License, version 3" in text)
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_language_identification_accuracy_on_holdout_set(spark, data_dir, docs):
    schema_ddl = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = result(queries.identify_languages(spark, data_dir), schema_ddl)
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in docs["doc_id"]
    ]
    is_correct = [
        row.lang_pred == lang for row, lang in zip(rows, docs["lang"]) if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_entropy_balanced_mix_meets_source_targets(spark, data_dir, docs):
    schema_ddl = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = result(queries.entropy_balanced_mix(spark, data_dir), schema_ddl)
    assert [row.size for row in rows] == [len(words(text)) for text in docs["text"]]
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_one_bit_neighbours_recall(spark, data_dir):
    schema_ddl = "query_id bigint, rank int, vec_id bigint, score double"
    actual = result(queries.one_bit_neighbours(spark, data_dir), schema_ddl)
    vectors = (
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    expected = list(
        reference_nearest_neighbours(vectors, range(0, len(vectors), 20), 20)
    )
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.99 * len(expected)


def test_jaccard_join_matches_reference(spark, data_dir, docs):
    schema_ddl = "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint"
    assert result(
        queries.adaptive_jaccard_join(spark, data_dir), schema_ddl
    ) == reference_clusters(docs["text"], 3, 0.9)


def test_byte_pair_round_trip(spark, data_dir, docs):
    schema_ddl = (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    encoded = map(make_reference_encoder(bpe.read_ranks()), docs["text"])
    assert result(queries.byte_pair_round_trip(spark, data_dir), schema_ddl) == [
        (
            doc_id,
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(text.encode()),
        )
        for doc_id, text, token_ids in zip(docs["doc_id"], docs["text"], encoded)
    ]
