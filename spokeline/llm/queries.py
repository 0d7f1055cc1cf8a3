"""Queries that run each operator with its standard settings on a directory of Parquet tables."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokeline.llm import (
    bpe,
    jaccard,
    language_id,
    licenses,
    mixing,
    neighbours,
    quality,
    sentence_dedup,
    suffix_dedup,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its perplexity, and whether it passes the quality rules."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occurred earlier in the corpus from each document's text."""
    return sentence_dedup.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return each document's removal counts and remaining-text hash."""
    return suffix_dedup.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses: ``base_labels`` from phrases, ``labels`` from phrases and templates.

    ``score`` is the highest coverage of any phrase or template, or 0 if nothing matches.
    """

    def build_labels_expr(spans_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({spans_expr}.label)), ',')"

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        f"{build_labels_expr('mentions')} AS base_labels",
        f"{build_labels_expr('concat(mentions, spans)')} AS labels",
        "coalesce(array_max(concat(mentions, spans).coverage), 0) AS score",
        "spans",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained without the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, true)"
    classifier = language_id.train(docs.filter(f"NOT {is_held_out}"))
    return language_id.predict(docs, classifier).selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score", "accepted"
    )


def entropy_balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix 1.5 times the corpus size. ``taken`` is the number of words sampled from each document."""
    return mixing.plan_copies(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def one_bit_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def adaptive_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on 3-word shingles."""
    settings = jaccard.JoinSettings(shingle_words=3, threshold=0.9)
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), settings
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""

    def compute_digests(
        doc_ids: pa.Array, token_ids: pa.Array, codec: bpe.Codec
    ) -> list:
        return [
            doc_ids,
            token_ids.value_lengths(),
            [
                hashlib.sha256(doc_tokens.values.to_numpy().astype("<u4")).hexdigest()
                for doc_tokens in token_ids
            ],
            [
                hashlib.sha256(decoded).hexdigest()
                for decoded in codec.decode(token_ids).to_pylist()
            ],
        ]

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return bpe.map_encoded(
        read_table(spark, data_dir, "documents"),
        bpe.read_ranks(),
        compute_digests,
        schema,
    )
