"""Byte-level BPE implemented as SQL queries on an embedded DuckDB in each partition.

Each word is represented as token-position rows. A recursive query joins them to the merge table and merges
the word's leftmost lowest-rank pair until no mergeable pair remains. Decoding joins ids to the
vocabulary and concatenates their bytes in order. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from string import Template
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from spokeline.llm.staging import select_id_and_text
from spokeline.llm.texts import (
    TextBuffer,
    to_list_array,
    iter_blocks,
    flatten_lists,
    map_partitions,
)

# Pre-tokenization pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_BLOCK_BYTES = 2 << 20
_MAX_QUERY_ROWS = 1 << 18
_REMEMBERED_WORDS = 500_000
_LONG_WORD_BYTES = 128

# Each row holds one token, spanning bytes `start` to `stop`, and the next token. A token's id is its
# rank. A merge drops the pair's left row, extends its right row and updates the previous row's `following`.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM symbols
    UNION ALL
    SELECT s.word,
           CASE WHEN s.start = best.stop THEN best.start ELSE s.start END,
           s.stop,
           CASE WHEN s.start = best.stop THEN best.merged ELSE s.token END,
           CASE WHEN s.stop = best.start THEN best.merged ELSE s.following END,
           best.word IS NULL
    FROM state s
    LEFT JOIN (
        SELECT word, (min(priority) >> 32)::INTEGER AS merged,
               (min(priority) & 4294967295)::INTEGER AS start, arg_min(stop, priority) AS stop
        FROM (SELECT word, stop, (merged::BIGINT << 32) + start AS priority
              FROM state JOIN merges USING (token, following) WHERE NOT settled)
        GROUP BY word
    ) best ON s.word = best.word
    WHERE NOT s.settled AND s.start IS DISTINCT FROM best.start
)
SELECT word, token FROM state WHERE settled ORDER BY start
"""

# For long words, apply many merges per iteration. A merge only creates pairs of a higher rank, so the merges
# of one rank take every other pair in a run, starting from the left. This holds as long as no lower rank
# occurs within `$reach` tokens, where `$reach` is the maximum token length.
MERGE_INDEPENDENT_PAIRS_SQL = """
WITH RECURSIVE state(word, start, token, settled) AS (
    SELECT word, start, token, false FROM symbols
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, token, lead(token) OVER along AS following, row_number() OVER along AS place
            FROM state WHERE NOT settled WINDOW along AS (PARTITION BY word ORDER BY start)
        ), ranked AS (
            SELECT *, count(merged) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_pairs,
                   merged = min(merged) OVER (along ROWS BETWEEN $reach PRECEDING AND $reach FOLLOWING) AS is_lowest,
                   merged = lag(merged) OVER along AS continues_run
            FROM pairs LEFT JOIN merges USING (token, following) WINDOW along AS (PARTITION BY word ORDER BY start)
        ), runs AS (
            SELECT *, max(CASE WHEN continues_run THEN 0 ELSE place END) OVER along AS run_start,
                   max(CASE WHEN is_lowest THEN 0 ELSE place END) OVER along AS last_waiting
            FROM ranked WINDOW along AS (PARTITION BY word ORDER BY start)
        ), chosen AS (
            SELECT *, last_waiting < run_start AND (place - run_start) % 2 = 0 AS contracts FROM runs
        )
        SELECT word, start, CASE WHEN contracts THEN merged ELSE token END, n_pairs = 0
        FROM chosen QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY start)
    )
)
SELECT word, token FROM state WHERE settled ORDER BY start
"""

CONCATENATE_TOKENS_SQL = """
SELECT document, unhex(string_agg(digits, '' ORDER BY place)) AS decoded, count(*) AS n_known
FROM ids JOIN vocabulary USING (token) GROUP BY document
"""


class Vocabulary(NamedTuple):
    """BPE lookup tables: ``tokens`` (``token``, ``piece``) and ``merges`` (``token``, ``following``, ``merged``)."""

    tokens: pa.Table
    merges: pa.Table


def read_ranks(path: str | None = None) -> Vocabulary:
    """Read a trained vocabulary with a base64 token and its rank on each line.

    The file is read only on the driver. Defaults to the multilingual vocabulary in ``$TOKENIZER_DIR``.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
    ) as ranks_file:
        fields = [line.split() for line in ranks_file if line.strip()]
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in fields}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = [
        (ranks[piece[:split_idx]], ranks[piece[split_idx:]], rank)
        for piece, rank in ranks.items()
        for split_idx in range(1, len(piece))
        if piece[:split_idx] in ranks and piece[split_idx:] in ranks
    ]
    tokens = [pa.array(ranks.values(), pa.int32()), pa.array(ranks, pa.large_binary())]
    return Vocabulary(
        pa.table(tokens, ["token", "piece"]),
        pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "following", "merged"],
        ),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text, without special tokens, and return ``doc_id``, ``n_tokens`` and ``ids``.

    Null or empty text produces no ids. Rows are independent, so duplicate rows and null doc ids are preserved.
    """

    def build_columns(doc_ids: pa.Array, ids: pa.Array, _: Codec) -> list[pa.Array]:
        return [doc_ids, ids.value_lengths(), ids]

    return map_encoded(
        docs,
        vocabulary,
        build_columns,
        "doc_id bigint, n_tokens bigint, ids array<int>",
    )


def map_encoded(
    docs: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[pa.Array, pa.Array, Codec], Sequence],
    schema: str,
) -> DataFrame:
    """Tokenize like :func:`encode`, but apply ``func`` to the ids in the same task instead of returning them.

    ``func`` receives a block's ``doc_id`` and ``ids`` and the codec, and returns columns matching ``schema``.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        with _connect() as database:
            codec = Codec(database, *broadcast_vocab.value)
            for block in iter_blocks(batches, size=_BLOCK_BYTES):
                yield func(block["doc_id"], codec.encode(block["text"]), codec)

    return map_partitions(select_id_and_text(docs), encode_partition, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and the ``decoded`` bytes.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        with _connect() as database:
            codec = Codec(database, *broadcast_vocab.value)
            for block in iter_blocks(batches, "ids"):
                yield [block["doc_id"], codec.decode(block["ids"])]

    rows = encoded.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return map_partitions(rows, decode_partition, "doc_id bigint, decoded binary")


def _connect() -> duckdb.DuckDBPyConnection:
    """Open an in-memory database that uses only the task's single core and never spills to disk."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


class Codec:
    """Per-task BPE encoder and decoder that holds the vocabulary in DuckDB and caches token ids by word."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, tokens: pa.Table, merges: pa.Table
    ):
        self.database = database
        database.from_arrow(merges).create("merges")
        database.from_arrow(tokens).select("token, hex(piece) AS digits").create(
            "vocabulary"
        )
        self.split = regex.compile(SPLIT_PATTERN).findall
        max_token_length = pc.max(pc.binary_length(tokens["piece"])).as_py()
        self.merge_long_words = Template(MERGE_INDEPENDENT_PAIRS_SQL).substitute(
            reach=max_token_length
        )
        # Seed the cache with the vocabulary, so a word that matches a token is encoded as that token.
        self.n_tokens = len(tokens)
        self.words = tokens["piece"].combine_chunks()
        self.ids = to_list_array(
            tokens["token"].to_numpy(), np.ones(self.n_tokens, int)
        )
        single_bytes = pa.array(
            [bytes([byte]) for byte in range(256)], pa.large_binary()
        )
        self.byte_tokens = (
            self.ids.take(pc.index_in(single_bytes, self.words)).flatten().to_numpy()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words_per_text = [
            pa.array(self.split(text or ""), pa.large_binary())
            for text in texts.to_pylist()
        ]
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return _concat_lists(
            ids, np.array([len(text_words) for text_words in words_per_text])
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        blocks = iter_blocks([pa.record_batch([ids], ["ids"])], "ids", _MAX_QUERY_ROWS)
        return pa.concat_arrays([self._concatenate(block["ids"]) for block in blocks])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, running BPE merges only on cache misses."""
        if len(self.words) > self.n_tokens + _REMEMBERED_WORDS:
            n_retained = self.n_tokens + _REMEMBERED_WORDS // 2
            self.words, self.ids = self.words[:n_retained], self.ids[:n_retained]
        word_indices = pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_indices = cache_indices[:-1]
        is_long = pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
        for query, mask in (
            (MERGE_LEFTMOST_PAIR_SQL, ~is_long),
            (self.merge_long_words, is_long),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(misses):
                cache_indices[misses] = len(self.words) + np.arange(len(misses))
                blocks = list(
                    iter_blocks(
                        [pa.record_batch([words.take(misses)], ["word"])],
                        "word",
                        _MAX_QUERY_ROWS,
                    )
                )
                self.words = pa.concat_arrays(
                    [self.words, *(block["word"] for block in blocks)]
                )
                self.ids = pa.concat_arrays(
                    [self.ids, *(self.merge(block["word"], query) for block in blocks)]
                )
        return self.ids.take(cache_indices)

    def merge(self, words: pa.Array, query: str) -> pa.Array:
        """Run a recursive merge query and return the resulting token ids for each word."""
        texts = TextBuffer(words)
        positions = np.arange(len(texts.bytes), dtype=np.int32)
        tokens = self.byte_tokens[texts.bytes]
        next_tokens = np.roll(tokens, -1)
        next_tokens[texts.offsets[1:] - 1] = -1
        symbols = [
            texts.rows_at(positions).astype(np.int32),
            positions,
            tokens,
            next_tokens,
        ]
        self.database.register(
            "symbols", pa.table(symbols, ["word", "start", "token", "following"])
        )
        merged = self.database.execute(query).fetchnumpy()
        return to_list_array(merged["token"], texts.per_row(merged["word"]))

    def _concatenate(self, ids: pa.Array) -> pa.Array:
        tokens, doc_indices = flatten_lists(ids)
        columns = [
            doc_indices.astype(np.int32),
            np.arange(len(tokens), dtype=np.int32),
            tokens,
        ]
        self.database.register("ids", pa.table(columns, ["document", "place", "token"]))
        lengths = np.bincount(doc_indices, minlength=len(ids))
        decoded = [None if length else b"" for length in lengths]
        for doc_idx, value, n_known in self.database.execute(
            CONCATENATE_TOKENS_SQL
        ).fetchall():
            if n_known == lengths[doc_idx]:
                decoded[doc_idx] = value
        return pa.array(decoded, pa.large_binary())


def _concat_lists(lists: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    end_offsets = lists.offsets.to_numpy()[np.cumsum(counts)]
    return to_list_array(lists.flatten(), np.diff(end_offsets, prepend=0))
