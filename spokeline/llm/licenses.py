"""License detection in a single pass over the texts, with no shuffle.

Texts are streamed through a suffix automaton built from all templates, which yields the longest match
ending at each word. Long matches that appear in the same order in the text and a template are chained, so
a notice is detected even if names, comment markers or a few words differ.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokeline.llm.license_templates import PHRASES, TEMPLATES, Template
from spokeline.llm.staging import select_id_and_text
from spokeline.llm.suffix_automaton import SuffixAutomaton
from spokeline.llm.texts import TextBuffer, hash_slices, map_blocks

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_UNKNOWN_TOKEN = -1


class Span(NamedTuple):
    """A matched word range ``[start, stop)``. ``coverage`` is the fraction of the license template matched."""

    start: int
    stop: int
    label: str
    coverage: float


class _MatchChain(NamedTuple):
    n_covered: int
    start: int
    stop: int
    template_stop: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    min_match: int = 3,
    max_gap: int = 12,
) -> DataFrame:
    """Detect the licenses mentioned or quoted anywhere in each row's text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    The result has ``doc_id``, ``n_words`` and two lists of :class:`Span`: ``mentions``, with every phrase
    occurrence, and ``spans``, with the passages that match a template. Overlapping passages are resolved
    by most matched words, then highest coverage, then template order.

    A null or empty text yields zero words and empty lists. Rows are processed independently, so duplicate
    rows and null ids are preserved.

    Args:
        min_match: Minimum number of consecutive words in a template match.
        max_gap: Maximum number of words between two chained matches, in both the text and the template.
    """
    scanner = _Scanner(templates, phrases, min_match, max_gap)

    def scan_batch(batch: pa.RecordBatch) -> list:
        doc_tokens = scanner.tokens_of(batch["text"])
        return [
            batch["doc_id"],
            list(map(len, doc_tokens)),
            *zip(*map(scanner.find, doc_tokens)),
        ]

    spans_type = (
        "array<struct<start: bigint, stop: bigint, label: string, coverage: double>>"
    )
    return map_blocks(
        select_id_and_text(docs),
        scan_batch,
        f"doc_id bigint, n_words bigint, mentions {spans_type}, spans {spans_type}",
    )


def _hash_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened word hashes of a column and the indices that split them by text."""
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.runs(_IS_WORD_BYTE[texts.bytes])
    hashes = hash_slices(texts.bytes, words.start, words.stop)
    return pa.array(hashes), np.searchsorted(words.start, texts.offsets[1:-1])


class _Scanner:
    """Suffix automaton matcher for templates and phrases, built once and serialized with the tasks."""

    def __init__(
        self,
        templates: Sequence[Template],
        phrases: Mapping[str, str],
        min_match: int,
        max_gap: int,
    ):
        self.templates = templates
        self.min_match = min_match
        self.max_gap = max_gap
        patterns = pa.array(
            [*(template.text for template in templates), *phrases], pa.string()
        )
        self.vocabulary = pc.unique(_hash_words(patterns)[0])
        sequences = [tokens.tolist() for tokens in self.tokens_of(patterns)]
        if not all(sequences):
            raise ValueError(
                "The scan needs templates or phrases, and each of them needs a word"
            )
        self.lengths = list(map(len, sequences))
        self.shortest = min(min_match, *self.lengths)
        self.automaton = SuffixAutomaton(sequences)

        phrases_by_state = defaultdict(list)
        for label, sequence in zip(phrases.values(), sequences[len(templates) :]):
            *_, (state, length) = self.automaton.matching_statistics(sequence)
            phrases_by_state[state].append((length, label))
        self.phrases_ending = [
            [
                phrase
                for suffix in self.automaton.suffixes(state)
                for phrase in phrases_by_state[suffix]
            ]
            for state in range(len(self.automaton.ends))
        ]

    def tokens_of(self, column: pa.Array) -> list[np.ndarray]:
        hashes, split_indices = _hash_words(column)
        return np.split(
            pc.index_in(hashes, self.vocabulary).fill_null(_UNKNOWN_TOKEN).to_numpy(),
            split_indices,
        )

    def find(self, tokens: np.ndarray) -> tuple[list[Span], list[Span]]:
        mentions, matches = [], {}
        for stop, state, length in self._matching_statistics(tokens):
            for phrase_length, label in self.phrases_ending[state]:
                if phrase_length <= length:
                    mentions.append(Span(stop - phrase_length, stop, label, 1.0))
            if length >= self.min_match:
                matches[stop - length] = stop, state
        return sorted(mentions), (
            self._best_spans(matches, len(tokens)) if matches else []
        )

    def _matching_statistics(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(stop, state, length)`` for matches of at least ``self.shortest`` tokens.

        An unknown token resets the automaton, so shorter runs of known tokens are skipped.
        """
        resets = np.concatenate(
            [[-1], np.flatnonzero(tokens == _UNKNOWN_TOKEN), [len(tokens)]]
        )
        runs = np.flatnonzero(np.diff(resets) > self.shortest)
        for start, end in zip((resets[runs] + 1).tolist(), resets[runs + 1].tolist()):
            statistics = self.automaton.matching_statistics(tokens[start:end].tolist())
            for stop, (state, length) in enumerate(statistics, start + 1):
                if length >= self.shortest:
                    yield stop, state, length

    def _chains(
        self, matches: dict[int, tuple[int, int]]
    ) -> Iterator[tuple[int, _MatchChain]]:
        """For each occurrence of a match in a template, yield the highest-coverage chain ending there."""
        chains_by_template = defaultdict(deque)
        for start, (stop, state) in matches.items():
            for template_id, template_stop in self.automaton.ends[state]:
                if template_id >= len(self.templates):
                    continue
                active_chains = chains_by_template[template_id]
                while active_chains and active_chains[0].stop < start - self.max_gap:
                    active_chains.popleft()
                best = _MatchChain(stop - start, start, stop, template_stop)
                for chain in active_chains:
                    advance = template_stop - chain.template_stop
                    gain = min(stop - start, stop - chain.stop, advance)
                    if gain > 0 and advance <= stop - start + self.max_gap:
                        best = max(
                            best,
                            _MatchChain(
                                chain.n_covered + gain, chain.start, stop, template_stop
                            ),
                        )
                active_chains.append(best)
                yield template_id, best

    def _best_spans(
        self, matches: dict[int, tuple[int, int]], n_words: int
    ) -> list[Span]:
        candidates = [
            (-chain.n_covered, self.lengths[template_id], template_id, chain)
            for template_id, chain in self._chains(matches)
            if chain.n_covered
            >= self.templates[template_id].min_coverage * self.lengths[template_id]
        ]
        spans, is_covered = [], np.zeros(n_words, bool)
        for _, length, template_id, chain in sorted(candidates):
            if not is_covered[chain.start : chain.stop].any():
                is_covered[chain.start : chain.stop] = True
                spans.append(
                    Span(
                        chain.start,
                        chain.stop,
                        self.templates[template_id].label,
                        chain.n_covered / length,
                    )
                )
        return sorted(spans)
