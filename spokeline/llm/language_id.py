"""Language identification using averaged hashed subword embeddings (Joulin et al., 2016).

The model has a fixed size and is trained on a bounded sample. Prediction makes a single pass over the full
text of each document, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.llm.staging import select_id_and_text, stage_lookup, stage
from spokeline.llm.texts import map_blocks

UNDETERMINED = "und"

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SUBWORD_SAMPLES_PER_DOCUMENT = 1024
_VIEW_SIZES = (8, 32, 128, 512)
_GATHER_BATCH_ROWS = 1 << 14


class Calibration(NamedTuple):
    """Length-dependent temperature scaling, which gives shorter texts less confident probabilities.

    Attributes:
        sharpness: Logit scale factor approached for very long texts.
        half_size: Subword count at which the scale factor is half of ``sharpness``.
        min_confidence: Minimum probability for a prediction to be accepted.
    """

    sharpness: float = 1.0
    half_size: float = 1.0
    min_confidence: float = 0.5

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * n_subwords / (n_subwords + self.half_size))[:, None]
        )


class Classifier(NamedTuple):
    """Linear classifier with one embedding per subword hash bucket and one weight column per language."""

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration


def train(
    labelled_docs: DataFrame,
    *,
    max_documents: int = 4000,
    dimensions: int = 16,
    updates: int = 30_000,
    learning_rate: float = 0.5,
    precision: float = 0.99,
    seed: int = 0,
) -> Classifier:
    """Train a classifier on the ``text`` and ``lang`` columns; no other column is read.

    Rows with a null language or no letters are dropped, and duplicate rows count once. If no rows remain,
    the returned classifier has no languages.

    Args:
        max_documents: Maximum sample size. The sample is roughly balanced across languages, where enough
            texts are available. Each text is represented by 1,024 subwords sampled from its full length, so
            the sample size is independent of text length.
        updates: Number of stochastic gradient descent steps, each on a subset of one text's subwords.
        precision: Target precision of accepted predictions on a 20% holdout of the sample, evaluated at
            several lengths starting from about one word.
    """
    sample = _sample_training_data(labelled_docs, max_documents)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    embeddings = (
        rng.uniform(-1, 1, (1 << _BUCKET_BITS, dimensions)).astype(np.float32)
        / dimensions
    )
    weights = np.zeros((dimensions, len(languages)), np.float32)
    classifier = Classifier(languages.tolist(), embeddings, weights, Calibration())
    if not len(sample):
        return classifier
    features = (
        sample["draws"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    is_holdout = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4
    _run_sgd(
        classifier,
        features[~is_holdout],
        labels[~is_holdout],
        np.linspace(learning_rate, 0, updates),
        rng,
    )
    calibration_mask = is_holdout if is_holdout.any() else ~is_holdout
    return classifier._replace(
        calibration=_calibrate(
            classifier, features[calibration_mask], labels[calibration_mask], precision
        )
    )


def predict(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, its probability ``score`` and ``accepted``.

    A prediction is accepted if its score meets the calibrated confidence threshold. Ties go to the language
    that sorts first. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
    classifier has no languages. Rows are scored independently, so duplicate rows and null ids are preserved.
    """
    languages, _, weights, calibration = classifier
    embeddings = docs.sparkSession.sparkContext.broadcast(classifier.embeddings)

    def predict_batch(batch: pa.RecordBatch) -> list:
        labels = np.full(len(batch), len(languages))
        scores = np.zeros(len(batch))
        rows = np.flatnonzero(batch["has_letter"].to_numpy(zero_copy_only=False))
        if len(rows) and languages:
            features = [
                hash_subwords(text) for text in batch["text"].take(rows).to_pylist()
            ]
            logits = (
                np.array(
                    [_mean_embedding(embeddings.value, buckets) for buckets in features]
                )
                @ weights
            )
            probabilities = calibration.probabilities(
                logits, np.array([len(buckets) for buckets in features])
            )
            labels[rows], scores[rows] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predictions = pa.array([*languages, UNDETERMINED]).take(labels)
        return [
            batch["doc_id"],
            predictions,
            scores,
            scores >= calibration.min_confidence,
        ]

    rows = select_id_and_text(docs).selectExpr("*", f"{_HAS_LETTER} AS has_letter")
    return map_blocks(
        rows,
        predict_batch,
        "doc_id bigint, lang_pred string, score double, accepted boolean",
    )


def hash_subwords(text: str) -> np.ndarray:
    """Return the hash buckets of all character 2- to 4-grams in the lowercased words, including word boundaries."""
    codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = (codepoints - np.uint32(ord("a")) < 26) | (codepoints > 0xA0)
    codepoints = np.where(in_word, codepoints, np.uint32(ord(" ")))
    hashes = (codepoints[:-1] * _HASH_MULTIPLIER + codepoints[1:]) * _HASH_MULTIPLIER
    subword_hashes = [hashes[in_word[:-1] | in_word[1:]]]
    is_subword = np.ones(len(hashes), bool)
    for offset in range(2, _MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] + codepoints[offset:]) * _HASH_MULTIPLIER
        is_subword = is_subword[:-1] & in_word[offset - 1 : -1]
        subword_hashes.append(hashes[is_subword])
    return (np.concatenate(subword_hashes) >> np.uint32(32 - _BUCKET_BITS)).view(
        np.int32
    )


def _mean_embedding(embeddings: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    total = np.zeros(embeddings.shape[1])
    for start in range(0, len(buckets), _GATHER_BATCH_ROWS):
        vectors = embeddings.take(buckets[start : start + _GATHER_BATCH_ROWS], axis=0)
        total += np.ones(len(vectors), np.float32) @ vectors
    return total / len(buckets)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_training_data(labelled_docs: DataFrame, max_documents: int) -> pa.Table:
    """Collect a stratified sample of subwords (``draws``), sorted by ``lang``. Rank hashes to avoid shuffling text."""

    def sample_subwords(batch: pa.RecordBatch) -> list:
        features = [
            np.random.default_rng(key).choice(
                hash_subwords(text), _SUBWORD_SAMPLES_PER_DOCUMENT
            )
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist())
        ]
        return [batch["lang"], batch["key"], features]

    rows = (
        labelled_docs.selectExpr(
            "CAST(lang AS string) AS lang", "CAST(text AS string) AS text"
        )
        .filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
        .selectExpr("*", "shiftrightunsigned(xxhash64(text), 1) AS key")
    )
    keys = stage(rows.select("lang", "key").distinct())
    # A hash key times its language's document count is roughly proportional to its rank in that language.
    sampled_keys = keys.join(
        stage_lookup(keys.groupBy("lang").count()), "lang"
    ).selectExpr("*", "double(key) * count AS turn")
    sampled_keys = stage_lookup(
        sampled_keys.orderBy("turn", "lang", "key")
        .limit(max_documents)
        .select("lang", "key")
    )
    sample = map_blocks(
        rows.join(sampled_keys, ["lang", "key"]),
        sample_subwords,
        "lang string, key bigint, draws array<int>",
    )
    return (
        sample.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("key", "ascending")])
    )


def _run_sgd(
    classifier: Classifier,
    features: np.ndarray,
    labels: np.ndarray,
    learning_rates: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place, using a random slice of one text's sampled subwords per step."""
    embeddings = classifier.embeddings
    weights = classifier.weights
    rows = rng.integers(len(labels), size=len(learning_rates))
    sizes = rng.choice(_VIEW_SIZES[1:-1], len(learning_rates))
    starts = rng.integers(_SUBWORD_SAMPLES_PER_DOCUMENT - sizes)
    for learning_rate, row, start, size in zip(
        learning_rates.tolist(), rows.tolist(), starts.tolist(), sizes.tolist()
    ):
        buckets, counts = np.unique(
            features[row, start : start + size], return_counts=True
        )
        frequencies = (counts / size).astype(np.float32)
        hidden = frequencies @ embeddings[buckets]
        error = _softmax(hidden @ weights)
        error[labels[row]] -= 1
        embeddings[buckets] -= learning_rate * np.outer(frequencies, weights @ error)
        weights -= learning_rate * np.outer(hidden, error)


def _calibrate(
    classifier: Classifier, features: np.ndarray, labels: np.ndarray, precision: float
) -> Calibration:
    """Find the maximum-likelihood logit scaling and the lowest confidence threshold that meets ``precision``."""
    hidden = [
        _mean_embedding(classifier.embeddings, buckets[:size])
        for size in _VIEW_SIZES
        for buckets in features
    ]
    logits = np.array(hidden) @ classifier.weights
    sizes = np.repeat(_VIEW_SIZES, len(features))
    targets = np.tile(labels, len(_VIEW_SIZES))

    def loss(calibration: Calibration) -> float:
        """Compute cross-entropy with Platt's label smoothing, to avoid overconfidence on an error-free sample."""
        neg_log_probs = -np.log(
            calibration.probabilities(logits, sizes) + np.finfo(float).tiny
        )
        return neg_log_probs[
            np.arange(len(targets)), targets
        ].mean() + neg_log_probs.mean() / (len(targets) + 1)

    param_grid = product(
        np.geomspace(0.25, 16, 13).tolist(), np.geomspace(1, 256, 9).tolist()
    )
    best = min((Calibration(*params) for params in param_grid), key=loss)
    probabilities = best.probabilities(logits, sizes)
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    n_correct = np.cumsum((probabilities.argmax(axis=1) == targets)[confidence_order])
    cutoff_indices = confidence_order[
        n_correct >= precision * np.arange(1, len(targets) + 1)
    ]
    threshold = float(probabilities.max(axis=1)[cutoff_indices].min(initial=1.0))
    return best._replace(min_confidence=max(threshold, best.min_confidence))
