import numpy as np
import pytest

from spokeline.llm import language_id
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)

LABELLED = [
    (i, generate_text(i, 60, lang), lang)
    for i, lang in enumerate(["en"] * 200 + ["de"] * 60 + ["ru"] * 20)
]
UNUSABLE = [
    (1, generate_text(1, 60), None),
    (2, None, "xx"),
    (3, "123 !", "xx"),
    *LABELLED[:9],
]


@pytest.fixture(scope="module")
def classifier(spark):
    return language_id.train(
        make_documents_df(spark, LABELLED + UNUSABLE), max_documents=120
    )


def predict_languages(spark, classifier, texts):
    return sorted(
        language_id.predict(
            make_documents_df(spark, enumerate(texts)), classifier
        ).collect()
    )


def test_classifies_unseen_texts(spark, classifier):
    labels = list(SYLLABLES) * 50
    predictions = predict_languages(
        spark,
        classifier,
        [generate_text(-i, 20, lang) for i, lang in enumerate(labels, 1)],
    )
    assert classifier.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in predictions] == labels
    assert all(row.accepted and 0.9 < row.score <= 1 for row in predictions)


def test_single_word_scores_are_calibrated(spark, classifier):
    labels = list(SYLLABLES) * 100
    predictions = predict_languages(
        spark,
        classifier,
        [generate_text(-i, 1, lang) for i, lang in enumerate(labels, 1)],
    )
    is_correct = np.array(
        [row.lang_pred == lang for row, lang in zip(predictions, labels)]
    )
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert is_correct[[row.accepted for row in predictions]].mean() >= 0.98


def test_rejects_unknown_script_and_scores_full_text(spark, classifier):
    long_text = f"{generate_text(1, 20_000)} {generate_text(2, 150_000, 'de')}"
    unknown_script, mostly_german = predict_languages(
        spark, classifier, ["αβγδ εζηθ ικλμ νξοπ ρστυ φχψω", long_text]
    )
    assert not unknown_script.accepted and unknown_script.lang_pred in SYLLABLES
    assert mostly_german.lang_pred == "de"


def test_handles_edge_case_texts_and_null_ids(spark, classifier):
    for row, text in zip(
        predict_languages(spark, classifier, EDGE_CASE_TEXTS),
        EDGE_CASE_TEXTS,
        strict=True,
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            row.lang_pred in SYLLABLES if has_letter else row[1:] == ("und", 0, False)
        )
    first, second = language_id.predict(
        make_documents_df(spark, [(None, generate_text(1, 30))] * 2), classifier
    ).collect()
    assert first == second and first[:2] == (None, "en")


def test_training_is_independent_of_ids_and_partitioning(spark, classifier):
    rows = [(None, text, lang) for _, text, lang in reversed(LABELLED)]
    retrained = language_id.train(
        make_documents_df(spark, rows, partitions=5), max_documents=120
    )
    assert np.array_equal(retrained.embeddings, classifier.embeddings)


def test_handles_empty_input_and_minimal_training_data(spark, classifier):
    assert predict_languages(spark, classifier, []) == []
    assert predict_languages(
        spark, language_id.train(make_documents_df(spark, [])), ["text"]
    ) == [(0, "und", 0, False)]
    single_doc_classifier = language_id.train(
        make_documents_df(spark, LABELLED[:1]), updates=10
    )
    assert predict_languages(spark, single_doc_classifier, ["text"]) == [
        (0, "en", 1, True)
    ]
