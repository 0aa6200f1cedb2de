"""Tests for language identification: exact CRF inference, held-out accuracy and code switching."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    read_sample_table,
)
from tests.support import collect_sorted_rows
from ticketrail.llm.chain import label_posteriors
from ticketrail.llm.language_id import fit_language_model, identify_languages
from ticketrail.llm.tables import DOCUMENTS

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(
        DOCUMENTS.read(spark, sample_dir).filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen_words(sample_dir) -> dict[str, list[str]]:
    """Return the alphabetic words from the held-out documents, grouped by language."""
    words_by_lang = {}
    for doc in read_sample_table(sample_dir, "documents").to_pylist()[1::2]:
        words_by_lang.setdefault(doc["lang"], []).extend(
            filter(str.isalpha, doc["text"].split())
        )
    return words_by_lang


def test_posteriors_match_sum_over_all_paths():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(3, 3))
    is_start = np.isin(np.arange(7), [0, 4, 5])
    label_weights = np.zeros((3, 7))
    transition_weights = np.zeros((3, 3))
    for path in map(np.array, product(range(3), repeat=7)):
        transition_indices = path[:-1][~is_start[1:]], path[1:][~is_start[1:]]
        weight = np.exp(
            scores[path, range(7)].sum() + transitions[transition_indices].sum()
        )
        label_weights[path, range(7)] += weight
        np.add.at(transition_weights, transition_indices, weight)

    posteriors, transition_counts = label_posteriors(scores, is_start, transitions)
    assert posteriors == pytest.approx(
        label_weights / label_weights[:, 0].sum(), abs=1e-5
    )
    assert transition_counts == pytest.approx(
        transition_weights / label_weights[:, 0].sum(), abs=1e-5
    )


def test_evidence_propagates_within_but_not_across_sequences():
    scores = np.zeros((2, 1000))
    scores[0, 450] = 5
    posteriors, _ = label_posteriors(
        scores, np.isin(np.arange(1000), [0, 900]), np.eye(2) * 14
    )
    assert posteriors[0, [0, 899, 900]] == pytest.approx([0.993, 0.993, 0.5], abs=1e-3)


def test_identifies_language_per_word_in_code_switched_text(spark, model, unseen_words):
    # Build synthetic text by concatenating twelve-word passages in alternating languages.
    passages = product(range(0, 3000, 100), unseen_words)
    expected = [
        (lang, word)
        for start, lang in passages
        for word in unseen_words[lang][start : start + 12]
    ]
    text = " ".join(word for _, word in expected)

    result = identify_languages(
        make_df_with_extra_columns(spark, [(1, text)]), model
    ).first()

    predictions = [
        (span.lang, word)
        for span in result.lang_spans
        for word in text[span.start : span.end].split()
    ]
    assert [word for _, word in predictions] == text.split()
    assert (
        np.mean(
            [prediction == target for prediction, target in zip(predictions, expected)]
        )
        > 0.95
    )
    assert result.score < 0.4
    assert (model.transitions.argmax(axis=1) == np.arange(len(model.languages))).all()


def test_handles_edge_case_and_long_texts(spark, model, unseen_words):
    german, french = (" ".join(unseen_words[lang][:2000]) for lang in ("de", "fr"))
    texts = [
        None,
        "",
        " 12 + 3\ń",
        german,
        german,
        " ".join([german] * 40 + [french] * 160),
        "中文",
    ]
    docs_df = make_df_with_extra_columns(spark, list(enumerate(texts))).withColumn(
        "score", F.lit("replaced")
    )

    result = identify_languages(docs_df, model).toArrow().sort_by("doc_id")

    assert result["lang_pred"].to_pylist()[:6] == [
        "und",
        "und",
        "und",
        "de",
        "de",
        "fr",
    ]
    assert result["lang_pred"][6].as_py() in model.languages
    assert collect_sorted_rows(result[:3], "score", "lang_spans") == [(0.0, [])] * 3
    assert_extra_columns_preserved(result)


def test_fit_ignores_row_order_duplicates_and_invalid_rows(spark, unseen_words):
    rows = [
        (" ".join(words[start : start + 50]), lang)
        for lang, words in unseen_words.items()
        for start in range(0, 2000, 50)
    ]
    noisy_rows = [
        *rows[::-1],
        *rows[:30],
        (None, "de"),
        ("123", "xx"),
        ("unlabelled", None),
    ]
    clean_model, noisy_model = (
        fit_language_model(
            make_df_with_extra_columns(spark, input_rows, LABELLED_SCHEMA),
            sample_chars=8000,
        )
        for input_rows in (rows, noisy_rows)
    )
    assert clean_model.languages == noisy_model.languages == sorted(unseen_words)
    assert np.array_equal(clean_model.weights, noisy_model.weights)


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(make_df_with_extra_columns(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(
            make_df_with_extra_columns(spark, [(1, "some words")]), model
        ),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert (
        identify_languages(make_df_with_extra_columns(spark, []), model).collect() == []
    )
