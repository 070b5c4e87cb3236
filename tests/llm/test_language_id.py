"""Tests for language identification: exact code lengths, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from cardsieve.llm.language_id import LanguageIdentifier, filter_identified
from cardsieve.llm.queries import document_languages
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    table,
    with_edge_case_ids,
)

LABELLED_SCHEMA = "lang string, text string"
TRAINING_TEXTS = {
    language: [generate_text(language, 60, seed) for seed in range(8)]
    for language in SYLLABLES
}


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (language, text) for language, texts in TRAINING_TEXTS.items() for text in texts
    ]
    ignored_rows = [*rows[:3], (None, "unlabelled"), ("xx", None), ("xx", "")]
    return LanguageIdentifier.fit(table(spark, rows + ignored_rows, LABELLED_SCHEMA))


@pytest.mark.usefixtures("small_slices")
def test_predictions_match_reference_code_lengths(spark, identifier):
    coders = {
        language: brute_force.ppm_coder(texts, 4)
        for language, texts in TRAINING_TEXTS.items()
    }

    def compute_expected_prediction(text: str | None) -> tuple:
        if not any(map(str.isalpha, text or "")):
            return "und", 0.0, None
        bits = {language: coder(text) for language, coder in coders.items()}
        best = min(bits, key=bits.get)
        return (
            best,
            1 / sum(2 ** (bits[best] - other) for other in bits.values()),
            bits[best] / len(text.encode()),
        )

    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text("fr", 30, 99) + generate_text("ru", 900, 99),
            generate_text("en", 20, 99),
        ]
    )
    result_df = identifier.predict(table(spark, rows)).select(
        "doc_id", "lang_pred", "score", "bits_per_byte", "key"
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, *compute_expected_prediction(text), "mine") for doc_id, text in rows],
    )


@pytest.mark.parametrize("context", [b"ther", b"xyth", b"????", b"\xff\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(identifier, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(-identifier.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(
        1
    )


def test_rejects_unknown_scripts_and_texts_without_letters(spark, identifier):
    docs = table(
        spark,
        [
            (1, generate_text("fr", 40, 50)),
            (2, "日本語のテキストです"),
            (3, "1234"),
            (4, None),
        ],
    )
    assert filter_identified(identifier.predict(docs)).select(
        "doc_id", "lang_pred"
    ).collect() == [(1, "fr")]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = LanguageIdentifier.fit(
        table(spark, [("b", "same text"), ("a", "same text")], LABELLED_SCHEMA)
    )
    assert tied_model.predict(table(spark, [(1, "text")])).select(
        "lang_pred", "score"
    ).collect() == [("a", 0.5)]


def test_limits_sample_and_model_size_without_dropping_rare_language(spark):
    rows = [
        *(("en", generate_text("en", 50, seed)) for seed in range(300)),
        ("ru", generate_text("ru", 2000, 0)),
    ]
    trees = LanguageIdentifier.fit(
        table(spark, rows, LABELLED_SCHEMA), sample_bytes=2000, max_grams=400
    ).trees
    assert list(trees) == ["en", "ru"]
    assert sum(len(tree.depths[-1].grams) for tree in trees.values()) == 400


def test_fit_and_predict_handle_empty_input(spark, identifier):
    untrained = LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA))
    assert untrained.predict(table(spark, [(1, "words")])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert identifier.predict(table(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, data_dir, documents):
    rows = document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in documents
    }
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
