"""Test quality metrics and Kneser-Ney perplexity against a brute-force reference, and perplexity band filtering."""

import random

import pandas as pd
import pytest

from cardsieve.llm.kneser_ney import KneserNeyModel
from cardsieve.llm.quality import METRICS, evaluate_quality
from cardsieve.llm.queries import document_quality
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, table, with_edge_case_ids

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def compute_expected_rows(
    rows: list[tuple], training: list[tuple], order: int
) -> list[tuple]:
    coders = {
        language: brute_force.kneser_ney_coder(
            [text for _, text, doc_lang in training if doc_lang == language], order
        )
        for language in {row[2] for row in rows}
    }
    return [
        (
            i,
            *brute_force.quality_metrics(text),
            2 ** (coders[lang](text) / len(text.encode())) if text else None,
        )
        for i, text, lang in rows
    ]


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    ("order", "common_entries"), [(5, 1_000_000), (5, 300), (1, 0)]
)
def test_scores_match_brute_force_for_any_executor_entry_limit(
    spark, order, common_entries
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d\n# x\n\n\n# x\n# x ",
        "a a a a",
        generate_text("en", 1500, 0),
    ]
    training = [(*row, "en") for row in with_edge_case_ids(texts)] + [
        (50 + n, generate_text("ru", 40, n), None) for n in range(5)
    ]
    rows = [
        *training,
        (90, generate_text("fr", 60, 1), "en"),
        (91, generate_text("ru", 60, 77), None),
        (92, "unheard of", "xx"),
    ]

    model = KneserNeyModel.fit(
        table(spark, training, DOCUMENT_SCHEMA),
        order=order,
        common_entries=common_entries,
    )
    assert len(model.common.open()["keys"]) <= common_entries
    actual = evaluate_quality(table(spark, rows, DOCUMENT_SCHEMA), model).select(
        "doc_id", *METRICS, "byte_perplexity"
    )
    assert_same_rows(
        actual.collect(), compute_expected_rows(rows, training, order), 1e-8
    )


def test_perplexity_bands_are_computed_per_language(spark):
    # The garbled and padded texts are synthetic.
    rng = random.Random(0)
    garbled = " ".join("".join(rng.choices("qzxjkvw0123", k=6)) for _ in range(120))
    padded = " ".join(word + "." * 30 for word in generate_text("en", 120, 500).split())
    rows = [
        (n, generate_text(language, 120, n), language)
        for n, language in enumerate(["en", "ru"] * 40)
    ]
    rows += [
        (100, garbled, "en"),
        (101, padded, "en"),
        (102, generate_text("en", 49, 7), "en"),
        (103, "a b c " * 40, "en"),
    ]
    docs = table(spark, [*rows, (104, None, None)], DOCUMENT_SCHEMA)

    results = {
        row.doc_id: row
        for row in evaluate_quality(docs, KneserNeyModel.fit(docs, order=3)).collect()
    }
    assert {i for i, row in results.items() if row.base_failed} == {102, 103, 104}
    rejected_ids = {i for i, row in results.items() if not row.kept}
    assert rejected_ids >= {100, 101, 102, 103, 104} and len(rejected_ids) <= 7
    assert results[100].byte_perplexity > results[100].byte_upper_band
    assert results[101].byte_perplexity < results[101].byte_lower_band
    assert results[1].byte_upper_band < results[0].byte_lower_band
    assert results[0].word_perplexity == pytest.approx(
        results[0].byte_perplexity ** (len(rows[0][1]) / 120)
    )


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    assert evaluate_quality(docs, KneserNeyModel.fit(docs, order=2)).collect() == []


def test_quality_filter_agrees_with_labels_on_sample_data(spark, data_dir, documents):
    actual = document_quality(spark, data_dir).toPandas()
    expected = [
        (i, *brute_force.quality_metrics(row["text"])) for i, row in documents.items()
    ]
    assert_same_rows(actual[["doc_id", *METRICS]].itertuples(index=False), expected)
    labeled = actual[~actual.base_failed].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    retention_rates = labeled.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.5
