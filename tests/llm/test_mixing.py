"""Test data mixing against hand-computed budgets and selections from a sorted stream."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from cardsieve.llm.mixing import Mixture, lookup_by_name
from cardsieve.llm.queries import MIXTURE_WEIGHTS, source_mixture
from tests.llm.brute_force import words
from tests.llm.made_up import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, domain string, lang string, source string, tokens bigint"
)
UNIFORM_WEIGHTS = dict.fromkeys(["domain", "lang", "source"], {})


def plan(docs, weights: dict, **kwargs) -> Mixture:
    weight_columns = {
        level: lookup_by_name(level, level_weights, 1.0)
        for level, level_weights in weights.items()
    }
    return Mixture.plan(docs, weight_columns, col("tokens"), **kwargs)


@pytest.mark.parametrize(
    ("supplies", "total", "expected"),
    [
        # Source a is 90 tokens short; the whole shortfall is reallocated to its sibling b.
        ((10, 900, 900, 900), 800, (10, 190, 200, 400)),
        # Both English sources are exhausted; the shortfall goes to French web text before books.
        ((10, 20, 900, 900), 800, (10, 20, 370, 400)),
        # Books exceed their half of the budget only once all web text is exhausted.
        ((10, 20, 30, 900), 800, (10, 20, 30, 740)),
        ((10, 20, 30, 40), 800, (10, 20, 30, 40)),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, supplies, total, expected
):
    leaves = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "fr", "c"),
        ("books", "en", "d"),
    ]
    docs = table(
        spark,
        [(n, *leaf, supply) for n, (leaf, supply) in enumerate(zip(leaves, supplies))],
        DOCUMENT_SCHEMA,
    )
    budgets = (
        plan(docs, UNIFORM_WEIGHTS, total_tokens=total)
        .leaves.select("leaf.source", "budget")
        .collect()
    )
    assert sorted(budgets) == list(zip("abcd", expected))


def test_selection_groups_rows_by_id_and_depends_on_seed(spark):
    docs = table(
        spark,
        [(n or None, "web", "en", "a", 5) for n in range(60)] * 2,
        DOCUMENT_SCHEMA,
    )
    first, second = (
        Counter(
            row.doc_id
            for row in plan(docs, {"source": {}}, total_tokens=300, seed=seed)
            .select(docs)
            .collect()
        )
        for seed in (1, 2)
    )
    assert list(first.values()) == list(second.values()) == [2] * 30 and first != second


def test_document_exceeding_budget_is_selected_in_full(spark):
    docs = table(spark, [(1, None, None, None, 10**12)], DOCUMENT_SCHEMA)
    assert plan(docs, {"source": {}}, total_tokens=1).select(docs).select(
        "doc_id", "epoch"
    ).collect() == [(1, 0)]


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    assert plan(docs, UNIFORM_WEIGHTS).select(docs).collect() == []


def test_mixture_matches_domain_weights_on_sample_data(spark, data_dir, documents):
    mixed = source_mixture(spark, data_dir).toPandas()
    assert mixed.n_words.tolist() == [
        len(words(documents[i]["text"])) for i in mixed.doc_id
    ]
    assert not mixed.duplicated(["doc_id", "epoch"]).any()
    shares = (
        mixed.groupby("domain").n_words.sum()
        / mixed.n_words.sum()
        * sum(MIXTURE_WEIGHTS["domain"].values())
    )
    assert shares.to_dict() == pytest.approx(MIXTURE_WEIGHTS["domain"], rel=0.1)
