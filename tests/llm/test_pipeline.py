"""Test the corpus pipeline: per-stage results on synthetic data, edge cases and an end-to-end run."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardsieve.llm.queries import find_word_tokenizer_file
from cardsieve.session import store
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, table, with_edge_case_ids

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark):
    clean = {
        n: (generate_text(language, 300, n), language)
        for n, language in enumerate(["en", "fr"] * 12)
    }
    footer = "\nthe footer that many share"
    injected = {
        100: ("12345 !!!", "en"),
        101: (footer, "en"),
        102: (clean[0][0].upper() + " ther", None),
        103: clean[1],
    }
    texts = {
        n: (text + footer, language) for n, (text, language) in clean.items()
    } | injected
    near_duplicate = (104, clean[2][0].replace("\n", " "), None, "src1", None)
    rows = [
        (n, text, language, f"src{n % 3 * 7}", len(text))
        for n, (text, language) in texts.items()
    ]
    docs = table(spark, [*rows, near_duplicate], DOCUMENT_SCHEMA)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, ""), name)
        stage_outputs.append(sorted(docs.collect()))
    identified, trimmed, deduped, mixed, encoded = stage_outputs

    assert {row.doc_id: row.lang for row in identified}.items() >= {
        103: "fr",
        104: "en",
        0: "en",
        23: "fr",
    }.items()
    assert 100 not in {row.doc_id for row in identified}
    assert {row.doc_id for row in identified} - {row.doc_id for row in trimmed} == {101}
    assert [(row.doc_id, row.text, row.n_chars) for row in deduped] == [
        (n, t, len(t)) for n, (t, _) in clean.items()
    ]
    assert set(mixed) < set(deduped) and len(set(mixed)) < len(mixed)
    tokenizer = Tokenizer.from_file(str(find_word_tokenizer_file()))
    expected = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    ]
    assert [(row.doc_id, row.token_ids) for row in encoded] == expected


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 9),
        ("line_dedup", 13),
        ("simhash_near_dedup", 9),
        ("source_mixing", 13),
        ("bpe_encoding", 13),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, n_rows):
    rows = [
        (*row, "en", None, None)
        for row in with_edge_case_ids(
            [*EDGE_CASE_TEXTS, generate_text("en", 100_000, 0)]
        )
    ]
    result = STAGES[name](spark, table(spark, rows, DOCUMENT_SCHEMA), "")
    assert result.count() == n_rows
    assert result.columns == corpus_pipeline.DOCUMENT_COLUMNS or name == "bpe_encoding"
    assert (
        store(
            STAGES[name](spark, table(spark, [], DOCUMENT_SCHEMA), ""), name
        ).collect()
        == []
    )


def test_pipeline_end_to_end_on_sample_data(spark, data_dir, documents):
    encoded = corpus_pipeline.run(spark, data_dir).toPandas()
    assert (
        encoded.n_tokens == encoded.token_ids.map(len)
    ).all() and encoded.n_tokens.min() > 0
    retained_ids = set(encoded.doc_id)
    assert (
        len({documents[doc_id]["text"] for doc_id in retained_ids})
        == len(retained_ids)
        > len(documents) / 2
    )
