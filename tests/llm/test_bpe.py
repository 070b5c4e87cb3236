"""Tests for BPE parity with the tokenizers library and for minimality of the lexicon transducer."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsieve.llm.batches import group_into_lists
from cardsieve.llm.bpe import BpeCodec
from cardsieve.llm.bpe_vocabulary import Vocabulary
from cardsieve.llm.queries import document_tokens, find_word_tokenizer_file
from cardsieve.llm.transducer import Transducer
from tests.comparing import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, table, with_edge_case_ids

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's WE'LL 'tis ''s a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> 1234 ½ aaaaaaa \u0301x",
    "".join(map(chr, range(0xD800))),
    "there" * 5000 + " " + "!" * 3001,
    generate_text("fr", 3000, 1),
    generate_text("en", 3000, 1),
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(find_word_tokenizer_file()))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(find_word_tokenizer_file().read_text(encoding="utf-8"))


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("lexicon_words", [0, 100_000])
def test_encode_and_decode_match_reference_for_any_lexicon_size(
    spark, library, lexicon_words
):
    rows = with_edge_case_ids(TEXTS)
    codec = BpeCodec.compile(
        table(spark, rows + rows[:10]),
        find_word_tokenizer_file(),
        lexicon_words=lexicon_words,
    )
    assert (Transducer(**codec.lexicon.open()).n_states > 100) == (lexicon_words > 0)

    result_df = codec.decode(codec.encode(table(spark, rows))).select(
        "doc_id", "n_tokens", "token_ids", "decoded"
    )
    expected_ids = [
        (i, library.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    ]
    assert_same_rows(
        result_df.collect(),
        [(i, len(ids), ids, library.decode(ids, False)) for i, ids in expected_ids],
    )


@given(
    st.lists(
        st.text(min_size=1) | st.text("aeht's1!é", min_size=1, max_size=90), max_size=20
    )
)
@settings(deadline=None, database=None)
def test_encode_words_matches_reference(library, vocabulary, words):
    expected = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert vocabulary.encode_words(words).to_pylist() == expected


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5), st.lists(st.integers(0, 2), max_size=4)
    )
)
@settings(deadline=None, database=None)
def test_transducer_lookup_matches_lexicon(lexicon):
    words = [*lexicon, "a", "ab", "bbbbbbb", "x", *(word[:-1] for word in lexicon)]
    in_lexicon, word_indices, ids = Transducer.compile(lexicon).look_up(pa.array(words))
    assert in_lexicon.tolist() == [word in lexicon for word in words]
    assert group_into_lists(word_indices, ids, len(words)).to_pylist() == [
        lexicon.get(word, []) for word in words
    ]


def test_transducer_shares_suffix_states_when_token_ids_differ():
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"ed": 8, "ing": 9}
    lexicon = {
        stem + suffix: [first, last]
        for stem, first in stems.items()
        for suffix, last in suffixes.items()
    }
    # States: one initial, four shared by the stems, one each after 'e', 'i' and 'in', one end-of-word and one final.
    assert Transducer.compile(lexicon).n_states == 10


def test_handles_empty_input_and_invalid_token_ids(spark, library):
    codec = BpeCodec.compile(table(spark, []), find_word_tokenizer_file())
    assert codec.round_trip(table(spark, [])).collect() == []
    assert codec.round_trip(table(spark, [(1, None)])).select(
        "packed_ids", "decoded"
    ).collect() == [(b"", "")]
    token_ids_df = table(
        spark,
        [(1, None), (2, [320, None, -1, 10**6, 49407])],
        "n int, token_ids array<bigint>",
    )
    expected = [(1, ""), (2, library.decode([320, 10**6, 49407], False))]
    assert_same_rows(
        codec.decode(token_ids_df).select("n", "decoded").collect(), expected
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end-of-word suffix"):
        Vocabulary(
            find_word_tokenizer_file()
            .with_name("byte_bpe_50k.json")
            .read_text(encoding="utf-8")
        )


def test_matches_reference_on_sample_documents(spark, data_dir, documents, library):
    encodings = library.encode_batch(
        [row["text"] for row in documents.values()], add_special_tokens=False
    )
    expected = [
        (
            i,
            len(e.ids),
            hashlib.sha256(np.array(e.ids, "<u4")).hexdigest(),
            sha256(library.decode(e.ids, False)),
        )
        for i, e in zip(documents, encodings)
    ]
    assert_same_rows(document_tokens(spark, data_dir).collect(), expected)
