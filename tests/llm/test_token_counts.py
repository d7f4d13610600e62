"""Tests for token counts against the Hugging Face Unigram tokenizer with the same vocabulary."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from demandsync.llm.queries import VOCABULARY_FILE, token_counts
from demandsync.llm.token_counts import TokenCounter, Vocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, run_reference_sql
from tests.support import to_multiset, collect_sorted


def make_reference_token_counter(vocabulary: Vocabulary):
    byte_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256 * vocabulary.byte_fallback)
    ]
    pieces = [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    return lambda text: len(model.tokenize("▁" + text.replace(" ", "▁"))) if text else 0


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def test_tie_break_prefers_longest_final_piece_over_fewer_tokens():
    scores = {"▁abc": -3.0, "d": -1.0, "▁": -1.0, "a": -1.0, "b": -1.0, "cd": -1.0}
    assert TokenCounter(Vocabulary(scores)).count([b"abcd"]).tolist() == [4]
    assert TokenCounter(Vocabulary(scores | {"d": -0.9})).count([b"abcd"]).tolist() == [
        2
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.none() | st.text("aabé 😀", max_size=14), min_size=1, max_size=4),
)
def test_token_counts_match_reference_with_tied_scores_and_unknown_characters(
    scores, byte_fallback, texts
):
    vocabulary = Vocabulary(scores, byte_fallback)
    actual = TokenCounter(vocabulary).count([text and text.encode() for text in texts])
    assert actual.tolist() == list(map(make_reference_token_counter(vocabulary), texts))


def test_token_counts_match_reference_on_sample_data(spark, small_source, vocabulary):
    reference_counter = make_reference_token_counter(vocabulary)
    rows = run_reference_sql(small_source, "FROM documents ORDER BY doc_id").to_pylist()
    expected = [(row["doc_id"], reference_counter(row["text"])) for row in rows]
    assert (
        collect_sorted(token_counts(spark, small_source), "doc_id", "n_tokens")
        == expected
    )


def test_handles_edge_case_documents_and_empty_input(spark, vocabulary):
    reference_counter = make_reference_token_counter(vocabulary)
    counts_df = count_tokens(documents(spark, EDGE_CASE_DOCUMENTS), vocabulary)
    expected = Counter(
        (doc_id, reference_counter(text), "mine")
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert to_multiset(counts_df.select("doc_id", "n_tokens", "size")) == expected
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
