"""Encoding and decoding against the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import bpe, jobs, tokens

#: Made-up texts with unusual white space, special strings, scripts and long repeats.
ODD = [None, "", " ", "\n\n", "  a  b\t\tc \r\n", "a b　c\x1cd\x85\x85e", "x<|endoftext|> y <|endoftext|><|endoftext|>z <|endo", "it's WE'LL 123 é e ́x", "日本語 テキスト 🙂🙂", "a" * 5000, "word " * 3000, "-=" * 4000, "�﻿\x00"]


@pytest.fixture(scope="module")
def definition(tokenizers):
    return tokens.read_definition(f"{tokenizers}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def vocabulary(definition):
    return bpe.Vocabulary(definition)


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.text("aehnst -='\n日é<|>"), st.lists(st.sampled_from(["<|endoftext|>", " ", "the", "an", "s", "\r\n"])).map("".join)))
def test_texts_encode_as_by_the_library(definition, library, text):
    [ids] = bpe._encoder(definition).encode([text])
    assert memoryview(ids).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(word=st.text("aehinorst", min_size=2, max_size=40).map(str.encode))
def test_a_guess_without_crossed_borders_is_what_merging_gives(vocabulary, word):
    assert vocabulary.encode([word]) == [vocabulary.merge(word)]


def test_words_with_and_without_wrong_guesses(vocabulary, documents):
    words = list({w.encode() for d in documents for w in (d["text"] or "").split()})
    right = sum(vocabulary.guess(w) == vocabulary.merge(w) for w in words)
    assert vocabulary.encode(words) == [vocabulary.merge(w) for w in words] and 0 < right < len(words)


def test_round_trip_of_documents(spark, docs, library, tokenizers, documents):
    rows = list(enumerate(ODD)) + [(None, "no id"), (3, "again")] + [(100 + d["doc_id"], d["text"]) for d in documents[:300]]
    path = f"{tokenizers}/byte_bpe_50k.json"
    got = bpe.decode_ids(bpe.encode_texts(docs(rows), path), path).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_decoding_odd_ids(spark, library, tokenizers):
    rows = spark.createDataFrame([([50256, 262, 247, 99999, 188],), ([],), (None,)], "ids array<int>")
    got = [r.decoded for r in bpe.decode_ids(rows, f"{tokenizers}/byte_bpe_50k.json").collect()]
    assert got == [library.decode([50256, 262, 247, 99999, 188], skip_special_tokens=False), "", None]


def test_no_documents(spark, docs, tokenizers):
    assert bpe.encode_texts(docs([(1, "a")]).limit(0), f"{tokenizers}/byte_bpe_50k.json").collect() == []


def test_merges_that_share_a_token_are_refused():
    with pytest.raises(ValueError, match="abc"):
        bpe.Vocabulary('{"model": {"vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}, "merges": ["a b", "b c", "ab c", "a bc"]}}')


def test_job_returns_digests(spark, tables, documents):
    rows = {r.doc_id: r for r in jobs.encoded_documents(spark, tables).collect()}
    assert len(rows) == len(documents) and all(len(r.ids_sha256) == 64 for r in rows.values())
