"""Token counts and packed pieces against the tokenizer itself."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import jobs, packing, tokens

#: Made-up texts with unusual white space, special strings and scripts.
ODD = [None, "", " ", "\n\n", "  a  b\t\tc \r\n", "a b　c\x1cd\x85\x85e", "x<|endoftext|> y <|startoftext|>z", "it's WE'LL 123 Ünï é e ́x", "日本語 テキスト 🙂🙂", "ΑΣ ΣΑΣ İI", "a" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def counter(tokenizers):
    return Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(tokenizers):
    return Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer(spark, docs, counter, tokenizers, documents):
    rows = list(enumerate(ODD)) + [(None, "no id"), (3, "again")] + [(100 + d["doc_id"], d["text"]) for d in documents[:300]]
    got = tokens.count_tokens(docs(rows), f"{tokenizers}/byte_bpe_50k.json").collect()
    want = [(i, len((t or "").encode()), len(ids(counter, t))) for i, t in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab'sé1.!\n\r\t  \x85\x1c 　ΣİÍ<|endoftext|>")))
def test_units_encode_as_the_whole(tokenizers, counter, encoder, text):
    counts = tokens._count_units(tokens.read_definition(f"{tokenizers}/byte_bpe_50k.json"))
    assert tokens.text_count(text, counts) == len(ids(counter, text))
    encoded = tokens._id_units(tokens.read_definition(f"{tokenizers}/word_bpe_49k.json"))
    assert np.frombuffer(tokens.text_ids(text, encoded), "<u4").tolist() == ids(encoder, text)


def check_layout(rows, capacity):
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


def test_packed_pieces_hold_every_id(spark, docs, encoder, documents):
    rows = list(enumerate(ODD)) + [(100 + d["doc_id"], d["text"]) for d in documents]
    got = jobs.pack_documents(docs(rows).repartition(20), capacity=512).collect()
    want = set()
    for i, text in rows:
        whole = np.array([*ids(encoder, text), 0], "<u4")
        want |= {(i, p, at, len(part := whole[at : at + 512]), zlib.crc32(part.tobytes())) for p, at in enumerate(range(0, len(whole), 512))}
    assert len(got) == len(want) and {tuple(r)[:5] for r in got} == want
    assert check_layout(got, 512) <= 1.03 * sum(r.length for r in got) / 512 + 1


def test_best_fit_prefers_the_tightest_room():
    bins, offsets, free = packing.best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert bins.tolist() == [2, 1, 1, 2, 0] and offsets.tolist() == [0, 0, 7, 6, 0] and free.tolist() == [0, 0, 0]


def test_pieces_that_fill_sequences_in_pairs(spark):
    pieces = spark.createDataFrame([(600, "x")] * 999 + [(400, "y")] * 999, "length int, offset string").repartition(17)
    assert check_layout(packing.pack(pieces, 1000).collect(), 1000) <= 1010
    assert packing.pack(pieces.limit(0), 1000).collect() == []


def test_merge_groups_stay_bounded():
    for partitions in (64, 512):
        sizes = {g: 2_000 for g in range(partitions)} | {7: 90_000}
        following = packing.next_groups(sizes, 50_000)
        held = defaultdict(int)
        for g, n in sizes.items():
            held[following[g]] += n
        assert sorted(held.values())[-2:] == [16_000, 90_000] and len(held) < partitions / 7
    assert packing.next_groups({0: 40_000, 1: 40_000}, 50_000) == {0: 0, 1: 1} and packing.next_groups({}, 5) == {}


def test_pieces_that_fit_nowhere_are_merged_only_once(spark, monkeypatch):
    merges = []
    monkeypatch.setattr(packing, "_merger", lambda *a, of=packing._merger: merges.append(a) or of(*a))
    pieces = spark.range(6400).selectExpr("id", "1100 + id % 800 AS length", "'x' AS open", "'y' AS pack_group").repartition(64)
    got = packing.pack(pieces, 2048)
    assert check_layout(got.collect(), 2048) == 6400 and len(merges) <= 2 and got.columns[:4] == pieces.columns
