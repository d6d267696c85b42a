"""Aligned tokens against whole texts encoded by both libraries, byte by byte."""

import gc
import hashlib
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskframe.llm import alignment, bpe

#: Made-up texts with unusual white space, special strings and scripts; the piece with U+2581 can't be restored.
ODD = [None, "", " ", "\n\n", "  a  b\t\tc \r\n", "a);\r\n  b", "x<|endoftext|> <s> </s> <unk> <0x41>", "日本語 テキスト 🙂🙂 é", "a ▁ b", "a" * 5000, "-=" * 500, "word " * 3000, "a "]


@pytest.fixture(scope="module")
def files(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def groups(files):
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    names = {i: bpe.token_bytes(t) for t, i in a.get_vocab().items()}

    def find(text):
        if not text:
            return []
        one, two = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts = [names[i] for i in one], [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in two]
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            return []
        ends = [list(accumulate(map(len, p))) for p in parts]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        found = [([], []) for _ in cuts]
        for side, ids in enumerate((one, two)):
            for i, end in zip(ids, ends[side]):
                found[bisect_left(cuts, end)][side].append(i)
        return found

    return find


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(), st.text("ab;). \n\r\té日🙂▁　")))
def test_units_align_as_the_whole(files, groups, text):
    aligner = alignment._aligner(*alignment._read(*files))
    found = aligner.find(aligner.cut.findall(" " + text)) if text else []
    want = [",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups(text)]
    assert ([] if None in found else [g for u in found for g in u.text.split(";")]) == want


def expected(rows, groups):
    found = [groups(text) for _, text in rows]
    counts = Counter(pair for gs in found for pair in {(a, b) for x, y in gs for a in x for b in y})
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    for (i, _), gs in zip(rows, found):
        links = [(a, b) for x, y in gs for a in x for b in y]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in gs)
        yield (i, sum(len(x) for x, _ in gs), sum(len(y) for _, y in gs), len(gs), len(links), sum(counts[p] == most[p[0]] for p in links),
               sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if gs else "")


def test_counts_over_a_corpus(spark, docs, files, groups, documents):
    rows = list(enumerate(ODD)) + [(None, "no id"), (3, "again")] + [(100 + d["doc_id"], d["text"]) for d in documents[:150]]
    got = alignment.link_counts(docs(rows).repartition(5), *files).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(rows, groups)))
    assert alignment.link_counts(docs(rows[:2]), *files).count() == 2
    assert alignment.link_counts(docs(rows).limit(0), *files).collect() == []


def test_groups_of_texts(spark, docs, files, groups):
    rows = [r for r in enumerate(ODD) if len(r[1] or "") < 100]
    got = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in alignment.aligned_groups(docs(rows), *files).collect()}
    assert got == {i: groups(text) for i, text in rows}


def test_blocks_free_their_memory_without_the_collector(files):
    aligner = alignment._aligner(*alignment._read(*files))
    texts = [aligner.cut.findall(" made up for this test")]
    gc.collect()
    gc.disable()
    try:
        alignment._block(aligner, 0, [1], texts)
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_full_dictionary_keeps_the_newest_units(files, monkeypatch):
    monkeypatch.setattr(alignment, "MOST_UNITS", 40)
    aligner = alignment.Aligner(*alignment._read(*files))
    for i in range(10):
        units = [f" u{i}x{j}" for j in range(20)] + [" common"]
        found = aligner.find(units)
        assert found == aligner.align(units)
        assert len(aligner.units) <= 20 + len(units) + len(aligner.single) and all(u in aligner.units for u in units)
