"""Runs of repeated words against a search of every period at every word."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import repeats


def all_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            stop = start + q
            while stop < len(words) and words[stop] == words[stop - q]:
                stop += 1
            stretch = words[start:stop]
            if len(stretch) >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, stop - start, q))
            start = stop - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


#: Words with parts that come round several times.
PART = st.builds(lambda part, n, more: (part * n + part)[: len(part) * n + more], st.lists(st.integers(0, 3), min_size=1, max_size=12), st.integers(1, 7), st.integers(0, 11))
TEXT = st.lists(PART, max_size=6).map(lambda parts: [w for p in parts for w in p])


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXT, min_size=1, max_size=4))
def test_runs_of_several_texts(texts):
    starts = np.cumsum([0, *map(len, texts)])
    got = list(zip(*(x.tolist() for x in repeats.find_runs(np.array([w for t in texts for w in t], np.int64), starts))))
    assert got == [(starts[i] + s, n, q) for i, t in enumerate(texts) for s, n, q in all_runs(t)]


@settings(max_examples=200, deadline=None)
@given(values=st.lists(st.integers(0, 40), min_size=1), low=st.integers(0, 50), size=st.integers(1, 50), limit=st.integers(0, 70))
def test_wavelet_tree(values, low, size, limit):
    low, tree = min(low, len(values) - 1), repeats.WaveletTree(np.array(values))
    part = sorted(values[low : low + size])
    at, to = np.array([low]), np.array([low + len(part)])
    assert tree.below(at, to, np.array([limit])) == [sum(v < limit for v in part)]
    assert [int(tree.smallest(at, to, np.array([k]))[0]) for k in range(len(part))] == part


def test_documents(spark, docs, documents):
    long = [f"w{i % 997}" for i in range(5000)]
    # made-up texts: nothing to split, odd white space, one word only, a long period
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "go " * 5000), (4, "a b　c\x1cd a b"), (None, "so it goes " * 4), (6, " ".join(long))]
    rows += [(100 + d["doc_id"], d["text"]) for d in documents[:200]]
    got = repeats.repeated_stretches(docs(rows)).collect()
    want = []
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words) if i != 6 else [(0, 5000, 997)]
        want.append((i, [tuple(r) for r in runs], collapse(words, runs)))
    assert sorted(map(repr, ((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got))) == sorted(map(repr, want))
    assert repeats.repeated_stretches(docs(rows).limit(0)).collect() == []
