"""Repeated lines and source budgets against plain-Python versions."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from riskframe.llm import jobs, mixing
from riskframe.llm.lines import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LICENCE = "This footer has more than twenty letters"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def kept_lines(rows):
    """(lines, lines dropped, text) of each row."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)] - {None}) < 3 or i == max(holders[key(x)] - {None})]
        found.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return found


def test_lines_of_all_documents(spark, tables, documents):
    got = jobs.documents_without_repeated_lines(spark, tables).collect()
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in kept_lines([(d["doc_id"], d["text"]) for d in documents])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_odd_lines_and_other_columns(spark, docs):
    rows = [(1, f"{LICENCE}\na\n {LICENCE.upper()}\t\n"), (2, LICENCE), (3, f"{LICENCE}\r\n{LICENCE}"), (3, "x"), (4, ""), (5, None), (None, f"b\n{LICENCE}"), (6, "\n\n"), (7, "é" * 19), (8, "é" * 19), (9, "é" * 19)]
    frame = docs(rows)
    got = drop_repeated_lines(frame)
    assert got.columns == [*(c for c in frame.columns if c != "n_lines"), "n_lines", "n_dropped"]
    assert sorted((repr(r.doc_id), r.n_lines, r.n_dropped, r.text or "") for r in got.collect()) == sorted((repr(i), *r) for i, *r in kept_lines(rows))
    assert drop_repeated_lines(frame.limit(0)).collect() == []


def targets(sizes, share=1.5, most=2.0):
    """Hands out the excess again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        open_ = [s for s in order if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        found = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_} | {s: most * sizes[s] for s in full}
        over = {s for s in open_ if found[s] > most * sizes[s]}
        if not over:
            return found
        full |= over


def check_mix(rows, texts):
    sizes = Counter()
    for text, source in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want, taken = targets(sizes), Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes) and len(rows) == len(texts)


def test_mix_of_all_documents(spark, tables, documents):
    rows = jobs.source_mix(spark, tables).collect()
    check_mix(rows, [(d["text"], d["source"]) for d in documents])
    assert sorted(map(repr, rows)) == sorted(map(repr, jobs.source_mix(spark, tables).collect()))


def test_odd_sources_over_many_ranges(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 7)
    rows = [(i, "w " * (i % 9), ("a", "b", "", None, "é", "Z")[min(i % 11, 5)]) for i in range(300)] + [(1, None, "only null"), (None, "x y", None), (5, "same row", "b"), (5, "same row", "b")]
    frame = docs(rows)
    check_mix(mixing.mix_sources(frame).collect(), [(t, s) for _, t, s in rows])
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    most = Counter(map(repr, frame.collect()))
    assert all(n <= 2 * most[r] for r, n in Counter(map(repr, mixed.collect())).items())
    assert mixing.mix_sources(frame.limit(0)).collect() == [] == mixing.mixed_documents(frame.limit(0)).collect()
