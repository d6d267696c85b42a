"""Groups of near copies against all pairs of sets."""

import re
from collections import defaultdict

from riskframe.llm import jobs
from riskframe.llm.components import connected_components
from riskframe.llm.near_copies import near_copies


def word_sets(text, width=5):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def grouped(rows):
    """doc_id -> (size, smallest reachable doc_id) by comparing every pair that shares a shingle."""
    sets, holders = [word_sets(t) for _, t in rows], defaultdict(list)
    shared = defaultdict(int)
    for i, s in enumerate(sets):
        for x in s:
            for j in holders[x]:
                shared[i, j] += 1
            holders[x].append(i)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, j), n in shared.items():
        if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
            root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return {doc_id: (len(s), least[find(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets))}


def test_groups_of_all_documents(spark, tables, documents):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_copy_groups(spark, tables).collect()}
    assert got == grouped([(d["doc_id"], d["text"]) for d in documents])


def test_edited_short_and_empty_texts(spark, docs):
    base = [f"w{i}" for i in range(60)]
    rows = [(50 - k, " ".join(base[:k] + [f"new{k}"] + base[k + 1 :])) for k in range(0, 50, 3)]
    rows += [(100, "One two"), (101, "one\ttwo "), (102, "two one"), (103, ""), (104, None), (105, " \n"), (106, "Ä b c d e"), (107, "ä b c d e")]
    got = near_copies(docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == grouped(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def words(name, n):
    return [f"{name}_{i}" for i in range(n)]


def test_copies_among_many_texts_of_one_template(spark, docs):
    """Any two texts share 84 of 116 words, too few; each pair has two more in common."""
    rows = [(i, words("template", 84) + words(f"own{i}", 16)) for i in range(1000)]
    for i in range(0, 200, 2):
        rows[i + 1][1][-2:] = rows[i][1][-2:]
    got = near_copies(docs([(i, " ".join(text)) for i, text in rows]), width=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 if i < 200 else i for i, _ in rows}


def test_one_link_between_two_large_groups(spark, docs):
    """Texts share 90 words within a group and 84 across; one pair across has two more in common."""
    rows = [(i, words("both", 84) + words(f"group{i % 2}", 6) + words(f"own{i}", 10)) for i in range(1000)]
    rows[501][1][-2:] = rows[500][1][-2:]
    got = near_copies(docs([(i, " ".join(text)) for i, text in rows]), width=1).collect()
    assert {r.component_id for r in got} == {0}


def test_repeated_rows_and_missing_ids(spark, docs):
    got = near_copies(docs([(7, "a b c"), (7, "a b c"), (9, "a b c"), (None, "a b c")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_copies(docs([(1, "x")]).limit(0)).collect() == []


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 7), (7, 5), (3, 3), (200, None)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {5: 5, 7: 5, 9: 5}
