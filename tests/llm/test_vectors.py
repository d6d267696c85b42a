"""Embedding groups and top-k search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.llm import embedding_copies, hnsw, jobs, vector_search

ODD = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def linked(rows, least=0.93):
    """vec_id -> (links, smallest reachable vec_id)."""
    good = [(i, l, np.array(v, float) / np.linalg.norm(v)) for i, v, l in rows if usable(v) and any(v) and l is not None]
    near = {i: {j for j, m, w in good if i != j and l == m and len(v) == len(w) and v @ w >= least} for i, l, v in good}
    found = {}
    for i, _, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        found[i] = (len(near.get(i, ())), min(seen))
    return found


def test_groups_of_all_embeddings(spark, tables):
    rows = [tuple(r.values()) for r in pq.read_table(f"{tables}/embeddings.parquet", columns=["vec_id", "embedding", "label"]).to_pylist()]
    got = jobs.embedding_groups(spark, tables).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == linked(rows) and len(got) == len(rows)


@pytest.mark.parametrize("shard_rows", [100, 8192])
def test_dense_groups_over_several_shards(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(embedding_copies, "SHARD_ROWS", shard_rows)
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 16))
    near = [centres[0] + random.normal(size=16) * 0.05 for _ in range(300)] + [c + random.normal(size=16) * 0.1 for c in centres for _ in range(5)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)] + [(1000 + i, v, 0) for i, v in enumerate(ODD)] + [(2000, near[0].tolist(), None), (2001, near[0].tolist(), 0)]
    got = embedding_copies.embedding_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    want = linked(rows)
    assert len(got) == len(rows)
    assert np.mean([want[r.vec_id] == (r.n_links, r.component_id) for r in got]) >= 0.98
    assert sum(r.n_links for r in got) >= 0.98 * sum(n for n, _ in want.values())
    assert all(r.n_links <= want[r.vec_id][0] for r in got)


def best(rows, queries, k):
    whole = {i: np.floor(256 * np.array(v, float)) for i, v in rows if usable(v)}
    found = []
    for q in queries:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])) if q in whole else []
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_best_matches_of_all_embeddings(spark, tables):
    rows = [tuple(r.values()) for r in pq.read_table(f"{tables}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()]
    got = jobs.nearest_embeddings(spark, tables).collect()
    assert sorted(map(tuple, got)) == best(rows, [i for i, _ in rows if i % 50 == 0], 5)


def test_ties_odd_vectors_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 7)
    random = np.random.default_rng(4)
    rows = [(i, random.integers(-2, 3, 2).astype(float).tolist()) for i in range(200)] + [(300 + i, v) for i, v in enumerate(ODD)] + [(400, [1e6, -1e6])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = vector_search.top_k(vectors, vectors.where("vec_id % 10 = 0"), k=6)
    assert sorted(map(tuple, got.collect())) == best(rows, [i for i, _ in rows if i % 10 == 0], 6)
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).collect() == []


def test_fewer_candidates_than_wanted(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vector_search.top_k(vectors, vectors).collect())) == [(0, 1, 1, 256 * 512), (1, 1, 0, 256 * 512)]


def test_every_vector_can_be_reached_and_found():
    """Three thousand near copies of one vector among others, which leave few links to the rest."""
    random = np.random.default_rng(5)
    vectors = random.normal(size=(5000, 24))
    vectors[:3000] = vectors[0] + 0.03 * random.normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = hnsw.build(vectors)
    reached, new = {int(graph.layers[-1].order[0])}, {int(graph.layers[-1].order[0])}
    while new:
        new = {int(x) for x in graph.layers[-1].links[list(new)].ravel() if x >= 0} - reached
        reached |= new
    assert len(reached) == 5000
    truth = vectors @ vectors.T >= 0.93
    assert (embedding_copies.search(graph, vectors, 0.93) & truth).sum() >= 0.99 * truth.sum()
