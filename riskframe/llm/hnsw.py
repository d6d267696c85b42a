"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links kept for each vector and layer; beam while building; vectors inserted or searched together.
LINKS, BUILD_BEAM, TOGETHER = 16, 48, 256
#: Vectors that a beam opens in one step.
OPENED = 4


@dataclass
class Layer:
    """``links[x]``: neighbours of vector x, -1 where there are fewer. The first ``size`` of ``order`` are in."""

    order: np.ndarray
    links: np.ndarray
    size: int = 0


@dataclass
class Graph:
    vectors: np.ndarray
    layers: list[Layer]  # from the sparse top to the full bottom


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar vectors that each query's beam reaches from its ``entry``; -1 and -inf fill up."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids, scores, opened = np.full((n, width), -1), np.full((n, width), -np.inf), np.ones((n, width), bool)
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    ids[:, 0], scores[:, 0], opened[:, 0] = entry, np.einsum("qd,qd->q", queries, vectors[entry]), False
    seen[rows[:, 0], entry] = True
    while not opened.all():
        nearest = np.argsort(np.where(opened, np.inf, -scores), axis=1)[:, :OPENED]
        at = np.where(np.take_along_axis(opened, nearest, 1), -1, np.take_along_axis(ids, nearest, 1))
        np.put_along_axis(opened, nearest, True, 1)
        near = np.where(at[:, :, None] >= 0, links[at], -1).reshape(n, -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near = np.where(seen[rows, near], -1, near)
        seen[rows, near] = True
        new = np.where(near >= 0, np.einsum("qd,qmd->qm", queries, vectors[near]), -np.inf)
        ids, scores = np.concatenate([ids, near], 1), np.concatenate([scores, new], 1)
        opened = np.concatenate([opened, near < 0], 1)
        best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        ids, scores, opened = (np.take_along_axis(x, best, 1) for x in (ids, scores, opened))
    return ids, scores


def _chosen(vectors: np.ndarray, of: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` of the candidates ``near``, each nearer to its vector than to those chosen before it.

    That keeps links leading out of dense groups. Places left over go to the nearest others.
    """
    scores = np.where((near >= 0) & (near != of[:, None]), np.einsum("qd,qmd->qm", vectors[of], vectors[near]), -np.inf)
    order = np.argsort(-scores, axis=1, kind="stable")
    near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
    between = np.einsum("qmd,qnd->qmn", vectors[near], vectors[near])
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        closest = np.where(chosen, between[:, c], -np.inf).max(1)
        chosen[:, c] = (scores[:, c] > closest) & (chosen.sum(1) < LINKS) & np.isfinite(scores[:, c])
    first = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    return np.where(np.isfinite(np.take_along_axis(scores, first, 1)), np.take_along_axis(near, first, 1), -1)


def _insert(vectors: np.ndarray, layer: Layer, new: np.ndarray, entry: np.ndarray) -> None:
    near = np.full((len(new), 0), -1)
    if layer.size:
        near, _ = _beam(vectors, layer.links, vectors[new], entry, BUILD_BEAM)
    among = vectors[new] @ vectors[new].T
    np.fill_diagonal(among, -np.inf)
    closest = new[np.argsort(-among, axis=1)[:, : LINKS]] if len(new) > 1 else np.full((1, 0), -1)
    layer.links[new, : LINKS] = -1
    found = np.concatenate([near, closest], 1)
    links = _chosen(vectors, new, found)
    layer.links[new, : links.shape[1]] = links
    # the other ends link back; where that makes too many, they choose anew
    source, target = np.repeat(new, links.shape[1]), links.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    ends, starts, counts = np.unique(target, return_index=True, return_counts=True)
    for at in range(0, len(ends), TOGETHER):
        some, n = ends[at : at + TOGETHER], counts[at : at + TOGETHER]
        place = np.arange(min(int(n.max()), 2 * LINKS))[None, :]
        back = np.where(place < n[:, None], source[np.minimum(starts[at : at + TOGETHER][:, None] + place, len(source) - 1)], -1)
        both = np.sort(np.concatenate([layer.links[some], back], 1), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        kept = _chosen(vectors, some, both)
        layer.links[some, : kept.shape[1]] = kept
    layer.size += len(new)


def build(vectors: np.ndarray, seed: int = 0) -> Graph:
    """Layers from the top down; each holds all vectors of the one above and about ``LINKS`` times as many."""
    n = len(vectors)
    order = np.random.default_rng(seed).permutation(n)
    graph, sizes = Graph(vectors, []), [n]
    while sizes[-1] > TOGETHER:
        sizes.append(sizes[-1] // LINKS)
    for size in reversed(sizes):
        layer = Layer(order[:size], np.full((n, LINKS), -1))
        for at in range(0, size, TOGETHER):
            new = order[at : min(size, at + TOGETHER)]
            entry = _entries(graph, vectors[new]) if graph.layers else np.full(len(new), order[0])
            _insert(vectors, layer, new, entry)
        graph.layers.append(layer)
    _bridge(graph)
    return graph


def _bridge(graph: Graph) -> None:
    """Gives every vector that links don't reach, or one of its group, a link from the most similar one that they do.

    Dense groups of near copies otherwise keep all their links to themselves.
    Each vector of the bottom layer has one more place for such a link.
    """
    bottom, vectors = graph.layers[-1], graph.vectors
    bottom.links = np.concatenate([bottom.links, np.full((len(vectors), 1), -1)], 1)
    reached, new = np.zeros(len(vectors) + 1, bool), bottom.order[:1]
    while True:
        while len(new):
            reached[new] = True
            new = np.unique(bottom.links[new])
            new = new[(new >= 0) & ~reached[new]]
        cut_off = np.flatnonzero(~reached[:-1])
        if not len(cut_off):
            return
        free = np.flatnonzero(reached[:-1] & (bottom.links[:, -1] < 0))
        bottom.links[free[(vectors[free] @ vectors[cut_off[0]]).argmax()], -1] = cut_off[0]
        new = cut_off[:1]


def _entries(graph: Graph, queries: np.ndarray, above: int | None = None) -> np.ndarray:
    """Where to enter the layer under the first ``above`` layers (under all of them, by default)."""
    entry = np.full(len(queries), graph.layers[0].order[0])
    for layer in graph.layers[:above]:
        ids, scores = _beam(graph.vectors, layer.links, queries, entry, OPENED)
        entry = ids[np.arange(len(ids)), scores.argmax(1)]
    return entry


def within(graph: Graph, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
    """A mask, queries by vectors: those found with a product of at least ``least``.

    Where a beam finds some, it widens to all their neighbours that qualify too.
    """
    links, vectors = graph.layers[-1].links, graph.vectors
    found = np.zeros((len(queries), len(vectors)), bool)
    for at in range(0, len(queries), TOGETHER):
        some = queries[at : at + TOGETHER]
        ids, scores = _beam(vectors, links, some, _entries(graph, some, -1) if len(graph.layers) > 1 else _entries(graph, some, 0), min(beam, len(vectors)))
        good = found[at : at + TOGETHER]
        rows, columns = np.nonzero(scores >= least)
        rows, nodes = rows, ids[rows, columns]
        good[rows, nodes] = True
        seen = good.copy()
        while len(rows):
            fresh = np.zeros((len(some), len(vectors) + 1), bool)
            fresh[rows[:, None], links[nodes]] = True
            rows, nodes = np.nonzero(fresh[:, :-1] & ~seen)
            seen[rows, nodes] = True
            fits = np.concatenate([np.einsum("pd,pd->p", some[rows[i : i + 65536]], vectors[nodes[i : i + 65536]]) >= least for i in range(0, len(rows), 65536)] or [np.zeros(0, bool)])
            rows, nodes = rows[fits], nodes[fits]
            good[rows, nodes] = True
    return found
