"""Hierarchical navigable small-world graphs over unit vectors, searched for many vectors at a time.

Nodes are ordered by level, so each layer is the first part of the list.  All
searches of a batch take their steps together, as array operations.
"""

from __future__ import annotations

import numpy as np

#: Neighbours of a node, and how much smaller each layer is than the one below.
LINKS, THINNER = 32, 16
#: Beam while building, nodes inserted at a time, and open nodes that a search follows in one step.
BUILDING, BATCH, STRIDE = 24, 1024, 2
#: Bytes that remember which nodes a batch of searches has seen.
SEEN = 1 << 23


def layers(size: int) -> list[int]:
    """Number of nodes in each layer, from the lowest."""
    sizes = [size]
    while sizes[-1] > THINNER * LINKS:
        sizes.append(sizes[-1] // THINNER)
    return sizes


def beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``width`` nodes near each query and their cosines, nearest first; missing ones are -1."""
    step = max(1, SEEN // len(links))
    if len(queries) > step:
        parts = [beam(vectors, links, queries[i : i + step], entries[i : i + step], width) for i in range(0, len(queries), step)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    # Counts from 1 within a step, so that a node that two opened ones name is taken once.
    seen = np.zeros((len(queries), len(links) + 1), np.uint8)
    seen[:, -1] = 255
    nodes = np.full((len(queries), width), -1)
    nodes[:, : entries.shape[1]] = entries[:, :width]
    cosines = np.where(nodes >= 0, np.matmul(vectors[nodes], queries[:, :, None])[:, :, 0], -np.inf).astype(np.float32)
    np.put_along_axis(seen, nodes, 255, axis=1)
    unopened, active = nodes >= 0, np.arange(len(queries))
    stride = min(STRIDE, width)
    while len(active):
        own, near, like = unopened[active], nodes[active], cosines[active]
        row = np.arange(len(active))[:, None]
        # Nodes are in order, so the first unopened ones are the nearest.
        places = np.argsort(~own, axis=1, kind="stable")[:, :stride]
        follow = np.where(own[row, places], near[row, places], -1)
        own[row, places] = False
        new = np.where(follow[:, :, None] >= 0, links[follow], -1).reshape(len(active), -1)
        new[seen[active[:, None], new] > 0] = -1
        places = np.arange(1, new.shape[1] + 1, dtype=np.uint8)
        seen[active[:, None], np.where(new >= 0, new, len(links))] = places
        new[seen[active[:, None], new] != places] = -1
        seen[:, -1] = 255
        # With new nodes first, the columns that hold none can go.
        new = -np.sort(-new, axis=1)[:, : max(1, int((new >= 0).sum(axis=1).max()))]
        found = np.where(new >= 0, np.matmul(vectors[new], queries[active][:, :, None])[:, :, 0], np.float32(-np.inf))
        near, like = np.concatenate([near, new], axis=1), np.concatenate([like, found], axis=1)
        own = np.concatenate([own, new >= 0], axis=1)
        order = np.argsort(-like, axis=1, kind="stable")[:, :width]
        nodes[active], cosines[active], unopened[active] = near[row, order], like[row, order], own[row, order]
        active = active[own[row, order].any(axis=1)]
    return nodes, cosines


def spread_out(vectors: np.ndarray, near: np.ndarray, like: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the nodes in ``near``, in order: first those that no chosen one is nearer to than their owner is."""
    if len(near) > BATCH:
        return np.concatenate([spread_out(vectors, near[i : i + BATCH], like[i : i + BATCH], count) for i in range(0, len(near), BATCH)])
    some = vectors[near]
    among = np.matmul(some, some.transpose(0, 2, 1))
    hidden, chosen = near < 0, np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        chosen[:, c] = ~hidden[:, c]
        hidden |= chosen[:, c, None] & (among[:, c] > like)
    order = np.argsort(np.where(near < 0, 2, ~chosen), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(near, order, axis=1)


def in_order(near: np.ndarray, like: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-like, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(near, order, axis=1), np.take_along_axis(like, order, axis=1)


def insert(vectors: np.ndarray, links: np.ndarray, start: int, end: int, near: np.ndarray, like: np.ndarray) -> None:
    """Link the nodes from ``start`` to ``end`` with the nearest found in the layer and in their own batch, both ways."""
    batch = vectors[start:end]
    own = batch @ batch.T
    np.fill_diagonal(own, -np.inf)
    inside = np.argpartition(-own, min(BUILDING, len(own)) - 1, axis=1)[:, :BUILDING]
    own, inside = np.take_along_axis(own, inside, axis=1), inside + start
    near, like = in_order(*(np.concatenate(x, axis=1) for x in zip((near, like), in_order(inside, own, BUILDING))), BUILDING)
    near = np.where(np.isfinite(like), near, -1)
    chosen = spread_out(vectors, near, like, LINKS // 2)
    links[start:end, : chosen.shape[1]] = chosen

    fresh, place = np.nonzero(chosen >= 0)
    told, teller = chosen[fresh, place], fresh + start
    order = np.lexsort((-np.einsum("ij,ij->i", vectors[told], vectors[teller]), told))
    told, teller = told[order], teller[order]
    rank = np.arange(len(told)) - np.searchsorted(told, told)
    told, teller, rank = told[rank < LINKS], teller[rank < LINKS], rank[rank < LINKS]
    nodes, row = np.unique(told, return_inverse=True)
    more = np.full((len(nodes), LINKS), -1)
    more[row, rank] = teller
    more[(more[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
    near = np.concatenate([links[nodes], more], axis=1)
    like = np.where(near >= 0, np.matmul(vectors[near], vectors[nodes][:, :, None])[:, :, 0], -np.inf)
    near, like = in_order(near, like, near.shape[1])
    full = (near >= 0).sum(axis=1) > LINKS
    links[nodes[~full]] = near[~full, :LINKS]
    links[nodes[full]] = spread_out(vectors, near[full], like[full], LINKS)


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The neighbours of each node in each layer, from the lowest; ``vectors`` are unit vectors in no special order."""
    sizes = layers(len(vectors))
    graph = [np.full((n, LINKS), -1, np.int32) for n in sizes]
    start = 0
    while start < len(vectors):
        level = max(i for i, n in enumerate(sizes) if n > start)
        end = min(sizes[level], start + min(BATCH, max(start, 2 * LINKS)))
        queries = vectors[start:end]
        near = np.zeros((len(queries), 1), int) if start else np.full((len(queries), 1), -1)
        like = np.where(near >= 0, queries @ vectors[:1].T, -np.inf)
        for layer in range(len(sizes) - 1, -1, -1):
            if start:
                near, like = beam(vectors, graph[layer][:start], queries, near, BUILDING if layer <= level else STRIDE)
            if layer <= level:
                insert(vectors, graph[layer], start, end, near, like)
        start = end
    return graph


def search(vectors: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``width`` nodes near each query and their cosines, nearest first."""
    near = np.zeros((len(queries), 1), int)
    for links in graph[:0:-1]:
        near, _ = beam(vectors, links, queries, near, STRIDE)
    return beam(vectors, graph[0], queries, near, width)
