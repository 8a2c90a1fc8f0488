"""A directed graph over vectors in which greedy walks find near neighbours.

Vectors are inserted in growing batches.  A search in the graph so far proposes
each new one's neighbours; of these it keeps an edge to the nearest, then drops
those that a kept one is clearly nearer to, and so on.  The few long edges that
remain let a walk cross the data quickly.  All steps work on whole batches.
"""

from __future__ import annotations

import numpy as np

#: Edges per vector.
DEGREE = 32
#: Candidates a search keeps while a vector is inserted.
BUILD_BEAM = 48
#: A candidate is dropped if a kept neighbour is nearer to it by this factor (of squared distances).
RELAXED = 1.2 ** 2
#: Candidates whose edges are followed at a time.
EXPAND = 4
#: Vectors searched for at a time.
BATCH = 512


def _squared(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def beam_search(x: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ``beam`` nearest rows of ``x`` met (-1: fewer were met) and their squared distances, nearest first.

    ``graph`` holds each row's out-neighbours, padded with -1.
    """
    n, norms = len(queries), _squared(x)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(x) + 1), dtype=bool)  # the last column stands for -1
    seen[:, -1] = True
    seen[:, starts] = True
    ids = np.full((n, beam), -1)
    dist = np.full((n, beam), np.inf, dtype=np.float32)
    todo = np.zeros((n, beam), dtype=bool)
    new = np.broadcast_to(starts, (n, len(starts)))
    own = _squared(queries)[:, None]
    while True:
        near = norms[new] - 2 * np.matmul(x[new], queries[:, :, None])[:, :, 0] + own
        near[new < 0] = np.inf
        ids, dist = np.concatenate([ids, new], axis=1), np.concatenate([dist, near], axis=1)
        todo = np.concatenate([todo, new >= 0], axis=1)
        best = np.argpartition(dist, beam - 1, axis=1)[:, :beam]
        ids, dist, todo = ids[rows, best], dist[rows, best], todo[rows, best]
        if not todo.any():
            order = np.argsort(dist, axis=1, kind="stable")
            return ids[rows, order], dist[rows, order]
        wait = np.where(todo, dist, np.inf)
        pick = np.argpartition(wait, EXPAND - 1, axis=1)[:, :EXPAND]
        picked = np.where(todo[rows, pick], ids[rows, pick], -1)
        todo[rows, pick] = False
        new = np.where(picked[:, :, None] >= 0, graph[picked], -1).reshape(n, -1)
        new.sort(axis=1)
        repeated = np.zeros_like(new, dtype=bool)
        repeated[:, 1:] = new[:, 1:] == new[:, :-1]
        new = np.where(repeated | seen[rows, new], -1, new)
        seen[rows, new] = True


def prune(x: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Per owner up to ``degree`` of its ``candidates`` (rows of ``x``, padded with -1), near and diverse."""
    out = np.full((len(owners), degree), -1)
    for at in range(0, len(owners), BATCH):
        who, found = owners[at:at + BATCH], np.sort(candidates[at:at + BATCH], axis=1)
        rows = np.arange(len(who))[:, None]
        points = x[found]
        gaps = points - x[who][:, None]
        near = np.einsum("ijk,ijk->ij", gaps, gaps)
        near[(found < 0) | (found == who[:, None])] = np.inf
        near[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
        norms = np.einsum("ijk,ijk->ij", points, points)
        between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
        open_ = near.copy()
        for k in range(degree):
            best = open_.argmin(axis=1)
            alive = np.isfinite(open_[rows[:, 0], best])
            if not alive.any():
                break
            out[at + np.flatnonzero(alive), k] = found[rows[:, 0], best][alive]
            open_[RELAXED * between[rows[:, 0], best] <= near] = np.inf
            open_[rows[:, 0], best] = np.inf
    return out


def _incoming(graph: np.ndarray, added: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that ``added`` ones point at, and for each of them up to ``width`` of those pointing rows."""
    targets, sources = graph[added].ravel(), np.repeat(added, graph.shape[1])
    order = np.argsort(targets, kind="stable")
    order = order[targets[order] >= 0]
    targets, sources = targets[order], sources[order]
    nodes, first, inverse = np.unique(targets, return_index=True, return_inverse=True)
    place = np.arange(len(targets)) - first[inverse]
    out = np.full((len(nodes), width), -1)
    fits = place < width
    out[inverse[fits], place[fits]] = sources[fits]
    return nodes, out


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Out-neighbours of every row of ``x`` (float32, different rows) and the rows where searches start."""
    n = len(x)
    order = np.random.default_rng(0).permutation(n)
    starts = order[:min(n, 8)]
    graph = np.full((n + 1, degree), -1)  # the last row stands for -1
    done = min(n, degree + 1)
    graph[order[:done], :done - 1] = [np.delete(order[:done], i)[:degree] for i in range(done)]
    while done < n:
        added = order[done:done + min(max(done // 2, 16), 1024)]
        found = np.concatenate([beam_search(x, graph, starts, x[added[at:at + BATCH]], beam)[0]
                                for at in range(0, len(added), BATCH)])
        graph[added] = prune(x, added, found, degree)
        nodes, back = _incoming(graph, added, 2 * degree)
        graph[nodes] = prune(x, nodes, np.concatenate([graph[nodes], back], axis=1), degree)
        done += len(added)
    return graph, starts
