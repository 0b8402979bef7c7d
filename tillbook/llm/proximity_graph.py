"""A flat, robustly pruned neighbour graph over the unit vectors of one shard.

Implements the graph from Subramanya et al., "DiskANN" (2019), built by inserting batches that double
in size. A graph is stored as a matrix with one row of neighbours per node, padded with ``NO_NODE``.
"""

from collections.abc import Iterator

import numpy as np

from tillbook.llm.arrays import Ragged, lengths_to_offsets

NO_NODE = -1

_INSERT_BATCH_SIZE = 256
_EXPAND_BATCH_SIZE = 32
_PAIR_BATCH_SIZE = 4096


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the highest total similarity to all vectors."""
    return int(np.argmax(vectors @ vectors.sum(0)))


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Link each vector to its search results and add reverse edges, pruning in both directions."""
    graph = np.full((len(vectors), degree), NO_NODE)
    entry_point = find_medoid(vectors)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(vectors)), entry_point)
    )
    batch_size = 1
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = min(2 * batch_size, _INSERT_BATCH_SIZE)
        neighbours, _ = greedy_search(
            graph, vectors, vectors[batch], np.full((len(batch), 1), entry_point), beam
        )
        graph[batch] = robust_prune(vectors, batch, neighbours, degree, alpha)

        source, slot = np.nonzero(graph[batch] != NO_NODE)
        targets, target_indices = np.unique(
            graph[batch[source], slot], return_inverse=True
        )
        incoming = pad_adjacency_lists(
            build_adjacency_lists(target_indices, batch[source], len(targets))
        )
        for offset in range(0, incoming.shape[1], degree):
            rows = np.flatnonzero(incoming[:, offset] != NO_NODE)
            candidates = np.hstack(
                [graph[targets[rows]], incoming[rows, offset : offset + degree]]
            )
            graph[targets[rows]] = robust_prune(
                vectors, targets[rows], candidates, degree, alpha
            )
    return graph


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly keep a node's nearest candidate and prune those ``alpha`` times closer to that one."""
    candidate_vectors = vectors[candidates]
    rows = np.arange(len(nodes))
    distances = 1 - np.einsum("nd,ncd->nc", vectors[nodes], candidate_vectors)
    scaled_pair_distances = alpha**2 * (
        1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    )
    distances[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    selected = np.full((len(nodes), degree), NO_NODE)
    for slot in range(degree):
        nearest = distances.argmin(1)
        selected[:, slot] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], NO_NODE
        )
        is_pruned = (scaled_pair_distances[rows, nearest] <= distances) | (
            candidates == selected[:, slot, None]
        )
        distances[is_pruned] = np.inf
    return selected


def greedy_search(
    graph: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``beam`` nodes from a best-first search, with their similarities."""
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, NO_NODE] = True
    nodes = np.full((len(queries), beam), NO_NODE)
    scores = np.full(nodes.shape, -np.inf, vectors.dtype)
    unexpanded = np.zeros(nodes.shape, bool)
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        unvisited = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        row, column = np.nonzero(unvisited)
        similarities = np.full(candidates.shape, -np.inf, vectors.dtype)
        similarities[row, column] = paired_dot_products(
            queries, active[row], vectors, candidates[row, column]
        )
        top_indices = np.argsort(
            -np.hstack([scores[active], similarities]), axis=1, kind="stable"
        )[:, :beam]
        updates = (np.where(unvisited, candidates, NO_NODE), similarities, unvisited)
        for state, update in zip((nodes, scores, unexpanded), updates):
            state[active] = np.take_along_axis(
                np.hstack([state[active], update]), top_indices, axis=1
            )
        active = active[unexpanded[active].any(1)]
        next_slot = unexpanded[active].argmax(1)
        unexpanded[active, next_slot] = False
        candidates = graph[nodes[active, next_slot]]
    return nodes, scores


def range_search(
    graph: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    min_similarity: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and node indices of pairs scoring at least ``min_similarity``, per query batch.

    After the greedy search converges, in-range nodes are expanded breadth-first along edges in both
    directions until no new ones are found, so the result size is not limited by ``beam``.
    """
    nodes, scores = greedy_search(graph, vectors, queries, entry_points, beam)
    source, slot = np.nonzero(graph != NO_NODE)
    target = graph[source, slot]
    adjacency = build_adjacency_lists(
        np.append(source, target), np.append(target, source), len(graph)
    )
    for offset in range(0, len(queries), _EXPAND_BATCH_SIZE):
        batch = slice(offset, offset + _EXPAND_BATCH_SIZE)
        query, slot = np.nonzero(scores[batch] >= min_similarity)
        node = nodes[batch][query, slot]
        visited = np.zeros((_EXPAND_BATCH_SIZE, len(graph)), bool)
        visited[query, node] = True
        in_range = visited.copy()
        while len(query):
            neighbours = adjacency.take(node)
            prev_visited = visited.copy()
            visited[np.repeat(query, neighbours.lengths), neighbours.values] = True
            query, node = np.nonzero(visited & ~prev_visited)
            is_match = (
                paired_dot_products(queries[batch], query, vectors, node)
                >= min_similarity
            )
            query, node = query[is_match], node[is_match]
            in_range[query, node] = True
        query, node = np.nonzero(in_range)
        yield offset + query, node


def paired_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
):
    """Compute ``left[i] @ right[j]`` for each pair in ``zip(left_indices, right_indices)``."""
    result = np.empty(len(left_indices), left.dtype)
    for offset in range(0, len(left_indices), _PAIR_BATCH_SIZE):
        batch = slice(offset, offset + _PAIR_BATCH_SIZE)
        result[batch] = np.einsum(
            "pd,pd->p",
            left.take(left_indices[batch], 0),
            right.take(right_indices[batch], 0),
        )
    return result


def build_adjacency_lists(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> Ragged:
    """Group ``targets`` by source into one adjacency list for each of ``num_nodes`` nodes."""
    order = np.argsort(sources, kind="stable")
    return Ragged(
        targets[order], lengths_to_offsets(np.bincount(sources, minlength=num_nodes))
    )


def pad_adjacency_lists(adjacency: Ragged) -> np.ndarray:
    return adjacency._replace(values=adjacency.values - NO_NODE).to_matrix() + NO_NODE
