"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for one shard.

Nodes are numbered from the top layer down, so layer `l` contains nodes `0 .. sizes[l] - 1` and node
0 is the entry point. Each layer is an array with a fixed number of neighbour slots per node.
Searches and insertions are batched so that they can be vectorized with NumPy.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from binatlas.llm.batches import concat_ranges, find_runs

EMPTY_SLOT = -1
# Batch size for insertions, queries and neighbour list updates.
_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """An HNSW graph whose layer 0 contains all nodes.

    `layers[l][node]` lists the node's neighbours, padded with `EMPTY_SLOT`.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from distinct `vectors`.

        The vectors must be in random order, because the first ones populate the upper layers.
        """
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        slots = np.full(degree * (sizes[0] + sum(sizes)), EMPTY_SLOT, np.int32)
        graph = cls.from_flat(vectors, sizes, slots)
        for start, end in pairwise(sorted({*range(0, sizes[0], _BATCH_SIZE), *sizes})):
            graph._insert(np.arange(start, end), degree, beam)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, sizes: list[int], slots: np.ndarray
    ) -> "Graph":
        """Create a graph whose layers are views of `slots`. Layer 0 has twice the slots per node."""
        degree = len(slots) // (sizes[0] + sum(sizes))
        layers = np.split(
            slots, degree * (sizes[0] + np.cumsum(sizes[:-1], dtype=np.int64))
        )
        return cls(
            vectors, [layer.reshape(size, -1) for layer, size in zip(layers, sizes)]
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` approximate nearest neighbours of each query.

        Results are sorted by ascending distance and padded with `EMPTY_SLOT`.
        """
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nearest = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nearest = self._search_layer(
                    level, batch, nearest[:, 0], 1 if level else beam
                )
            results.append(nearest)
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        # Nodes in this batch are not yet reachable in the graph, so compare them by brute force.
        vectors = self.vectors[nodes]
        distances = _pairwise_squared_distances(vectors[None] - vectors[0])[0]
        np.fill_diagonal(distances, -np.inf)
        batch_neighbours = nodes[np.argsort(distances, axis=1)[:, 1 : degree + 1]]

        nearest = np.zeros((len(nodes), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            layer = self.layers[level]
            in_layer = nodes[0] < len(layer)
            nearest = self._search_layer(
                level, vectors, nearest[:, 0], beam if in_layer else 1
            )
            if in_layer:
                candidates = (
                    np.hstack([nearest, batch_neighbours])
                    if nodes[0]
                    else batch_neighbours
                )
                selected = self._diverse(nodes, candidates, degree, top_up=True)
                layer[nodes, : selected.shape[1]] = selected
                self._link_back(
                    layer, np.repeat(nodes, selected.shape[1]), selected.ravel()
                )

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a best-first search per query until every node in its beam has been expanded."""
        layer = self.layers[level]
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), EMPTY_SLOT, np.int32)
        distances = np.full(nodes.shape, np.inf)
        is_open = np.zeros(nodes.shape, bool)
        nodes[:, 0], is_open[:, 0] = entry_points, True
        distances[:, 0] = squared_distances(queries, self.vectors[entry_points])
        # EMPTY_SLOT indexes the extra last column, so padding always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, EMPTY_SLOT] = True

        while len(active):
            expand_idx = is_open[active].argmax(axis=1)
            is_open[active, expand_idx] = False
            neighbours = layer[nodes[active, expand_idx]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            new_distances = np.full(neighbours.shape, np.inf)
            query_idx = active[is_new.nonzero()[0]]
            new_distances[is_new] = squared_distances(
                queries[query_idx], self.vectors[neighbours[is_new]]
            )

            order = np.argsort(
                np.hstack([distances[active], new_distances]), kind="stable"
            )[:, :beam]
            order += np.arange(len(active))[:, None] * (beam + neighbours.shape[1])
            for state, added in (
                (distances, new_distances),
                (nodes, neighbours),
                (is_open, is_new),
            ):
                state[active] = np.hstack([state[active], added]).take(order)
            active = active[is_open[active].any(axis=1)]
        return nodes

    def _diverse(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        max_neighbours: int,
        top_up: bool = False,
    ) -> np.ndarray:
        """Select neighbours using the HNSW diversity heuristic.

        Candidates are considered nearest first and pruned if they are closer to a selected
        neighbour than to the node. This preserves edges out of dense clusters. If `top_up` is set,
        the remaining slots are filled with pruned candidates.
        """
        offsets = self.vectors[candidates] - self.vectors[nodes, None]
        distances = np.where(candidates == EMPTY_SLOT, np.inf, (offsets**2).sum(axis=2))
        rows = np.arange(len(nodes))[:, None]
        order = np.argsort(distances, axis=1)
        candidates = candidates[rows, order]
        distances = distances[rows, order]
        dominates = (
            _pairwise_squared_distances(offsets[rows, order]) < distances[:, None, :]
        )
        is_selected = candidates != EMPTY_SLOT
        for i in range(candidates.shape[1]):
            is_selected[:, i + 1 :] &= ~(
                is_selected[:, i, None] & dominates[:, i, i + 1 :]
            )
        neighbours = (
            candidates if top_up else np.where(is_selected, candidates, EMPTY_SLOT)
        )
        return neighbours[
            rows, np.argsort(~is_selected, axis=1, kind="stable")[:, :max_neighbours]
        ]

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges, pruning any neighbour list that exceeds the maximum degree."""
        max_degree = layer.shape[1]
        is_missing = (targets != EMPTY_SLOT) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        sources, targets = sources[order], targets[order]
        while len(targets):
            starts, counts = (values[:_BATCH_SIZE] for values in find_runs(targets))
            counts = np.minimum(counts, max_degree)
            nodes = targets[starts]
            edge_idx = concat_ranges(starts, counts)
            degrees = (layer[nodes] != EMPTY_SLOT).sum(axis=1)
            neighbours = np.hstack(
                [
                    layer[nodes],
                    np.full((len(nodes), counts.max()), EMPTY_SLOT, np.int32),
                ]
            )
            neighbours[
                np.repeat(np.arange(len(nodes)), counts), concat_ranges(degrees, counts)
            ] = sources[edge_idx]
            overflows = degrees + counts > max_degree
            neighbours[overflows, :max_degree] = self._diverse(
                nodes[overflows], neighbours[overflows], max_degree
            )
            layer[nodes] = neighbours[:, :max_degree]
            sources, targets = np.delete(sources, edge_idx), np.delete(
                targets, edge_idx
            )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left - right
    return np.einsum("...d,...d->...", difference, difference)


def _pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances within each point set in a batch."""
    dot_products = points @ points.transpose(0, 2, 1)
    squared_norms = np.einsum("bii->bi", dot_products)
    return squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * dot_products
