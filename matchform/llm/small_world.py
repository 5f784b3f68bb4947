"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes are numbered from the highest layer down, so node 0 is the
entry point and every layer is a prefix of the nodes. Links are stored in one flat array: each node
has `2 * degree` slots for the bottom layer, then `degree` per higher layer. Empty slots hold -1.

Searches and insertions are batched, so each step takes only a few vectorised array operations.
"""

import numpy as np

from matchform.llm import arrays

FREE = -1
BATCH = 256

# A beam entry packs the negated score, node id and expanded flag into one integer, high to low.
_NO_ENTRY = np.iinfo(np.int64).max


class SmallWorld:
    def __init__(
        self, vectors: np.ndarray, links: np.ndarray, offsets: np.ndarray, degree: int
    ):
        self.points = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.links = links
        self.offsets = offsets
        self.degree = degree
        self.levels = np.diff(offsets) // degree - 2

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, degree: int, beam: int
    ) -> "SmallWorld":
        """Build the graph. `levels` gives each vector's top layer and must be non-increasing."""
        offsets = arrays.lengths_to_offsets((levels + 2) * degree)
        graph = cls(vectors, np.full(offsets[-1], FREE, np.int32), offsets, degree)
        n_inserted = 1
        while n_inserted < len(vectors):
            batch_size = min(
                max(n_inserted // 2, degree), BATCH, len(vectors) - n_inserted
            )
            graph._insert(
                np.arange(n_inserted, n_inserted + batch_size), max(beam, degree)
            )
            n_inserted += batch_size
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` approximate nearest neighbours of each query, padded with -1."""
        scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        nodes = np.zeros((len(scaled_queries), 1), np.int64)
        for layer in range(self.levels[0], -1, -1):
            nodes = self._search_layer(
                scaled_queries, nodes, layer, 1 if layer else beam
            )
        return nodes

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        entry_points = np.zeros((len(nodes), 1), np.int64)
        for layer in range(self.levels[0], -1, -1):
            layer_nodes = nodes[self.levels[nodes] >= layer]
            n = len(layer_nodes)
            entry_points[n:] = self._search_layer(
                self.points[nodes[n:]], entry_points[n:], layer, 1
            )
            if not n:
                continue
            nearest = self._search_layer(
                self.points[layer_nodes], entry_points[:n], layer, beam
            )
            entry_points[:n] = nearest[:, :1]

            # Earlier nodes in this batch are not reachable yet, so add them as candidates.
            earlier = np.where(np.tri(n, k=-1, dtype=bool), layer_nodes, FREE)
            batch_entries = _encode_beam_entries(
                self.points[layer_nodes] @ self.points[layer_nodes].T, earlier
            )
            candidates = np.hstack(
                [self._scored(self.points[layer_nodes], nearest), batch_entries]
            )
            selected = self._diverse(
                layer_nodes,
                _decode_node_ids(np.sort(candidates)[:, :beam]),
                self.degree,
            )
            self.links[self._slots(layer_nodes, layer)[:, : self.degree]] = selected
            source, slot = np.nonzero(selected != FREE)
            self._link_back(selected[source, slot], layer_nodes[source], layer)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, width: int
    ) -> np.ndarray:
        """Beam search one layer, expanding each query's best unexpanded node until none remain."""
        beams = np.full((len(queries), width), _NO_ENTRY)
        beams[:, :1] = self._scored(queries, entry_points)
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[active[:, None], entry_points] = True
        while len(active):
            entries = beams[active]
            best_unexpanded = np.arange(len(active)), (entries & 1).argmin(axis=1)
            entries[best_unexpanded] |= 1
            neighbours = self.links[
                self._slots(_decode_node_ids(entries[best_unexpanded]), layer)
            ]
            unvisited = np.where(visited[active[:, None], neighbours], FREE, neighbours)
            visited[active[:, None], neighbours] = True
            entries = np.sort(
                np.hstack([entries, self._scored(queries[active], unvisited)])
            )[:, :width]
            beams[active] = entries
            active = active[~(entries & 1).all(axis=1)]
        return _decode_node_ids(beams)

    def _link_back(self, nodes: np.ndarray, new_nodes: np.ndarray, layer: int) -> None:
        """Add reverse links to `new_nodes`. Full nodes reselect from their old and new links."""
        order = np.argsort(nodes, kind="stable")
        sources, starts, counts = np.unique(
            nodes[order], return_index=True, return_counts=True
        )
        for chunk in np.array_split(np.argsort(counts), len(sources) // BATCH + 1):
            positions = np.arange(counts[chunk].max(initial=0))
            targets = new_nodes[order].take(
                starts[chunk, None] + positions, mode="clip"
            )
            slots = self._slots(sources[chunk], layer)
            new_links = np.where(positions < counts[chunk, None], targets, FREE)
            candidates = np.hstack([self.links[slots], new_links])
            sorted_candidates = _decode_node_ids(
                np.sort(self._scored(self.points[sources[chunk]], candidates))
            )
            self.links[slots] = self._diverse(
                sources[chunk], sorted_candidates, slots.shape[1]
            )

    def _diverse(
        self, nodes: np.ndarray, sorted_candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` diverse neighbours per node from candidates sorted nearest first.

        A candidate closer to an already selected neighbour than to the node is only used to fill
        remaining slots, so the links point in different directions.
        """
        vectors = self.points[sorted_candidates]
        node_similarity = (vectors @ self.points[nodes, :, None]).transpose(0, 2, 1)
        dominates = vectors @ vectors.transpose(0, 2, 1) > node_similarity
        pruned = sorted_candidates == FREE
        for rank in range(sorted_candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        selected = np.argsort(pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(sorted_candidates, selected, axis=1)

    def _scored(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _encode_beam_entries(
            (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], nodes
        )

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        first_slot = (layer + 1) * self.degree if layer else 0
        return self.offsets[nodes, None] + np.arange(
            first_slot, (layer + 2) * self.degree
        )


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack scores and node ids into unexpanded beam entries that sort by descending score."""
    bits = (-scores).view(np.int32).astype(np.int64)
    sortable_bits = bits ^ ((bits >> 31) & 0x7FFFFFFF)
    return np.where(nodes == FREE, _NO_ENTRY, sortable_bits << 32 | nodes << 1)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _NO_ENTRY, FREE, (entries & 0xFFFFFFFF) >> 1)
