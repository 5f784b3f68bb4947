"""Jaccard join within one block, using a trie of indexed sets that is probed in batches.

Each set is a list of tokens in a shared global order. A token's weight is the number of shingles it
represents. A set's size may exceed its total weight, because shingles unique to it are omitted. Two
sets of sizes a and b are similar if `(100 + threshold_pct) * overlap >= threshold_pct * (a + b)`.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from matchform.llm import arrays

# Limits the size of the token-by-probe membership matrix.
_MAX_CELLS = 1 << 24


class WeightedSets(NamedTuple):
    """Flattened lists of ascending `tokens`, with per-token `weights` and per-set `sizes`."""

    tokens: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


@dataclass(eq=False)
class _Node:
    """A trie node. `edge` holds the tokens on its incoming edge. Among the sets in its subtree,
    `min_size` is the minimum size and `max_rest` the maximum weight remaining after the edge.
    """

    edge: np.ndarray
    min_size: int
    max_rest: int = 0
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie (radix tree). `n_visits` counts node visits across all probes."""

    def __init__(self, sets: WeightedSets, indexed_ids: np.ndarray):
        self.sets, self.n_visits = sets, 0
        self._root = _Node(sets.tokens[:0], 0)
        for set_id in indexed_ids:
            self._insert(set_id)

    def matches(self, probes: np.ndarray, threshold_pct: int) -> Iterator[tuple]:
        """Yield indexed set ids, their similar probes of equal or larger size, and the overlaps."""
        n_tokens = len(self.sets.weights)
        for chunk in arrays.slice_by_size(np.full(len(probes), n_tokens), _MAX_CELLS):
            yield from self._descend(probes[chunk], threshold_pct)

    def _insert(self, set_id: int) -> None:
        tokens, offsets, weights, sizes = self.sets
        node = self._root
        suffix = tokens[offsets[set_id] : offsets[set_id + 1]]
        while len(suffix):
            child = node.children.setdefault(suffix[0], _Node(suffix, sizes[set_id]))
            mismatches = child.edge[: len(suffix)] != suffix[: len(child.edge)]
            prefix_len = mismatches.argmax() if mismatches.any() else len(mismatches)
            if prefix_len < len(child.edge):
                prefix, child.edge = child.edge[:prefix_len], child.edge[prefix_len:]
                max_rest = child.max_rest + weights[child.edge].sum()
                child = _Node(prefix, child.min_size, max_rest, {child.edge[0]: child})
                node.children[suffix[0]] = child
            node, suffix = child, suffix[prefix_len:]
            node.min_size = min(node.min_size, sizes[set_id])
            node.max_rest = max(node.max_rest, weights[suffix].sum())
        node.ending.append(set_id)

    def _descend(self, probes: np.ndarray, threshold_pct: int) -> Iterator[tuple]:
        """Traverse the trie with a batch of probes, computing each edge's overlap once per subtree.

        A probe is pruned from a subtree when its overlap cannot reach the threshold. Any further
        overlap is bounded by the smaller of the probe's and the subtree's remaining weight.
        """
        tokens, offsets, weights, all_sizes = self.sets
        counts = np.diff(offsets)[probes]
        sizes = all_sizes[probes]
        probe_tokens = tokens[arrays.concat_ranges(offsets[probes], counts)]
        probe_index = arrays.parent_indices(counts)
        membership = np.zeros((len(weights), len(probes)), bool)
        membership[probe_tokens, probe_index] = True
        sorted_keys = probe_index * len(weights) + probe_tokens
        cum_weights = arrays.lengths_to_offsets(weights[probe_tokens])
        end_weights = cum_weights[np.cumsum(counts)]

        initial_state = np.arange(len(probes)), np.zeros(len(probes), np.int64)
        stack = [(child, *initial_state) for child in self._root.children.values()]
        while stack:
            node, active, overlap = stack.pop()
            self.n_visits += len(active)
            on_edge = membership[node.edge].take(active, axis=1)
            overlap = overlap + np.einsum("t,tp->p", weights[node.edge], on_edge)
            cursors = np.searchsorted(
                sorted_keys, active * len(weights) + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                end_weights[active] - cum_weights[cursors], node.max_rest
            )
            can_match = _is_similar(
                max_overlap, sizes[active], node.min_size, threshold_pct
            )
            active, overlap = active[can_match], overlap[can_match]
            if not len(active):
                continue
            for set_id in node.ending:
                is_match = _is_similar(
                    overlap, sizes[active], all_sizes[set_id], threshold_pct
                )
                yield set_id, probes[active[is_match]], overlap[is_match]
            stack += [(child, active, overlap) for child in node.children.values()]


def _is_similar(
    overlap: np.ndarray, larger: np.ndarray, smaller: int, threshold_pct: int
) -> np.ndarray:
    return (larger >= smaller) & (
        (100 + threshold_pct) * overlap >= threshold_pct * (larger + smaller)
    )
