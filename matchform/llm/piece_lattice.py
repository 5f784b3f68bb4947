"""SentencePiece segmentation lattices and n-best path search.

A forward Viterbi pass computes the best score from the start of a word to each position. These
scores are an exact heuristic for a backward A* search, which therefore yields complete paths in
descending score order (Nagata, 1994; Kudo, 2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from matchform.llm import arrays

# SentencePiece's space marker, and its penalty for unknown characters below the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Scores are fixed-point multiples of this unit, so sums and tie comparisons are exact.
SCORE_UNIT = 2.0**-24

_UNREACHED = np.iinfo(np.int64).min // 2


@dataclass(frozen=True)
class PieceModel:
    """The surface form and score of each piece id, and a byte trie of the matchable pieces.

    `steps[n]` is the transition into trie node `n + 1`, encoded as `256 * parent + byte`.
    """

    surfaces: pa.Array
    scores: np.ndarray
    unknown_score: int
    byte_ids: np.ndarray
    prefix: str
    steps: np.ndarray
    id_at_node: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Read a lossless model: one with byte fallback that does not normalise text.

        A unigram model's scores are log-probabilities already. A BPE model has only ranks, which
        become log-probabilities by Zipf's law, so its best path need not be its greedy merge.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        ids = range(processor.get_piece_size())
        byte_ids = np.array([n for n in ids if processor.is_byte(n)], np.int32)
        probe = "A  ﬁ\t"
        normalised = processor.normalize(probe).replace(SPACE_MARK, " ")
        if len(byte_ids) != 256 or not normalised.endswith(probe):
            raise ValueError(
                f"{path} must have byte fallback and must not normalise text"
            )

        surfaces = [
            processor.id_to_piece(n).replace(SPACE_MARK, " ").encode() for n in ids
        ]
        special_ids = [
            n for n in ids if processor.is_control(n) or processor.is_unknown(n)
        ]
        unused_ids = [n for n in ids if processor.is_unused(n)]
        matchable_ids = np.setdiff1d(ids, [*byte_ids, *special_ids, *unused_ids])
        for piece_id in special_ids:
            surfaces[piece_id] = b""
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])

        scores = np.array([processor.get_score(n) for n in ids])
        if (scores == np.rint(scores)).all():
            frequencies = 1 / np.arange(1, len(matchable_ids) + 1)
            scores[matchable_ids] = np.log(frequencies / frequencies.sum())
        scores = np.rint(scores / SCORE_UNIT).astype(np.int64)
        unk_score = int(scores[matchable_ids].min() - UNKNOWN_PENALTY / SCORE_UNIT)
        trie = _build_trie({surfaces[piece_id]: piece_id for piece_id in matchable_ids})
        prefix = normalised.removesuffix(probe)
        return cls(
            pa.array(surfaces, pa.large_binary()),
            scores,
            unk_score,
            byte_ids,
            prefix,
            *trie,
        )

    @cached_property
    def _step_numbers(self) -> pd.Index:
        return pd.Index(self.steps)

    def edges(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end, id and score of each piece in `data` ending by `limits[start]`.

        Out-of-vocabulary characters fall back to one edge per byte, with the score on the first.
        """
        is_char_start = np.append((data & 0xC0) != 0x80, True)
        char_index = np.cumsum(is_char_start) - 1
        is_known = np.zeros(char_index[-1] + 1, bool)
        starts = ends = np.flatnonzero(is_char_start[:-1])
        nodes = np.zeros(len(starts), np.int64)
        edge_batches = []
        while len(starts):
            nodes = self._step_numbers.get_indexer(256 * nodes + data[ends]) + 1
            ends = ends + 1
            matched = np.flatnonzero(self.id_at_node[nodes] >= 0)
            first = starts[matched]
            stop = ends[matched]
            ids = self.id_at_node[nodes[matched]]
            edge_batches.append((first, stop, ids, self.scores[ids]))
            is_known[char_index[first[char_index[stop] == char_index[first] + 1]]] = (
                True
            )
            active = np.flatnonzero((nodes > 0) & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        fallback = np.flatnonzero(~is_known[char_index[:-1]])
        penalties = is_char_start[fallback] * self.unknown_score
        edge_batches.append(
            (fallback, fallback + 1, self.byte_ids[data[fallback]], penalties)
        )
        return [np.concatenate(column) for column in zip(*edge_batches)]


class Lattice:
    """Segmentation lattices for a batch of words, with the Viterbi path of each word.

    `best_ids` and `best_offsets` hold those paths and `best_scores` their scores. `margins` holds
    the score gap between each word's best and second-best path, or `NO_OTHER_PATH`.
    """

    NO_OTHER_PATH = np.iinfo(np.int64).max

    def __init__(self, model: PieceModel, words: pa.Array):
        data, offsets = arrays.flatten_bytes(words)
        byte_to_word = arrays.parent_indices(np.diff(offsets))
        starts, ends, ids, scores = model.edges(data, offsets[byte_to_word + 1])

        # A word of n bytes has n + 1 nodes. Edges are sorted by their end offset within the word.
        word_ids = byte_to_word[starts]
        self._first, self._last = (
            o + np.arange(len(words)) for o in (offsets[:-1], offsets[1:])
        )
        depth = ends - offsets[word_ids]
        n_nodes = len(data) + len(words)
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        self._sources = (starts + word_ids)[order]
        self._ids = ids[order]
        self._targets = (ends + word_ids)[order]
        scores = scores[order]

        forward_scores = np.full(n_nodes, _UNREACHED)
        forward_scores[self._first] = 0
        layer_offsets = arrays.lengths_to_offsets(np.bincount(depth))
        for layer in map(slice, layer_offsets[:-1], layer_offsets[1:]):
            candidate_scores = forward_scores[self._sources[layer]] + scores[layer]
            np.maximum.at(forward_scores, self._targets[layer], candidate_scores)
        self.best_scores = forward_scores[self._last]
        self._losses = (
            forward_scores[self._targets] - forward_scores[self._sources] - scores
        )

        # Break ties in favour of the longest edge, which has the highest index.
        optimal = np.flatnonzero(self._losses == 0)
        self._best_edge = np.full(n_nodes, -1)
        np.maximum.at(self._best_edge, self._targets[optimal], optimal)
        self._trace_best_paths()
        self._into = np.sort(self._targets << 32 | np.arange(len(order))) & 0xFFFFFFFF
        self._into_offsets = arrays.lengths_to_offsets(
            np.bincount(self._targets, minlength=n_nodes)
        )

    def paths(self, word_ids: list[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the loss and per-word piece ids of every path through a word sequence, best first.

        A partial path is ranked by its score plus the forward score of its current node, which
        equals the best total score minus its edge losses. Following a best edge adds no loss, so
        the path keeps the highest priority and can be extended without being requeued.
        """
        lifo_counter = count(0, -1)
        queue = [(0, 0, len(word_ids) - 1, self._last.item(word_ids[-1]), None)]
        while queue:
            loss, _, position, node, suffix = heappop(queue)
            while position >= 0:
                best = self._best_edge.item(node)
                if best < 0:
                    position -= 1
                    node = self._last.item(word_ids[position])
                    continue
                for slot in range(
                    self._into_offsets.item(node), self._into_offsets.item(node + 1)
                ):
                    if (edge := self._into.item(slot)) != best:
                        priority = loss + self._losses.item(edge), next(lifo_counter)
                        extended = position, self._ids.item(edge), suffix
                        heappush(
                            queue,
                            (*priority, position, self._sources.item(edge), extended),
                        )
                node = self._sources.item(best)
                suffix = (position, self._ids.item(best), suffix)
            ids = [[] for _ in word_ids]
            while suffix:
                position, piece_id, suffix = suffix
                ids[position].append(piece_id)
            yield loss, ids

    def _trace_best_paths(self) -> None:
        """Backtrack each word's best path and compute its margin.

        The second-best path takes exactly one non-best edge: the one with the smallest loss among
        those entering the best path.
        """
        alternative_losses = self._losses.copy()
        alternative_losses[self._best_edge[self._best_edge >= 0]] = self.NO_OTHER_PATH
        min_loss = np.full(len(self._best_edge), self.NO_OTHER_PATH)
        np.minimum.at(min_loss, self._targets, alternative_losses)

        on_path = np.zeros(len(self._best_edge), bool)
        nodes = self._last
        while len(nodes):
            on_path[nodes] = True
            nodes = self._sources[self._best_edge[nodes]]
            nodes = nodes[self._best_edge[nodes] >= 0]
        path = np.flatnonzero(on_path)
        self.best_ids = self._ids[self._best_edge[path]]
        self.best_offsets = np.append(np.searchsorted(path, self._first), len(path))
        self.margins = np.minimum.reduceat(min_loss[path], self.best_offsets[:-1])


def _build_trie(piece_to_id: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    transitions: dict[int, int] = {}
    terminal_nodes = []
    for piece in piece_to_id:
        node = 0
        for byte in piece:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        terminal_nodes.append(node)
    id_at_node = np.full(len(transitions) + 1, -1, np.int32)
    id_at_node[terminal_nodes] = list(piece_to_id.values())
    return np.array(list(transitions), np.int64), id_at_node
