"""Sort a bucket of byte strings with multikey quicksort (Bentley and Sedgewick, 1997)."""

from typing import NamedTuple

import numpy as np

from matchform.llm import arrays


class SortedStrings(NamedTuple):
    """Each string's sort `rank`, and the longest common prefix (LCP) array `common`, by rank."""

    rank: np.ndarray
    common: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "SortedStrings":
        """Sort spans of `data` using Spark's ordering for binary values."""
        tokens = _pack_tokens(data, starts, lengths)
        order = multikey_quicksort(tokens)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return cls(rank, _common_prefix_lengths(tokens[order], lengths[order]))

    def intervals(self, depth: int) -> np.ndarray:
        """Return a 0-based interval id per rank, grouping strings by their first `depth` bytes."""
        return np.concatenate([[0], np.cumsum(self.common[1:] < depth)])


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each range of rows is partitioned around a pivot token into less, equal and greater. Only the
    equal partition advances to the next token. Each pass partitions all unsorted ranges at once.
    """
    n_rows, n_tokens = tokens.shape
    order = np.arange(n_rows)
    positions = np.arange(n_rows)
    sizes, depths = np.array([n_rows]), np.array([0])
    rng = np.random.default_rng(0)
    while len(positions):
        rows = order[positions]
        range_ids = arrays.parent_indices(sizes)
        current = tokens[rows, depths[range_ids]]
        pivots = current[arrays.lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][
            range_ids
        ]
        partition_ids = 3 * range_ids + (current >= pivots) + (current > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + (0, 1, 0)).ravel()
        is_unsorted = (sizes > 1) & (depths < n_tokens)
        positions = positions[np.repeat(is_unsorted, sizes)]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
    return order


def _pack_tokens(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each string into zero-padded eight-byte tokens.

    The last token holds the string's length, to distinguish padding from real zero bytes.
    """
    packed = arrays.sliding_uint64(data)
    tokens = np.empty((len(starts), -(-lengths.max() // 8) + 1), np.uint64)
    for column in range(tokens.shape[1] - 1):
        chunks = packed[np.minimum(starts + 8 * column, len(data) - 1)]
        tokens[:, column] = arrays.mask_prefix_bytes(
            chunks, lengths - 8 * column
        ).byteswap()
    tokens[:, -1] = lengths
    return tokens


def _common_prefix_lengths(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    differs = tokens[1:] != tokens[:-1]
    differs[:, -1] = True
    rows = np.arange(len(differs))
    column = differs.argmax(axis=1)
    diff_bits = tokens[rows, column] ^ tokens[rows + 1, column]
    equal_bytes = sum((diff_bits >> shift) == 0 for shift in range(0, 64, 8))
    lcp = np.minimum(8 * column + equal_bytes, np.minimum(lengths[1:], lengths[:-1]))
    return np.concatenate([[0], lcp])
