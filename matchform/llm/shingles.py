"""Compute word shingle sets for a batch of texts, with each shingle stored as a 64-bit hash.

ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer words than
the shingle width produces a single shingle of all its words. A text with no words produces none.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchform.llm import arrays
from matchform.llm.words import word_hashes

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class ShingleSets(NamedTuple):
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words, word_offsets = word_hashes(pc.ascii_lower(texts), _IS_WORD_BYTE)
        n_words = np.diff(word_offsets)
        counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)

        # Zero-pad each text so shingles do not cross into the next one.
        starts = word_offsets + width * np.arange(len(word_offsets))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[arrays.concat_ranges(starts[:-1], n_words)] = words
        factors = arrays.splitmix64(np.arange(width)) | 1
        mixed = sum(
            padded[n : n + starts[-1]] * factor for n, factor in enumerate(factors)
        )
        shingles = arrays.splitmix64(
            mixed[arrays.concat_ranges(starts[:-1], counts)]
        ).view(np.int64)

        offsets = arrays.lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = arrays.is_run_start(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            shingles[is_first], np.searchsorted(np.flatnonzero(is_first), offsets)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return arrays.segment_sums(self.shingles, self.offsets)

    def checks(self) -> np.ndarray:
        """Return a second hash of each set. Sets are considered equal if both hashes match."""
        return arrays.segment_sums(
            arrays.splitmix64(self.shingles).view(np.int64), self.offsets
        )
