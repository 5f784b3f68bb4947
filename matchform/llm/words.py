"""Split a batch of texts into words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchform.llm import arrays

SPACE = ord(" ")


def word_hashes(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and each text's offsets into the hashes.

    A word is a maximal run of bytes for which the lookup table `is_word_byte` is true.
    """
    data, offsets = arrays.flatten_bytes(texts)
    in_word = arrays.translate_bytes(is_word_byte, data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return arrays.hash_spans(data, starts, ends - starts), np.searchsorted(
        starts, offsets
    )


class SpacedWords(NamedTuple):
    """A lossless dictionary encoding of texts as words with their leading spaces.

    Tokenizers never merge across these words, so each distinct word only needs to be encoded once.
    """

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, may_end_word: np.ndarray) -> "SpacedWords":
        """Split before each space that follows a byte set in the lookup table `may_end_word`."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & arrays.translate_bytes(
            may_end_word, data[:-1]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        return cls(
            words.dictionary,
            np.asarray(words.indices),
            np.searchsorted(boundaries, offsets),
        )

    def spell_out(self, ids: np.ndarray, id_offsets: np.ndarray) -> pa.ListArray:
        """Assemble each text's token ids from the token ids of the distinct words."""
        ids_per_word = arrays.to_list_array(ids, id_offsets).take(self.sequence)
        return arrays.to_list_array(
            ids_per_word.values, np.asarray(ids_per_word.offsets)[self.offsets]
        )
