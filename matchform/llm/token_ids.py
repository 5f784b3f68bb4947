"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

import json
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchform.llm.words import SpacedWords

# Pre-tokenization pattern for byte-level BPE. Merges never cross these splits.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# `tiktoken` encodes ordinary words several times faster, but is slow on very long ones.
_LONG_WORD_THRESHOLD = 256

# The ideographic space (U+3000) is the highest whitespace code point.
_WHITE_SPACE = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]
_ENDS_NO_WHITE_SPACE = ~np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE]
)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


class TextEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, never truncating."""

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = _to_tiktoken_encoding(json.loads(config_json))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if self._merges is None:
            ids = list(map(self._encode_whole, texts.fill_null("").to_pylist()))
            return pa.array(ids, pa.list_(pa.uint32()))
        words = SpacedWords.of(texts, _ENDS_NO_WHITE_SPACE)
        return words.spell_out(
            *self._encode_words(words.distinct.cast(pa.large_string()))
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_ordinary = np.asarray(pc.binary_length(words)) <= _LONG_WORD_THRESHOLD
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_ordinary &= ~np.asarray(pc.match_substring(words, added_token.content))
        encode_ordinary = self._merges.encode_ordinary
        ids = array("I")
        offsets = array("q", [0])
        for word, use_tiktoken in zip(np.asarray(words), is_ordinary.tolist()):
            ids.fromlist(
                encode_ordinary(word) if use_tiktoken else self._encode_whole(word)
            )
            offsets.append(len(ids))
        return np.asarray(ids), np.asarray(offsets)

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _to_tiktoken_encoding(config: dict) -> Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order to a `tiktoken` encoding.

    Return None for other tokenizers, whose word-by-word ids may differ from those of the full text.
    """
    model = config["model"]
    added_tokens = config["added_tokens"]
    required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or not required.items() <= (config["pre_tokenizer"] or {}).items()
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None

    # Byte-level BPE maps printable bytes to themselves and the rest to code points from 256 up.
    alphabet = ByteLevel.alphabet()
    unprintable = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    ranks = {
        token.translate(unprintable).encode("latin-1"): model["vocab"][token]
        for token in (*alphabet, *merged_tokens)
    }
    return Encoding(
        "merges", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
