"""SentencePiece n-best encoding and decoding of full texts.

Runners-up differ from the best segmentation in only a few words, so they are stored as edits to it
and add little storage. Use `expand_segmentations` to reconstruct their full id sequences.
"""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.llm import arrays
from matchform.llm.piece_lattice import SCORE_UNIT, Lattice, PieceModel
from matchform.llm.words import SPACE, SpacedWords

_ENCODING_SCHEMA = (
    "ids array<int>, score double, round_trip boolean, runners_up "
    "array<struct<score double, edits array<struct<start int, length int, ids array<int>>>>>"
)
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_RUNNERS_UP_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)


def encode(text: Column, model: PieceModel, n_best: int = 4) -> Column:
    """Encode text as a struct of the best `ids` and `score`, and up to `n_best - 1` `runners_up`.

    Each runner-up has a `score` and `edits`. An edit replaces `length` of the best ids, beginning
    at `start`, with its own `ids`. Tie-breaking depends only on the text. Null or empty text has
    no ids, a score of 0 and no runners-up. `round_trip` indicates whether the best ids decode back
    to the text.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    bytes_before_space = {
        piece[i - 1]
        for piece in model.surfaces.to_pylist()
        for i in range(1, len(piece))
        if piece[i] == SPACE
    }
    may_end_word = ~np.isin(np.arange(256), list(bytes_before_space))
    prefixed = F.when(
        text != "", F.concat(F.lit(model.prefix), F.make_valid_utf8(text))
    )
    return arrays.map_texts(
        prefixed, partial(_encode, model, may_end_word, n_best), _ENCODING_SCHEMA
    )


def expand_segmentations(encoding: Column) -> Column:
    """Expand an encoding into its segmentations, best first, each with a `score` and full `ids`."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def build_segmentation(score: Column, ids: Column) -> Column:
        return F.struct(score.alias("score"), ids.alias("ids"))

    def expand_runner_up(runner_up: Column) -> Column:
        ids = F.aggregate(F.reverse(runner_up["edits"]), encoding["ids"], apply_edit)
        return build_segmentation(runner_up["score"], ids)

    best = build_segmentation(encoding["score"], encoding["ids"])
    return F.concat(
        F.array(best), F.transform(encoding["runners_up"], expand_runner_up)
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode any segmentation losslessly. Null or empty id arrays decode to an empty string.

    Control ids, nulls and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes decode to the
    replacement character.
    """

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        counts = np.asarray(pc.list_value_length(id_lists).fill_null(0))
        slices = arrays.slice_by_size(counts, arrays.SLICE_BYTES)
        decoded = (_decode(model, id_lists[chunk]) for chunk in slices)
        texts = (
            raw.decode(errors="replace")
            for chunk in decoded
            for raw in chunk.to_pylist()
        )
        return pa.array(
            (text.removeprefix(model.prefix) for text in texts), pa.string()
        )

    return decode_batch(ids)


def _encode(
    model: PieceModel, may_end_word: np.ndarray, n_best: int, texts: pa.Array
) -> pa.Array:
    words = SpacedWords.of(texts, may_end_word)
    lattice = Lattice(model, words.distinct)
    ids = words.spell_out(lattice.best_ids, lattice.best_offsets)
    scores = arrays.segment_sums(lattice.best_scores[words.sequence], words.offsets)
    runners_up = [
        _find_runners_up(lattice, word_ids, score, n_best - 1)
        for word_ids, score in zip(
            np.split(words.sequence, words.offsets[1:-1]), scores.tolist()
        )
    ]
    round_trip = pc.equal(
        _decode(model, ids), texts.fill_null("").cast(pa.large_binary())
    )
    columns = [
        ids,
        scores * SCORE_UNIT,
        round_trip,
        pa.array(runners_up, _RUNNERS_UP_TYPE),
    ]
    return pa.StructArray.from_arrays(
        columns, ["ids", "score", "round_trip", "runners_up"]
    )


def _decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(model.surfaces)))
    data, offsets = arrays.flatten_bytes(
        model.surfaces.take(pc.if_else(in_vocab, ids, None))
    )
    return arrays.to_binary_array(data, offsets[arrays.flatten_lists(id_lists)[1]])


def _find_runners_up(
    lattice: Lattice, word_ids: np.ndarray, best_score: int, count: int
) -> list[tuple]:
    """Return up to `count` next-best segmentations as `(score, edits)` tuples.

    Only the `count` words with the smallest margins need to be searched, because each yields a
    runner-up that scores at least as well as a change to any of the remaining words.
    """
    positions = np.sort(np.argsort(lattice.margins[word_ids], kind="stable")[:count])
    if not len(positions):
        return []
    n_ids = lattice.best_offsets[word_ids + 1] - lattice.best_offsets[word_ids]
    starts = (np.cumsum(n_ids) - n_ids)[positions].tolist()
    (_, best), *alternatives = islice(
        lattice.paths(word_ids[positions].tolist()), count + 1
    )
    return [
        (
            (best_score - loss) * SCORE_UNIT,
            [
                (start, len(old), new)
                for start, old, new in zip(starts, best, path)
                if new != old
            ],
        )
        for loss, path in alternatives
    ]
