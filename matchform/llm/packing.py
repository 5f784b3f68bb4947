"""Pack documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

A histogram counts the open windows (bins) at each fill level. Each document goes to the level that
minimises the sum of squared counts, which keeps a variety of gap sizes for later documents to fill
exactly. The algorithm is online: each partition is packed in one streaming pass, without a shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm import arrays
from matchform.llm.memory import release_memory, with_memory_release
from matchform.llm.token_ids import TextEncoder

ID_TYPE = np.dtype("<u4")

# A task flushes all open windows at this limit, which bounds the number of buffered tokens.
MAX_OPEN_WINDOWS = 4_096

# Larger slices tokenize more efficiently, because repeated words within a slice add no cost.
_SLICE_BYTES = 6 << 20

_PIECE_COLUMN_TYPES = {
    "doc_id": "long",
    "start": "long",
    "length": "long",
    "doc_tokens": "long",
    "sequence_id": "long",
    "offset": "long",
    "ids": "binary",
}
_ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary()}


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


Window = list[Piece]


class OpenWindows:
    """The partially filled windows of one document stream, indexed by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_open = 0
        self._at_level: dict[int, list[Window]] = defaultdict(list)
        self._counts = np.zeros(capacity + 1, np.int32)

    def best_level(self, size: int) -> int:
        """Return the fill level where a piece minimises the sum of squares. Ties go to the fullest.

        Level 0 is a new window. Neither empty nor full windows count towards the sum.
        """
        source_counts = self._counts[: self.capacity - size + 1]
        target_counts = self._counts[size:]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 1 + 2 * target_counts
        source_delta[0] = target_delta[-1] = 0
        return (
            len(source_counts) - 1 - int((source_delta + target_delta)[::-1].argmin())
        )

    def place(self, piece: Piece) -> Window | None:
        """Add a piece of at most `capacity` tokens. Return its window if now full, else None."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._at_level[level].pop()
            self._count(level, -1)
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._at_level[level].append(window)
        self._count(level, 1)
        return None

    def close_all(self) -> list[Window]:
        """Remove and return all open windows, fullest first."""
        levels = sorted(self._at_level, reverse=True)
        self._counts[:] = self.n_open = 0
        return [window for level in levels for window in self._at_level.pop(level)]

    def _count(self, level: int, delta: int) -> None:
        self._counts[level] += delta
        self.n_open += delta


def pack_stream(
    documents: Iterable[Piece],
    capacity: int,
    top_up: bool = True,
    max_open: int = MAX_OPEN_WINDOWS,
) -> Iterator[Window]:
    """Pack a document stream into windows, first splitting full windows off oversized documents."""
    windows = OpenWindows(capacity)

    def flush_windows() -> Iterable[Window]:
        return (
            _top_up_windows(windows.close_all(), capacity)
            if top_up
            else windows.close_all()
        )

    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.split(capacity)
            yield [head]
        # Copy the slice so a buffered tail does not keep a long document's whole array in memory.
        if full_window := windows.place(piece._replace(ids=piece.ids.copy())):
            yield full_window
        if windows.n_open >= max_open:
            yield from flush_windows()
    yield from flush_windows()


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = 2048,
    top_up: bool = True,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each `text` is tokenized and terminated with `end_id`. A piece has its `doc_id`, its `start` and
    `length` within the document's `doc_tokens` tokens, its `sequence_id` and `offset` in that
    sequence, and its `ids` as little-endian uint32. Sequence ids are unique but not consecutive.

    With `top_up`, windows still open at the end of a partition are filled by splitting the emptiest
    ones, leaving at most one to be padded. Without it, a document that fits is never split.

    A null or empty text encodes to just `end_id`. Every row is packed, including duplicates and
    rows with a null `doc_id`. Other columns are ignored. Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end_token, sequence_ids = (
            TextEncoder(tokenizer_config),
            np.array([end_id], ID_TYPE),
            None,
        )

        def encode_documents() -> Iterator[Piece]:
            nonlocal sequence_ids
            for batch in batches:
                sequence_ids = sequence_ids or count(
                    batch["partition"][0].as_py() << 32
                )
                for row_slice in arrays.slice_texts(batch["text"], _SLICE_BYTES):
                    release_memory()
                    ids, offsets = arrays.flatten_lists(
                        encoder.encode(batch["text"][row_slice])
                    )
                    doc_ids = batch["doc_id"][row_slice].to_pylist()
                    for doc_id, tokens in zip(doc_ids, np.split(ids, offsets[1:-1])):
                        yield Piece(
                            doc_id,
                            len(tokens) + 1,
                            0,
                            np.concatenate([tokens, end_token]),
                        )

        rows = []
        for window in pack_stream(encode_documents(), capacity, top_up):
            rows += _piece_rows(window, next(sequence_ids))
            if len(rows) * capacity >= arrays.SLICE_BYTES:
                yield _to_record_batch(rows)
                rows = []
        if rows:
            yield _to_record_batch(rows)

    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
        F.spark_partition_id().alias("partition"),
    )
    schema = ", ".join(map(" ".join, _PIECE_COLUMN_TYPES.items()))
    return texts.mapInArrow(with_memory_release(pack_partition), schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, its `ids` padded to `capacity`, and
    the `piece_offsets` that mark attention boundaries."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _top_up_windows(fullest_first: list[Window], capacity: int) -> Iterator[Window]:
    pending = deque(fullest_first)
    while pending:
        window = pending.popleft()
        free_space = capacity - sum(len(piece.ids) for piece in window)
        while free_space and pending:
            piece, remainder = pending[-1].pop().split(free_space)
            window.append(piece)
            free_space -= len(piece.ids)
            if len(remainder.ids):
                pending[-1].append(remainder)
            elif not pending[-1]:
                pending.pop()
        yield window


def _piece_rows(window: Window, sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in window:
        yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, ids.tobytes()
        offset += len(ids)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(zip(*rows), _PIECE_COLUMN_TYPES.values())
    return pa.record_batch(
        [pa.array(v, _ARROW_TYPES[dtype]) for v, dtype in columns],
        list(_PIECE_COLUMN_TYPES),
    )
