"""NumPy views of Arrow batches for vectorized text processing.

Variable-length lists use a flat layout: one array of all values, plus an `offsets` array with the
start index of each list followed by the total length.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.llm.memory import release_memory

# Approximate amount of text a task processes at once, which bounds its temporary arrays.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each integer list, or 0 for an empty list."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any key."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate_bytes(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for a 256-byte lookup table without upcasting bytes to indices."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mask_prefix_bytes(values: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Keep the first `n_bytes` bytes of each `sliding_uint64` value and zero the rest."""
    return values & _LOW_BYTE_MASKS[np.clip(n_bytes, 0, 8)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each integer using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    n_chunks = (lengths + 7) // 8
    offsets = 8 * concat_ranges(0, n_chunks)
    remaining = np.repeat(lengths, n_chunks) - offsets
    chunks = mask_prefix_bytes(
        sliding_uint64(data)[np.repeat(starts, n_chunks) + offsets], remaining
    )
    salted_chunks = chunks + remaining.astype(np.uint64) * _GOLDEN_RATIO
    return segment_sums(splitmix64(salted_chunks), lengths_to_offsets(n_chunks))


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield row slices with a total size of at most `max_size`.

    An oversized row gets its own slice.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        n_rows = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(n_rows, max_rows or n_rows))
        yield slice(start, stop)
        start = stop


def slice_texts(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int | None = None
) -> Iterator[slice]:
    return slice_by_size(
        np.asarray(pc.binary_length(texts).fill_null(0)), max_bytes, max_rows
    )


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_rows: int | None = None,
) -> Column:
    """Apply `func` as an Arrow UDF over size-bounded slices, producing one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_texts(texts, max_rows=max_rows)
        values = pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])
        release_memory()
        return values

    return apply_in_slices(text)
