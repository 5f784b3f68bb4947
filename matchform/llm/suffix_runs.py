"""Executor-side logic for the suffix array search: anchors, runs and buckets.

A window is any `length`-byte substring of a text. Its anchor (minimizer) is the position, among the
first `reach`, with the lowest eight-byte hash. The anchor depends only on the window's content, so
identical windows have it at the same offset, and only suffixes that start at anchors need sorting.
A run is a sequence of consecutive windows that share an anchor. It is shuffled as a single row
containing the bytes of all its windows.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchform.llm import arrays
from matchform.llm.suffix_sort import SortedStrings

# Composite key of a text. The hash distinguishes rows with a null or duplicate `doc_id`.
TEXT_KEYS = ("doc_key", "text_hash")

_TEXT_KEY_SCHEMA = "doc_key long, text_hash long"
CORES_SCHEMA = f"{_TEXT_KEY_SCHEMA}, core long, first long, last long"
RUNS_SCHEMA = (
    f"bytes binary, lead long, places array<struct<{_TEXT_KEY_SCHEMA}, anchor long>>"
)
MATCHES_SCHEMA = f"{_TEXT_KEY_SCHEMA}, start long, end long, open_window binary"

_WINDOWS_PER_BATCH = 1 << 17
_POSITION_BITS = 24

Batches = Iterator[pa.RecordBatch]


class _Runs(NamedTuple):
    """Runs in `data`, with each source text's `row` and its start (`origin`) relative to `data`."""

    data: np.ndarray
    row: np.ndarray
    origin: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class Windows:
    length: int

    @property
    def reach(self) -> int:
        """Number of candidate anchor positions per window.

        A larger value yields fewer anchors, but leaves fewer trailing bytes to distinguish them.
        """
        return self.length * 5 // 8

    def cores(self, texts: Batches) -> Batches:
        """Yield each run's `first` and `last` window and `core`, a hash of the bytes starting at
        its anchor that every window contains. Windows can only match if their `core` is equal.
        """
        for batch in texts:
            for runs in self._runs(batch["bytes"]):
                lengths = np.full(len(runs.row), self.length - self.reach + 1)
                columns = {
                    "core": arrays.hash_spans(runs.data, runs.anchor, lengths).view(
                        np.int64
                    ),
                    "first": runs.first - runs.origin,
                    "last": runs.last - runs.origin,
                }
                yield pa.record_batch(
                    {name: batch[name].take(runs.row) for name in TEXT_KEYS} | columns
                )

    def runs(self, segments: Batches) -> Batches:
        """Yield the runs in text segments: their `bytes`, anchor offset (`lead`) and occurrences
        (`places`). Identical runs in a chunk are grouped, so repetitive text yields few rows.
        """
        for batch in segments:
            starts = np.asarray(batch["start"])
            for runs in self._runs(batch["bytes"]):
                data, groups = runs.data.tobytes(), defaultdict(list)
                for run_id, (start, end) in enumerate(
                    zip(runs.first, runs.last + self.length)
                ):
                    groups[data[start:end]].append(run_id)
                order = np.array(
                    [run_id for run_ids in groups.values() for run_id in run_ids]
                )
                offsets = arrays.lengths_to_offsets(
                    [len(run_ids) for run_ids in groups.values()]
                )
                anchors = (starts[runs.row] + runs.anchor - runs.origin)[order]
                keys = [batch[name].take(runs.row[order]) for name in TEXT_KEYS]
                locations = pa.StructArray.from_arrays(
                    [*keys, anchors], [*TEXT_KEYS, "anchor"]
                )
                yield pa.record_batch(
                    {
                        "bytes": pa.array(list(groups), pa.binary()),
                        "lead": (runs.anchor - runs.first)[order[offsets[:-1]]],
                        "places": arrays.to_list_array(locations, offsets),
                    }
                )

    def matches(self, bucket: Batches) -> Batches:
        """Yield the spans of the windows that repeat within one range partition of the suffixes.

        A window may match in another bucket if its bytes from the anchor onward are a prefix of
        this bucket's first or last suffix. Each distinct boundary window of this kind is emitted
        once, with its digest in `open_window`.
        """
        batches = list(bucket)
        if not batches:
            return
        runs = pa.concat_batches(batches)
        batches.clear()
        data, offsets = arrays.flatten_bytes(runs["bytes"])
        anchors = offsets[:-1] + np.asarray(runs["lead"])
        n_locations = np.asarray(runs["places"].value_lengths())
        is_repeated, boundary_runs, boundary_leads = self._compare(
            data, offsets, anchors, n_locations
        )

        locations = runs["places"].flatten()
        location_offsets = arrays.lengths_to_offsets(n_locations)
        run, lead = np.nonzero(
            np.diff(is_repeated.T, axis=1, prepend=False, append=False)
        )
        run, min_lead, max_lead = run[::2], lead[::2], lead[1::2] - 1
        for chunk in arrays.slice_by_size(n_locations[run], _WINDOWS_PER_BATCH):
            counts = n_locations[run[chunk]]
            matched = locations.take(
                arrays.concat_ranges(location_offsets[run[chunk]], counts)
            )
            leads = np.repeat(max_lead[chunk], counts), np.repeat(
                min_lead[chunk], counts
            )
            yield self._spans(matched, *leads, pa.nulls(len(matched), pa.binary()))

        for start in range(0, len(boundary_runs), _WINDOWS_PER_BATCH):
            run, lead = (
                arr[start : start + _WINDOWS_PER_BATCH]
                for arr in (boundary_runs, boundary_leads)
            )
            windows = (
                data[offset : offset + self.length] for offset in anchors[run] - lead
            )
            digests = pa.array(
                [blake2b(window, digest_size=16).digest() for window in windows]
            )
            yield self._spans(
                locations.take(location_offsets[run]), lead, lead, digests
            )

    def _compare(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        anchors: np.ndarray,
        n_locations: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a (lead, run) mask of repeated windows, and the boundary windows' runs and leads.

        Two windows with the same lead are equal if they share an interval in both the sorted
        suffixes and the sorted reversed prefixes (the bytes before the anchor).
        """
        prefix_lens = anchors - offsets[:-1]
        suffix_lens = offsets[1:] - anchors
        suffixes = SortedStrings.of(data, anchors, suffix_lens)
        prefixes = SortedStrings.of(data[::-1], len(data) - anchors, prefix_lens)
        is_repeated = np.zeros((self.reach, len(anchors)), bool)
        boundary_runs = []
        for lead in range(self.reach):
            runs = np.flatnonzero(
                (prefix_lens >= lead) & (suffix_lens >= self.length - lead)
            )
            intervals = suffixes.intervals(self.length - lead)
            suffix_ids = intervals[suffixes.rank[runs]]
            prefix_ids = prefixes.intervals(lead)[prefixes.rank[runs]]
            _, group_ids = np.unique(
                suffix_ids * len(anchors) + prefix_ids, return_inverse=True
            )
            is_repeated[lead, runs] = (
                np.bincount(group_ids, n_locations[runs])[group_ids] > 1
            )
            is_boundary = (suffix_ids == 0) | (suffix_ids == intervals[-1])
            boundary_runs.append(
                runs[is_boundary][
                    np.unique(group_ids[is_boundary], return_index=True)[1]
                ]
            )
        return (
            is_repeated,
            np.concatenate(boundary_runs),
            arrays.parent_indices(list(map(len, boundary_runs))),
        )

    def _spans(
        self,
        locations: pa.StructArray,
        max_lead: np.ndarray,
        min_lead: np.ndarray,
        digests: pa.Array,
    ) -> pa.RecordBatch:
        """Return the byte spans covered by windows with leads from `min_lead` to `max_lead`."""
        anchors = np.asarray(locations.field("anchor"))
        spans = {"start": anchors - max_lead, "end": anchors - min_lead + self.length}
        keys = {name: locations.field(name) for name in TEXT_KEYS}
        return pa.record_batch(keys | spans | {"open_window": digests})

    def _runs(self, texts: pa.Array) -> Iterator[_Runs]:
        """Yield all runs in fixed-size chunks, regardless of text length."""
        all_bytes, offsets = arrays.flatten_bytes(texts)
        window_ends = offsets[1:] - self.length + 1
        for chunk_start in range(
            0, len(all_bytes) - self.length + 1, _WINDOWS_PER_BATCH
        ):
            data = all_bytes[
                chunk_start : chunk_start + _WINDOWS_PER_BATCH + self.length - 1
            ]
            anchors = self._anchors(data)
            is_first = arrays.is_run_start(anchors)
            for boundaries in (offsets - chunk_start, window_ends - chunk_start):
                is_first[
                    boundaries[slice(*np.searchsorted(boundaries, [0, len(anchors)]))]
                ] = True
            first = np.flatnonzero(is_first)
            last = np.append(first[1:], len(anchors)) - 1
            row = np.searchsorted(offsets, chunk_start + first, "right") - 1
            in_bounds = chunk_start + first < window_ends[row]
            if in_bounds.any():
                row = row[in_bounds]
                first = first[in_bounds]
                last = last[in_bounds]
                yield _Runs(
                    data, row, offsets[row] - chunk_start, first, last, anchors[first]
                )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Find each window's anchor as a sliding minimum of position-tagged hashes, by doubling."""
        n_positions = len(data) - self.length + self.reach
        position_mask = (1 << _POSITION_BITS) - 1
        hashes = arrays.splitmix64(arrays.sliding_uint64(data)[:n_positions]).view(
            np.int64
        )
        minima = hashes & ~position_mask | np.arange(n_positions)
        width = 1
        while width < self.reach:
            shift = min(width, self.reach - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        return minima & position_mask
