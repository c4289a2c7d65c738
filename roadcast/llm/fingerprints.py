"""Document fingerprints based on closed syncmers (Edgar, 2021), with position-aware comparison.

A k-mer (`k` consecutive code points) is selected as an anchor if its first or last s-mer has the
minimum hash of all its s-mers. Selection depends only on the k-mer itself, so an edit affects only
the anchors that overlap it. Consecutive anchors start at most `k - s` apart, so texts with a common
substring of `2k - s - 1` code points share at least one anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import format_string, xxhash64

from roadcast.llm.batches import (
    make_batch_udf,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
    to_struct_array,
)
from roadcast.llm.columns import text_or_empty

_FINGERPRINT_SCHEMA = "struct<hashes: array<int>, ends: array<int>>"
_COMPARISON_SCHEMA = (
    "struct<likeness: double, runs: array<struct<start: int, end: int, shift: int>>>"
)
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


def _mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    state = (state ^ values) * _ODD_MULTIPLIER
    return state ^ state >> 15


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _sorted_anchors(
    fingerprints: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (row, hash) anchor keys, their end offsets and the anchor count per row."""
    hashes, offsets = flatten_lists(fingerprints.field("hashes"))
    keys = lengths_to_parent_indices(np.diff(offsets)) << 32 | hashes.to_numpy().view(
        np.uint32
    )
    order = np.argsort(keys, kind="stable")
    return (
        keys[order],
        fingerprints.field("ends").flatten().to_numpy()[order],
        np.diff(offsets),
    )


@dataclass(frozen=True)
class Syncmers:
    """Builds and compares closed-syncmer fingerprints with k-mer length `k` and s-mer length `s`.

    Matches are aligned if their offsets between the two texts differ by at most `max_drift`.
    """

    k: int = 24
    s: int = 6
    max_drift: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("Syncmers need 0 < s < k")

    def _anchors(self, texts: pa.Array) -> pa.Array:
        # Padding puts each code point in k windows, so every non-empty text has an anchor.
        padding = "\0" * (self.k - 1)
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            padding.join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        smer_hashes = np.ones(len(code_points) - self.s + 1, np.uint32)
        for step in range(self.s):
            smer_hashes = _mix_hash(
                smer_hashes, code_points[step : step + len(smer_hashes)]
            )
        last_smer = self.k - self.s
        is_syncmer = np.minimum(
            smer_hashes[:-last_smer], smer_hashes[last_smer:]
        ) == _window_minima(smer_hashes, last_smer + 1)

        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        window_counts = lengths + len(padding)
        starts = np.flatnonzero(is_syncmer & np.repeat(lengths > 0, window_counts))
        hashes = np.ones(len(starts), np.uint32)
        for step in (*range(0, last_smer, self.s), last_smer):
            hashes = _mix_hash(hashes, smer_hashes[starts + step])
        window_offsets = lengths_to_offsets(window_counts)
        offsets = np.searchsorted(starts, window_offsets)
        ends = starts + 1 - np.repeat(window_offsets[:-1], np.diff(offsets))
        return to_struct_array(
            hashes=to_list_array(hashes.view(np.int32), offsets),
            ends=to_list_array(ends.astype(np.int32), offsets),
        )

    def _compare(self, left: pa.Array, right: pa.Array) -> pa.Array:
        left_keys, left_ends, left_counts = _sorted_anchors(left)
        right_keys, right_ends, right_counts = _sorted_anchors(right)
        # Pair only the n-th occurrences of an anchor, so matching stays linear on repetitive text.
        indices = np.arange(len(left_keys))
        occurrence = indices - np.maximum.accumulate(
            np.where(run_start_mask(left_keys), indices, 0)
        )
        right_idx = np.searchsorted(right_keys, left_keys) + occurrence
        matched = np.flatnonzero(
            np.append(right_keys, -1).take(right_idx, mode="clip") == left_keys
        )
        matched = matched[
            np.argsort(left_keys[matched] >> 32 << 32 | left_ends[matched])
        ]
        row = left_keys[matched] >> 32
        end = left_ends[matched]
        shift = right_ends[right_idx[matched]] - left_ends[matched]

        aligns_with_prev = ~run_start_mask(row) & (
            np.abs(shift - np.roll(shift, 1)) <= self.max_drift
        )
        is_aligned = aligns_with_prev | np.roll(aligns_with_prev, -1) | (shift == 0)
        row = row[is_aligned]
        end = end[is_aligned]
        shift = shift[is_aligned]
        total_anchors = left_counts + right_counts
        similarity = (
            2 * np.bincount(row, minlength=len(left)) / np.maximum(total_anchors, 1)
        )

        is_run_start = (
            run_start_mask(row)
            | run_start_mask(shift)
            | (end - np.roll(end, 1) > self.k)
        )
        start = np.maximum(end[is_run_start] - self.k, 0)
        runs = to_struct_array(
            start=start, end=end[np.roll(is_run_start, -1)], shift=shift[is_run_start]
        )
        return to_struct_array(
            likeness=np.where(total_anchors > 0, similarity, 1.0),
            runs=to_list_array(
                runs, np.searchsorted(row[is_run_start], np.arange(len(left) + 1))
            ),
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the anchor `hashes` of the full text in order, with their end offsets (`ends`).

        Trailing anchors may end up to `k - 1` code points past the text. Null and empty texts have
        no anchors. The result depends only on the text, so equal texts have equal fingerprints.
        """
        return make_batch_udf(self._anchors, _FINGERPRINT_SCHEMA)(text_or_empty(text))

    def compare(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints (`likeness`, 0 to 1) and their matching `runs`.

        Similarity is the fraction of all anchors that match at the same position or align with an
        adjacent match; isolated matches elsewhere are ignored as coincidental. Two empty or null
        fingerprints have similarity 1. A run in the left text appears `shift` code points later in
        the right text.
        """
        return make_batch_udf(self._compare, _COMPARISON_SCHEMA)(left, right)


def fingerprint_digest(fingerprint: Column | str) -> Column:
    """Return a 16-character hex digest of the fingerprint."""
    return format_string("%016x", xxhash64(fingerprint))
