"""Adaptive prefix filtering (Wang, Li and Feng, 2012) over a bounded number of shingle sets.

All sets sort their shingles in the same global order, rarest first. A set of n shingles with
similarity at least t to another shares at least ceil(t * n) of them, so its basic prefix of length
n - ceil(t * n) + 1 contains a shared shingle. Each shingle added to the prefixes raises the number
of matches a candidate needs by one. Shingles unique to one set would sort first and never match,
so they are omitted from the lists.
"""

import numpy as np
import pyarrow as pa

from roadcast.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Verifying this many shingles costs about as much as reading one posting list entry.
SHINGLES_PER_PROBE = 8


def cheapest_prefix(frequencies: np.ndarray, basic: int) -> int:
    """Choose the prefix length, at least `basic`, that minimizes probing plus verification cost.

    Each prefix shingle probes one posting for every other set that contains it. If candidates need
    m matches, there is at most one candidate per m postings, and never more candidates than the
    basic prefix has postings.
    """
    probes = np.cumsum(frequencies - 1)[basic - 1 :]
    candidates = np.minimum(probes[0], probes / np.arange(1, len(probes) + 1))
    return basic + int(
        np.argmin(probes + candidates * len(frequencies) / SHINGLES_PER_PROBE)
    )


def prefix_lengths(frequencies: pa.Array, basics: pa.Array) -> pa.Array:
    """Apply `cheapest_prefix` to the ascending shingle frequencies of each set."""
    values, offsets = flatten_lists(frequencies)
    frequencies_per_set = np.split(values.to_numpy(), offsets[1:-1])
    return pa.array(
        map(cheapest_prefix, frequencies_per_set, basics.to_pylist()), pa.int32()
    )


class Tile:
    """A batch of ordered sets with an inverted index of their prefixes and verification bitmaps."""

    def __init__(self, sets: pa.Table, percent: int) -> None:
        shingles, self.offsets = flatten_lists(sets["shingles"].combine_chunks())
        self.percent = percent
        self.sizes = sets["size"].to_numpy().astype(np.int64)
        self.listed = np.diff(self.offsets)
        self.prefixes = sets["prefix"].to_numpy()
        _, self.tokens, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )

        prefix_tokens = self.tokens[concat_ranges(self.offsets[:-1], self.prefixes)]
        self.entries = lengths_to_parent_indices(self.prefixes)[
            np.argsort(prefix_tokens)
        ]
        self.list_lengths = np.bincount(prefix_tokens, minlength=len(frequencies))
        self.list_starts = lengths_to_offsets(self.list_lengths)

        is_shared = (frequencies > 1)[self.tokens]
        bit_indices = (np.cumsum(frequencies > 1) - 1)[self.tokens[is_shared]]
        self.bitmaps = np.zeros(
            (len(sets), bit_indices.max(initial=0) // 64 + 1), np.uint64
        )
        bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
        np.add.at(
            self.bitmaps,
            (lengths_to_parent_indices(self.listed)[is_shared], bit_indices // 64),
            bit_masks,
        )

    def similar_to(
        self, probe: int, start_index: int, positions: np.ndarray
    ) -> np.ndarray:
        """Find similar sets from `start_index` on whose first match is at one of `positions`."""
        prefix = self.tokens[self.offsets[probe] :][: self.prefixes[probe]]
        lengths = self.list_lengths[prefix]
        postings = self.entries[concat_ranges(self.list_starts[prefix], lengths)]
        first_match = np.full(len(self.sizes), len(prefix))
        np.minimum.at(first_match, postings, lengths_to_parent_indices(lengths))
        position_mask = np.zeros(len(prefix) + 1, bool)
        position_mask[positions] = True

        min_overlap = -(
            -self.percent * (self.sizes + self.sizes[probe]) // (100 + self.percent)
        )
        match_counts = np.bincount(postings, minlength=len(min_overlap))
        suffix_lengths = self.listed - self.prefixes
        is_candidate = (
            position_mask[first_match]
            & (np.minimum(self.listed, self.listed[probe]) >= min_overlap)
            & (
                match_counts
                >= min_overlap - np.maximum(suffix_lengths, suffix_lengths[probe])
            )
        )
        candidates = start_index + np.flatnonzero(is_candidate[start_index:])
        overlap = np.bitwise_count(self.bitmaps[candidates] & self.bitmaps[probe]).sum(
            axis=1
        )
        return candidates[overlap >= min_overlap[candidates]]


def link_tile(sets: pa.Table, percent: int) -> pa.Table:
    """Find similar pairs across two blocks, or within one, and return one row per matched set.

    Each set is compared with its `partner` block, which may be its own `block` or may be empty.
    `root` is the lowest `set_id` in the set's connected component within this tile, and `links` is
    the total row count of the sets it matches. A pair is counted only if its first common shingle
    is at one of the set's `places` (the prefix positions assigned to this tile), which prevents
    double counting across tiles.
    """
    sets = sets.sort_by("block")
    tile = Tile(sets, percent)
    ids, copies, blocks = (
        sets[name].to_numpy() for name in ("set_id", "copies", "block")
    )
    positions, position_offsets = flatten_lists(sets["places"].combine_chunks())
    first_block_size = np.count_nonzero(blocks == blocks[0])
    is_self_join = sets["partner"][0].as_py() == blocks[0]
    roots = ids.copy()
    links = np.zeros(len(ids), np.int64)
    for probe, probe_positions in enumerate(
        np.split(positions.to_numpy(), position_offsets[1:-1])[:first_block_size]
    ):
        start_index = probe + 1 if is_self_join else first_block_size
        matches = tile.similar_to(probe, start_index, probe_positions)
        links[probe] += copies[matches].sum()
        links[matches] += copies[probe]
        if (roots[matches] != roots[probe]).any():
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": ids, "root": roots, "links": links}).filter(links > 0)
