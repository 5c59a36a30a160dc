"""Enhanced suffix array over short byte strings, with bottom-up LCP interval tree traversal.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from threshmill.llm.words import to_bytes_and_offsets, concat_ranges, mark_run_starts

PREFIX_BYTES = 8
# Sentinel for an interval whose preceding bytes differ, or a suffix at the start of its string.
_LEFT_DIVERSE = -1
_BYTES_PER_SORT = 4 << 20


class SuffixArray:
    """The suffixes of `strings` with at least `min_length` bytes, sorted within each bucket.

    Entry i starts at ``offset[i]`` of ``string[i]``. ``lcp[i]`` is the length of its longest common
    prefix with the previous entry, or 0 if below `min_length`. A string flagged in `has_duplicates`
    gets a second entry, with ``is_copy`` set, so that the whole string counts as a repeat.
    """

    def __init__(
        self,
        strings: pa.Array,
        buckets: np.ndarray,
        has_duplicates: np.ndarray,
        min_length: int,
    ):
        data, boundaries = to_bytes_and_offsets(strings)
        n_suffixes = np.diff(boundaries) - min_length + 1
        duplicate_ids = np.flatnonzero(has_duplicates)
        string_ids = np.concatenate(
            [np.repeat(np.arange(len(buckets)), n_suffixes), duplicate_ids]
        )
        offsets = np.concatenate(
            [concat_ranges(0, n_suffixes), np.zeros_like(duplicate_ids)]
        )
        starts = boundaries[string_ids] + offsets
        order, lcp = _sort_suffixes(
            data, starts, boundaries[string_ids + 1] - starts, buckets[string_ids]
        )
        self.string = string_ids[order]
        self.offset = offsets[order]
        self.is_copy = order >= n_suffixes.sum()
        self.lcp = np.where(lcp >= min_length, lcp, 0)
        self._left = np.where(
            self.offset > 0, data[starts[order] - 1].astype(np.int16), _LEFT_DIVERSE
        )

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield each maximal repeat as (length, first entry, exclusive end entry).

        Every LCP interval is right-maximal. It is reported if it is also left-diverse, meaning the
        bytes preceding its entries differ. Each child propagates this state to its parent.
        """
        entries = self._entries_of_diverse_trees()
        depths = [*self.lcp[entries].tolist()[1:], 0]
        stack: list[list[int]] = []
        for entry, left_byte, next_depth in zip(
            entries.tolist(), self._left[entries].tolist(), depths
        ):
            first = entry
            while stack and stack[-1][0] >= next_depth:
                depth, first, prev_left_byte = stack.pop()
                left_byte = left_byte if left_byte == prev_left_byte else _LEFT_DIVERSE
                if depth > next_depth and left_byte == _LEFT_DIVERSE:
                    yield depth, first, entry + 1
            if next_depth:
                stack.append([next_depth, first, left_byte])

    def _entries_of_diverse_trees(self) -> np.ndarray:
        """Return the entries of left-diverse top-level intervals, so the scan can skip the rest."""
        tree_ids = np.cumsum(self.lcp == 0)
        is_diverse = (mark_run_starts(self._left) | (self._left == _LEFT_DIVERSE)) & (
            self.lcp > 0
        )
        return np.flatnonzero(np.bincount(tree_ids, is_diverse)[tree_ids])


def _sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by bucket and prefix, breaking ties on the full suffix. Return the order and LCPs."""
    width = lengths.max()
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    prefixes = np.ndarray(len(data), ">u8", padded, strides=(1,))[starts].astype(
        np.uint64
    )
    order = np.lexsort((prefixes, buckets))
    group_ids = np.cumsum(
        mark_run_starts(prefixes[order]) | mark_run_starts(buckets[order])
    )
    tied = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    tied_groups = group_ids[tied]
    batch_starts = np.unique(
        tied_groups.searchsorted(tied_groups[:: max(1, _BYTES_PER_SORT // width)])
    )
    length_masks = sliding_window_view(np.repeat(np.uint8([255, 0]), width), width)
    lcp = np.zeros(len(order), np.int64)
    for low, high in pairwise([*batch_starts, len(tied)]):
        positions = tied[low:high]
        # Rows are zero-padded, so presort by length to put the shorter of two equal rows first.
        by_length = positions[lengths[order[positions]].argsort()]
        suffixes = order[by_length]
        rows = sliding_window_view(padded, width)[starts[suffixes]]
        rows &= length_masks[width - lengths[suffixes]]
        rows[:, :PREFIX_BYTES] = (
            group_ids[by_length].astype(">u8").view(np.uint8).reshape(-1, PREFIX_BYTES)
        )
        row_order = rows.view(f"S{width}").ravel().argsort(stable=True)
        rows = rows[row_order]
        suffixes = suffixes[row_order]
        mismatches = np.ones((len(rows) - 1, width + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :width])
        max_lcp = np.minimum(lengths[suffixes[1:]], lengths[suffixes[:-1]])
        order[positions], lcp[positions[1:]] = suffixes, np.minimum(
            mismatches.argmax(axis=1), max_lcp
        )
    return order, lcp
