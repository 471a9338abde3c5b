"""Split texts into short overlapping pieces, so that equal substrings can be shuffled to the same task.

A *window* is a substring of the requested length. Its *anchor* (minimizer) is its half-length substring
with the smallest hash, which depends only on the window's bytes. A *piece* is a run of consecutive windows
with the same anchor. Equal windows therefore fall in pieces with equal anchors.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    group_offsets,
    hash_columns,
    concat_ranges,
    find_true_runs,
)

# An anchor must span at least one 8-byte read, and a piece's windows must fit in a 64-bit mask.
WINDOW_LENGTHS = range(16, 127)

_POSITION_BITS = 16
_STRIDE = 2**_POSITION_BITS - WINDOW_LENGTHS.stop


class Buffer:
    """A byte buffer for vectorised hashing and comparison of short spans, each at least 8 bytes long."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.append(data, np.zeros(2 * WINDOW_LENGTHS.stop, np.uint8))
        self._words = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, strides=(1,))

    def cut(
        self, offsets: np.ndarray, window_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the texts delimited by ``offsets`` into pieces, returning each piece's start, size and anchor hash."""
        chunk_starts = range(0, offsets[-1], _STRIDE)
        runs = [
            self._anchor_runs(low, min(low + _STRIDE, offsets[-1]), window_length)
            for low in chunk_starts
        ]
        starts, anchors = np.concatenate([np.zeros((2, 0), np.int64), *runs], axis=1)
        ends = np.append(starts[1:], offsets[-1]) + window_length - 1
        text_indices = np.searchsorted(offsets[1:-1], anchors, side="right")
        starts = np.maximum(starts, offsets[text_indices])
        sizes = np.minimum(ends, offsets[text_indices + 1]) - starts
        has_full_window = sizes >= window_length
        return (
            starts[has_full_window],
            sizes[has_full_window],
            self.hashes(anchors[has_full_window], window_length // 2),
        )

    def hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Hash each span. Hashes are only comparable between calls with the same maximum span size."""
        state = np.zeros(len(starts), np.uint64)
        for offset in range(0, np.max(sizes, initial=0), 8):
            state ^= self._words[starts + np.minimum(offset, sizes - 8)]
            state *= GOLDEN_GAMMA
            state ^= state >> 32
        return hash_columns(state)

    def first_equal(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return, for each span, the index of an identical representative span, usually the first occurrence."""
        _, first_indices, inverse = np.unique(
            self.hashes(starts, sizes), return_index=True, return_inverse=True
        )
        first_indices = first_indices[inverse]
        is_equal = sizes == sizes[first_indices]
        for offset in range(0, np.max(sizes, initial=0), 8):
            words = self._words[starts + np.minimum(offset, sizes - 8)]
            is_equal &= words == words[first_indices]
        return np.where(is_equal, first_indices, np.arange(len(starts)))

    def gather(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the concatenated bytes of the spans."""
        width = np.max(sizes, initial=1)
        return sliding_window_view(self.bytes, width)[starts][
            np.arange(width) < sizes[:, None]
        ]

    def _anchor_runs(self, low: int, high: int, window_length: int) -> np.ndarray:
        """Return the start and anchor position of each run of same-anchor windows starting in ``range(low, high)``."""
        n_candidates = window_length - window_length // 2 + 1
        hashes = (
            self._words[low : high + n_candidates - 1] * GOLDEN_GAMMA
            >> 32 + _POSITION_BITS
        ).astype(np.uint32)
        rolling_min = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint32)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        run_starts = group_offsets(rolling_min)[:-1]
        return low + np.stack([run_starts, rolling_min[run_starts] % 2**_POSITION_BITS])


def covered_spans(
    is_repeated: np.ndarray, offsets: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge repeated windows, flagged at their first byte, into maximal byte spans that each lie within one text."""
    starts, ends = find_true_runs(is_repeated)
    ends += window_length - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | np.isin(starts[1:], offsets)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def split_into_windows(
    starts: np.ndarray, sizes: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each piece into single-window pieces, returning their starts and sizes."""
    starts = concat_ranges(starts, sizes - window_length + 1)
    return starts, np.full(len(starts), window_length)
