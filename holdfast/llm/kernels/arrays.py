"""Utilities for hashing, run detection and ragged arrays stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_columns(*columns: np.ndarray | int) -> np.ndarray:
    """Return one 64-bit hash per row of the integer ``columns``. The first column must be an array."""
    state = np.zeros(np.shape(columns[0]), np.uint64)
    for column in columns:
        state ^= np.asarray(column).astype(np.uint64, copy=False)
        state += GOLDEN_GAMMA
        state ^= state >> 30
        state *= _FIRST_MULTIPLIER
        state ^= state >> 27
        state *= _SECOND_MULTIPLIER
        state ^= state >> 31
    return state


class SpanHasher:
    """Hashes any span of ``values`` in constant time; equal spans get the same hash across batches."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(int(GOLDEN_GAMMA), -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_columns(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unshift
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a flattened ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows with equal ``keys``, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def occurrences(keys: np.ndarray) -> np.ndarray:
    """Return, for each element of ``keys``, the number of times its value occurs."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack(offsets: np.ndarray, records: np.ndarray) -> pa.Array:
    """Pack ``records`` into a binary column split at ``offsets``, which is far cheaper to shuffle than separate rows."""
    byte_offsets = pa.array(offsets * records.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(records.tobytes())],
    )


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets and records of a binary or string column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, dtype)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    records = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return (byte_offsets - byte_offsets[0]) // records.itemsize, records
