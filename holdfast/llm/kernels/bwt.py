"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

The method is that of Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting
the BWT of string collections" (2013), with the longest common prefixes (LCP) of Cox et al.,
"Lightweight LCP construction for very large collections of strings" (2016).

The strings are left-aligned and processed one column at a time, from last to first. Each iteration
inserts one suffix per string while copying the BWT and the LCP array from one pair of files to
the next, and computes the insertion positions of the next column's suffixes in the same pass.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from holdfast.llm.kernels.arrays import sizes_to_offsets

MAX_STRING_LENGTH = 255

_ALPHABET = np.arange(256, dtype=np.uint8)
_CHUNK_ROWS = 2**16


class _Suffixes(NamedTuple):
    """The suffixes inserted in one iteration, in sorted order."""

    offset: np.ndarray
    row: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    min_length: int,
    folder: FileSystem,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of the strings ``text[start:start + size]`` that are at least ``min_length`` bytes long.

    Returns their offsets in ``text`` in sorted order, and the LCP length of each with the
    preceding suffix. The final ``0.bwt`` and ``0.lcp`` files are left in ``folder``.
    """
    last_column = int(sizes.max())
    for extension in ("bwt", "lcp"):
        folder.open_output_stream(f"{last_column + 1}.{extension}").close()
    offsets = rows = np.zeros(0, np.int64)
    suffixes = _Suffixes(offsets, rows, *np.zeros((2, 0), np.uint8))
    symbol_counts = np.zeros(len(_ALPHABET), np.int64)
    for column in range(last_column, -1, -1):
        suffixes = _with_empty_suffixes(suffixes, starts[sizes == column] + column)
        rows = rows + np.searchsorted(
            suffixes.row - np.arange(len(suffixes.row)), rows, side="right"
        )
        if column + min_length <= last_column:
            meets_min_length = np.zeros(len(text) + 1, bool)
            meets_min_length[starts[sizes >= column + min_length] + column] = True
            selected = np.flatnonzero(meets_min_length[suffixes.offset])
            offsets = np.append(offsets, suffixes.offset[selected])
            rows = np.append(rows, suffixes.row[selected])
        symbols = (
            text[suffixes.offset - 1] if column else np.zeros(len(starts), np.uint8)
        )
        chunks = _copy_and_insert(
            folder,
            column,
            _chunk_bounds(len(symbols), symbol_counts),
            suffixes,
            symbols,
        )
        suffixes, symbol_counts = _extend_suffixes(chunks, suffixes, symbols)
    with folder.open_input_stream("0.lcp") as stream:
        lcp = np.frombuffer(stream.read(), np.uint8)
    order = np.argsort(rows, kind="stable")
    return offsets[order], lcp[rows[order]]


def _with_empty_suffixes(suffixes: _Suffixes, ends: np.ndarray) -> _Suffixes:
    """Add the empty suffixes of the strings that end at this column. They sort first and have an LCP of 0."""
    n_existing = len(suffixes.row)
    zero_lcp = np.zeros(len(ends), np.uint8)
    empty_suffixes = _Suffixes(
        ends, n_existing + np.arange(len(ends)), zero_lcp, zero_lcp
    )
    suffixes = suffixes._replace(row=suffixes.row + n_existing + len(ends))
    return _Suffixes(*map(np.append, empty_suffixes, suffixes))


def _chunk_bounds(n_strings: int, symbol_counts: np.ndarray) -> np.ndarray:
    """Return chunk boundaries, placed only where the first symbol changes so that no common prefix crosses one."""
    bucket_offsets = n_strings + sizes_to_offsets(symbol_counts)
    return np.unique(
        [
            0,
            *bucket_offsets[
                np.searchsorted(
                    bucket_offsets,
                    np.arange(_CHUNK_ROWS, bucket_offsets[-1], _CHUNK_ROWS),
                )
            ],
            bucket_offsets[-1],
        ]
    )


def _copy_and_insert(
    folder: FileSystem,
    column: int,
    bounds: np.ndarray,
    suffixes: _Suffixes,
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Write this iteration's files from the previous ones, yielding each chunk's BWT, LCP and mask of inserted rows."""
    next_row = suffixes.row + 1
    with (
        folder.open_input_stream(f"{column + 1}.bwt") as old_bwt,
        folder.open_input_stream(f"{column + 1}.lcp") as old_lcp,
        folder.open_output_stream(f"{column}.bwt") as new_bwt,
        folder.open_output_stream(f"{column}.lcp") as new_lcp,
    ):
        for low, high in pairwise(bounds.tolist()):
            in_chunk, next_in_chunk = (
                slice(*np.searchsorted(rows, [low, high]))
                for rows in (suffixes.row, next_row)
            )
            new_rows = suffixes.row[in_chunk] - low
            is_old = np.ones(high - low, bool)
            is_old[new_rows] = False
            bwt, lcp = np.empty((2, high - low), np.uint8)
            bwt[is_old] = np.frombuffer(
                old_bwt.read(high - low - len(new_rows)), np.uint8
            )
            lcp[is_old] = np.frombuffer(
                old_lcp.read(high - low - len(new_rows)), np.uint8
            )
            lcp[next_row[next_in_chunk] - low] = suffixes.lcp_below[next_in_chunk]
            bwt[new_rows], lcp[new_rows] = (
                symbols[in_chunk],
                suffixes.lcp_above[in_chunk],
            )
            new_bwt.write(bwt)
            new_lcp.write(lcp)
            yield bwt, lcp, ~is_old
    for extension in ("bwt", "lcp"):
        folder.delete_file(f"{column + 1}.{extension}")


def _extend_suffixes(
    chunks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]],
    suffixes: _Suffixes,
    symbols: np.ndarray,
) -> tuple[_Suffixes, np.ndarray]:
    """Return ``suffixes`` extended left by one symbol, and the count of each symbol in the BWT.

    By the LF mapping, if a suffix has the k-th ``c`` of the BWT, its extension is the k-th suffix that
    starts with ``c``. Its neighbours extend the rows with the nearest ``c`` above and below, and its
    LCP with each is one more than the minimum LCP between the original rows.
    """
    symbol_counts = np.zeros(len(_ALPHABET), np.int64)
    chunk_results = []
    for bwt, lcp, is_new in chunks:
        by_symbol = np.argsort(bwt, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(bwt, _ALPHABET, sorter=by_symbol), len(bwt)
        )
        new_rows = np.flatnonzero(is_new)
        symbol = bwt[new_rows]
        sorted_pos = np.empty_like(new_rows)
        sorted_pos[np.argsort(symbol, kind="stable")] = np.flatnonzero(
            is_new.take(by_symbol)
        )
        symbol = symbol.astype(np.intp)
        has_above = sorted_pos > bucket_offsets[symbol]
        has_below = sorted_pos + 1 < bucket_offsets[1:][symbol]
        # Reverse the order so that the reduceat segments between two rows' neighbour ranges are empty.
        segment_bounds = np.column_stack(
            [
                by_symbol[sorted_pos - has_above],
                new_rows,
                by_symbol[sorted_pos + has_below],
            ]
        )[::-1]
        min_lcp = np.minimum.reduceat(np.roll(lcp, -1), segment_bounds.ravel()).reshape(
            -1, 3
        )[::-1]
        chunk_results.append(
            (
                sorted_pos + (symbol_counts - bucket_offsets[:-1])[symbol],
                min_lcp[:, 0] * has_above,
                min_lcp[:, 1] * has_below,
            )
        )
        symbol_counts += np.diff(bucket_offsets)
    order = np.argsort(symbols, kind="stable")
    symbol = symbols[order].astype(np.intp)
    rank, lcp_above, lcp_below = (
        np.concatenate(parts)[order] for parts in zip(*chunk_results)
    )
    lcp_above = (lcp_above + 1) * (rank > 0)
    lcp_below = (lcp_below + 1) * (rank + 1 < symbol_counts[symbol])
    return (
        _Suffixes(
            suffixes.offset[order] - 1,
            sizes_to_offsets(symbol_counts)[symbol] + rank,
            lcp_above,
            lcp_below,
        ),
        symbol_counts,
    )
