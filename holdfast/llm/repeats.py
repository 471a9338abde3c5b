"""Suffix-array deduplication: remove every long substring that also occurs in an earlier document.

Suffixes are sorted by the column-wise BWT construction in :mod:`holdfast.llm.kernels.bwt`. It is
quadratic in string length and runs in a single task, so documents are split into short overlapping
pieces, partitioned so that equal substrings are co-located (see
:mod:`holdfast.llm.kernels.pieces`). Documents are partitioned into fixed-size *blocks*, and the
anchors of their pieces into the same number of *shards*:

1. Each block counts its anchors, and each shard sums the counts.
2. Each block sends its pieces to their anchors' shards. Pieces whose anchor occurs only once cannot
   match and are skipped, and identical pieces are deduplicated before the shuffle. Pieces with a
   hot anchor are split into windows that are partitioned individually, to avoid skewed shards.
3. Each shard builds the BWT of its pieces. Suffixes that share a long enough prefix are adjacent,
   and all but those of the earliest document are marked as repeats.
4. Each block removes the repeats from its documents.

Hashes are used only for partitioning. Every match is found by comparing bytes, so the result is
exact and independent of the block size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm.documents import quoted_columns, document_key, join_document_results
from holdfast.llm.kernels.arrays import (
    sizes_to_offsets,
    group_offsets,
    to_list_array,
    pack,
    to_struct_array,
    unpack_binary_column,
)
from holdfast.llm.kernels.bwt import sort_suffixes
from holdfast.llm.kernels.pieces import (
    WINDOW_LENGTHS,
    Buffer,
    covered_spans,
    split_into_windows,
)
from holdfast.llm.storage import private_folder
from holdfast.runtime import get_shared_dir, task_count

_RESULT_SCHEMA = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"
_ROW_OVERHEAD_BYTES = 64
_CODEC = "zstd"

_UNIQUE, _SHARED, _CROWDED = range(3)
_DUPLICATE_DTYPE = np.dtype([("start", "<u4"), ("original", "<u4"), ("size", "u1")])


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 8 * 2**20,
    crowded_above: int = 100_000,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal removed ranges as end-exclusive offsets into the UTF-8 text;
    ``kept_bytes``, the exact remaining bytes; and ``kept_text``, the remaining text without partially
    removed characters. Substrings are matched against the original input and never cross documents.
    Rows with equal ids are not deduplicated against each other, nor are rows with null ids, which sort last.
    A null or short text has no spans, and a null text yields empty bytes.

    The other arguments affect only execution. Each task processes about ``block_bytes`` of text, anchors
    that occur more than ``crowded_above`` times are split, and sequential scratch files are written under
    ``scratch_dir``, which defaults to the session's shared directory.
    """
    if min_length not in WINDOW_LENGTHS:
        raise ValueError(
            f"min_length must lie between {WINDOW_LENGTHS[0]} and {WINDOW_LENGTHS[-1]}"
        )
    spark = docs.sparkSession
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop(*result_schema.names)
    total_bytes, max_duplicate_bytes = _measure(docs)
    if max_duplicate_bytes > block_bytes:
        # All duplicates of a row would hash to the same block, so process it once and join the result back.
        distinct_docs = docs.select("doc_id", "text").distinct()
        distinct_results = remove_repeats(
            distinct_docs, min_length, block_bytes, crowded_above, scratch_dir
        )
        return join_document_results(
            docs,
            distinct_results.select(document_key().alias("key"), *result_schema.names),
            document_key(),
        )

    n_blocks = max(
        math.ceil(total_bytes / block_bytes), 2 * spark.sparkContext.defaultParallelism
    )
    search = _RepeatSearch(
        min_length, n_blocks, crowded_above, scratch_dir or get_shared_dir(spark)
    )
    passthrough_cols = [
        column.alias(f"other_{index}")
        for index, column in enumerate(quoted_columns(docs.drop("doc_id", "text")))
    ]
    input_df = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *passthrough_cols
    )
    doc_hash = F.xxhash64(document_key())
    blocks = input_df.withColumns(
        {"lot": doc_hash, "block": F.pmod(doc_hash, F.lit(n_blocks))}
    ).groupBy("block")

    anchors = blocks.applyInArrow(
        lambda block: search.count_anchors(block), _message_schema("anchors", "counts")
    )
    anchor_classes = _apply_per_shard(
        anchors, n_blocks, search.judge_anchors, _message_schema("standings")
    )
    pieces = _apply_per_block(
        blocks,
        anchor_classes,
        search.send_pieces,
        _message_schema("starts", "sizes", "owners", "bytes", "copies"),
    )
    repeats = _apply_per_shard(
        pieces,
        n_blocks,
        search.find_repeats,
        _message_schema("starts", "masks", "copies"),
    )
    deduplicated_df = _apply_per_block(
        blocks, repeats, search.cut_out, StructType([*input_df.schema, *result_schema])
    )
    renamed_df = deduplicated_df.toDF(
        "doc_id", "text", *docs.drop("doc_id", "text").columns, *result_schema.names
    )
    return renamed_df.select(*quoted_columns(docs), *result_schema.names)


def _measure(docs: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes and the largest size contributed by the duplicates of a single row."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    counts = docs.groupBy(document_key(), size).count()
    total_bytes, max_duplicate_bytes = counts.agg(
        F.sum(counts["count"] * counts.size), F.max((counts["count"] - 1) * counts.size)
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _message_schema(*payloads: str) -> str:
    """Return the schema of messages between blocks and shards: one row per pair, with packed array payloads."""
    return ", ".join(
        ["block long", "shard int", *(f"{name} binary" for name in payloads)]
    )


def _apply_per_shard(
    messages: DataFrame, n_shards: int, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard. Shards are assigned round-robin because hash partitioning would skew tasks."""
    partitioned_df = messages.repartitionById(
        task_count(messages.sparkSession, n_shards), "shard"
    )
    return partitioned_df.groupBy("shard").applyInArrow(
        lambda shard_messages: func(shard_messages), schema
    )


def _apply_per_block(
    blocks: GroupedData,
    messages: DataFrame,
    func: Callable[..., pa.Table],
    schema: StructType | str,
) -> DataFrame:
    return blocks.cogroup(messages.groupBy("block")).applyInArrow(
        lambda block, block_messages: func(block, block_messages), schema
    )


class _Block:
    """A block's documents, concatenated in an order that is deterministic across steps and task attempts."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("lot", "ascending")])
        self.bounds, data = unpack_binary_column(
            self.docs["text"].fill_null(""), np.uint8
        )
        self.buffer = Buffer(data)
        self._ids = self.docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the document that contains each offset."""
        return self._ids[np.searchsorted(self.bounds[1:], offsets, side="right")]

    def messages(self, shard_ids: np.ndarray, **payloads: pa.Array) -> pa.Table:
        """Build one message row for each destination shard."""
        block_ids = self.docs["block"].take(np.zeros(len(shard_ids), int))
        return pa.table(
            {"block": block_ids, "shard": shard_ids.astype(np.int32), **payloads}
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each document's bytes with the spans removed. Spans must be sorted and disjoint."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), self.bounds[-1:]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return pack(
            self.bounds - removed_before, self.buffer.bytes[: len(keep_mask)][keep_mask]
        )

    def whole_characters(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the spans to UTF-8 character boundaries."""
        for _ in range(3):
            starts = starts - (self.buffer.bytes[starts] >> 6 == 0b10)
            ends = ends + (self.buffer.bytes[ends] >> 6 == 0b10)
        return np.maximum(starts, np.append(0, ends)[:-1]), ends


@dataclass(frozen=True)
class _RepeatSearch:
    """The executor-side steps of the search, in execution order."""

    length: int
    shards: int
    crowded_above: int
    scratch_dir: str

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        block = _Block(docs)
        _, _, hashes = block.buffer.cut(block.bounds, self.length)
        addresses, counts = np.unique(self._address(hashes), return_counts=True)
        bounds = group_offsets(addresses >> 32)
        anchors, counts = (
            pack(bounds, values.astype(np.uint32)) for values in (addresses, counts)
        )
        return block.messages(
            addresses[bounds[:-1]] >> 32, anchors=anchors, counts=counts
        )

    def judge_anchors(self, messages: pa.Table) -> pa.Table:
        bounds, anchors = unpack_binary_column(messages["anchors"], np.uint32)
        _, inverse = np.unique(anchors, return_inverse=True)
        totals = np.bincount(
            inverse, unpack_binary_column(messages["counts"], np.uint32)[1]
        )
        anchor_classes = np.select(
            [totals == 1, totals > self.crowded_above], [_UNIQUE, _CROWDED], _SHARED
        )
        packed_classes = pack(bounds, anchor_classes.astype(np.uint8)[inverse])
        return messages.select(["block", "shard"]).append_column(
            "standings", packed_classes
        )

    def send_pieces(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(docs)
        starts, sizes, hashes = block.buffer.cut(block.bounds, self.length)
        _, anchor_idx = np.unique(self._address(hashes), return_inverse=True)
        anchor_classes = unpack_binary_column(
            responses.sort_by("shard")["standings"], np.uint8
        )[1][anchor_idx]

        candidates = np.flatnonzero(anchor_classes != _UNIQUE)
        is_first, duplicate_pieces = _deduplicate_pieces(
            block.buffer, starts[candidates], sizes[candidates]
        )
        shared_idx, hot_idx = (
            candidates[is_first & (anchor_classes[candidates] == anchor_class)]
            for anchor_class in (_SHARED, _CROWDED)
        )
        window_starts, window_sizes = split_into_windows(
            starts[hot_idx], sizes[hot_idx], self.length
        )
        is_first, duplicate_windows = _deduplicate_pieces(
            block.buffer, window_starts, window_sizes
        )
        hashes = np.append(
            hashes[shared_idx],
            block.buffer.hashes(window_starts[is_first], self.length),
        )

        shard_ids = self._address(hashes) >> 32
        order = np.argsort(shard_ids, kind="stable")
        bounds = group_offsets(shard_ids[order])
        starts = np.append(starts[shared_idx], window_starts[is_first])[order]
        sizes = np.append(sizes[shared_idx], window_sizes[is_first])[order]
        # The block needs its duplicate list again in the last step, so split it evenly across the messages.
        duplicates = np.append(duplicate_pieces, duplicate_windows)
        return block.messages(
            shard_ids[order[bounds[:-1]]],
            starts=pack(bounds, starts.astype(np.uint32)),
            sizes=pack(bounds, sizes.astype(np.uint8)),
            owners=pack(bounds, block.owners(starts)),
            bytes=_compress_pieces(
                sizes_to_offsets(sizes)[bounds], block.buffer.gather(starts, sizes)
            ),
            copies=pack(
                np.linspace(0, len(duplicates), len(bounds), dtype=int), duplicates
            ),
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        bounds, doc_ids = unpack_binary_column(messages["owners"], np.int64)
        sizes = unpack_binary_column(messages["sizes"], np.uint8)[1].astype(np.int64)
        buffer = Buffer(
            _decompress_pieces(sizes_to_offsets(sizes)[bounds], messages["bytes"])
        )
        starts = sizes_to_offsets(sizes)[:-1]
        distinct_idx, string_idx = np.unique(
            buffer.first_equal(starts, sizes), return_inverse=True
        )
        min_doc_ids = doc_ids[distinct_idx]
        np.minimum.at(min_doc_ids, string_idx, doc_ids)
        text = buffer.gather(starts[distinct_idx], sizes[distinct_idx])
        window_bounds, window_min_ids = self._earliest_owners(
            text, sizes[distinct_idx], min_doc_ids
        )

        masks = np.zeros(len(sizes), np.uint64)
        first_window = window_bounds[string_idx]
        for offset in range(sizes.max() - self.length + 1):
            is_repeat = (sizes >= self.length + offset) & (
                window_min_ids.take(first_window + offset, mode="clip") < doc_ids
            )
            masks |= is_repeat.astype(np.uint64) << offset
        has_repeat = masks > 0
        bounds = sizes_to_offsets(has_repeat)[bounds]
        block_starts = unpack_binary_column(messages["starts"], np.uint32)[1]
        responses = messages.select(["block", "shard"]).append_column(
            "starts", pack(bounds, block_starts[has_repeat])
        )
        return responses.append_column(
            "masks", pack(bounds, masks[has_repeat])
        ).append_column("copies", messages["copies"])

    def cut_out(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(docs)
        starts, ends = covered_spans(
            self._repeated_windows(block, responses), block.bounds, self.length
        )
        span_bounds = np.searchsorted(starts, block.bounds)
        doc_starts = np.repeat(block.bounds[:-1], np.diff(span_bounds))
        return (
            block.docs.drop_columns(["lot", "block"])
            .append_column(
                "removed_spans",
                to_list_array(
                    span_bounds,
                    to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
                ),
            )
            .append_column("kept_bytes", block.without(starts, ends))
            .append_column(
                "kept_text",
                block.without(*block.whole_characters(starts, ends)).view(pa.string()),
            )
        )

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to a shard id (high 32 bits) and a key (low 32 bits). Collisions only shuffle extra pieces."""
        return hashes % np.uint64(self.shards << 32)

    def _earliest_owners(
        self, text: np.ndarray, sizes: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each string's window offsets and, per window, the minimum doc id of the strings containing it."""
        starts = sizes_to_offsets(sizes)[:-1]
        window_bounds = sizes_to_offsets(sizes - self.length + 1)
        with private_folder(self.scratch_dir) as scratch_fs:
            offsets, lcp = sort_suffixes(text, starts, sizes, self.length, scratch_fs)
        string_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[offsets]
        is_group_start = lcp < self.length
        group_min_ids = np.minimum.reduceat(
            doc_ids[string_idx], np.flatnonzero(is_group_start)
        )
        window_min_ids = np.empty(len(offsets), np.int64)
        window_min_ids[offsets + (window_bounds[:-1] - starts)[string_idx]] = (
            group_min_ids[np.cumsum(is_group_start) - 1]
        )
        return window_bounds, window_min_ids

    def _repeated_windows(self, block: _Block, responses: pa.Table) -> np.ndarray:
        """Return a boolean mask of the block's byte offsets at which a repeated window starts."""
        is_repeated = np.zeros(block.bounds[-1], bool)
        starts = unpack_binary_column(responses["starts"], np.uint32)[1]
        masks = unpack_binary_column(responses["masks"], np.uint64)[1]
        for offset in range(int(masks.max(initial=0)).bit_length()):
            is_repeated[starts[masks >> offset & 1 > 0] + offset] = True
        duplicates = unpack_binary_column(responses["copies"], _DUPLICATE_DTYPE)[1]
        # A duplicate piece may depend on windows that are duplicates themselves, so resolve single windows first.
        for group in (duplicates[duplicates["size"] == self.length], duplicates):
            duplicate_starts = group["start"].astype(np.int64)
            original_starts = group["original"].astype(np.int64)
            is_later = block.owners(duplicate_starts) > block.owners(original_starts)
            for offset in range(int(group["size"].max(initial=0)) - self.length + 1):
                active_idx = np.flatnonzero(group["size"] >= self.length + offset)
                is_repeated[duplicate_starts[active_idx] + offset] = (
                    is_later[active_idx]
                    | is_repeated[original_starts[active_idx] + offset]
                )
        return is_repeated


def _deduplicate_pieces(
    buffer: Buffer, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of first occurrences, and records mapping each duplicate piece to its first occurrence."""
    first_idx = buffer.first_equal(starts, sizes)
    is_duplicate = first_idx != np.arange(len(first_idx))
    return ~is_duplicate, np.rec.fromarrays(
        [starts[is_duplicate], starts[first_idx[is_duplicate]], sizes[is_duplicate]],
        dtype=_DUPLICATE_DTYPE,
    )


def _compress_pieces(bounds: np.ndarray, text: np.ndarray) -> pa.Array:
    """Compress the pieces, since they dominate the shuffle and Spark's default codec compresses text poorly."""
    return pa.array(
        [
            pa.compress(chunk, _CODEC, asbytes=True)
            for chunk in np.split(text, bounds[1:])[:-1]
        ],
        pa.binary(),
    )


def _decompress_pieces(bounds: np.ndarray, column: pa.ChunkedArray) -> np.ndarray:
    chunks = [
        pa.decompress(chunk, size, _CODEC)
        for chunk, size in zip(column.to_pylist(), np.diff(bounds).tolist())
    ]
    return np.frombuffer(b"".join(chunks), np.uint8)
