"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Only distinct fingerprints are joined, so exact duplicates collapse to one row. If the 64 bits are
split into more groups than the maximum Hamming distance, two fingerprints within that distance
match exactly on some groups. For each such combination of groups, the fingerprints that match on
them form a separate trie, and Spark distributes the tries across tasks. A trie that is too large
for one task is split again in the same way. Tasks return a spanning forest instead of all pairs.
"""

import math
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.documents import (
    document_key,
    select_one_row_per_key,
    with_text_metrics,
)
from holdfast.llm.kernels.arrays import (
    group_offsets,
    concat_ranges,
    unpack_binary_column,
)
from holdfast.llm.kernels.text import split_words
from holdfast.llm.kernels.trie import Tries
from holdfast.operators.joins import join_lookup, materialize_and_measure
from holdfast.runtime import (
    materialize,
    materialize_with_aggregates,
    create_small_dataframe,
    task_count,
)

BITS = 64
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_UNRELATED_PER_TRIE = 16


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a SimHash ``fingerprint`` with the bits that are set in over half of the text's XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; every occurrence
    counts. A shorter text is a single shingle, and a text that is null or has no words gets fingerprint 0.
    """
    return with_text_metrics(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_trie_size: int = 50_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    minimum ``doc_id`` in the connected component, and is null only if all of its ids are null. Texts
    without words form one group. ``max_trie_size`` limits the work per task and does not affect the result.
    """
    components = _assign_components(
        docs, shingle_words, max_distance, max_trie_size
    ).select("key.doc_id", "fingerprint", "root")
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(components, component_ids, ["root"]).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_trie_size: int = 50_000,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest ``doc_id``, from each of the :func:`near_duplicate_groups`.

    Null ids sort last. Ties are broken deterministically by row values.
    """
    components = _assign_components(docs, shingle_words, max_distance, max_trie_size)
    key_counts = components.groupBy("root", "key").agg(F.count("*").alias("n_rows"))
    first_doc = F.min(F.struct(F.isnull("key.doc_id"), "key", "n_rows")).alias("first")
    return select_one_row_per_key(
        docs,
        key_counts.groupBy("root").agg(first_doc).select("first.key", "first.n_rows"),
        document_key(),
    )


def hamming_components(
    fingerprints: DataFrame, max_distance: int, max_trie_size: int
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the minimum fingerprint in its connected component."""
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must lie between 0 and {BITS // 4 - 1}")
    spark = fingerprints.sparkSession
    distinct_df, (n_fingerprints,) = materialize_with_aggregates(
        fingerprints.select("fingerprint").distinct(), F.count("*")
    )
    masks = _initial_masks(n_fingerprints, max_distance)
    n_batches = max(
        math.ceil(n_fingerprints * len(masks) / max_trie_size),
        4 * spark.sparkContext.defaultParallelism,
    )
    partitioned_df = distinct_df.repartition(
        task_count(spark, n_batches / 16), "fingerprint"
    )
    members = partitioned_df.select(
        F.explode(F.lit(masks).cast("array<long>")).alias("mask"), "fingerprint"
    )
    members = _split_large_tries(
        members, max_distance, max(max_trie_size, 2**max_distance)
    )
    batched_df = members.withColumn("batch", F.pmod("trie", F.lit(n_batches))).drop(
        "trie"
    )
    edges = batched_df.repartition(task_count(spark, n_batches), "batch").groupBy(
        "batch"
    )
    edges = edges.applyInArrow(
        lambda batch: _spanning_edges(batch, max_distance), "one long, other long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_trie_size: int
) -> DataFrame:
    fingerprints = materialize(
        with_fingerprints(docs, shingle_words).select(
            document_key().alias("key"), "fingerprint"
        )
    )
    fingerprints = join_lookup(
        fingerprints,
        hamming_components(fingerprints, max_distance, max_trie_size),
        ["fingerprint"],
        "left",
    )
    return fingerprints.withColumn("root", F.coalesce("root", "fingerprint"))


def _initial_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return masks wide enough that few of ``n_fingerprints`` unrelated fingerprints collide by chance."""
    n_matching_groups = 2
    while n_fingerprints > _UNRELATED_PER_TRIE * 2 ** (
        BITS * n_matching_groups / (n_matching_groups + max_distance)
    ):
        n_matching_groups += 1
    return _widen_masks(0, max_distance, n_matching_groups)


def _widen_masks(mask: int, max_distance: int, n_matching_groups: int) -> list[int]:
    """Return wider masks as signed integers. For any ``max_distance`` bits outside ``mask``, one excludes them all."""
    free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    groups = [
        sum(free_bits[start :: max_distance + n_matching_groups])
        for start in range(max_distance + n_matching_groups)
    ]
    wider_masks = [
        (mask | sum(combination)) % 2**BITS
        for combination in combinations(groups, n_matching_groups)
    ]
    return np.array(wider_masks, np.uint64).view(np.int64).tolist()


def _split_large_tries(
    members: DataFrame, max_distance: int, max_trie_size: int
) -> DataFrame:
    """Assign each member a ``trie`` id, splitting oversized tries into smaller ones without losing edges."""
    completed_dfs = []
    while True:
        members = members.withColumn(
            "trie", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        trie_sizes = members.groupBy("mask", "trie").count()
        large_tries, n_large, can_broadcast = materialize_and_measure(
            trie_sizes.filter(F.col("count") > max_trie_size).drop("count")
        )
        if not n_large:
            return reduce(DataFrame.unionByName, completed_dfs, members)
        completed_dfs.append(
            join_lookup(
                members, large_tries, ["mask", "trie"], "left_anti", can_broadcast
            )
        )
        # Safe to collect: the number of masks is bounded by the bit width, not by the data size.
        masks = [
            (mask, _widen_masks(mask, max_distance, 1))
            for (mask,) in large_tries.select("mask").distinct().collect()
        ]
        wider_masks = join_lookup(
            large_tries,
            create_small_dataframe(
                members.sparkSession, masks, "mask long, wider array<long>"
            ),
            ["mask"],
        )
        split_members = join_lookup(members, wider_masks, ["mask", "trie"]).select(
            F.explode("wider").alias("mask"), "fingerprint"
        )
        members = materialize(split_members.distinct())


def _spanning_edges(members: pa.Table, max_distance: int) -> pa.Table:
    masks, keys = (
        members[name].to_numpy().view(np.uint64) for name in ("mask", "fingerprint")
    )
    order = np.lexsort((keys, keys & masks, masks))
    masks, keys = masks[order], keys[order]
    roots = keys[Tries(keys, group_offsets(masks, keys & masks)).groups(max_distance)]
    is_non_root = roots != keys
    return pa.table(
        {
            "one": keys[is_non_root].view(np.int64),
            "other": roots[is_non_root].view(np.int64),
        }
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    bounds, words = split_words(pc.ascii_lower(texts))
    offsets, word_bytes = unpack_binary_column(
        pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" "), np.uint8
    )
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    first_word_idx = concat_ranges(bounds[:-1], n_shingles)
    starts = offsets[first_word_idx]
    ends = offsets[np.minimum(first_word_idx + shingle_words, bounds[text_idx + 1])] - 1
    shingles = map(
        word_bytes.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_word_idx),
    )
    # Counting byte values first is much cheaper than unpacking every hash into its 64 bits.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {
        "fingerprint": np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    }
