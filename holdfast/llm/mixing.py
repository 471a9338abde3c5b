"""Mix sources to target weights using pivotal sampling (dependent rounding).

All documents in a source have the same expected number of copies, which is usually fractional.
Rounding each independently would miss the source's target by a random margin. The pivotal method
(Deville and Tillé, 1998) instead pairs documents with fractional inclusion probabilities and
randomly shifts probability between them until one reaches 0 or 1. Each step preserves both marginal
probabilities and the pair's expected word count, so at most one document per source remains
fractional. The steps run as a tree reduction: each node resolves a bounded number of documents and
passes its remaining fractional document to the next level.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    document_key,
    select_one_row_per_key,
    temp_column_name,
    word_count,
)
from holdfast.llm.kernels.arrays import hash_columns
from holdfast.llm.rows import repeat_rows, with_row_numbers
from holdfast.operators.joins import join_lookup
from holdfast.runtime import (
    materialize,
    materialize_with_aggregates,
    create_small_dataframe,
)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence cycled
    over the sources in code-point order, nulls last. A budget of ``total_share`` times the corpus word
    count is allocated by weight. Each source is capped at ``max_repeats`` times its own word count, and
    the excess is redistributed to the others. ``fan_in`` is the expected number of documents per tree node.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 1
    seed: int = 42
    fan_in: int = 4096


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled copy of each document, with a zero-based ``copy_no``.

    Each source's word count is within half a document of its target, and the result is deterministic
    for the same rows and config. A null source forms its own group. Documents without words are excluded.
    Rows with the same ``doc_id``, ``source`` and ``text`` are sampled together, and one of them is used for all copies.
    """
    plan_df = _build_sampling_plan(docs, config)
    copies_col = temp_column_name()
    selected_df = plan_df.filter(F.col("copies") > 0).select(
        "key", "n_rows", F.col("copies").alias(copies_col)
    )
    deduplicated_df = select_one_row_per_key(docs, selected_df, document_key("source"))
    return repeat_rows(
        deduplicated_df, copies_col, _max_or_zero(plan_df, "copies"), "copy_no"
    ).drop(copies_col)


def mixing_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how many copies :func:`mix_sources` samples of each row, split evenly across duplicate rows.

    The columns are ``doc_id``, ``source``, ``size`` in words, the ``source_size`` and ``target`` of
    the source, and ``copies``.
    """
    plan_df = _build_sampling_plan(docs, config)
    expanded_df = repeat_rows(
        plan_df, "n_rows", _max_or_zero(plan_df, "n_rows"), "row_no"
    )
    copies_per_row = F.expr("(copies + row_no) div n_rows").alias("copies")
    return expanded_df.select(
        "key.doc_id", "source", "size", "source_size", "target", copies_per_row
    )


def _build_sampling_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct document, with its input row count ``n_rows`` and total sampled ``copies``."""
    if config.fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    sizes_df = docs.select(
        document_key("source").alias("key"),
        "source",
        word_count(F.col("text")).alias("size"),
    )
    plan_df = materialize(
        sizes_df.groupBy("key", "source", "size").agg(F.count("*").alias("n_rows"))
    )
    source_aggs = F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count(
        "*"
    ).alias("n_documents")
    sources_df = _with_weights(
        plan_df.groupBy("source").agg(*source_aggs), config.weights
    )
    sources_df, (max_docs_per_source,) = materialize_with_aggregates(
        sources_df, F.max("n_documents")
    )

    null_safe_key = F.struct("source")
    targets_df = (
        _with_targets(sources_df, config)
        .withColumn("of", null_safe_key)
        .drop("source", "weight")
    )
    plan_df = join_lookup(
        plan_df.withColumn("of", null_safe_key), targets_df, ["of"]
    ).drop("of")
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size") * F.col("n_rows")
    ).otherwise(0.0)
    sampling_hash = F.xxhash64(F.lit(config.seed), "key")
    plan_df = plan_df.withColumns(
        {
            "copies": F.floor(expected_copies),
            "chance": expected_copies % 1,
            "lot": sampling_hash,
        }
    )
    rounded_df = _pivotal_sample(plan_df, max_docs_per_source or 0, config.fan_in)
    return rounded_df.withColumn(
        "copies", F.col("copies") + (F.col("chance") >= 0.5).cast("long")
    )


def _max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_dataframe(
            sources_df.sparkSession, weights.items(), "name string, weight double"
        )
        joined_df = sources_df.join(
            F.broadcast(weights_df), F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined_df.drop("name").fillna({"weight": 0.0})
    numbered_df = with_row_numbers(sources_df, [F.asc_nulls_last("source")], "place")
    cyclic_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("place") % len(weights)).cast("int"),
    )
    return numbered_df.withColumn("weight", cyclic_weight).drop("place")


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    weight = F.col("weight")
    max_words = F.col("source_size") * float(config.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining_words = F.sum("source_size") * config.total_share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources_df.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _pivotal_sample(
    plan_df: DataFrame, max_docs_per_source: int, fan_in: int
) -> DataFrame:
    """Round every inclusion probability (``chance``) to 0 or 1, except for at most one per source."""
    is_fractional = ~F.col("chance").isin(0.0, 1.0)
    rounded_dfs, subtree_size = [], 1
    while subtree_size < max_docs_per_source:
        subtree_size *= fan_in
        assigned_df = plan_df.withColumn(
            "node", F.pmod("lot", F.ceil(F.col("n_documents") / subtree_size))
        )
        result_df = materialize(
            assigned_df.groupBy("source", "node")
            .applyInArrow(_run_pivotal_steps, assigned_df.schema)
            .drop("node")
        )
        rounded_dfs.append(result_df.filter(~is_fractional))
        plan_df = result_df.filter(is_fractional)
    return reduce(DataFrame.unionByName, rounded_dfs, plan_df)


def _run_pivotal_steps(node: pa.Table) -> pa.Table:
    node = node.sort_by("lot")
    sizes = node["size"].to_numpy()
    hashes = node["lot"].to_numpy()
    probs = node["chance"].to_numpy().copy()
    while len(fractional_idx := np.flatnonzero((probs > 0) & (probs < 1))) > 1:
        left = fractional_idx[:-1:2]
        right = fractional_idx[1::2]
        expected_words = probs[left] * sizes[left] + probs[right] * sizes[right]
        left_max = np.minimum(expected_words, sizes[left])
        left_min = np.maximum(expected_words - sizes[right], 0)
        uniform_draw = hash_columns(hashes[left], hashes[right]) / 2.0**64
        left_increases = (
            left_min + uniform_draw * (left_max - left_min) < probs[left] * sizes[left]
        )
        increase_idx, decrease_idx = np.where(
            left_increases, [left, right], [right, left]
        )
        probs[increase_idx] = np.minimum(expected_words / sizes[increase_idx], 1)
        probs[decrease_idx] = np.clip(
            (expected_words - sizes[increase_idx]) / sizes[decrease_idx], 0, 1
        )
    return node.set_column(node.column_names.index("chance"), "chance", pa.array(probs))
