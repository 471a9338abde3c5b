"""Fit random forests on double features and a 0/1 ``label``, globally or per group.

Rows are first aggregated into :class:`Cells`. For a group with few cells, the trees are sharded across
tasks and each task receives all of the group's cells. Larger groups stay hash-bucketed into *bundles*
and are trained level by level: in each pass, tasks compute split histograms for one bundle and one tree
shard at a time, and Spark sums them. Both paths use the same split rules and random samples (see
:mod:`holdfast.models.trees`), so the fitted forest does not depend on task sizing or Spark configuration.

MLlib is not used because it fits one forest at a time and its sampling depends on row order within a
partition. A fitted forest is a node table with the ``saved_forest`` schema.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from holdfast.models.cells import BINS, Cells
from holdfast.models.trees import TreeBuilder, TreeNodes, bootstrap_counts
from holdfast.operators.joins import fits_broadcast, join_lookup
from holdfast.runtime import (
    materialize,
    materialize_with_aggregates,
    rows_per_task,
    create_small_dataframe,
    task_count,
)

# Cells in a bundle share a random number stream, so this value is part of the algorithm and not configurable.
BUNDLE_CELLS = 2**18

# Target number of (cell, tree) pairs for a task that builds whole trees locally.
_PAIRS_PER_TASK = 2_000_000
_MAX_TASKS_PER_GROUP = 8
# A worker holds the bootstrap samples and split histograms of an entire tree shard in memory.
_MAX_TREES_PER_SHARD = 40
_TREE_NODES_SCHEMA = "key bigint, tree bigint, place bigint, feature bigint, last_left_bin bigint, share double, gain double"
_PACKED_SCHEMA = "key bigint, bundle bigint, varying array<int>, bins binary, rows binary, churners binary"
_BOOTSTRAP_SCHEMA = "key bigint, bundle bigint, tree_share int, varying array<int>, bins binary, draws array<binary>"
_COUNTS_SCHEMA = (
    "key bigint, tree bigint, varying array<int>, places array<bigint>, counts binary"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and random seed."""

    trees: int = 300
    max_depth: int = 8
    seed: int = 42


def fit_forest(
    rows: DataFrame, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit one forest on stored or materialized ``rows`` and return its node table."""
    cells = Cells.of(rows, features)
    return _build_node_table(
        _grow_trees(cells, features, settings).drop("key"), cells, features, settings
    )


def fit_forest_per_group(
    rows: DataFrame, key: str, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit one forest per bigint ``key`` and return the node tables. Equivalent to :func:`fit_forest` on each group."""
    cells = Cells.of(rows, features, [key])
    return _build_node_table(
        _grow_trees(cells, features, settings).withColumnRenamed("key", key),
        cells,
        features,
        settings,
    )


def feature_importances(
    rows: DataFrame, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Rank features by normalized impurity decrease. All importances are 0 if no tree can split."""
    scores = _compute_importances(
        _grow_trees(Cells.of(rows, features), features, settings), features
    ).drop("key")
    importance = dict.fromkeys(features, 0.0) | dict(scores.collect())
    ranked = sorted(features, key=lambda name: (-importance[name], name))
    records = [
        (name, importance[name], rank, rank <= 10)
        for rank, name in enumerate(ranked, 1)
    ]
    schema = "feature_name string, importance double, importance_rank int, in_top_ten boolean"
    return create_small_dataframe(rows.sparkSession, records, schema)


def importances_per_group(
    rows: DataFrame, key: str, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Return ``key``, ``feature_name`` and ``importance`` for the features that each group's forest splits on."""
    nodes = _grow_trees(Cells.of(rows, features, [key]), features, settings)
    return _compute_importances(nodes, features).withColumnRenamed("key", key)


def _compute_importances(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    gains = (
        nodes.filter("feature >= 0")
        .groupBy("key", "tree", "feature")
        .agg(F.sum("gain").alias("gain"))
    )
    per_tree = gains.withColumn(
        "share", F.col("gain") / F.sum("gain").over(Window.partitionBy("key", "tree"))
    )
    per_feature = per_tree.groupBy("key", _feature_name(features)).agg(
        F.sum("share").alias("share")
    )
    importance = F.round(
        F.col("share") / F.sum("share").over(Window.partitionBy("key")), 4
    )
    return per_feature.select("key", "feature_name", importance.alias("importance"))


def _build_node_table(
    raw_nodes: DataFrame,
    cells: Cells,
    features: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    id_offset = F.shiftleft("tree", settings.max_depth + 1)
    node_index = F.col("place")
    is_leaf = F.col("feature") < 0
    nodes = raw_nodes.select(
        *cells.keys,
        (id_offset + node_index).alias("node_id"),
        F.col("tree").alias("tree_id"),
        (F.length(F.bin(node_index)) - 1).alias("node_depth"),
        is_leaf.alias("is_leaf"),
        _feature_name(features),
        F.col("last_left_bin").alias("threshold"),
        F.lit(True).alias("missing_left"),
        (id_offset + F.when(is_leaf, node_index).otherwise(2 * node_index)).alias(
            "left_id"
        ),
        (id_offset + F.when(is_leaf, node_index).otherwise(2 * node_index + 1)).alias(
            "right_id"
        ),
        F.col("share").alias("churn_share"),
    )
    return cells.in_feature_units(nodes)


def _feature_name(features: Sequence[str]) -> Column:
    return F.get(F.lit(["", *features]), (F.col("feature") + 1).cast("int")).alias(
        "feature_name"
    )


def _grow_trees(
    cells: Cells, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Train every group's trees and return their :class:`TreeNodes` rows, with the group as ``key``."""
    spark = cells.counts.sparkSession
    steps = _Steps(tuple(features), settings)
    n_cells = F.col("cells")
    key = F.col(cells.keys[0]) if cells.keys else F.lit(0).cast("long")
    counts = cells.counts.select(key.alias("key"), *features, "rows", "churners")
    index_if_varying = [
        F.when(F.min(name) < F.max(name), index) for index, name in enumerate(features)
    ]
    varying_indices = F.array_compact(F.array(*index_if_varying))
    groups = counts.groupBy("key").agg(
        F.count("*").alias("cells"), varying_indices.alias("varying")
    )
    is_small = n_cells <= min(BUNDLE_CELLS, rows_per_task(spark))
    n_bundles = F.ceil(n_cells / BUNDLE_CELLS)
    size_aggs = F.sum(F.when(is_small, n_cells)), F.sum(F.when(~is_small, n_bundles))
    groups, (n_small_cells, n_large_bundles) = materialize_with_aggregates(
        groups, *size_aggs
    )
    can_broadcast = not cells.keys or fits_broadcast(groups)
    counts = join_lookup(counts, groups, ["key"], small=can_broadcast)
    # Exclude constant features from the hash so that adding one does not change the result.
    cell_hash = F.xxhash64(
        *[
            F.when(F.array_contains("varying", i), F.col(name))
            for i, name in enumerate(features)
        ]
    )
    counts = counts.withColumn("bundle", F.pmod(cell_hash, n_bundles))

    max_shards = min(settings.trees, _MAX_TASKS_PER_GROUP)
    n_shards = F.least(
        F.ceil(n_cells * settings.trees / _PAIRS_PER_TASK), F.lit(max_shards)
    )
    shard_id = F.explode(F.sequence(F.lit(0), n_shards - 1))
    replicated = counts.filter(is_small).select(
        "*", n_shards.alias("shares"), shard_id.alias("share")
    )
    n_tasks = task_count(spark, (n_small_cells or 0) * settings.trees / _PAIRS_PER_TASK)
    # Consecutive partition IDs spread a group's tree shards across different tasks.
    replicated = replicated.withColumn(
        "task", F.pmod(F.hash("key") + F.col("share"), F.lit(n_tasks)).cast("int")
    )
    grouped = replicated.repartitionById(n_tasks, "task").groupBy(
        "task", "key", "share"
    )
    nodes = grouped.applyInArrow(
        lambda shard: steps.grow_share(shard), _TREE_NODES_SCHEMA
    )
    if not n_large_bundles:
        return nodes

    large_df = counts.filter(~is_small).repartition(
        task_count(spark, n_large_bundles), "key", "bundle"
    )
    packed = materialize(
        large_df.groupBy("key", "bundle").applyInArrow(
            lambda bundle: steps.pack(bundle), _PACKED_SCHEMA
        )
    )
    bundle_ids = groups.filter(~is_small).select(
        "key", F.sequence(F.lit(0), n_bundles - 1).alias("bundle")
    )
    return nodes.unionByName(
        _grow_by_levels(packed, materialize(bundle_ids), n_large_bundles, steps)
    )


def _grow_by_levels(
    packed: DataFrame, bundle_ids: DataFrame, n_bundles: int, steps: "_Steps"
) -> DataFrame:
    """Train all groups' trees with one pass per level over the ``packed`` bundles listed in ``bundle_ids``."""
    spark = packed.sparkSession
    n_trees = steps.settings.trees
    all_nodes, can_broadcast = create_small_dataframe(
        spark, [], _TREE_NODES_SCHEMA
    ), fits_broadcast(bundle_ids)
    n_shards = _num_tree_shards(
        n_trees, n_bundles, spark.sparkContext.defaultParallelism
    )
    n_tasks = task_count(spark, n_bundles * n_shards)
    replicated = packed.withColumn(
        "tree_share", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    partition_id = F.pmod(
        F.hash("key") + F.col("bundle") * n_shards + F.col("tree_share"), F.lit(n_tasks)
    ).cast("int")

    def group_by_task(rows: DataFrame) -> GroupedData:
        partitioned = rows.withColumn("task", partition_id).repartitionById(
            n_tasks, "task"
        )
        return partitioned.groupBy("task", "key", "bundle", "tree_share")

    # Bootstrap sampling costs more than computing a level's histograms, so sample once and reuse it in every pass.
    samples = materialize(
        group_by_task(replicated).applyInArrow(
            lambda bundle: steps.draw(bundle, n_shards), _BOOTSTRAP_SCHEMA
        )
    )

    def build_level(depth: int) -> DataFrame:
        def split_nodes(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from steps.split_level(counts, depth).to_batches()

        prior_nodes = join_lookup(
            all_nodes, bundle_ids, ["key"], small=can_broadcast
        ).withColumn("bundle", F.explode("bundle"))
        prior_nodes = prior_nodes.withColumn(
            "tree_share", (F.col("tree") % n_shards).cast("int")
        )
        cogrouped = group_by_task(samples).cogroup(group_by_task(prior_nodes))
        counts = cogrouped.applyInArrow(
            lambda bundle, nodes: steps.count_level(bundle, nodes, depth, n_shards),
            _COUNTS_SCHEMA,
        )
        return materialize(
            counts.groupBy("key", "tree").applyInArrow(split_nodes, _TREE_NODES_SCHEMA)
        )

    for depth in range(steps.settings.max_depth):
        all_nodes = all_nodes.unionByName(build_level(depth))
    return all_nodes


def _num_tree_shards(trees: int, n_bundles: int, cores: int) -> int:
    """Return a tree shard count that distributes (bundle, shard) pairs evenly across cores."""
    shard_multiple = cores // math.gcd(cores, n_bundles)
    return min(
        trees,
        shard_multiple * math.ceil(trees / (shard_multiple * _MAX_TREES_PER_SHARD)),
    )


@dataclass(frozen=True)
class _Steps:
    """Training steps that run on executors."""

    features: tuple[str, ...]
    settings: ForestSettings

    def grow_share(self, cells: pa.Table) -> pa.Table:
        group = cells.slice(0, 1).to_pylist()[0]
        tree_ids = np.arange(group["share"], self.settings.trees, group["shares"])
        return _levels_to_table(
            group["key"], self._grower(group).grow(*self._in_order(cells), tree_ids)
        )

    def pack(self, cells: pa.Table) -> pa.Table:
        """Serialize a bundle into one row to avoid shuffling and sorting its cells on every pass."""
        group, (bins, cells) = cells.slice(0, 1), self._in_order(cells)
        arrays = {
            "bins": bins,
            "rows": cells["rows"].to_numpy(),
            "churners": cells["churners"].to_numpy(),
        }
        varying_indices = group["varying"].cast(pa.list_(pa.int32()))
        metadata = {
            "key": group["key"],
            "bundle": group["bundle"],
            "varying": varying_indices,
        }
        return pa.table(
            metadata | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    def draw(self, packed: pa.Table, n_shards: int) -> pa.Table:
        (group,) = packed.to_pylist()
        totals = {
            name: np.frombuffer(group[name], np.int64) for name in ("rows", "churners")
        }
        cells = pa.table(
            {"bundle": np.full(len(totals["rows"]), group["bundle"]), **totals}
        )
        tree_ids = np.arange(group["tree_share"], self.settings.trees, n_shards)
        samples = [
            _compress_counts(bootstrap_counts(cells, tree, self.settings.seed))
            for tree in tree_ids[:, None]
        ]
        passthrough_cols = {
            name: packed[name]
            for name in ("key", "bundle", "tree_share", "varying", "bins")
        }
        return pa.table(passthrough_cols | {"draws": [samples]})

    def count_level(
        self, samples: pa.Table, prior_nodes: pa.Table, depth: int, n_shards: int
    ) -> pa.Table:
        (group,) = samples.to_pylist()
        bins = np.frombuffer(group["bins"], np.int8).reshape(-1, len(self.features))
        prior_nodes, builder = prior_nodes.sort_by(
            [("tree", "ascending"), ("place", "ascending")]
        ), self._grower(group)
        nodes = TreeNodes(*(prior_nodes[name].to_numpy() for name in TreeNodes._fields))
        records = []
        for tree_id, sample in zip(
            range(group["tree_share"], self.settings.trees, n_shards),
            group["draws"],
            strict=True,
        ):
            tree_ids, node_indices, offset, levels = (
                np.array([tree_id]),
                np.array([1]),
                np.searchsorted(nodes.tree, tree_id),
                [],
            )
            for _ in range(depth):
                level, offset = TreeNodes(
                    *(column[offset : offset + len(tree_ids)] for column in nodes)
                ), offset + len(tree_ids)
                levels.append(level)
                tree_ids, node_indices = level.children()
            counts = builder.count_below(
                bins,
                _decompress_counts(sample).reshape(2, 1, -1),
                levels,
                builder.candidates(tree_ids, node_indices),
            )
            records.append(
                (
                    group["key"],
                    tree_id,
                    group["varying"],
                    node_indices,
                    counts.tobytes(),
                )
            )
        types = (
            pa.int64(),
            pa.int64(),
            pa.list_(pa.int32()),
            pa.list_(pa.int64()),
            pa.binary(),
        )
        return pa.table(
            list(map(pa.array, zip(*records), types)),
            ["key", "tree", "varying", "places", "counts"],
        )

    def split_level(self, batches: Iterator[pa.RecordBatch], depth: int) -> pa.Table:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        first_row = next(rows)
        counts = sum(
            (np.frombuffer(row["counts"]) for row in rows),
            np.frombuffer(first_row["counts"]),
        )
        builder = self._grower(first_row)
        node_indices = np.array(first_row["places"], np.int64)
        tree_ids = np.full(len(node_indices), first_row["tree"])
        candidates = builder.candidates(tree_ids, node_indices)
        counts = counts.reshape(2, *candidates.shape, BINS + 1)
        return _levels_to_table(
            first_row["key"],
            builder.split(tree_ids, node_indices, candidates, counts, depth),
        )

    def _grower(self, group: dict) -> TreeBuilder:
        return TreeBuilder(
            group["varying"], BINS + 1, self.settings.max_depth, self.settings.seed
        )

    def _in_order(self, cells: pa.Table) -> tuple[np.ndarray, pa.Table]:
        cells = cells.select(["bundle", *self.features, "rows", "churners"])
        cells = cells.sort_by(
            [(name, "ascending") for name in ("bundle", *self.features)]
        ).combine_chunks()
        return (
            np.column_stack([cells[name].to_numpy() for name in self.features]),
            cells,
        )


def _compress_counts(counts: np.ndarray) -> bytes:
    """Downcast counts to the smallest dtype that fits and serialize them as a compressed Arrow stream."""
    table = pa.table({"count": counts.ravel().astype(np.min_scalar_type(counts.max()))})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _decompress_counts(counts: bytes) -> np.ndarray:
    return (
        pa.ipc.open_stream(counts, options=pa.ipc.IpcReadOptions(use_threads=False))
        .read_all()["count"]
        .to_numpy()
    )


def _levels_to_table(key: int, levels: Sequence[TreeNodes]) -> pa.Table:
    nodes = TreeNodes(*map(np.concatenate, zip(*levels)))
    return pa.table({"key": np.full(len(nodes.tree), key), **nodes._asdict()})
