"""Level-wise decision tree training and inference in NumPy, vectorised across trees.

Each level depends only on its *split counts*, histograms that are additive over cells (groups of rows
with identical binned features). All randomness derives from the seed and a tree, node or cell bundle
ID, so the trees are identical whether the cells are counted in one task or across many.

A forest is stored as a table with one row per node. A leaf has an empty ``feature_name`` and
references itself as both children.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# Approximate number of (row, tree) pairs per batch, sized to fit in the CPU cache.
_BATCH_PAIRS = 50_000
_MIN_GAIN = 1e-9
# Bitset traversal costs one step per node, not per level, so it only pays off for many rows and modest-sized trees.
_MIN_SET_ROWS = 4096
_MAX_LEVELWISE_DEPTH = 12
_MAX_LEVELWISE_SPLITS = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TreeNodes(NamedTuple):
    """Node arrays used in training. ``place`` is a node's binary heap index in its tree; leaves have ``feature`` -1."""

    tree: np.ndarray
    place: np.ndarray
    feature: np.ndarray
    last_left_bin: np.ndarray
    share: np.ndarray
    gain: np.ndarray

    def children(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree IDs and heap indexes of the next level's nodes."""
        is_split = self.feature >= 0
        return (
            np.repeat(self.tree[is_split], 2),
            (2 * self.place[is_split, None] + [0, 1]).ravel(),
        )


def bootstrap_counts(cells: pa.Table, trees: np.ndarray, seed: int) -> np.ndarray:
    """Draw Poisson bootstrap counts of churned and retained rows for each tree and cell.

    Each row is sampled a Poisson-distributed number of times. A sum of Poisson variables is also
    Poisson, so each cell needs only two draws regardless of how many rows it represents.
    """
    bundle_ids, churn_counts, row_counts = (
        cells[name].to_numpy() for name in ("bundle", "churners", "rows")
    )
    bundle_starts = np.flatnonzero(bundle_ids[1:] != bundle_ids[:-1]) + 1
    expected = np.stack([churn_counts, row_counts - churn_counts], dtype=float)
    draws = np.empty((2, len(trees), len(row_counts)), np.int64)
    for start, end in pairwise([0, *bundle_starts, len(row_counts)]):
        for index, tree_id in enumerate(trees):
            rng = np.random.default_rng([seed, tree_id, bundle_ids[start]])
            draws[:, index, start:end] = rng.poisson(expected[:, start:end])
    return draws


class Sample:
    """Bootstrap samples for a batch of trees. Each entry assigns a ``cell`` to a ``node`` in the current level."""

    def __init__(self, bins: np.ndarray, cells: pa.Table, trees: np.ndarray, seed: int):
        self._put_in_roots(bins, bootstrap_counts(cells, trees, seed))

    @classmethod
    def of_draws(cls, bins: np.ndarray, draws: np.ndarray) -> "Sample":
        """Create samples from precomputed :func:`bootstrap_counts` output."""
        sample = cls.__new__(cls)
        sample._put_in_roots(bins, draws)
        return sample

    def _put_in_roots(self, bins: np.ndarray, draws: np.ndarray) -> None:
        churned, retained = draws
        entries = np.flatnonzero((churned | retained) > 0)
        self.bins, self.node = bins, entries // len(bins)
        self.cell, self.hits = entries - self.node * len(bins), churned.take(
            entries
        ).astype(float)
        self.weight = self.hits + retained.take(entries)

    def split_counts(self, candidates: np.ndarray, num_bins: int) -> np.ndarray:
        """Build histograms of sampled rows and churners, indexed by candidate feature, node and bin."""
        counts = np.empty((2, *candidates.shape, num_bins))
        node_offset = self.node * num_bins
        cell_offset = self.cell * self.bins.shape[1]
        for candidate_idx, feature in enumerate(candidates):
            flat_idx = node_offset + self.bins.take(
                cell_offset + feature.take(self.node)
            )
            for histogram, weights in zip(
                counts[:, candidate_idx], (self.weight, self.hits)
            ):
                histogram[:] = np.bincount(flat_idx, weights, histogram.size).reshape(
                    histogram.shape
                )
        return counts

    def descend(self, level: TreeNodes) -> None:
        """Route each entry to a child node, dropping entries that have reached a leaf."""
        is_split, node = level.feature >= 0, self.node
        if not is_split.all():
            active_idx = np.flatnonzero(is_split.take(node))
            entries = node, self.cell, self.weight, self.hits
            node, self.cell, self.weight, self.hits = (
                array.take(active_idx) for array in entries
            )
        feature_bin = self.bins.take(
            self.cell * self.bins.shape[1] + level.feature.take(node)
        )
        self.node = (2 * np.cumsum(is_split) - 2).take(node) + (
            feature_bin > level.last_left_bin.take(node)
        )


@dataclass(frozen=True)
class TreeBuilder:
    """Trainer for one group's forest. ``varying`` lists the features that are not constant in the group."""

    varying: Sequence[int]
    height: int
    max_depth: int
    seed: int

    def grow(
        self, bins: np.ndarray, cells: pa.Table, trees: np.ndarray
    ) -> list[TreeNodes]:
        """Train complete trees on all of the group's cells and return their levels."""
        levels = []
        for tree_ids in np.array_split(
            trees, min(len(trees), math.ceil(len(trees) * len(bins) / _BATCH_PAIRS))
        ):
            sample = Sample(bins, cells, tree_ids, self.seed)
            heap_idx = np.ones_like(tree_ids)
            for depth in range(self.max_depth):
                candidates = self.candidates(tree_ids, heap_idx)
                counts = sample.split_counts(candidates, self.height)
                level, *leaves = self.split(
                    tree_ids, heap_idx, candidates, counts, depth
                )
                levels += [level, *leaves]
                tree_ids, heap_idx = level.children()
                if leaves or not len(tree_ids):
                    break
                sample.descend(level)
        return levels

    def count_below(
        self,
        bins: np.ndarray,
        draws: np.ndarray,
        levels: Sequence[TreeNodes],
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Route one tree's ``draws`` through ``levels`` in batches and return the next level's split counts."""
        counts = np.zeros((2, *candidates.shape, self.height))
        for start in range(0, len(bins), _BATCH_PAIRS):
            batch = slice(start, start + _BATCH_PAIRS)
            sample = Sample.of_draws(bins[batch], draws[..., batch])
            for level in levels:
                sample.descend(level)
            counts += sample.split_counts(candidates, self.height)
        return counts

    def candidates(self, tree_ids: np.ndarray, heap_idx: np.ndarray) -> np.ndarray:
        """Sample ``ceil(sqrt(n))`` of the ``n`` non-constant features, returning one column per node."""
        features = np.array(self.varying or [0])
        hashes = np.full((len(features), len(tree_ids)), self.seed, np.uint64)
        for key_part in (tree_ids, heap_idx, features[:, None], heap_idx):
            hashes = (
                hashes ^ hashes >> 32 ^ key_part.astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return features[hashes.argsort(axis=0)[: math.ceil(math.sqrt(len(features)))]]

    def split(
        self,
        tree_ids: np.ndarray,
        heap_idx: np.ndarray,
        candidates: np.ndarray,
        counts: np.ndarray,
        depth: int,
    ) -> list[TreeNodes]:
        """Split each node to minimise Gini impurity and return the level, plus its leaves at maximum depth."""
        size, positives = counts[:, 0].sum(axis=-1)
        flat_idx, node, left_size, left_positives = _non_empty_bins(
            counts, size, positives
        )
        parent_size = size.take(node)
        # Half the decrease in Gini impurity, weighted by row count.
        gains = (left_positives * parent_size - positives.take(node) * left_size) ** 2
        gains /= np.maximum(left_size * (parent_size - left_size) * parent_size, 1)
        best_gain = np.zeros(len(tree_ids))
        first_best = np.full(len(tree_ids), len(flat_idx))
        np.maximum.at(best_gain, node, gains)
        max_gain_idx = np.flatnonzero(gains == best_gain.take(node))
        np.minimum.at(first_best, node.take(max_gain_idx), max_gain_idx)
        is_split = best_gain > _MIN_GAIN
        best = first_best[is_split]
        feature = np.full(len(tree_ids), -1)
        split_bin = np.zeros(len(tree_ids), np.int64)
        feature[is_split] = candidates.take(flat_idx[best] // self.height)
        # Place the split at the midpoint of any empty bins between the two sides.
        split_bin[is_split] = (
            flat_idx[best] % self.height + (flat_idx[best + 1] - flat_idx[best]) // 2
        )
        # A tiny group can produce an empty bootstrap sample, in which case the tree predicts 0.5.
        churn_rate = np.where(size > 0, positives / np.maximum(size, 1), 0.5)
        level = TreeNodes(
            tree_ids, heap_idx, feature, split_bin, churn_rate, best_gain * is_split
        )
        if depth + 1 < self.max_depth:
            return [level]
        left_size = left_size[best]
        left_positives = left_positives[best]
        right_rate = (positives[is_split] - left_positives) / (
            size[is_split] - left_size
        )
        leaf_values = np.column_stack([left_positives / left_size, right_rate]).ravel()
        zeros = np.zeros(len(leaf_values), np.int64)
        return [
            level,
            TreeNodes(
                *level.children(), zeros - 1, zeros, leaf_values, zeros.astype(float)
            ),
        ]


def _non_empty_bins(
    counts: np.ndarray, size: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each non-empty bin's flat index, node, and inclusive cumulative row and churner counts.

    Only non-empty bins need evaluating as split points, and in a small group nearly all bins are empty.
    """
    _, num_candidates, num_nodes, num_bins = counts.shape
    flat_idx = np.flatnonzero(counts[0] > 0)
    histogram_idx = flat_idx // num_bins
    cumulative_counts = []
    for bin_counts, total in zip(
        counts, (np.tile(size, num_candidates), np.tile(positives, num_candidates))
    ):
        cumulative_counts.append(
            bin_counts.take(flat_idx).cumsum()
            - (total.cumsum() - total).take(histogram_idx)
        )
    return (
        flat_idx,
        np.tile(np.arange(num_nodes), num_candidates).take(histogram_idx),
        *cumulative_counts,
    )


class _TreeLevels(NamedTuple):
    """Level-wise tree layout: internal node positions among the previous level's children, and their split IDs.

    ``shares`` holds leaf values indexed by path: bit ``d``, from the lowest, is set for a right branch at depth ``d``.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    shares: np.ndarray


class Forest:
    """An array representation of a node table for batch inference."""

    def __init__(self, nodes: pd.DataFrame, names: Sequence[str]):
        nodes = nodes.sort_values("node_id")
        self._roots = np.flatnonzero(nodes["node_depth"].to_numpy() == 0)
        self._is_leaf, self._threshold, self._share = (
            nodes[name].to_numpy() for name in ("is_leaf", "threshold", "churn_share")
        )
        node_ids = pd.Index(nodes["node_id"])
        child_ids = [
            np.where(self._is_leaf, node_ids, nodes[side])
            for side in ("left_id", "right_id")
        ]
        self._children = node_ids.get_indexer(np.column_stack(child_ids).ravel())
        # Each feature has two input columns: missing values are -inf (go left) in one and +inf (go right) in the other.
        feature_idx = pd.Index(names).get_indexer(nodes["feature_name"])
        self._column = np.where(
            self._is_leaf,
            0,
            feature_idx + len(names) * ~nodes["missing_left"].to_numpy(),
        )

    def mean_leaf_share(self, features: np.ndarray) -> np.ndarray:
        """Return the mean leaf value across all trees for each row of ``features``. NaN means missing."""
        inputs = np.hstack(
            [
                np.where(np.isnan(features), sentinel, features)
                for sentinel in (-np.inf, np.inf)
            ]
        )
        use_bitsets = len(features) >= _MIN_SET_ROWS and self._routes
        return (
            self._walk_sets(inputs) if use_bitsets else self._walk_rows(inputs)
        ) / len(self._roots)

    @cached_property
    def _tests(self) -> tuple[np.ndarray, pd.MultiIndex]:
        """Each node's split ID, and the distinct (column, threshold) pairs those IDs refer to."""
        return pd.MultiIndex.from_arrays([self._column, self._threshold]).factorize()

    @cached_property
    def _routes(self) -> list[_TreeLevels]:
        """Level-wise layouts of all trees; empty if the forest is too deep or has too many distinct splits."""
        (split_ids, distinct_splits), layouts = self._tests, []
        if len(distinct_splits) > _MAX_LEVELWISE_SPLITS:
            return []
        for root in self._roots:
            nodes = np.array([root])
            paths = np.array([0])
            levels = []
            leaf_values = np.zeros(2**_MAX_LEVELWISE_DEPTH)
            leaf_values[0] = self._share[root]
            while len(internal_idx := np.flatnonzero(~self._is_leaf[nodes])):
                if len(levels) == _MAX_LEVELWISE_DEPTH:
                    return []
                paths = np.concatenate(
                    [paths[internal_idx], paths[internal_idx] + 2 ** len(levels)]
                )
                levels.append((internal_idx, split_ids[nodes[internal_idx]]))
                nodes = self._children[
                    np.concatenate(
                        [2 * nodes[internal_idx], 2 * nodes[internal_idx] + 1]
                    )
                ]
                leaf_values[paths] = self._share[nodes]
            layouts.append(_TreeLevels(levels, leaf_values[: 2 ** len(levels)].copy()))
        return layouts

    def _walk_sets(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the same sums as :meth:`_walk_rows`, using row bitsets for split outcomes and node membership."""
        columns = np.ascontiguousarray(inputs.T)
        num_rows = len(inputs)
        split_masks = np.stack(
            [
                np.packbits(columns[column] > threshold)
                for column, threshold in self._tests[1]
            ]
        )
        total = np.zeros(num_rows)
        root_mask = np.full_like(split_masks[:1], 0xFF)
        for levels, leaf_values in self._routes:
            node_masks = root_mask
            paths = np.zeros(num_rows, np.min_scalar_type(len(leaf_values) - 1))
            for depth, (internal_idx, split_ids) in enumerate(levels):
                node_masks = node_masks.take(internal_idx, axis=0)
                right_masks = node_masks & split_masks.take(split_ids, axis=0)
                paths += np.unpackbits(
                    np.bitwise_or.reduce(right_masks), count=num_rows
                ) * paths.dtype.type(2**depth)
                if depth + 1 < len(levels):
                    node_masks = np.concatenate([node_masks ^ right_masks, right_masks])
            total += leaf_values.take(paths)
        return total

    def _walk_rows(self, inputs: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        total = np.zeros(len(inputs))
        num_batches = min(
            len(self._roots), 1 + len(inputs) * len(self._roots) // _BATCH_PAIRS
        )
        for roots in np.array_split(self._roots, num_batches):
            nodes = np.repeat(roots[:, None], len(inputs), axis=1)
            for _ in range(len(self._is_leaf)):
                if self._is_leaf.take(nodes).all():
                    break
                goes_right = inputs.take(
                    row_offsets + self._column.take(nodes)
                ) > self._threshold.take(nodes)
                nodes = self._children.take(2 * nodes + goes_right)
            else:
                raise ValueError("a path through the forest never reaches a leaf")
            # Accumulate one tree at a time so that a row's floating-point sum does not depend on batching.
            for leaf_values in self._share.take(nodes):
                total += leaf_values
        return total
