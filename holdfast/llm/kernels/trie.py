"""Similarity self-join on binary tries with a Hamming distance threshold."""

import numpy as np

_PAIRS_PER_BATCH = 2**16


class Tries:
    """Path-compressed binary tries over sorted, distinct 64-bit keys; trie ``i`` holds ``bounds[i]:bounds[i + 1]``.

    Node ``k`` is the leaf for key ``k``, and node ``len(keys) + k`` is the internal node whose right child
    starts at key ``k``. A node covers the keys ``first`` to ``last``, which differ only within its ``open_bits`` mask.
    """

    def __init__(self, keys: np.ndarray, bounds: np.ndarray):
        self.keys = keys
        self.first, self.last = np.tile(np.arange(len(keys)), (2, 2))
        self.children = np.zeros((2, 2 * len(keys)), np.int64)
        self.open_bits = np.zeros(2 * len(keys), np.uint64)
        frontier = self._add_nodes(bounds[:-1], bounds[1:] - 1)
        while len(frontier := frontier[frontier >= len(keys)]):
            split_idx = frontier - len(keys)
            self.children[0, frontier] = self._add_nodes(
                self.first[frontier], split_idx - 1
            )
            self.children[1, frontier] = self._add_nodes(split_idx, self.last[frontier])
            frontier = self.children[:, frontier].ravel()

    def groups(self, max_distance: int) -> np.ndarray:
        """Return the smallest key index in each key's connected component.

        Keys in the same trie share an edge if their Hamming distance is at most ``max_distance``.
        Nodes are traversed in pairs, starting from the two children of every internal node. Each step
        resolves more bits, and a pair is pruned once more than ``max_distance`` of them differ. It is also
        pruned once all its keys are known to be connected, which avoids enumerating every edge of a dense component.
        """
        roots = np.arange(len(self.keys))
        run_ids = roots.copy()
        stack = [self.children[:, self.open_bits > 0]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_BATCH:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            first = self.first[pairs]
            open_bits = self.open_bits[pairs]
            unresolved_bits = open_bits[0] | open_bits[1]
            prefix_distance = np.bitwise_count(
                (self.keys[first[0]] ^ self.keys[first[1]]) & ~unresolved_bits
            )
            is_connected = (roots[first[0]] == roots[first[1]]) & (
                run_ids[first] == run_ids[self.last[pairs]]
            ).all(axis=0)
            is_candidate = (prefix_distance <= max_distance) & ~is_connected
            if (is_edge := is_candidate & (unresolved_bits == 0)).any():
                roots = _union_components(roots, pairs[:, is_edge])
                run_ids = np.cumsum(np.diff(roots, prepend=-1) != 0)
            if (should_expand := is_candidate & (unresolved_bits > 0)).any():
                split_nodes, other_nodes = np.where(
                    open_bits[0] >= open_bits[1], pairs, pairs[::-1]
                )[:, should_expand]
                stack.append(
                    np.stack(
                        [
                            self.children[:, split_nodes].T.ravel(),
                            np.repeat(other_nodes, 2),
                        ]
                    )
                )
        return roots

    def _add_nodes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        open_bits = self.keys[first] ^ self.keys[last]
        for shift in (1, 2, 4, 8, 16, 32):
            open_bits |= open_bits >> shift
        split_key = self.keys[last] & ~(open_bits >> 1)
        low, high = first, last
        while (low < high).any():
            middle = (low + high) // 2
            is_left = self.keys[middle] < split_key
            low = np.where(is_left, middle + 1, low)
            high = np.where(is_left, high, middle)
        nodes = np.where(first == last, first, len(self.keys) + low)
        self.first[nodes], self.last[nodes], self.open_bits[nodes] = (
            first,
            last,
            open_bits,
        )
        return nodes


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components in ``roots`` joined by ``edges`` and return each key's smallest connected key index."""
    while (roots_differ := roots[edges[0]] != roots[edges[1]]).any():
        edges = roots[edges[:, roots_differ]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
