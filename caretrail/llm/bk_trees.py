"""BK-trees over 64-bit fingerprints (Burkhard and Keller, CACM 1973), processed level by level."""

from typing import NamedTuple

import numpy as np

from caretrail.llm.arrays import concat_ranges

_N_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """One BK-tree per entry in the sorted ``keys``, stored as flat arrays that fit in a table row.

    ``nodes`` holds the fingerprints in breadth-first order, roots first, and ``trees`` holds each
    node's root index. Every non-root node has an entry in ``edges``, encoded as
    ``65 * parent_index + distance``. Edges are sorted, so a node's children within a distance range
    are contiguous.
    """

    keys: np.ndarray
    nodes: np.ndarray
    trees: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, keys: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build one tree per key, inserting its fingerprints in ascending order."""
        pending = np.argsort(fingerprints, kind="stable")
        root_keys, trees = np.unique(keys, return_inverse=True)
        slots = trees[pending]
        inserted = []
        level_slots = []
        while len(pending):
            unique_slots, first_idx, parents = np.unique(
                slots, return_index=True, return_inverse=True
            )
            distances = hamming_distance(
                fingerprints[pending], fingerprints[pending[first_idx]][parents]
            )
            slots = (sum(map(len, inserted)) + parents) * _N_DISTANCES + distances
            inserted.append(pending[first_idx])
            level_slots.append(unique_slots)
            pending = np.delete(pending, first_idx)
            slots = np.delete(slots, first_idx)
        order = np.concatenate(inserted)
        edges = np.concatenate(level_slots)[len(root_keys) :]
        return cls(root_keys, fingerprints[order], trees[order], edges)

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of matches within ``radius`` in each key's tree.

        The search is pruned by the triangle inequality: it only follows edges whose distance is
        within ``radius`` of the distance between the query and the parent node.
        """
        query_idx = np.flatnonzero(np.isin(keys, self.keys))
        node_idx = np.searchsorted(self.keys, keys[query_idx])
        matches = [(query_idx[:0], node_idx[:0])]
        while len(query_idx):
            distances = hamming_distance(fingerprints[query_idx], self.nodes[node_idx])
            matches.append(
                (query_idx[distances <= radius], node_idx[distances <= radius])
            )
            start, end = (
                np.searchsorted(
                    self.edges,
                    node_idx * _N_DISTANCES + np.clip(bound, 0, _N_DISTANCES),
                )
                for bound in (distances - radius, distances + radius + 1)
            )
            query_idx, node_idx = np.repeat(query_idx, end - start), concat_ranges(
                len(self.keys) + start, end - start
            )
        return tuple(map(np.concatenate, zip(*matches)))
