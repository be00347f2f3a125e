"""Cover tree over a block of integer vectors, for maximum inner product search within score windows.

An extra coordinate pads every vector to the maximum norm and is 0 for queries (Bachrach et al., "Speeding up
the Xbox recommender system using a Euclidean transformation for inner-product spaces", 2014). The vectors then lie
on a sphere, where a node's covering radius gives upper and lower bounds on the inner products in its subtree. The tree
follows Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), with small subtrees kept as leaves.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from padron.llm.batches import slice_by_budget, concat_ranges, run_start_mask

# The covering radius shrinks by this factor at each level.
BASE = 1.3

# Dtypes, fastest first. Each represents an inner product exactly if the product of the norms is below its limit.
_EXACT_INTEGER_LIMITS = {np.float32: 2.0**23, np.float64: 2.0**52, np.int64: math.inf}

# Tolerance that widens bounds on the unit sphere. It is well above any floating-point rounding error.
_MARGIN = 1e-5

_LEAF_SIZE = 64
_POINT_BATCH_SIZE = 256


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def augment_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Append a coordinate that gives all vectors the same norm, and scale them onto the unit sphere."""
    norms = _norms(vectors)
    max_norm = norms.max(initial=1.0)
    return np.column_stack(
        [vectors / max_norm, np.sqrt(np.maximum(1 - (norms / max_norm) ** 2, 0))]
    )


def _build_epsilon_net(
    points: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of a greedy epsilon-net and each point's nearest centre.

    The centres are more than ``radius`` apart, cover all points and include the first point.
    """
    centres, min_cosine = [], 1 - radius**2 / 2
    best_cosines = np.full(len(points), -np.inf)
    nearest = np.zeros(len(points), np.int64)
    while len(
        uncovered := np.flatnonzero(best_cosines < min_cosine)[:_POINT_BATCH_SIZE]
    ):
        is_separated = points[uncovered] @ points[uncovered].T < min_cosine
        is_centre = np.ones(len(uncovered), bool)
        for i in range(len(uncovered)):
            if is_centre[i]:
                is_centre[i + 1 :] &= is_separated[i, i + 1 :]
        cosines = points @ points[uncovered[is_centre]].T
        best = cosines.argmax(axis=1)
        cosines = cosines[np.arange(len(points)), best]
        nearest = np.where(cosines > best_cosines, len(centres) + best, nearest)
        best_cosines = np.maximum(best_cosines, cosines)
        centres.extend(uncovered[is_centre])
    return np.array(centres), nearest


class TopKSearch:
    """Track the top ``k`` matches for each query and score window, where windows range from ``lows`` to ``highs``.

    A match is another row with the query's label if ``same_label``, and otherwise a row with a different label.
    Matches rank by score descending, then id ascending. ``floors`` rise as windows fill, pruning later nodes and trees.
    """

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        same_label: bool,
    ) -> None:
        self.ids = ids
        self.labels = labels
        self.vectors = vectors
        self.norms = _norms(vectors)
        self.floors = lows.copy()
        self.highs = highs
        self.k = k
        self.same_label = same_label
        self.n_verified = 0
        self._hits = [np.zeros((4, 0), np.int64)]
        self._n_new = 0

    def concerned(self, labels: np.ndarray) -> np.ndarray:
        """Return the indices of the queries that could match a row with one of these labels."""
        has_label = np.isin(self.labels, labels)
        return np.flatnonzero(
            has_label if self.same_label else ~has_label | (labels.min() < labels.max())
        )

    def offer(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Record matches from a matrix of exact scores with one row per query and one column per candidate."""
        floors = self.floors[queries]
        highs = self.highs[queries]
        # The cast is safe: any bound large enough to be rounded remains outside the range of the scores.
        lower, upper = (
            bound.astype(scores.dtype)[:, None]
            for bound in (floors.min(axis=1), highs.max(axis=1))
        )
        rows, columns = np.divmod(
            np.flatnonzero((scores >= lower) & (scores <= upper)), len(ids)
        )
        pair_queries = queries[rows]
        pair_scores = scores[rows, columns, None].astype(np.int64)
        is_eligible = (
            (self.labels[pair_queries] == labels[columns]) == self.same_label
        ) & (self.ids[pair_queries] != ids[columns])
        hits, windows = np.nonzero(
            (pair_scores >= floors[rows])
            & (pair_scores <= highs[rows])
            & is_eligible[:, None]
        )
        self._hits.append(
            np.array(
                [pair_queries[hits], windows, pair_scores[hits, 0], ids[columns[hits]]]
            )
        )
        self._n_new, self.n_verified = (
            self._n_new + len(hits),
            self.n_verified + scores.size,
        )
        if self._n_new >= self.floors.size * self.k:
            self.best()

    def best(self) -> np.ndarray:
        """Prune to the top ``k`` matches and return them, one per column, as rows of query, window, score and id."""
        hits = np.concatenate(self._hits, axis=1)
        hits = hits[
            :, np.lexsort((hits[3], -hits[2], hits[0] * self.floors.shape[1] + hits[1]))
        ]
        is_start = run_start_mask(*hits[:2])
        ranks = (
            np.arange(hits.shape[1]) - np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
        )
        queries, windows, scores, _ = hits[:, ranks == self.k - 1]
        self.floors[queries, windows] = scores
        self._hits, self._n_new = [hits[:, ranks < self.k]], 0
        return self._hits[0]


@dataclass(frozen=True)
class CoverTree:
    """Cover tree stored as per-row and per-node arrays. Each node's rows are contiguous, with its centre first.

    A node at level i covers its rows within 2 / BASE**i on the unit sphere, and ``radii`` holds the distance
    to its furthest row. A node's children are contiguous, and a leaf has none. Node 0 is the root.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    levels: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> CoverTree:
        """Split each node at the first level that does not cover it, stopping at leaf size or a near-zero radius."""
        points = augment_to_unit_sphere(vectors)
        order = np.arange(len(ids))
        nodes, node_metadata = [(0, len(ids), 0)], []
        for start, size, level in nodes:
            rows = order[start : start + size]
            radius = _chord_distances(points[rows] @ points[rows[0]]).max()
            first_child = len(nodes)
            if size > _LEAF_SIZE and radius > _MARGIN:
                level = max(level, math.floor(math.log(2 / radius, BASE))) + 1
                centres, nearest = _build_epsilon_net(points[rows], 2 / BASE**level)
                rows[:] = rows[
                    np.lexsort((np.arange(size) != centres[nearest], nearest))
                ]
                sizes = np.bincount(nearest)
                nodes.extend(
                    (offset, n, level)
                    for offset, n in zip(start + np.cumsum(sizes) - sizes, sizes)
                )
            node_metadata.append((radius, first_child, len(nodes) - first_child))
        return cls(
            ids[order],
            labels[order],
            vectors[order],
            *map(np.array, [*zip(*nodes), *zip(*node_metadata)]),
        )

    def to_bytes(self) -> bytes:
        np.savez(stream := io.BytesIO(), **vars(self))
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(content)))

    def descend(self, search: TopKSearch) -> None:
        """Traverse the tree best-first, updating ``search`` with the scores of every leaf that may contain a match.

        Queries are batched so that scoring is a matrix product. A query is pruned at a node whose bounds overlap
        none of its windows. A bound equal to a floor is not pruned, since a smaller id could win the tie.
        """
        max_norm = _norms(self.vectors).max(initial=1.0)
        scales = search.norms * max_norm
        dtype = next(
            dtype
            for dtype, limit in _EXACT_INTEGER_LIMITS.items()
            if scales.max() < limit
        )
        dim = min(self.vectors.shape[1], search.vectors.shape[1])
        candidates = self.vectors[:, :dim].astype(dtype)
        query_vectors = search.vectors[:, :dim].astype(dtype)

        def prune(
            nodes: np.ndarray, queries: np.ndarray
        ) -> tuple[float, np.ndarray, np.ndarray]:
            """Return the highest cosine upper bound, and the nodes and queries that can still produce a match."""
            scale = scales[queries, None]
            radii = self.radii[nodes]
            cosines = np.clip(
                query_vectors[queries]
                @ candidates[self.starts[nodes]].T
                / np.maximum(scale, 1),
                -1,
                1,
            )
            cos_radii = np.maximum(1 - radii**2 / 2, -1)
            sin_product = np.sqrt((1 - cosines**2) * (1 - cos_radii**2))
            upper = (
                np.where(cosines >= cos_radii, 1, cosines * cos_radii + sin_product)
                + _MARGIN
            )
            lower = (
                np.where(-cosines >= cos_radii, -1, cosines * cos_radii - sin_product)
                - _MARGIN
            )
            floors = search.floors[queries].T[:, :, None]
            highs = search.highs[queries].T[:, :, None]
            overlaps = (
                (upper * scale >= floors) & (lower * scale <= highs) & (floors <= highs)
            ).any(axis=0)
            return (
                upper[overlaps].max(initial=-1),
                nodes[overlaps.any(axis=0)],
                queries[overlaps.any(axis=1)],
            )

        heap = [(-1.0, 0, np.zeros(1, np.int64), search.concerned(self.labels))]
        while heap:
            # Prune again, since the score floors may have risen after these nodes were queued.
            _, nodes, queries = prune(*heappop(heap)[2:])
            if len(nodes) and not self.n_children[nodes[0]]:
                rows = concat_ranges(self.starts[nodes], self.sizes[nodes])
                for batch in np.array_split(
                    rows, len(rows) // (2 * _POINT_BATCH_SIZE) + 1
                ):
                    search.offer(
                        queries,
                        self.ids[batch],
                        self.labels[batch],
                        query_vectors[queries] @ candidates[batch].T,
                    )
            elif len(nodes):
                for children in self._bundles(nodes[0]):
                    bound, children, active_queries = prune(children, queries)
                    if len(children):
                        heappush(heap, (-bound, children[0], children, active_queries))

    def _bundles(self, node: int) -> list[np.ndarray]:
        """Group a node's children for traversal: internal nodes individually, leaves in small batches."""
        children = self.first_children[node] + np.arange(self.n_children[node])
        internal = children[self.n_children[children] > 0]
        leaves = children[self.n_children[children] == 0]
        return [
            *internal[:, None],
            *(
                leaves[batch]
                for batch in slice_by_budget(self.sizes[leaves], _POINT_BATCH_SIZE)
            ),
        ]
