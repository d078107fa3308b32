"""Per-shard M-tree index with bulk loading and best-first maximum inner product search.

The inner product is not a metric, so the indexed vectors are augmented with an extra coordinate
that places them all on a sphere. Maximising the inner product with a query is then equivalent to
minimising Euclidean distance. Distances are used only for pruning, with a tolerance for rounding
error; results are ranked by exact integer inner products.
"""

from typing import NamedTuple

import numpy as np

from tallylake.llm.arrays import changes

# Inner products are clamped to [-SCORE_LIMIT, SCORE_LIMIT].
SCORE_LIMIT = 2**63 - 1

_NO_SCORE = np.iinfo(np.int64).min
_ROUNDING_TOLERANCE = 1e-6


class Page(NamedTuple):
    """An M-tree node. Page 0 is the root.

    In a leaf, ``targets`` are the vector ids. In an internal node, the vectors are routing objects,
    ``targets`` are their child page ids, and ``radii`` are the covering radii of their subtrees.
    ``parent_distances`` holds the distance from each entry to this page's routing object.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, capacity: int
) -> tuple[list[Page], float]:
    """Bulk load a tree and return its pages (up to ``capacity`` entries each) and sphere radius."""
    squared_norms = np.square(vectors, dtype=float).sum(1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []
    node_queue = [(np.argsort(ids, kind="stable"), np.zeros(len(ids)))]
    for members, parent_distances in node_queue:
        if len(members) <= capacity:
            radii = np.zeros(len(members))
            pages.append(
                Page(True, ids[members], vectors[members], radii, parent_distances)
            )
            continue
        node_points = points[members]
        pivots, clusters = _partition(
            node_points, min(capacity, 2 * len(members) // capacity)
        )
        children = [
            (
                members[cluster],
                np.linalg.norm(node_points[cluster] - node_points[pivot], axis=1),
            )
            for pivot, cluster in zip(pivots, clusters)
        ]
        child_page_ids = len(node_queue) + np.arange(len(children))
        radii = np.array([distances.max() for _, distances in children])
        pages.append(
            Page(
                False,
                child_page_ids,
                vectors[members[pivots]],
                radii,
                parent_distances[pivots],
            )
        )
        node_queue += children
    return pages, float(np.sqrt(squared_norms.max()))


def _partition(
    points: np.ndarray, max_clusters: int
) -> tuple[list[int], list[np.ndarray]]:
    """Select pivots (routing objects) farthest-first and assign each point to its nearest pivot."""
    pivots, assignments = [], np.zeros(len(points), int)
    min_sq_distances = np.full(len(points), np.inf)
    while len(pivots) < max_clusters and min_sq_distances.max() > 0:
        pivot = int(min_sq_distances.argmax())
        sq_distances = np.square(points - points[pivot]).sum(1)
        assignments[sq_distances < min_sq_distances] = len(pivots)
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        pivots.append(pivot)
    clusters = [
        np.flatnonzero(assignments == cluster_id) for cluster_id in range(len(pivots))
    ]
    if max(map(len, clusters)) > 0.9 * len(points):
        # Duplicates cannot be separated by distance, so split evenly to keep the tree shallow.
        clusters = np.array_split(
            np.lexsort((min_sq_distances, assignments)), max_clusters
        )
        pivots = [int(cluster[0]) for cluster in clusters]
    return pivots, clusters


class Search:
    """Top-``k`` search of a tree for a batch of queries.

    Each query has its own priority queue of pages, ordered by distance lower bound. In each
    iteration, all queries pop their closest pages, twice as many as in the previous iteration,
    so that queries needing the same page share a single visit.
    """

    def __init__(
        self, queries: np.ndarray, exclude_ids: np.ndarray | None, k: int, sphere: float
    ):
        norms = np.linalg.norm(queries.astype(float), axis=1)
        # float64 multiplication is much faster, and is exact while the products stay below 2^53.
        self._queries = queries.astype(
            float if norms.max() * sphere < 2**52 else np.int64
        )
        self._may_overflow = norms.max() * sphere >= 2**62
        self._own_ids = exclude_ids
        self._k = k
        self._sphere = sphere
        self._stretch = np.divide(
            sphere, norms, out=np.zeros(len(norms)), where=norms > 0
        )
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

    @property
    def found(self) -> np.ndarray:
        """Boolean mask of the populated entries in ``scores`` and ``ids``."""
        return self.scores > _NO_SCORE

    def run(self, pages: list[Page]) -> "Search":
        """Visit pages until no queued page can improve its query's results."""
        all_query_indices = np.arange(len(self._queries))
        self._queues = np.full((len(all_query_indices), len(pages)), np.inf)
        self._to_router = np.zeros(self._queues.shape)
        self._queues[:, 0], pages_per_query = 0, 1
        while True:
            self._queues[self._queues > self._reach(all_query_indices)] = np.inf
            pages_per_query = min(pages_per_query, len(pages))
            closest_pages = np.argpartition(self._queues, pages_per_query - 1, axis=1)[
                :, :pages_per_query
            ]
            query_indices, slots = np.nonzero(
                np.take_along_axis(self._queues, closest_pages, 1) < np.inf
            )
            if not len(query_indices):
                return self
            order = np.argsort(closest_pages[query_indices, slots], kind="stable")
            query_indices, page_ids = (
                query_indices[order],
                closest_pages[query_indices, slots][order],
            )
            self._queues[query_indices, page_ids] = np.inf
            batch_starts = np.flatnonzero(changes(page_ids))
            for page_id, query_batch in zip(
                page_ids[batch_starts], np.split(query_indices, batch_starts[1:])
            ):
                self._visit(
                    pages[page_id], query_batch, self._to_router[query_batch, page_id]
                )
            pages_per_query *= 2

    def _visit(
        self, page: Page, query_indices: np.ndarray, pivot_distances: np.ndarray
    ) -> None:
        # Prune with the triangle inequality on stored distances before computing inner products.
        lower_bounds = (
            np.abs(pivot_distances[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = lower_bounds <= self._reach(query_indices)
        query_indices = query_indices[is_candidate.any(1)]
        entry_mask = is_candidate.any(0)
        vectors = page.vectors[entry_mask]
        targets = page.targets[entry_mask]
        num_dims = min(vectors.shape[1], self._queries.shape[1])
        queries = self._queries[query_indices, :num_dims]
        vectors = vectors[:, :num_dims]
        self.products += len(queries) * len(vectors)
        if page.is_leaf:
            self._offer(query_indices, targets, self._exact_products(queries, vectors))
        else:
            scores = queries.astype(float) @ vectors.T
            distances = self._distances(query_indices, scores)
            queue_indices = np.ix_(query_indices, targets)
            self._to_router[queue_indices] = distances
            self._queues[queue_indices] = distances - page.radii[entry_mask]

    def _exact_products(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute all inner products, recomputing possible overflows as clamped Python integers."""
        scores = (queries @ vectors.T).astype(np.int64)
        if self._may_overflow:
            upper_bounds = (
                np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).T
            )
            for row, column in np.argwhere(upper_bounds >= 2**62):
                product = queries[row].astype(object) @ vectors[column].astype(object)
                scores[row, column] = max(-SCORE_LIMIT, min(product, SCORE_LIMIT))
        return scores

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._own_ids is not None:
            scores[self._own_ids[query_indices, None] == ids] = _NO_SCORE
        may_improve = (scores >= self.scores[query_indices, -1:]).any(1)
        query_indices = query_indices[may_improve]
        scores = scores[may_improve]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k_indices = np.lexsort((ids, ~scores))[:, : self._k]
        self.scores[query_indices] = np.take_along_axis(scores, top_k_indices, 1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k_indices, 1)

    def _reach(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's search radius, beyond which an entry cannot enter its top k."""
        kth_scores = self.scores[query_indices, -1:]
        search_radii = (
            self._distances(query_indices, kth_scores)
            + _ROUNDING_TOLERANCE * self._sphere
        )
        return np.where(kth_scores > _NO_SCORE, search_radii, np.finfo(float).max)

    def _distances(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert inner products to Euclidean distances from queries scaled to the sphere radius."""
        scale = self._stretch[query_indices, None]
        return np.sqrt(
            np.maximum(self._sphere**2 * (1 + (scale > 0)) - 2 * scale * scores, 0)
        )
