"""An M-tree (Ciaccia, Patella and Zezula, 1997) over the integer vectors of one shard.

The inner product is not a metric, so each vector is augmented with one coordinate that maps it onto a common sphere,
where a query's nearest neighbour is the vector with the highest inner product (Bachrach et al., 2014). Distances on
that sphere are used only for pruning; result scores are computed exactly.

A block of queries shares one priority queue (Braunmüller, Ester, Kriegel and Sander, 2000), so a page is compared
with all its active queries in one matrix multiplication.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from orgweave.llm.arrays import counts_to_offsets

PAGE_ENTRIES = 128
FAN_OUT = 32

# Well above the rounding error of a distance on the unit sphere, so that rounding never prunes a tie.
_PRUNING_TOLERANCE = 1e-5
# If the product of two norms is below this, float64 represents every partial sum of the inner product exactly.
_FLOAT64_EXACT_LIMIT = 2.0**52


class Page(NamedTuple):
    """A tree node. Each entry has a row index, a distance to the page's routing vector and its child's covering radius."""

    rows: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    children: list["Page"]


class _PageVisit(NamedTuple):
    """Queries queued for a page, with distances to its routing vector and lower bounds on distances to its vectors."""

    page: Page
    asking: np.ndarray
    to_router: np.ndarray
    bounds: np.ndarray


class _TopKResults:
    """The current top-k ``ids`` and ``scores`` for each query, best first. Empty slots score negative infinity."""

    def __init__(self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None):
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -math.inf, queries.dtype)
        self._excluded_ids = excluded_ids

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top-k results from a score matrix with one row per query in ``query_idx`` and one column per id."""
        row_idx, col_idx = np.nonzero(scores >= self.scores[query_idx, -1:])
        hit_queries = query_idx[row_idx]
        ids = ids[col_idx]
        scores = scores[row_idx, col_idx]
        is_accepted = (scores > self.scores[hit_queries, -1]) | (
            ids < self.ids[hit_queries, -1]
        )
        if self._excluded_ids is not None:
            is_accepted &= ids != self._excluded_ids[hit_queries]
        changed, n_accepted = np.unique(hit_queries[is_accepted], return_counts=True)
        k = self.ids.shape[1]
        ids = np.append(self.ids[changed], ids[is_accepted])
        scores = np.append(self.scores[changed], scores[is_accepted])
        order = np.lexsort(
            (ids, -scores, np.append(changed.repeat(k), hit_queries[is_accepted]))
        )
        top_k_idx = order[counts_to_offsets(n_accepted + k)[:-1, None] + np.arange(k)]
        self.ids[changed], self.scores[changed] = ids[top_k_idx], scores[top_k_idx]


class MetricTree:
    """A bulk-loaded M-tree. ``computations`` counts the distances and scores evaluated by searches after pruning."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        float_vectors = vectors.astype(float)
        squared_norms = (float_vectors**2).sum(axis=1)
        self._longest = math.sqrt(squared_norms.max()) or 1.0
        self._points = (
            np.column_stack(
                [float_vectors, np.sqrt(squared_norms.max() - squared_norms)]
            )
            / self._longest
        )
        self._root = self._load(
            np.arange(len(ids)), np.zeros(len(ids)), np.random.default_rng(0)
        )
        self.computations = 0

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of the top ``k`` vectors for each query, skipping its excluded id.

        Ties are broken by the lower id. Each query first descends greedily to a leaf, which bounds its search radius.
        The remaining pages are visited in order of lower bound, and only by queries whose search radius reaches them.
        """
        norms = np.maximum(np.linalg.norm(queries, axis=1), 1.0)
        points = np.column_stack([queries / norms[:, None], np.zeros(len(queries))])
        queries = queries.astype(
            float if norms.max() * self._longest < _FLOAT64_EXACT_LIMIT else object
        )
        top_k = _TopKResults(queries, min(k, len(self._ids)), excluded_ids)
        tie_breaker = count(1)
        zeros = np.zeros(len(queries))
        heap = [
            (
                -math.inf,
                0,
                _PageVisit(self._root, np.arange(len(queries)), zeros, zeros),
            )
        ]
        while heap:
            priority, _, (page, query_idx, router_dists, bounds) = heapq.heappop(heap)
            search_radii = (
                _chord_distance(
                    top_k.scores[query_idx, -1].astype(float)
                    / (norms[query_idx] * self._longest)
                )
                + _PRUNING_TOLERANCE
            )
            query_idx, router_dists, search_radii = (
                values[bounds <= search_radii]
                for values in (query_idx, router_dists, search_radii)
            )
            # Prune entries using the triangle inequality on stored distances before computing any new ones.
            in_range = (
                np.abs(page.to_parent - router_dists[:, None]) - page.radii
                <= search_radii[:, None]
            )
            query_idx, entries = query_idx[in_range.any(axis=1)], np.flatnonzero(
                in_range.any(axis=0)
            )
            if not query_idx.size:
                continue
            rows = page.rows[entries]
            self.computations += len(query_idx) * len(rows)
            if page.children:
                distances = _chord_distance(points[query_idx] @ self._points[rows].T)
                for bound, visit in _iter_child_visits(
                    page, entries, query_idx, distances, priority == -math.inf
                ):
                    heapq.heappush(heap, (bound, next(tie_breaker), visit))
            else:
                top_k.offer(
                    query_idx,
                    self._ids[rows],
                    queries[query_idx] @ self._vectors[rows].astype(queries.dtype).T,
                )
        is_filled = top_k.scores > -math.inf
        return np.nonzero(is_filled)[0], top_k.ids[is_filled], top_k.scores[is_filled]

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - point, axis=1)

    def _load(
        self, rows: np.ndarray, parent_dists: np.ndarray, rng: np.random.Generator
    ) -> Page:
        """Build a leaf if the rows fit in a page; otherwise group them by nearest sampled routing vector and recurse."""
        if len(rows) <= PAGE_ENTRIES:
            return Page(rows, parent_dists, np.zeros(len(rows)), [])
        routers = rng.choice(
            rows, min(FAN_OUT, 1 + len(rows) // PAGE_ENTRIES), replace=False
        )
        nearest = (self._points[rows] @ self._points[routers].T).argmax(axis=1)
        used_idx, sizes = np.unique(nearest, return_counts=True)
        routers, groups = routers[used_idx], [
            rows[nearest == router] for router in used_idx
        ]
        if sizes.max() > 0.9 * len(rows):
            # Identical or equidistant vectors all go to one routing vector; split them evenly to keep the tree shallow.
            groups = np.array_split(np.concatenate(groups), max(2, len(routers)))
            routers = np.array([group[0] for group in groups])
        distances = [
            self._distances(group, self._points[router])
            for router, group in zip(routers, groups)
        ]
        children = [
            self._load(group, router_dists, rng)
            for group, router_dists in zip(groups, distances)
        ]
        parent_dist_by_row = dict(zip(rows.tolist(), parent_dists.tolist()))
        radii = np.array([router_dists.max() for router_dists in distances])
        return Page(
            routers,
            np.array([parent_dist_by_row[router] for router in routers.tolist()]),
            radii,
            children,
        )


def _iter_child_visits(
    page: Page,
    entries: np.ndarray,
    query_idx: np.ndarray,
    distances: np.ndarray,
    is_first_descent: bool,
) -> Iterator[tuple[float, _PageVisit]]:
    """Yield (priority, visit) pairs for the children of ``entries``. Visits on the initial descent take precedence."""
    nearest = distances.argmin(axis=1)
    for column, entry in enumerate(entries):
        child = page.children[entry]
        router_dists = distances[:, column]
        bounds = router_dists - page.radii[entry]
        is_descending = (nearest == column) & is_first_descent
        if is_descending.any():
            yield -math.inf, _PageVisit(
                child,
                query_idx[is_descending],
                router_dists[is_descending],
                bounds[is_descending],
            )
        if (is_deferred := ~is_descending).any():
            yield bounds[is_deferred].min(), _PageVisit(
                child,
                query_idx[is_deferred],
                router_dists[is_deferred],
                bounds[is_deferred],
            )


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert inner products of points on the unit sphere to Euclidean distances."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosines))
