"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact top-k inner products of integer vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto the unit
sphere by adding one coordinate. That coordinate is zero for queries, so a smaller Euclidean
distance means a higher inner product. Distances are used only for pruning; results are ranked by
exact integer scores.
"""

import heapq
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
# Well above the floating-point error of a distance, so ties are never pruned.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. `targets` holds vector ids in a leaf and child page indices otherwise.

    Entry i has the vector `vectors[i]`, the covering radius `radii[i]`, and the distance
    `parent_distances[i]` to the routing entry that points to this page.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class Neighbours:
    """The running top `k` matches for each query, best first; `NO_SCORE` marks empty slots."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)
        self.n_computed = 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate `scores` into the top k of the given queries; the smaller id wins ties."""
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        improved = ((scores > kth_score) | (scores == kth_score) & (ids < kth_id)).any(
            axis=1
        )
        query_idx = query_idx[improved]
        scores = scores[improved]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)


@dataclass(frozen=True)
class MTree:
    """An M-tree index. The root is the last of `pages`, and `scale` is the largest vector norm."""

    pages: list[Page]
    scale: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load a balanced tree: pack nearby entries into pages and promote one from each."""
        norms = np.linalg.norm(vectors, axis=1)
        scale = float(norms.max()) or 1.0
        points = np.column_stack([vectors / scale, np.sqrt(1 - (norms / scale) ** 2)])
        pages: list[Page] = []
        rows = np.arange(len(ids))
        targets = ids
        radii = np.zeros(len(ids))
        while not pages or len(rows) > 1:
            is_leaf, promoted = not pages, []
            for group in _split_into_pages(
                points[rows], np.arange(len(rows)), page_size
            ):
                group_points = points[rows[group]]
                center = np.linalg.norm(
                    group_points - group_points.mean(axis=0), axis=1
                ).argmin()
                distances = np.linalg.norm(group_points - group_points[center], axis=1)
                promoted.append(
                    (rows[group][center], len(pages), (distances + radii[group]).max())
                )
                pages.append(
                    Page(
                        is_leaf,
                        targets[group],
                        vectors[rows[group]],
                        radii[group],
                        distances,
                    )
                )
            rows, targets, radii = map(np.array, zip(*promoted))
        return cls(pages, scale)

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> Neighbours:
        """Run a best-first search for a batch of queries, optionally excluding one id per query.

        The queries share one priority queue of pages, ordered by the smallest lower bound on the
        distance to any of them. A query visits a page only if it could improve that query's top k.
        """
        neighbours = Neighbours(len(queries), k)
        score_scale = (
            np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1) * self.scale
        )

        def to_distance(scores: np.ndarray, active: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(2 - 2 * (scores / score_scale[active]), 0))

        queue = [(0.0, len(self.pages) - 1, np.arange(len(queries)), None)]
        while queue:
            _, page_idx, active, dist_to_parent = heapq.heappop(queue)
            page = self.pages[page_idx]
            kth_score = neighbours.scores[active, -1:]
            search_radius = np.where(
                kth_score > -_MAX_SCORE,
                to_distance(kth_score, active) + _TOLERANCE,
                np.inf,
            )
            entries = np.arange(len(page.targets))
            if dist_to_parent is not None:
                # Prune with the triangle inequality on stored distances before computing scores.
                is_candidate = (
                    np.abs(dist_to_parent[:, None] - page.parent_distances) - page.radii
                    <= search_radius
                )
                has_candidates = is_candidate.any(axis=1)
                active, search_radius = (
                    active[has_candidates],
                    search_radius[has_candidates],
                )
                entries = entries[is_candidate.any(axis=0)]
            scores = _exact_inner_products(queries[active], page.vectors[entries])
            neighbours.n_computed += scores.size
            if page.is_leaf:
                if excluded_ids is not None:
                    scores[excluded_ids[active, None] == page.targets[entries]] = (
                        NO_SCORE
                    )
                neighbours.offer(active, page.targets[entries], scores)
                continue
            distances = to_distance(scores, active)
            lower_bounds = distances - page.radii[entries]
            for i, child in enumerate(page.targets[entries].tolist()):
                in_range = lower_bounds[:, i] <= search_radius[:, 0]
                if in_range.any():
                    item = (
                        lower_bounds[in_range, i].min(),
                        child,
                        active[in_range],
                        distances[in_range, i],
                    )
                    heapq.heappush(queue, item)
        return neighbours


def _split_into_pages(
    points: np.ndarray, group: np.ndarray, page_size: int
) -> list[np.ndarray]:
    """Recursively bisect a group between two distant pivots until each part fits in a page."""
    if len(group) <= page_size:
        return [group]
    group_points = points[group]
    left_pivot = group_points[(group_points @ group_points[0]).argmin()]
    right_pivot = group_points[(group_points @ left_pivot).argmin()]
    group = group[np.argsort(group_points @ (right_pivot - left_pivot), kind="stable")]
    middle = -(-len(group) // page_size) // 2 * page_size
    return _split_into_pages(points, group[:middle], page_size) + _split_into_pages(
        points, group[middle:], page_size
    )


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integers stored as doubles, saturating on int64 overflow."""
    upper_bound = np.abs(queries).max(initial=0) * np.abs(vectors).sum(axis=1).max(
        initial=0
    )
    if upper_bound < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    products = to_python_int(queries) @ to_python_int(vectors).T
    return np.clip(products, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
