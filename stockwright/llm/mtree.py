"""An M-tree for maximum inner product search (MIPS) over integer vectors.

The inner product is not a metric, so vectors are augmented with a component that gives them all the
same norm R, and the query with a zero. The squared distance is then |q|^2 + R^2 - 2 q.x, so the
nearest neighbours have the largest inner products (Bachrach et al., 2014). Distances only guide and
prune the search (Ciaccia, Patella and Zezula, 1997); the scores themselves are exact integers.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

PAGE_ENTRIES = 256
# Pruning bounds are relaxed by this fraction of the vector norm, well above any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. `targets` holds vector ids in a leaf and child page indices otherwise.

    Each entry has a vector, the covering radius of its subtree, and its distance to the parent
    routing entry.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_pages(
    ids: np.ndarray, vectors: np.ndarray, entries: int = PAGE_ENTRIES
) -> list[Page]:
    """Bulk-load a tree by recursively clustering around random vectors. Page 0 is the root."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)

    pages = []
    pending = [(np.arange(len(ids)), np.zeros(len(ids)))]
    while len(pages) < len(pending):
        members, parent_dists = pending[len(pages)]
        if len(members) <= entries:
            radii = np.zeros(len(members))
            pages.append(
                Page(True, ids[members], vectors[members], radii, parent_dists)
            )
            continue
        num_clusters = min(entries, math.ceil(2 * len(members) / entries))
        centres, radii, first_child = [], [], len(pending)
        for cluster in _cluster_points(points[members], num_clusters, rng):
            cluster_points = points[members[cluster]]
            centre = np.argmax(cluster_points @ cluster_points.mean(axis=0))
            dists = np.linalg.norm(cluster_points - cluster_points[centre], axis=1)
            centres.append(cluster[centre])
            radii.append(dists.max())
            pending.append((members[cluster], dists))
        children = np.arange(first_child, len(pending))
        routing_vectors = vectors[members[centres]]
        pages.append(
            Page(
                False, children, routing_vectors, np.array(radii), parent_dists[centres]
            )
        )
    return pages


def _cluster_points(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Group point indices by nearest random seed, or split evenly if the result is too skewed."""
    seeds = points[rng.choice(len(points), num_clusters, replace=False)]
    chunks = np.array_split(points, math.ceil(len(points) / 4096))
    nearest = np.concatenate([(chunk @ seeds.T).argmax(axis=1) for chunk in chunks])
    order = np.argsort(nearest, kind="stable")
    sizes = np.bincount(nearest)
    if sizes.max() > 0.9 * len(points):
        return np.array_split(order, num_clusters)
    return np.split(order, np.cumsum(sizes[sizes > 0])[:-1])


class MTree:
    """Best-first search over M-tree pages. `products` counts the inner products computed."""

    def __init__(self, pages: list[Page]):
        self.pages, self.products = pages, 0
        self._square = max(
            int(np.einsum("ij,ij->i", p.vectors, p.vectors).max()) for p in pages
        )

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores by descending score, breaking ties by smaller id."""
        sq_norm_sum = float(query @ query) + self._square
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        radius = math.inf
        # Min-heap of (distance lower bound, distance to the routing vector, page index).
        queue = [(0.0, 0.0, 0)]
        while queue and queue[0][0] <= radius:
            _, routing_dist, page_index = heapq.heappop(queue)
            page = self.pages[page_index]
            (candidates,) = (
                np.abs(page.parent_distances - routing_dist) <= radius + page.radii
            ).nonzero()
            products = page.vectors[candidates] @ query
            self.products += len(candidates)
            if not page.is_leaf:
                dists = np.sqrt((sq_norm_sum - 2.0 * products).clip(0))
                min_dists = dists - page.radii[candidates]
                children = page.targets[candidates]
                for entry in zip(
                    min_dists.tolist(), dists.tolist(), children.tolist(), strict=True
                ):
                    heapq.heappush(queue, entry)
            elif len(ids) < k or (products >= scores[-1]).any():
                ids = np.append(ids, page.targets[candidates])
                scores = np.append(scores, products)
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(ids) == k:
                    radius = math.sqrt(
                        max(sq_norm_sum - 2.0 * scores[-1], 0)
                    ) + _TOLERANCE * math.sqrt(sq_norm_sum)
        return ids, scores
