"""An M-tree of integer vectors with best-first maximum inner product search.

Each vector x is augmented with an extra component so its norm equals the maximum norm M. A query q gets a zero
there, so their squared distance is |q|^2 + M^2 - 2<q, x>, and the nearest vector has the largest inner product.
Every page entry stores the covering radius of its subtree and its distance to the page's routing vector.
By the triangle inequality these prune subtrees, and even entries whose distance was never computed
(Ciaccia, Patella and Zezula, "M-tree", 1997). Scores are exact; only the bounds are rounded, conservatively.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_NULL_ID = -1
_SCORE_LIMITS = np.iinfo(np.int64)
# Relative to the vector norms, and well above the rounding error of a distance.
_TOLERANCE = 1e-6


class Hits(NamedTuple):
    """Search results as parallel arrays of query row indices, vector ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class MTree(NamedTuple):
    """Vectors and their ids, plus four arrays with one row per page and one column per entry. The root page is last."""

    ids: np.ndarray
    vectors: np.ndarray
    objects: np.ndarray
    """Row index of each entry's vector; -1 for an unused entry."""
    children: np.ndarray
    """Child page of each routing entry; -1 in a leaf."""
    radii: np.ndarray
    parent_distances: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Bulk-load a tree from at least one vector: order the vectors by proximity, then fill pages bottom-up."""
        squared_norms = _squared_norms(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        order = _order_by_proximity(points, np.arange(len(ids)), page_size)
        points = points[order]

        def compute_distances(
            indices: np.ndarray | slice, point: np.ndarray
        ) -> np.ndarray:
            return np.linalg.norm(points[indices] - point, axis=1)

        pages = []
        entries = [(row, _NULL_ID, 0.0) for row in range(len(ids))]
        subtree_size = 1
        while not pages or len(entries) > 1:
            routing_entries = []
            for start in range(0, len(entries), page_size):
                objects, children, radii = map(
                    np.array, zip(*entries[start : start + page_size])
                )
                subtree_rows = slice(
                    start * subtree_size, (start + page_size) * subtree_size
                )
                routing_object = objects[
                    compute_distances(
                        objects, points[subtree_rows].mean(axis=0)
                    ).argmin()
                ]
                routing_entries.append(
                    (
                        routing_object,
                        len(pages),
                        compute_distances(subtree_rows, points[routing_object]).max(),
                    )
                )
                columns = (
                    objects,
                    children,
                    radii,
                    compute_distances(objects, points[routing_object]),
                )
                pages.append(
                    [
                        np.append(column, np.full(page_size - len(column), _NULL_ID))
                        for column in columns
                    ]
                )
            entries = routing_entries
            subtree_size = subtree_size * page_size
        return cls(ids[order], vectors[order], *map(np.stack, zip(*pages)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> tuple[Hits, int]:
        """Return each query's top ``k`` vectors, excluding its own id, and the number of scores computed.

        Every query has its own priority queue of pages, ordered by distance lower bound. All queries pop
        their next page in lockstep, and a query finishes when that page can't improve on its k-th hit.
        Vectors that score below a query's entry in ``min_scores`` are pruned.
        """
        dim = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :dim], ((0, 0), (0, max(0, dim - queries.shape[1])))
        )
        squared_norm_sums = _squared_norms(queries) + _squared_norms(self.vectors).max()
        score_type = np.int64 if squared_norm_sums.max() < 2**62 else object

        def score_to_distance(query_rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                (squared_norm_sums[query_rows] - 2 * scores.astype(np.float64)).clip(
                    min=0
                )
            )

        def score_to_radius(query_rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return score_to_distance(query_rows, scores) + _TOLERANCE * np.sqrt(
                squared_norm_sums[query_rows]
            )

        queues = np.full((len(queries), len(self.objects)), np.inf)
        queues[:, -1] = 0
        # The root has no routing distance. Comparisons with NaN are false, so none of its entries are pruned.
        routing_distances = np.full_like(queues, np.nan)
        search_radii = np.full(len(queries), np.finfo(np.float64).max)
        if min_scores is not None:
            search_radii = np.minimum(
                search_radii, score_to_radius(np.arange(len(queries)), min_scores)
            )
        hits, n_scored = _empty_hits(score_type), 0
        while (query_rows := np.flatnonzero(queues.min(axis=1) <= search_radii)).size:
            pages = queues[query_rows].argmin(axis=1)
            queues[query_rows, pages] = np.inf
            lower_bounds = (
                np.abs(
                    routing_distances[query_rows, pages, None]
                    - self.parent_distances[pages]
                )
                - self.radii[pages]
            )
            batch_rows, slots = np.nonzero(
                (self.objects[pages] != _NULL_ID)
                & ~(lower_bounds > search_radii[query_rows, None])
            )
            query_rows, entries = query_rows[batch_rows], (pages[batch_rows], slots)
            objects = self.objects[entries]
            children = self.children[entries]
            scores = np.einsum(
                "ij,ij->i",
                self.vectors.take(objects, axis=0),
                queries.take(query_rows, axis=0),
                dtype=score_type,
            )
            distances = score_to_distance(query_rows, scores)
            n_scored = n_scored + len(scores)

            is_routing = children != _NULL_ID
            routing_distances[query_rows[is_routing], children[is_routing]] = distances[
                is_routing
            ]
            queues[query_rows[is_routing], children[is_routing]] = (
                distances - self.radii[entries]
            )[is_routing]
            is_hit = (
                ~is_routing
                & (distances <= search_radii[query_rows])
                & (self.ids[objects] != query_ids[query_rows])
            )
            if is_hit.any():
                hits, is_kth = _merge_top_k(
                    hits,
                    Hits(query_rows[is_hit], self.ids[objects[is_hit]], scores[is_hit]),
                    k,
                )
                queries_with_k_hits = hits.queries[is_kth]
                search_radii[queries_with_k_hits] = score_to_radius(
                    queries_with_k_hits, hits.scores[is_kth]
                )
        return (
            hits._replace(
                scores=hits.scores.clip(_SCORE_LIMITS.min, _SCORE_LIMITS.max).astype(
                    np.int64
                )
            ),
            n_scored,
        )


def search_trees(
    trees: Iterable[MTree], query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[Hits, int]:
    """Merge :meth:`MTree.search` results across trees, pruning each tree with the k-th best score so far."""
    hits = _empty_hits(np.int64)
    min_scores = np.full(len(queries), -np.inf)
    total_scored = 0
    for tree in trees:
        tree_hits, n_scored = tree.search(query_ids, queries, k, min_scores)
        hits, is_kth = _merge_top_k(hits, tree_hits, k)
        min_scores[hits.queries[is_kth]] = hits.scores[is_kth]
        total_scored += n_scored
    return hits, total_scored


def _empty_hits(score_type: type) -> Hits:
    return Hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, score_type))


def _merge_top_k(current_hits: Hits, new_hits: Hits, k: int) -> tuple[Hits, np.ndarray]:
    """Return each query's top ``k`` hits across both inputs, and a mask marking the k-th hits."""
    merged = Hits(*map(np.append, current_hits, new_hits))
    order = np.lexsort((merged.ids, -merged.scores, merged.queries))
    ranks = np.arange(len(order)) - np.searchsorted(
        merged.queries[order], merged.queries[order]
    )
    return (
        Hits(*(column[order[ranks < k]] for column in merged)),
        ranks[ranks < k] == k - 1,
    )


def _order_by_proximity(
    points: np.ndarray, indices: np.ndarray, page_size: int
) -> np.ndarray:
    """Order indices by recursive bisection along the axis between two distant points, splitting at page boundaries."""
    if len(indices) <= page_size:
        return indices
    subset = points[indices]
    left_pivot = subset[_squared_norms(subset - subset[0]).argmax()]
    right_pivot = subset[_squared_norms(subset - left_pivot).argmax()]
    indices = indices[np.argsort(subset @ (right_pivot - left_pivot), kind="stable")]
    split = page_size << ((len(indices) - 1) // page_size).bit_length() - 1
    return np.concatenate(
        [
            _order_by_proximity(points, part, page_size)
            for part in (indices[:split], indices[split:])
        ]
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
