"""A nearest-neighbour index for one shard of vectors: a kd-tree on their Gaussian projections.

Under ``m`` Gaussian projections, a squared distance is multiplied by a chi-square variable with
``m`` degrees of freedom. Candidates are therefore scanned in order of projected distance and scored
on the full vectors, until any point nearer than the current k-th best would have been found with
high probability (Sun et al., "SRS: solving c-approximate nearest neighbor queries in high
dimensional Euclidean space with a tiny index", 2014). For unit vectors, the nearest neighbour has
the highest cosine similarity.
"""

import math
from collections.abc import Iterator

import numpy as np

LEAF_SIZE = 64
# Squared distances this close to the stopping radius count as within it, so no ties are missed.
_ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + term for term in range(int(value) + 100))
        log_half = math.log(value / 2)
        return sum(
            math.exp(shape * log_half - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to prevent overflow when squaring, preserving cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(-1, keepdims=True))[1])


def _random_projection_matrix(
    dimension: int, n_projections: int, seed: int
) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(dimension, n_projections))


def project(vectors: np.ndarray, n_projections: int, seed: int) -> np.ndarray:
    """Normalize the vectors to unit length and apply a Gaussian random projection."""
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.sqrt(_squared_norms(vectors))[:, None]
    return unit_vectors @ _random_projection_matrix(
        vectors.shape[1], n_projections, seed
    )


def stopping_radius(
    cosine: np.ndarray | float, chi2_quantile: float
) -> np.ndarray | float:
    """Return the squared projected distance that a vector with this cosine is unlikely to exceed."""
    return chi2_quantile * (2 - 2 * cosine + _ROUNDING_TOLERANCE)


class KdTreePartitioner:
    """The top levels of a kd-tree, fitted on a sample. Node ``n`` has children ``2n, 2n + 1``."""

    def __init__(self, sample: np.ndarray, n_levels: int):
        self.n_levels, node_points = n_levels, {1: sample}
        self.axes = np.zeros(1 << n_levels, np.int64)
        self.cuts = np.zeros(1 << n_levels)
        for node in range(1, 1 << n_levels):
            points = node_points.pop(node)
            if len(points):
                self.axes[node] = np.ptp(points, axis=0).argmax()
                self.cuts[node] = np.median(points[:, self.axes[node]])
            is_right = points[:, self.axes[node]] > self.cuts[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )

    def regions(self, points: np.ndarray) -> np.ndarray:
        """Return each point's region id: the node it reaches after the last split."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.n_levels):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes


class KdTree:
    """A kd-tree that splits at the median of the widest axis and stores leaf bounding boxes."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.leaves = []
        stack = [np.arange(len(points))]
        while stack:
            indices = stack.pop()
            if len(indices) <= LEAF_SIZE:
                self.leaves.append(indices)
                continue
            split_axis = np.ptp(points[indices], axis=0).argmax()
            mid = len(indices) // 2
            stack += np.split(
                indices[np.argpartition(points[indices, split_axis], mid)], [mid]
            )
        self.lows = np.array([points[leaf].min(0) for leaf in self.leaves])
        self.highs = np.array([points[leaf].max(0) for leaf in self.leaves])

    def nearest_first(
        self, target: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all points in order of distance, as batches of indices and squared distances.

        Leaves are visited in order of bounding box distance, and a point is yielded once no
        unvisited leaf could contain a nearer one.
        """
        bounds = _squared_norms(np.clip(target, self.lows, self.highs) - target)
        order, n_visited, batch_size = np.argsort(bounds), 0, LEAF_SIZE
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        while n_visited < len(order):
            indices = np.concatenate(
                [self.leaves[leaf] for leaf in order[n_visited : 4 * n_visited + 1]]
            )
            n_visited = 4 * n_visited + 1
            pending = np.append(pending, indices)
            distances = np.append(
                distances, _squared_norms(self.points.take(indices, 0) - target)
            )
            is_ready = distances <= (
                bounds[order[n_visited]] if n_visited < len(order) else np.inf
            )
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                yield pending[ready[:batch_size]], distances[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, 1024)
            pending = pending[~is_ready]
            distances = distances[~is_ready]


class ProjectionIndex:
    """Finds the vectors with the highest cosine similarity to a query."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, n_projections: int, seed: int
    ):
        self.ids = ids
        self.vectors = _rescale_vectors(vectors)
        self.norms = np.sqrt(_squared_norms(self.vectors))
        self.directions = _random_projection_matrix(
            vectors.shape[1], n_projections, seed
        )
        self.tree = KdTree(self.vectors @ self.directions / self.norms[:, None])

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        chi2_quantile: float,
        min_score: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` matches, excluding ``query_id``.

        The search stops at a squared projected distance of ``chi2_quantile`` times the squared
        distance of the k-th best match. ``min_score`` is the k-th best similarity already found
        elsewhere; it tightens the stopping radius but does not filter results by score.
        """
        query = _rescale_vectors(query)
        norm = np.sqrt(_squared_norms(query))
        radius = stopping_radius(min_score, chi2_quantile)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for candidates, distances in self.tree.nearest_first(
            query @ self.directions / norm
        ):
            candidates = candidates[
                (distances <= radius) & (self.ids[candidates] != query_id)
            ]
            dot_products = np.einsum("ij,j->i", self.vectors.take(candidates, 0), query)
            cosines = dot_products / (self.norms[candidates] * norm)
            qualifies = cosines >= (scores[-1] if len(scores) == k else -np.inf)
            ids = np.append(ids, self.ids[candidates[qualifies]])
            scores = np.append(scores, cosines[qualifies])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(scores) == k:
                radius = stopping_radius(max(scores[-1], min_score), chi2_quantile)
            if distances[-1] > radius:
                break
        return ids, scores
