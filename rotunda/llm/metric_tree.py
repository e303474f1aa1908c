"""Bulk loading and best-first search of an M-tree (Ciaccia, Patella and Zezula, 1997) over one shard of vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and lifted onto the unit sphere with an
extra coordinate (Bachrach et al., 2014). For a unit query with 0 in that coordinate, a higher inner product means a
shorter distance. Distances are used only for pruning, with a rounding tolerance; all scores are exact integers.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rotunda.llm.batches import to_binary_array, from_binary_array

NO_SCORE = -(2**63)
# Well above the rounding error of a distance on the unit sphere.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class VectorSpace:
    """The dimensionality of the indexed vectors and an upper bound on their norm (``reach``)."""

    dimensions: int
    reach: float

    @property
    def kind(self) -> np.dtype:
        """The smallest integer dtype that can hold any component."""
        return np.min_scalar_type(-int(self.reach) - 2)

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert lists to zero-padded matrix rows, dropping extra components since they would only multiply zeros."""
        sizes = np.diff(vectors.offsets.to_numpy())
        rows = np.zeros((len(sizes), sizes.max(initial=self.dimensions)), np.int64)
        rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
        return rows[:, : self.dimensions]

    def pack(self, rows: np.ndarray) -> pa.BinaryArray:
        """Serialize each row to bytes."""
        return to_binary_array(
            np.arange(len(rows) + 1) * self.dimensions, rows.astype(self.kind).ravel()
        )

    def unpack(self, packed: pa.BinaryArray) -> np.ndarray:
        """Deserialize all rows in ``packed`` into a matrix."""
        return from_binary_array(packed, self.kind)[1].reshape(-1, self.dimensions)

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Map indexed vectors to points on the unit sphere."""
        scaled = rows / self.reach
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )


class Page(NamedTuple):
    """An M-tree node. ``targets`` holds vector ids in a leaf and child page numbers in an internal node."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray  # covering radius of each entry's subtree
    parent_distances: (
        np.ndarray
    )  # distance from each entry to this page's routing vector


def _cluster_points(points: np.ndarray, page_size: int) -> Iterator[np.ndarray]:
    """Yield at most ``page_size`` clusters, each substantially smaller than the input even if all points are equal."""
    seeds = points[
        np.linspace(
            0, len(points) - 1, min(page_size - 1, 2 * len(points) // page_size)
        ).astype(int)
    ]
    labels = np.concatenate(
        [
            (chunk @ seeds.T).argmax(axis=1)
            for chunk in np.array_split(points, len(seeds))
        ]
    )
    for label in np.unique(labels):
        cluster = np.flatnonzero(labels == label)
        yield from (
            np.array_split(cluster, 2)
            if len(cluster) > 0.75 * len(points)
            else [cluster]
        )


def build_pages(
    ids: np.ndarray, vectors: np.ndarray, space: VectorSpace, page_size: int
) -> Iterator[Page]:
    """Bulk-load a tree top-down and yield its pages in page number order. The root is page 0 and has no parent."""
    points, n_pages = space.lift(vectors), 1
    pending = deque([(np.argsort(ids), np.zeros(len(ids)))])
    while pending:
        members, parent_distances = pending.popleft()
        if len(members) <= page_size:
            yield Page(
                True,
                ids[members],
                vectors[members],
                np.zeros(len(members)),
                parent_distances,
            )
            continue
        routing_indices, radii = [], []
        for cluster in _cluster_points(points[members], page_size):
            cluster_points = points[members[cluster]]
            center = (cluster_points @ cluster_points.mean(axis=0)).argmax()
            distances = np.linalg.norm(cluster_points - cluster_points[center], axis=1)
            pending.append((members[cluster], distances))
            routing_indices.append(cluster[center])
            radii.append(distances.max())
        children = np.arange(n_pages, n_pages + len(routing_indices))
        n_pages = n_pages + len(routing_indices)
        yield Page(
            False,
            children,
            vectors[members[routing_indices]],
            np.array(radii),
            parent_distances[routing_indices],
        )


class KnnSearch:
    """Search for the top-k ``scores`` and ``ids`` of a batch of queries, each with its own frontier of pages.

    Each query excludes its own id and scores below its minimum. ``computed`` counts the inner products evaluated.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        reach: float,
        k: int,
    ):
        self._own_ids = query_ids
        self._floors = min_scores
        self._greatest = (
            np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1) * reach
        )
        # Doubles multiply far faster than integers, and are exact as long as no sum can reach 2 ** 53.
        self._queries = queries.astype(
            float if self._greatest.max(initial=0) < 2**52 else np.int64
        )
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0

    def products(
        self, query_indices: np.ndarray | slice, vectors: np.ndarray
    ) -> np.ndarray:
        """Compute the inner products of the selected queries with ``vectors``."""
        scores = (
            self._queries[query_indices] @ vectors.T.astype(self._queries.dtype)
        ).astype(np.int64)
        self.computed += scores.size
        return scores

    def distances(
        self, query_indices: np.ndarray | slice, scores: np.ndarray
    ) -> np.ndarray:
        """Convert scores to distances, with one row per query."""
        return np.sqrt(
            np.maximum(2 - 2 * (scores / self._greatest[query_indices, None]), 0)
        )

    def limits(self, query_indices: np.ndarray | slice) -> np.ndarray:
        """Return a column of search radii, beyond which no vector can enter or tie with each query's top k."""
        return self.distances(query_indices, self._bars(query_indices)) + TOLERANCE

    def _bars(self, query_indices: np.ndarray | slice) -> np.ndarray:
        return np.maximum(
            self._floors[query_indices, None], self.scores[query_indices, -1:]
        )

    def run(self, pages: Sequence[Page]) -> None:
        """Visit each query's pages by ascending lower bound, until the rest are outside its search radius.

        Queries advance in lockstep, doubling the pages visited each round, so one page read serves many queries.
        """
        bounds = np.full((len(self._queries), len(pages)), np.inf)
        bounds[:, 0], routing_distances, pages_per_round = 0, np.zeros(bounds.shape), 1
        while np.isfinite(bounds).any():
            nearest = np.argpartition(bounds, pages_per_round - 1, axis=1)[
                :, :pages_per_round
            ]
            visit_mask = np.zeros(bounds.shape, bool, order="F")
            np.put_along_axis(
                visit_mask,
                nearest,
                np.isfinite(np.take_along_axis(bounds, nearest, axis=1)),
                axis=1,
            )
            for page_number in np.flatnonzero(visit_mask.any(axis=0)):
                self._open(
                    pages[page_number],
                    page_number,
                    np.flatnonzero(visit_mask[:, page_number]),
                    bounds,
                    routing_distances,
                )
            bounds[visit_mask | (bounds > self.limits(slice(None)))] = np.inf
            pages_per_round = min(2 * pages_per_round, len(pages))

    def _open(
        self,
        page: Page,
        page_number: int,
        query_indices: np.ndarray,
        bounds: np.ndarray,
        routing_distances: np.ndarray,
    ) -> None:
        # The triangle inequality allows pruning entries using only the stored distances.
        entry_bounds = (
            np.abs(
                routing_distances[query_indices, page_number, None]
                - page.parent_distances
            )
            - page.radii
        )
        is_candidate = np.maximum(
            entry_bounds, bounds[query_indices, page_number, None]
        ) <= self.limits(query_indices)
        query_indices = query_indices[is_candidate.any(axis=1)]
        entry_mask = is_candidate.any(axis=0)
        scores = self.products(query_indices, page.vectors[entry_mask])
        targets = page.targets[entry_mask]
        if page.is_leaf:
            self._admit(query_indices, targets, scores)
        else:
            routing_distances[np.ix_(query_indices, targets)] = distances = (
                self.distances(query_indices, scores)
            )
            bounds[np.ix_(query_indices, targets)] = distances - page.radii[entry_mask]

    def _admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_candidate = (scores >= self._bars(query_indices)) & (
            ids != self._own_ids[query_indices, None]
        )
        has_candidates = is_candidate.any(axis=1)
        query_indices = query_indices[has_candidates]
        scores = np.where(
            is_candidate[has_candidates], scores[has_candidates], NO_SCORE
        )
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.ids[query_indices], self.scores[query_indices] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)
