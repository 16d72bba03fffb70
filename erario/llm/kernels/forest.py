"""Random projection forest for approximate maximum inner product search over one shard of vectors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np

# Number of vectors sampled from the shard to calibrate how many leaves to search.
_PROBES = 64
# Maximum number of queries per batch for tree traversal and scoring.
_BATCH_QUERIES = 16
# Approximate number of array elements held in memory per traversal path.
_VALUES_PER_PATH = 16


class RandomProjectionForest:
    """Approximate nearest neighbour index whose trees split at the median along one random direction per level.

    Vectors are augmented with an extra coordinate that equalises their norms. This reduces maximum inner product
    search to nearest neighbour search, as in Bachrach et al., "Speeding Up the Xbox Recommender System Using a
    Euclidean Transformation" (2014). Nodes use heap indexing, with the root at 1.
    """

    def __init__(
        self, vectors: np.ndarray, n_trees: int, leaf_rows: int, seed: int
    ) -> None:
        self.vectors = vectors
        points = _augment_to_unit_norm(vectors)

        self._depth = ((len(vectors) - 1) // leaf_rows).bit_length()
        directions = np.random.default_rng(seed).standard_normal(
            (n_trees, self._depth, points.shape[1])
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        # Drop the augmented coordinate, which is zero for queries.
        self._directions = directions[:, :, :-1]
        thresholds, leaves = zip(
            *(self._grow(tree_directions @ points.T) for tree_directions in directions)
        )
        self._cuts = np.array(thresholds)
        self._leaves = np.concatenate(leaves)

    def search(
        self, queries: Iterable[tuple[np.ndarray, np.ndarray]], k: int, n_leaves: int
    ) -> Iterator[tuple]:
        """Yield the top ``k`` row indices and scores for each query, searching its ``n_leaves`` best-ranked leaves.

        Each query is paired with the row indices to exclude from its results.
        """
        query_candidates = (
            (query, self._candidates(query, excluded_rows, leaves, k))
            for query, excluded_rows, leaves in self._with_leaves(queries, n_leaves)
        )
        for batch in self._batches(query_candidates, values_each=2 * len(self.vectors)):
            points, candidates = zip(*batch)
            for query, rows, approx_scores in zip(
                points, candidates, self._rough_scores(points, candidates)
            ):
                yield _rerank(self.vectors, query, k, rows, approx_scores)

    def leaves_for_recall(self, k: int, recall: float) -> int:
        """Estimate the leaves needed to reach ``recall`` against exact search, using sampled vectors as queries."""
        probes = []
        for row in np.unique(
            np.linspace(0, len(self.vectors) - 1, _PROBES).astype(int)
        ):
            top_rows, _ = exact_top_k(self.vectors, self.vectors[row], k + 1)
            probes.append((self.vectors[row], top_rows[top_rows != row][:k]))
        leaf_budget = len(self._cuts)
        while True:
            leaf_counts = []
            for _, true_neighbours, leaves in self._with_leaves(probes, leaf_budget):
                leaf_counts += self._leaves_needed(leaves, true_neighbours)
            n_leaves = int(np.quantile(leaf_counts or [1], recall, method="higher"))
            if n_leaves <= leaf_budget:
                return n_leaves
            leaf_budget *= 4

    def _grow(self, projections: np.ndarray) -> tuple[list[float], np.ndarray]:
        """Build one tree and return its split thresholds and leaf rows. Short leaves are padded by repeating a row."""
        thresholds, nodes = [0.0], [np.arange(len(self.vectors), dtype=np.int32)]
        for projection in projections:
            children = []
            for rows in nodes:
                middle = len(rows) // 2
                partitioned = rows[projection[rows].argpartition(middle)]
                thresholds.append(float(projection[partitioned[middle]]))
                children += [partitioned[:middle], partitioned[middle:]]
            nodes = children
        indices = np.arange(max(map(len, nodes)))
        return thresholds, np.array([rows.take(indices, mode="clip") for rows in nodes])

    def _batches(self, queries: Iterable, values_each: int) -> Iterator[tuple]:
        """Batch queries so that their working arrays use no more memory than the indexed vectors."""
        return batched(
            queries, max(1, min(_BATCH_QUERIES, self.vectors.size // values_each))
        )

    def _with_leaves(
        self, queries: Iterable[tuple[np.ndarray, np.ndarray]], n_leaves: int
    ) -> Iterator[tuple]:
        """Yield each query with its associated rows and its ranked leaves."""
        for batch in self._batches(queries, values_each=_VALUES_PER_PATH * n_leaves):
            points, rows = zip(*batch)
            yield from zip(points, rows, self._leaves_in_order(points, n_leaves))

    def _leaves_in_order(
        self, queries: Sequence[np.ndarray], n_leaves: int
    ) -> np.ndarray:
        """Return each query's ``n_leaves`` lowest-cost leaves across all trees, in order of cost.

        A path's cost is the sum of squared margins of the splits it crosses. Every path can reach a leaf at no extra
        cost, so only the ``n_leaves`` cheapest are expanded at each level. Ties are broken by tree index, then by
        branch node: the node at which the path last crossed a split.
        """
        scaled = (query / np.abs(query).max() for query in queries)
        projections = np.array(
            [self._directions @ (query / np.linalg.norm(query)) for query in scaled]
        )
        n_trees, leaves_per_tree = self._cuts.shape
        query_index = np.arange(len(queries))[:, None]
        trees = np.tile(np.arange(n_trees), query_index.shape)
        costs, branches, nodes = (
            np.zeros(trees.shape),
            np.ones_like(trees),
            np.ones_like(trees),
        )

        def compute_priorities() -> np.ndarray:
            # NumPy orders complex numbers by their real part first, so the imaginary part only breaks ties.
            return costs + 1j * (2 * leaves_per_tree * trees + branches)

        for level in range(self._depth):
            margins = projections[query_index, trees, level] - self._cuts[trees, nodes]
            near_child = 2 * nodes + (margins >= 0)
            costs, trees = np.hstack([costs, costs + margins * margins]), np.hstack(
                [trees, trees]
            )
            branches, nodes = np.hstack([branches, near_child ^ 1]), np.hstack(
                [near_child, near_child ^ 1]
            )
            if nodes.shape[1] > n_leaves:
                beam = (
                    compute_priorities().argpartition(n_leaves)[:, :n_leaves]
                    + query_index * nodes.shape[1]
                )
                costs, trees, branches, nodes = (
                    values.take(beam) for values in (costs, trees, branches, nodes)
                )
        return (leaves_per_tree * trees + nodes - leaves_per_tree)[
            query_index, compute_priorities().argsort()[:, :n_leaves]
        ]

    def _leaves_needed(self, leaves: np.ndarray, rows: np.ndarray) -> list[int]:
        """Return the number of leaves searched to find each row, or ``len(leaves) + 1`` if it is not found."""
        leaf_rows = self._leaves[leaves]
        first_positions = np.full(len(self.vectors), leaf_rows.size)
        np.minimum.at(first_positions, leaf_rows.ravel(), np.arange(leaf_rows.size))
        return (first_positions[rows] // leaf_rows.shape[1] + 1).tolist()

    def _candidates(
        self, query: np.ndarray, excluded_rows: np.ndarray, leaves: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the rows in ``leaves`` minus ``excluded_rows``, adding leaves if fewer than ``k`` might remain."""
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[self._leaves[leaves].astype(np.intp)] = True
        if np.count_nonzero(is_candidate) < k + len(excluded_rows):
            for leaf in self._leaves_in_order([query], len(self._leaves))[
                0, len(leaves) :
            ]:
                is_candidate[self._leaves[leaf]] = True
                if np.count_nonzero(is_candidate) >= k + len(excluded_rows):
                    break
        is_candidate[excluded_rows] = False
        return np.flatnonzero(is_candidate)

    def _rough_scores(
        self, queries: Sequence[np.ndarray], candidates: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Compute each query's inner products with its candidates, subject to floating-point rounding."""
        if sum(map(len, candidates)) <= len(self.vectors):
            return (
                self.vectors.take(rows, axis=0) @ query
                for query, rows in zip(queries, candidates)
            )
        # Gathering the candidates would copy more data than the shard holds, so score the whole shard instead.
        return (
            products[rows]
            for products, rows in zip(np.array(queries) @ self.vectors.T, candidates)
        )


def exact_top_k(
    vectors: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of the ``k`` largest inner products, breaking ties by lowest row index."""
    return _rerank(vectors, query, k, np.arange(len(vectors)), vectors @ query)


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors uniformly and append a coordinate that gives each unit norm. Holds one copy at a time."""
    max_abs = np.abs(vectors).max()
    scaled = vectors / max_abs
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    del scaled
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    points[:, :-1] /= max_abs
    points /= np.sqrt(squared_norms.max())
    return points


def _rerank(
    vectors: np.ndarray,
    query: np.ndarray,
    k: int,
    rows: np.ndarray,
    approx_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` of ``rows`` with their exact scores. ``rows`` must be sorted in ascending order.

    Rounding in a matrix product varies slightly by row, so ``approx_scores`` is only used to shortlist candidates.
    Final scores are summed in coordinate order, so identical vectors get identical scores regardless of position.
    """
    if len(rows) > k:
        threshold = (
            np.partition(approx_scores, -k)[-k] - 1e-9 * np.abs(approx_scores).max()
        )
        rows = rows[~(approx_scores < threshold)]
    scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1]
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return rows[top_indices], scores[top_indices]
