"""Top-k maximum inner product search between two blocks of integer vectors, using dual cover trees (Curtin and Ram, 2014)."""

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Factor by which the ball radius shrinks at each level of the tree.
_BASE = 1.3
# Relative tolerance, well above the rounding error in the bounds, so no pair is pruned incorrectly.
TOLERANCE = 1e-9


class CoverTree:
    """A tree of nested balls. A node's children cover it with smaller balls, whose centres lie outside each other.

    Node 0 is the root. A node covers ``points[start:end]``; its children are stored consecutively from
    ``first_child``, and the first one shares its centre. A leaf is a single point and is its own child. A node with
    at most ``bucket_size`` points, or with only identical points, has only leaves as children.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bucket_size: int):
        points = vectors.astype(float)
        order = np.arange(len(ids))
        spans, node_info = [(0, len(ids))], []
        for node, (start, end) in enumerate(spans):
            if end - start == 1:
                node_info.append((0.0, node, 1))
                continue
            centred = points[order[start:end]] - points[order[start]]
            radius = np.linalg.norm(centred, axis=1).max()
            is_bucket = end - start <= bucket_size or not radius
            balls = (
                np.arange(end - start)[:, None]
                if is_bucket
                else _build_ball_cover(centred, radius / _BASE)
            )
            order[start:end] = order[start:end][np.concatenate(balls)]
            node_info.append((radius, len(spans), len(balls)))
            ends = (start + np.cumsum([len(ball) for ball in balls])).tolist()
            spans.extend(zip([start, *ends], ends))
        self.order = order
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.start, self.end = np.array(spans).T
        self.radius, self.first_child, self.child_count = map(np.array, zip(*node_info))
        self.norm = np.linalg.norm(self.points, axis=1)[self.start]
        self.is_leaf = self.child_count == 1

    def children(self, nodes: np.ndarray) -> np.ndarray:
        counts = self.child_count[nodes]
        return np.repeat(
            self.first_child[nodes] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())


class DualTreeSearch:
    """Compute the ``scores`` and ``ids`` of the top ``k`` points in ``data`` for each query, excluding its own id.

    Both trees are traversed together, one set of nodes per side at a time. A pair of nodes is pruned when the upper
    bound on its inner product is below the lowest k-th score among the queries in the query node.

    ``floors`` holds each query's k-th score from other searches, in input order. These lower bounds allow pruning
    from the start, and results below them are set to ``NO_SCORE``.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        floors: np.ndarray | int = NO_SCORE,
    ):
        self.queries, self.data = queries, data
        self.floors = np.broadcast_to(floors, len(queries.ids))[queries.order]
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.pairs_scored = 0
        root = np.zeros(1, int)
        self._visit(queries.children(root), data.children(root))
        self.scores[self.scores < self.floors[:, None]] = NO_SCORE

    def _visit(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        queries, data = self.queries, self.data
        centre_scores = (
            queries.points[queries.start[query_nodes]]
            @ data.points[data.start[data_nodes]].T
        )
        max_norm_products = np.outer(
            queries.norm[query_nodes] + queries.radius[query_nodes],
            data.norm[data_nodes] + data.radius[data_nodes],
        )
        upper_bounds = (
            centre_scores
            + max_norm_products * (1 + TOLERANCE)
            - np.outer(queries.norm[query_nodes], data.norm[data_nodes])
        )

        leaf_mask = data.is_leaf[data_nodes]
        candidate_mask = (
            upper_bounds[:, leaf_mask] >= self._worst_kth(query_nodes)[:, None]
        )
        for is_leaf, descend in ((True, self._score), (False, self._visit)):
            rows = (queries.is_leaf[query_nodes] == is_leaf) & candidate_mask.any(1)
            if rows.any():
                descend(
                    queries.children(query_nodes[rows]),
                    data_nodes[leaf_mask][candidate_mask[rows].any(0)],
                )

        # Visit each query node's best-scoring data node first, to raise its k-th scores before trying the others.
        best_column = np.where(leaf_mask, -np.inf, centre_scores).argmax(1)
        for is_best in (True, False):
            for column in np.flatnonzero(~leaf_mask):
                rows = np.flatnonzero((best_column == column) == is_best)
                rows = rows[
                    upper_bounds[rows, column] >= self._worst_kth(query_nodes[rows])
                ]
                if len(rows):
                    self._visit(
                        queries.children(query_nodes[rows]),
                        data.children(data_nodes[[column]]),
                    )

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        boundaries = np.column_stack(
            [self.queries.start[query_nodes], self.queries.end[query_nodes]]
        ).ravel()
        return np.minimum.reduceat(
            np.append(np.maximum(self.scores[:, -1], self.floors), NO_SCORE), boundaries
        )[::2]

    def _score(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        queries, data = self.queries, self.data
        rows = queries.start[query_nodes]
        columns = data.start[data_nodes]
        if queries.norm[query_nodes].max() * data.norm[data_nodes].max() < 2**52:
            scores = (queries.points[rows] @ data.points[columns].T).astype(np.int64)
        else:
            scores = queries.vectors[rows] @ data.vectors[columns].T
        self.pairs_scored += scores.size
        scores[queries.ids[rows, None] == data.ids[columns]] = NO_SCORE
        ids = np.hstack(
            [self.ids[rows], np.broadcast_to(data.ids[columns], scores.shape)]
        )
        scores = np.hstack([self.scores[rows], scores])
        k = self.scores.shape[1]
        row, column = np.nonzero(
            scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        )
        ranked = column[np.lexsort((ids[row, column], ~scores[row, column], row))]
        top_k = ranked[
            np.searchsorted(row, np.arange(len(rows)))[:, None] + np.arange(k)
        ]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)


def _build_ball_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily cover ``points`` with balls of ``radius`` and return each ball's row indices, centre first."""
    squared_norms = (points**2).sum(1)
    balls, uncovered = [], np.ones(len(points), bool)
    for centre in range(len(points)):
        if uncovered[centre]:
            in_radius = (
                squared_norms[centre:]
                + squared_norms[centre]
                - 2 * (points[centre:] @ points[centre])
                <= radius**2
            )
            balls.append(centre + np.flatnonzero(in_radius & uncovered[centre:]))
            uncovered[balls[-1]] = False
    return balls
