"""Top level of a cover tree over a vector table: a bounded number of balls whose rows stay distributed in Spark."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.llm.cover_tree import TOLERANCE
from ratewell.llm.frames import materialize

# Limits the number of broadcast centres and the size of the sample they are selected from.
MAX_BALLS = 1024
_SAMPLES_PER_BALL = 8


class VectorCover:
    """Partitions vectors into balls. ``data`` must have a unique ``vec_id`` and a ``vector`` without nulls.

    ``rows`` is the input plus ``ball``, the index of the nearest centre, and ``block``, a zero-based index within that
    ball. Blocks hold about ``block_rows`` rows and are assigned by ID hash, so identical vectors do not cause skew.
    Centres are selected from a sample, which only affects pruning efficiency: radii are computed over all rows.
    """

    def __init__(self, data: DataFrame, block_rows: int):
        data = materialize(data)
        n_balls = min(MAX_BALLS, math.ceil(data.count() / block_rows))
        sample = (
            data.orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(n_balls * _SAMPLES_PER_BALL)
            .toArrow()
        )
        centres = (
            _farthest_first_traversal(
                to_padded_matrix(sample["vector"]).astype(float), n_balls
            )
            if n_balls
            else np.zeros((1, 0))
        )
        self._centres = data.sparkSession.sparkContext.broadcast(centres)

        assigned = materialize(
            data.withColumn("home", self._nearest(F.col("vector"))).select(
                *data.columns, "home.*"
            )
        )
        self._radii = np.zeros(len(centres))
        self._blocks = [0] * len(centres)
        for ball, radius, size in (
            assigned.groupBy("ball").agg(F.max("distance"), F.count("*")).collect()
        ):
            self._radii[ball], self._blocks[ball] = radius, math.ceil(size / block_rows)
        block = F.pmod(F.xxhash64("vec_id"), self.blocks(F.col("ball"))).cast("int")
        self.rows = assigned.drop("distance").withColumn("block", block)

    def blocks(self, ball: Column) -> Column:
        """Return the number of blocks in a ball."""
        return F.get(F.lit(self._blocks), ball)

    def most_promising(self, query: Column) -> Column:
        """Return the ball whose centre has the largest inner product with the ``query`` vector."""
        centres_bc = self._centres

        @F.arrow_udf("int")
        def find_best_ball(queries: pa.Array) -> pa.Array:
            points, centres = _to_aligned_matrices(queries, centres_bc.value)
            return pa.array((points @ centres.T).argmax(1), pa.int32())

        return find_best_ball(query)

    def within_reach(self, query: Column, threshold: Column) -> Column:
        """Return the balls that may contain a vector whose inner product with ``query`` is at least ``threshold``."""
        centres_bc, radii = self._centres, self._radii

        @F.arrow_udf("array<int>")
        def find_candidate_balls(queries: pa.Array, thresholds: pa.Array) -> pa.Array:
            points, centres = _to_aligned_matrices(queries, centres_bc.value)
            padded_radii = radii + TOLERANCE * (radii + np.linalg.norm(centres, axis=1))
            upper_bounds = points @ centres.T + np.outer(
                np.linalg.norm(points, axis=1), padded_radii
            )
            rows, balls = np.nonzero(upper_bounds >= thresholds.to_numpy()[:, None])
            return pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(points) + 1)),
                balls.astype(np.int32),
            )

        return find_candidate_balls(query, threshold)

    def _nearest(self, vector: Column) -> Column:
        centres_bc = self._centres

        @F.arrow_udf("ball int, distance double")
        def find_nearest_centre(vectors: pa.Array) -> pa.Array:
            points, centres = _to_aligned_matrices(vectors, centres_bc.value)
            balls = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
            distances = np.linalg.norm(points - centres[balls], axis=1)
            return pa.StructArray.from_arrays(
                [balls.astype(np.int32), distances], ["ball", "distance"]
            )

        return find_nearest_centre(vector)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack integer vectors as rows, zero-padded to the longest vector or ``min_width``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _to_aligned_matrices(
    vectors: pa.Array, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``vectors`` and ``centres`` as float matrices zero-padded to the same width."""
    points = to_padded_matrix(vectors, centres.shape[1]).astype(float)
    return points, np.pad(centres, [(0, 0), (0, points.shape[1] - centres.shape[1])])


def _farthest_first_traversal(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Select up to ``max_centres`` distinct points, each the farthest from those already selected.

    As in a cover tree level, the centres are at least as far apart as any point is from its nearest centre.
    """
    selected = []
    distances = np.full(len(points), np.inf)
    while len(selected) < max_centres and distances.any():
        selected.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(points - points[selected[-1]], axis=1)
        )
    return points[selected]
