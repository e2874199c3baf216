"""Exact top-k inner-product search with dual cover trees. Spark traverses the top level and tasks handle the rest.

1. Cover the data with balls, and split each ball into blocks.
2. Probe one block of each query's most promising ball. The k-th score there is a lower bound (``floor``) on the
   query's final k-th score.
3. Route each query to the remaining blocks of the balls whose radius allows that bound; no other pair is shuffled.

For each group of queries and data block, a task builds a cover tree on each side and runs a dual-tree traversal.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewell.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from ratewell.llm.frames import materialize
from ratewell.llm.vector_cover import VectorCover, to_padded_matrix

_BUCKET_SIZE = 128
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if it is null, non-finite or overflows bigint."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. Scores are exact,
    ties go to the smaller id, and a query never matches its own id. With fewer than ``k`` candidates, all are returned.

    A row is dropped if its id or vector is null, the vector contains a null, or its squared norm overflows a bigint.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.

    A task holds about ``block_rows`` queries and as many candidates, regardless of how many vectors are identical.
    An empty input returns no rows.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k is at least 1, and a block holds at least one row.")
    cover = VectorCover(_filter_valid_vectors(data), block_rows)
    vector = F.col("vector")
    lower_bound = F.col("floor")
    query_df = materialize(
        _filter_valid_vectors(queries).withColumn(
            "favourite", cover.most_promising(vector)
        )
    )
    probes = query_df.selectExpr(
        "*", "favourite AS ball", "array(0) AS blocks"
    ).withColumn("floor", F.lit(NO_SCORE))
    matches = materialize(
        _search_blocks(probes, cover.rows.filter("block = 0"), k, block_rows)
    )

    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    bounds = matches.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score)
    query_df = query_df.join(bounds, "vec_id", "left").withColumn(
        "floor", F.coalesce(lower_bound, F.lit(NO_SCORE))
    )
    first_block = (F.col("ball") == F.col("favourite")).cast("int")
    last_block = cover.blocks(F.col("ball")) - 1
    remaining_probes = (
        materialize(
            query_df.withColumn("balls", cover.within_reach(vector, lower_bound))
        )
        .withColumn("ball", F.explode("balls"))
        .filter(first_block <= last_block)
        .withColumn("blocks", F.sequence(first_block, last_block))
    )
    matches = matches.union(_search_blocks(remaining_probes, cover.rows, k, block_rows))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter(
            f"vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) < {2.0**63}"
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _search_blocks(
    probes: DataFrame, data: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Search each probe's ``blocks`` of its ``ball`` for the top ``k`` matches per block that score at least ``floor``.

    The queries probing a ball are hash-partitioned into groups (``strip``) of about ``block_rows``, and each group is
    searched against each block in a single task.
    """

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
            )
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
        result = DualTreeSearch(
            _build_tree(queries, dim),
            _build_tree(candidates, dim),
            k,
            queries["floor"].to_numpy(),
        )
        has_score = result.scores != NO_SCORE
        query_ids = np.repeat(result.queries.ids, has_score.sum(1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": result.ids[has_score],
                "score": result.scores[has_score],
            }
        )

    # Safe to broadcast: there is one row per ball, and the cover limits the number of balls.
    strip_counts = F.broadcast(
        probes.groupBy("ball").agg(F.ceil(F.count("*") / block_rows).alias("strips"))
    )
    query_df = probes.join(strip_counts, "ball").selectExpr(
        "ball",
        "explode(blocks) AS block",
        "pmod(xxhash64(vec_id), strips) AS strip",
        "vec_id",
        "vector",
        "floor",
    )
    candidate_df = data.join(strip_counts, "ball").selectExpr(
        "ball", "block", "explode(sequence(0, strips - 1)) AS strip", "vec_id", "vector"
    )
    tile_key = ["ball", "block", "strip"]
    return (
        query_df.groupBy(tile_key)
        .cogroup(candidate_df.groupBy(tile_key))
        .applyInArrow(search_tile, _RESULT_SCHEMA)
    )


def _build_tree(table: pa.Table, dim: int) -> CoverTree:
    return CoverTree(
        table["vec_id"].to_numpy(), to_padded_matrix(table["vector"], dim), _BUCKET_SIZE
    )
