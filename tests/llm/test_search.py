"""Top-k inner product search tests, checked against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewell.llm import queries, search
from ratewell.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from ratewell.llm.vector_cover import VectorCover
from tests.llm.support import (
    assert_matches_corpus_sql,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_search(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidate_rows
            if n != query_id
        ]
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k], 1)
        )


def generate_clustered_vectors(count, dimensions, spread, seed):
    rng = np.random.default_rng(seed)
    centers = rng.integers(-1000, 1000, (20, dimensions))
    return centers[rng.integers(0, 20, count)] + rng.integers(
        -spread, spread + 1, (count, dimensions)
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.best_inner_products(spark, sample_dir)
    assert_matches_corpus_sql(result, queries.BEST_INNER_PRODUCTS_SQL, sample_dir)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        np.arange(400), generate_clustered_vectors(400, 3, 30, 1), bucket_size=1
    )
    for node in np.flatnonzero(tree.radius):
        children = tree.children(np.array([node]))
        points = tree.points[tree.start[node] : tree.end[node]]
        centers = tree.points[tree.start[children]]
        assert (
            np.linalg.norm(points - points[0], axis=1).max()
            == tree.radius[node]
            > tree.radius[children].max()
        )
        distances = np.linalg.norm(centers[:, None] - centers, axis=2)[
            np.triu_indices(len(centers), 1)
        ]
        assert (
            tree.start[children[0]] == tree.start[node]
            and distances.min() > tree.radius[children].max()
        )


@pytest.mark.parametrize(
    ("dimensions", "spread", "bucket_size"),
    [(2, 300, 1), (8, 20, 16), (5, 0, 4), (32, 9, 128)],
)
def test_pruning_skips_most_pairs_and_returns_exact_top_k(
    dimensions, spread, bucket_size
):
    ids = np.arange(3000)
    vectors = generate_clustered_vectors(3000, dimensions, spread, 2)
    result = DualTreeSearch(
        CoverTree(ids[::10], vectors[::10], bucket_size),
        CoverTree(ids, vectors, bucket_size),
        4,
    )
    scores = np.where(
        result.queries.ids[:, None] == ids,
        -(10**18),
        result.queries.vectors @ vectors.T,
    )
    assert (result.ids == np.argsort(-scores, axis=1, kind="stable")[:, :4]).all()
    assert result.pairs_scored < scores.size / 3


@pytest.mark.parametrize(
    ("base", "spread"), [(0, 1), (10**9, 3)], ids=["many ties", "beyond doubles"]
)
def test_blockwise_search_matches_brute_force(spark, base, spread):
    rows = list(
        enumerate(
            (
                base + np.random.default_rng(3).integers(-spread, spread + 1, (400, 4))
            ).tolist()
        )
    )
    result = search.top_inner_products(
        create_df(spark, VECTORS_SCHEMA, rows[::2]),
        create_df(spark, VECTORS_SCHEMA, rows),
        5,
        block_rows=150,
    )
    assert sorted(collect_rows(result)) == list(reference_search(rows[::2], rows, 5))


def test_score_lower_bounds_prune_early_and_preserve_ties():
    ids = np.arange(2000)
    vectors = generate_clustered_vectors(2000, 4, 50, 5)
    trees = CoverTree(ids[::10], vectors[::10], 4), CoverTree(ids, vectors, 4)
    scores = np.where(ids[::10, None] == ids, NO_SCORE, vectors[::10] @ vectors.T)
    baseline = DualTreeSearch(*trees, 20)
    bounded = DualTreeSearch(*trees, 20, scores.max(1))
    assert (
        bounded.scores
        == np.where(
            baseline.scores == baseline.scores[:, :1], baseline.scores, NO_SCORE
        )
    ).all()
    assert (
        bounded.ids[:, 0] == baseline.ids[:, 0]
    ).all() and bounded.pairs_scored < baseline.pairs_scored / 2


def test_query_routing_prunes_candidates_without_losing_matches(spark):
    rows = list(enumerate(generate_clustered_vectors(2000, 16, 40, 6).tolist()))
    df = create_df(spark, VECTORS_SCHEMA, rows)
    expected = list(reference_search(rows[::20], rows, 3))
    assert (
        sorted(
            collect_rows(
                search.top_inner_products(
                    df.filter("vec_id % 20 = 0"), df, 3, block_rows=50
                )
            )
        )
        == expected
    )

    cover = VectorCover(df, block_rows=50)
    query_bounds = [
        (rows[query_id][1], score) for query_id, rank, _, score in expected if rank == 3
    ]
    query_df = create_df(spark, "vector array<long>, floor long", query_bounds)
    probes = query_df.select(
        F.explode(cover.within_reach(query_df.vector, query_df.floor)).alias("ball")
    )
    assert probes.join(cover.rows, "ball").count() < len(query_bounds) * len(rows) / 10


def test_cluster_of_identical_vectors_is_split_into_blocks(spark):
    rows = [
        (n, vector if n % 3 else [900] * 4)
        for n, vector in enumerate(generate_clustered_vectors(600, 4, 9, 7).tolist())
    ]
    df = create_df(spark, VECTORS_SCHEMA, rows)
    assert (
        max(
            size
            for *_, size in collect_rows(
                VectorCover(df, 40).rows.groupBy("ball", "block").count()
            )
        )
        < 60
    )
    result = search.top_inner_products(
        df.filter("vec_id % 2 = 0"), df, 5, block_rows=40
    )
    assert sorted(collect_rows(result)) == list(reference_search(rows[::2], rows, 5))


@pytest.mark.parametrize("block_rows", [1, 4096])
def test_handles_edge_case_rows(spark, block_rows):
    valid_rows = [(1, [2, 1]), (2, [3]), (3, []), (4, [-1] * 50_000)]
    invalid_rows = [
        (1, [2, 1]),
        (2, [1, 9]),
        (None, [1]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
    ]
    df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    )
    result = search.top_inner_products(df, df, 5, block_rows)
    assert sorted(collect_rows(result)) == list(
        reference_search(valid_rows, valid_rows, 5)
    )


def test_quantize_rounds_down_and_nulls_invalid_values(spark):
    df = create_df(
        spark,
        "embedding array<float>",
        [([0.5, -0.001, None, float("nan"), float("-inf"), 1e30],), (None,)],
    )
    assert collect_rows(df.select(search.quantize(F.col("embedding"), 256))) == [
        ([128, -1, *[None] * 4],),
        (None,),
    ]


def test_handles_empty_tables(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    one_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1])])
    assert [
        collect_rows(search.top_inner_products(*pair, 5))
        for pair in (
            (empty_df, one_row_df),
            (one_row_df, empty_df),
            (one_row_df, one_row_df),
        )
    ] == [[]] * 3
