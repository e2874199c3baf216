"""Sharding tests: exact shard sizes, the communication matrix distribution, and shuffle uniformity."""

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratewell.llm import queries, sharding
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_rows_preserved,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_rows


def assert_contiguous_shard_positions(positions, num_shards):
    assert sorted(positions) == sorted(
        (i % num_shards, i // num_shards) for i in range(len(positions))
    )


def test_query_assigns_every_document_to_a_shard(spark, sample_dir):
    result = queries.shard_assignment(spark, sample_dir)
    assert_contiguous_shard_positions(collect_rows(result["shard", "slot"]), 24)
    texts = collect_rows(
        queries.read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"]
    )
    assert sorted(collect_rows(result["doc_id", "size"])) == sorted(
        (n, len(text.encode()) + 8) for n, text in texts
    )


def test_size_and_checksum_are_computed_after_sharding(spark, tmp_path, monkeypatch):
    def shard_and_truncate(docs, shards):
        # Truncate the text to simulate data corruption.
        return sharding.shuffle_into_shards(docs, shards).withColumn(
            "text", F.substring("text", 1, 5)
        )

    monkeypatch.setattr(queries, "shuffle_into_shards", shard_and_truncate)
    documents(spark, ["whole text", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.shard_assignment(spark, str(tmp_path))[
        "doc_id", "size", "text_crc32"
    ]
    assert sorted(collect_rows(result)) == [(0, 13, zlib.crc32(b"whole")), (1, 8, None)]


def test_matrix_preserves_marginals_and_follows_hypergeometric_distribution(spark):
    num_partitions = 2048
    size = 20
    shard_sizes = [20_000, 0, 8_960, 12_000]
    sizes_df = spark.range(num_partitions).selectExpr("id AS part", f"{size}L AS count")
    matrix = np.array(
        [
            counts
            for _, counts in collect_rows(
                sharding.communication_matrix(sizes_df, 11, shard_sizes, 5)
            )
        ]
    )
    assert (matrix.sum(1) == size).all() and matrix.sum(0).tolist() == shard_sizes
    for shard_size, column in zip(shard_sizes, matrix.T):
        for k, observed in enumerate(np.bincount(column, minlength=size + 1)):
            probability = (
                math.comb(shard_size, k)
                * math.comb(num_partitions * size - shard_size, size - k)
                / math.comb(num_partitions * size, size)
            )
            assert (
                abs(observed - num_partitions * probability)
                <= 4 * math.sqrt(num_partitions * probability) + 1
            )


def test_large_counts_have_expected_standard_deviation(spark):
    sizes_df = spark.range(2).selectExpr("id AS part", "20000000L AS count")
    counts = np.array(
        dict(
            collect_rows(sharding.communication_matrix(sizes_df, 1, [100_000] * 400, 1))
        )[0]
    )
    assert counts.sum() == 20_000_000 and counts.std() == pytest.approx(
        math.sqrt(100_000 / 4), rel=0.15
    )


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    docs = spark.range(6000).toDF("doc_id")
    baseline, repartitioned, reseeded = (
        sorted(collect_rows(sharding.shuffle_into_shards(df, 6, seed=seed)))
        for df, seed in ((docs, 0), (docs.repartition(3), 0), (docs, 1))
    )
    assert baseline == repartitioned
    crosstabs = [
        Counter((doc_id // 1000, shard) for doc_id, shard, _ in baseline),
        Counter((doc_id // 1000, slot * 6 // 1000) for doc_id, _, slot in baseline),
        Counter((left[1], right[1]) for left, right in zip(baseline, reseeded)),
    ]
    # A chi-square statistic with 25 degrees of freedom falls within these bounds about 99.9% of the time.
    assert all(
        8 < sum((n - 6000 / 36) ** 2 / (6000 / 36) for n in crosstab.values()) < 55
        for crosstab in crosstabs
    )


def test_hot_key_does_not_cause_partition_skew(spark, monkeypatch):
    original_communication_matrix = sharding.communication_matrix
    partition_sizes = []

    def communication_matrix_spy(sizes_df, *args):
        partition_sizes.extend(count for _, count in collect_rows(sizes_df))
        return original_communication_matrix(sizes_df, *args)

    monkeypatch.setattr(sharding, "communication_matrix", communication_matrix_spy)
    docs = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS doc_id"
    )
    baseline, repartitioned = (
        collect_rows(sharding.shuffle_into_shards(df, 7))
        for df in (docs, docs.repartition(3))
    )
    assert_contiguous_shard_positions([(shard, slot) for _, shard, slot in baseline], 7)
    assert Counter(baseline) == Counter(repartitioned) and max(
        partition_sizes
    ) < 2 * np.mean(partition_sizes)


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_handles_edge_case_rows(spark, shards):
    rows = (
        [(None, None, None, None)] * 3
        + [(1, "", None, None)] * 5
        + [(-(2**63), "x" * 10**6, "en", "web")]
    )
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    result = sharding.shuffle_into_shards(docs, shards)
    assert_rows_preserved(result, docs, "shard", "slot")
    assert_contiguous_shard_positions(collect_rows(result["shard", "slot"]), shards)


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_and_single_row_input(spark, count):
    assert (
        collect_rows(
            sharding.shuffle_into_shards(documents(spark, [""] * count), 3)[
                "shard", "slot"
            ]
        )
        == [(0, 0)] * count
    )


def test_written_shards_are_in_slot_order(spark, path):
    sharding.write_shards(
        sharding.shuffle_into_shards(spark.range(50).toDF("doc_id"), 2),
        path,
        rows_per_file=10,
    )
    files = sorted(Path(path, "shard=1").glob("piece=*/*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert slots == [[*range(10)], [*range(10, 20)], [*range(20, 25)]]
