"""Test that sliced sequences match standard window functions and distribute skewed keys evenly."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratewell.operators.graph import connected_components
from ratewell.operators.sequence import (
    SlicedSequence,
    nearest,
    running_max,
    running_sum,
)
from ratewell.operators.slicing import MIN_SLICE_ROWS, SLICE, with_slice_number
from ratewell.session import session_options
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    random_rows = [
        (
            rng.choice("aaab"),
            rng.choice([50, 50, rng.randrange(-20, 100)]),
            n,
            rng.choice([None, 1, 2, 3]),
        )
        for n in range(600)
    ]
    return spark.createDataFrame(
        [*random_rows, ("lone", 0, -1, 1)],
        "key string, time bigint, id bigint, value bigint",
    )


@pytest.fixture(params=["3", "100000"], ids=["many slices", "one slice"])
def slicing(spark, request):
    with session_options(spark, {MIN_SLICE_ROWS: request.param}):
        yield


def test_previous_and_next_match_lag_and_lead(rows, slicing):
    sequence = SlicedSequence.of(rows, ["time", "id"], ["key"])
    window = Window.partitionBy("key").orderBy("time", "id")
    row = F.struct("time", "id", "value")
    assert_same_rows(
        collect_rows(sequence.with_previous("value")),
        collect_rows(rows.select("*", F.lag(row).over(window))),
    )
    assert_same_rows(
        collect_rows(sequence.with_next("value")),
        collect_rows(rows.select("*", F.lead(row).over(window))),
    )


def test_nearest_fills_values_across_all_null_slices(rows, slicing):
    sparse_value = F.when(F.col("id") % 150 == 0, F.struct("time", "id"))
    sequence = SlicedSequence.of(rows, ["time", "id"])
    filled_df = sequence.with_running(
        before=nearest(sparse_value), after=nearest(sparse_value, backward=True)
    )
    forward_fill = F.max(sparse_value).over(Window.orderBy("time", "id"))
    backward_fill = F.min(sparse_value).over(
        Window.orderBy(F.desc("time"), F.desc("id"))
    )
    assert_same_rows(
        collect_rows(filled_df),
        collect_rows(rows.select("*", forward_fill, backward_fill)),
    )


def test_tied_rows_get_equal_running_aggregates(rows, slicing):
    value = F.col("value")
    key_window = Window.partitionBy("key")
    result_df = SlicedSequence.of(rows, ["time"], ["key"], tie_break="id").with_running(
        so_far=running_sum(value),
        to_come=running_sum(value, backward=True),
        top=running_max(F.col("id")),
    )
    forward = key_window.orderBy("time")
    backward = key_window.orderBy(F.desc("time"))
    expected_df = rows.select(
        "*",
        F.sum(value).over(forward),
        F.sum(value).over(backward),
        F.max("id").over(forward),
    )
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))


@pytest.mark.parametrize(
    "arguments",
    [{"order": ["time", "id"]}, {"order": ["time"], "tie_break": "id"}],
    ids=str,
)
def test_skewed_key_and_timestamp_are_split_across_slices(spark, arguments):
    skewed_df = spark.range(40_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 7) AS key", "if(id % 2 = 0, 500, id) AS time"
    )
    slice_sizes_df = (
        SlicedSequence.of(skewed_df, keys=["key"], **arguments)
        .rows.groupBy(SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 40_000 / 12


@pytest.mark.parametrize("cut_count", [0, 1, 2, 7, 8, 5000])
def test_slice_number_counts_boundaries_at_or_below_value(spark, cut_count):
    boundaries = [(3 * n,) for n in range(cut_count)]
    sliced_df = with_slice_number(
        spark.range(-2, 3 * cut_count + 2), boundaries, [("id", "bigint")]
    )
    assert all(
        slice_number == min(max(n // 3 + 1, 0), cut_count)
        for n, slice_number in collect_rows(sliced_df)
    )


def test_sequence_scales_to_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr("ratewell.operators.slicing._SLICES_PER_PARTITION", 1000)
    sequence = SlicedSequence.of(
        spark.range(30_000).selectExpr("id div 7 AS time", "id"), ["time", "id"]
    )
    assert sequence.rows.select(SLICE).distinct().count() > 4096
    assert sequence.with_previous().filter("previous.id = id - 1").count() == 29_999


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(6).sample(range(1000), 300)
    chains = nodes[:200], nodes[200:298], nodes[298:]
    edges_df = spark.createDataFrame(
        [pair for chain in chains for pair in zip(chain, chain[1:])], "a int, b int"
    )
    assert dict(collect_rows(connected_components(edges_df))) == {
        node: min(chain) for chain in chains for node in chain
    }
