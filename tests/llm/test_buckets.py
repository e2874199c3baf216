"""Tests that packed records are co-located by hash, regardless of the number of shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from ratewell.llm.buckets import (
    as_records,
    from_binary,
    match_in_buckets,
    sorted_order,
    to_binary,
)
from ratewell.llm.words import mix64
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("size", "shuffles"), [(0, 1), (2**30, 1), (2**34 + 1, 2), (2**40, 2)]
)
def test_records_with_same_hash_are_grouped_in_one_bucket(
    spark, capsys, size, shuffles
):
    record_dtype = np.dtype([("hash", "<i8"), ("key", "<i4")])

    def generate_records(batches):
        for batch in batches:
            keys = batch["id"].to_numpy() % 500
            yield as_records(
                record_dtype, mix64(keys.astype(np.uint64)).view(np.int64), keys
            )

    def count_keys(bucket):
        yield pa.record_batch(
            list(np.unique(bucket["key"], return_counts=True)), ["key", "count"]
        )

    counts_df = match_in_buckets(
        spark.range(3000),
        generate_records,
        record_dtype,
        size,
        count_keys,
        "key int, count long",
    )
    counts_df.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert sorted(collect_rows(counts_df)) == [(key, 6) for key in range(500)]


@pytest.mark.parametrize("size", [0, 100, 5000])
def test_sort_is_stable_and_uses_all_key_bits(size):
    rng = np.random.default_rng(size)
    extreme_keys = rng.choice([-(2**63), -5, 2**63 - 10], size) + rng.integers(
        10, size=size
    )
    columns = (
        extreme_keys,
        rng.integers(2, size=size).astype(bool),
        rng.integers(-3, 3, size, np.int32),
    )
    assert sorted_order(*columns).tolist() == np.lexsort(columns[::-1]).tolist()


def test_sliced_binary_column_round_trips():
    column = to_binary(np.arange(6), np.array([0, 2, 2, 5]))
    assert [array.tolist() for array in from_binary(column[1:3], np.int64)] == [
        [2, 3, 4],
        [0, 0, 3],
    ]
    assert [array.tolist() for array in from_binary(column[4:], np.int64)] == [[], [0]]
