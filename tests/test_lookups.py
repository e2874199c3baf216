"""Tests for partition pruning and predicate pushdown in time-range and request ID lookups."""

import re
from datetime import timedelta

import pytest

from ratewell.jobs import loading, lookups
from ratewell.operators import lookup
from ratewell.session import session_options
from ratewell.sources.rate_store import RESPONSES, register_views
from tests.support import at, request, response, collect_rows, table


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Load two batches, each with a request and a rate for each of five days and for a null timestamp."""
    path = str(tmp_path_factory.mktemp("lookups"))
    for batch in (0, 1):
        timestamps = {
            10 * day + batch: at(days=day, hours=12 * batch) for day in range(5)
        } | {90 + batch: None}
        requests_df = table(
            spark, "requests", [request(n, ts) for n, ts in timestamps.items()]
        )
        responses_df = table(
            spark,
            "responses",
            [response(n, n + 10, "EUR", "1", ts) for n, ts in timestamps.items()],
        )
        loaded_store = loading.load_history(spark, path, requests_df, responses_df)
    return loaded_store


def get_scan_metric(df, metric_name):
    """Run the query and return a scan metric. The plan must have a single scan and no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric_name)
        .value()
    )


def test_time_range_lookup_prunes_partitions(store):
    day_df = lookups.read_time_range(store, at(days=1), at(days=2))
    assert sorted(row[1] for row in collect_rows(day_df)) == [10, 10, 11, 11]
    assert {
        re.search("period=([^/]*)", file_path)[1] for file_path in day_df.inputFiles()
    } == {"2024-01-02"}
    offset = timedelta(microseconds=1)
    assert {
        row[1]
        for row in collect_rows(
            lookups.read_time_range(store, at(days=1) + offset, at(days=2) + offset)
        )
    } == {11, 20}
    assert collect_rows(lookups.read_time_range(store, at(), at())) == []


def test_sql_day_filter_prunes_partitions(spark, store):
    register_views(store)
    day_df = spark.sql("SELECT id FROM responses WHERE day = '2024-01-02'")
    assert get_scan_metric(day_df, "numFiles") == 2 and sorted(
        collect_rows(day_df)
    ) == [(10,), (11,)]
    assert sorted(
        collect_rows(spark.sql("SELECT id FROM requests WHERE day IS NULL"))
    ) == [(90,), (91,)]
    assert (
        spark.table("responses").count() == 12 and spark.table("seen_offers").isEmpty()
    )


@pytest.mark.parametrize("max_pushed_ids", [1000, 1], ids=["pushed", "joined"])
def test_id_lookup_returns_requests_with_rates(
    spark, store, monkeypatch, max_pushed_ids
):
    monkeypatch.setattr(lookup, "MAX_PUSHED_IDS", max_pushed_ids)
    ids_df = table(
        spark, "request_deletes", [(n, None) for n in (0, 20, 20, 100, None, -(2**63))]
    )
    result_df = lookups.lookup_requests_with_rates(store, ids_df)[
        "request_id", "response_id", "found"
    ]
    assert sorted(collect_rows(result_df)) == [
        (-(2**63), None, False),
        (0, None, True),
        (20, 10, True),
        (100, 90, False),
    ]


def test_sparse_id_lookup_skips_most_rows_in_large_table(spark, path):
    rates_df = spark.range(400_000).selectExpr(
        "id",
        "id DIV 4 AS request_id",
        "string(id % 4) AS currency_code",
        "1 AS rate",
        "'2024-01-01' AS timestamp",
    )
    with session_options(spark, {"parquet.page.row.count.limit": "500"}):
        large_store = loading.load_history(spark, path, responses=rates_df)
    result_df = lookup.filter_by_ids(
        large_store.read(RESPONSES), "request_id", spark.range(0, 100_000, 4000)
    )
    assert (
        get_scan_metric(result_df, "numOutputRows") < 20_000
        and result_df.count() == 100
    )
