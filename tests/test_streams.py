"""Test that each stream matches its batch result despite out-of-order rows and restarts."""

import random
import shutil
import time
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratewell import schemas
from ratewell.cli import main
from ratewell.jobs import ingest, loading, maintenance
from ratewell.plans import streams as plans
from ratewell.plans.ingestion import INGEST_SQL
from ratewell.sources.rate_store import INGESTED_POLLS, REJECTED_SNAPSHOTS, REQUESTS
from ratewell.sources.store import Store
from ratewell.sources.tables import read_history, read_table
from ratewell.streaming import collection, delivery, errors, rates, service
from ratewell.streaming.replay import replay_as_stream
from ratewell.streaming.runner import apply_batch_once
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    poll,
    make_rates_body,
    request,
    response,
    collect_rows,
    stopping_at,
    read_stored_rows,
    table,
)


class LandingZone:
    """File stream source directories that receive input tables in shuffled batches."""

    def __init__(
        self, spark, base_dir: Path, data_dir: str | None = None, parts: int = 3
    ):
        self._spark = spark
        self._folder = base_dir
        self._data_dir = data_dir
        self._parts = parts

    def stream(self, table_name: str):
        (self._folder / table_name).mkdir(parents=True, exist_ok=True)
        return self._spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
            str(self._folder / table_name)
        )

    def land_part(self, part_index: int) -> None:
        for table_dir in self._folder.iterdir():
            source_table = pq.read_table(f"{self._data_dir}/{table_dir.name}.parquet")
            indices = random.Random(table_dir.name).sample(
                range(len(source_table)), len(source_table)
            )
            pq.write_table(
                source_table.take(indices[part_index :: self._parts]),
                table_dir / f"{part_index}.parquet",
            )

    def land(self, table_name: str, *rows: tuple) -> None:
        table(self._spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            str(self._folder / table_name)
        )


@pytest.fixture
def landing(spark, tmp_path, awkward_dir):
    return LandingZone(spark, tmp_path / "landing", awkward_dir)


@pytest.fixture
def run_with_mishaps(spark, path, landing):
    """Run a stream over three batches. The second fails before publishing, is retried, and is then replayed."""

    def run(start: Callable, *inputs) -> Store:
        landing.land_part(0)
        start(*inputs, path, interval=None).awaitTermination()
        landing.land_part(1)
        with stopping_at("publish", 2):
            start(*inputs, path, interval=None).awaitTermination()
        start(*inputs, path, interval=None).awaitTermination()
        # Simulate a crash right after publishing by copying the store without that batch's checkpoint commit.
        recovery_path = shutil.copytree(
            path,
            f"{path}-copy",
            ignore=lambda directory, _: (
                ["1", ".1.crc"] if directory.endswith("commits") else []
            ),
        )
        landing.land_part(2)
        start(*inputs, recovery_path, interval=None).awaitTermination()
        return Store(spark, recovery_path)

    return run


def test_ingest(spark, run_with_mishaps, landing, awkward_dir):
    store = run_with_mishaps(collection.start_ingest, landing.stream("polls"))
    df = ingest.read_ingested_rows(store)
    assert_matches_sql(
        df.drop("request_id"),
        f"SELECT * EXCLUDE (request_id) FROM ({INGEST_SQL})",
        awkward_dir,
    )
    requests = sorted(
        collect_rows(df.select("request_id", "poll_id", "status").distinct())
    )
    assert [row[0] for row in requests] == sorted(
        row[0] for row in collect_rows(store.read(REQUESTS))
    )
    assert all(
        a[1] == b[1] and a[2] == "pending" and a[0] < b[0]
        for a, b in zip(requests[::2], requests[1::2])
    )
    assert set(read_stored_rows(spark, store.path, REJECTED_SNAPSHOTS)[0].values()) == {
        1
    }


def test_latest_rates(run_with_mishaps, landing, awkward_dir):
    store = run_with_mishaps(collection.start_latest_rates, landing.stream("polls"))
    assert_matches_sql(
        store.read(collection.LATEST_RATES), plans.STREAM_LATEST_RATES_SQL, awkward_dir
    )


def test_status_counts(run_with_mishaps, landing, awkward_dir):
    store = run_with_mishaps(collection.start_status_counts, landing.stream("requests"))
    assert_matches_sql(
        store.read(collection.STATUS_COUNTS),
        plans.STREAM_STATUS_COUNTS_SQL,
        awkward_dir,
    )


def test_error_rate_alerts(run_with_mishaps, landing, awkward_dir):
    store = run_with_mishaps(errors.start_error_rate_alerts, landing.stream("requests"))
    assert_matches_sql(
        store.read(errors.ERROR_RATES), plans.STREAM_ERROR_RATE_ALERTS_SQL, awkward_dir
    )


def test_error_bursts(run_with_mishaps, landing, awkward_dir):
    store = run_with_mishaps(errors.start_error_bursts, landing.stream("requests"))
    assert_matches_sql(
        store.read(errors.ERROR_BURSTS), plans.STREAM_ERROR_BURSTS_SQL, awkward_dir
    )


def test_rate_delivery(run_with_mishaps, landing, awkward_dir):
    store = run_with_mishaps(
        delivery.start_rate_delivery,
        landing.stream("requests"),
        landing.stream("responses"),
    )
    assert_matches_sql(
        delivery.read_deliveries(store), plans.STREAM_RATE_DELIVERY_SQL, awkward_dir
    )


def test_daily_trends(spark, run_with_mishaps, landing, awkward_dir):
    requests = read_table(spark, awkward_dir, "requests")
    store = run_with_mishaps(
        rates.start_daily_trends, requests, landing.stream("responses")
    )
    assert_matches_sql(
        rates.read_daily_trends(store), plans.STREAM_DAILY_RATE_TRENDS_SQL, awkward_dir
    )


def test_rate_jumps(spark, run_with_mishaps, landing, awkward_dir):
    requests = read_table(spark, awkward_dir, "requests")
    store = run_with_mishaps(
        rates.start_rate_jumps, requests, landing.stream("responses")
    )
    assert_matches_sql(
        rates.read_jumps(store), plans.STREAM_RATE_JUMPS_SQL, awkward_dir
    )


def test_late_quote_replaces_jump_in_later_partition(spark, path, landing):
    inputs = table(spark, "requests", [request(1, at())]), landing.stream("responses")

    def process_and_get_jump_ids(*quotes):
        landing.land(
            "responses",
            *[response(n, 1, "EUR", rate, timestamp) for n, rate, timestamp in quotes],
        )
        rates.start_rate_jumps(*inputs, path, interval=None).awaitTermination()
        return sorted(
            row[0] for row in collect_rows(rates.read_jumps(Store(spark, path)))
        )

    assert process_and_get_jump_ids(
        (1, "1", at()), (2, "2", at(days=60)), (3, "3", at(1, days=60))
    ) == [2, 3]
    assert process_and_get_jump_ids((4, "2", at(days=20))) == [3, 4]


def get_rewritten_partitions(before: Store, after: Store) -> set[tuple[str, str]]:
    """Return the (table, period) pairs whose directories differ between two store versions."""
    changed_paths = set(before.current_paths()) ^ set(after.current_paths())
    return {
        (path.removeprefix(after.path).split("/")[1], path.partition("period=")[2])
        for path in changed_paths
    }


def test_new_quote_and_compaction_rewrite_only_affected_partitions(
    spark, path, landing
):
    inputs = table(spark, "requests", [request(1, at())]), landing.stream("responses")
    versions = []
    for days in (range(0, 70, 7), [28.5]):
        landing.land(
            "responses",
            *[
                response(int(2 * day), 1, "EUR", str(1 + day), at(days=day))
                for day in days
            ],
        )
        rates.start_rate_jumps(*inputs, path, interval=None).awaitTermination()
        versions.append(Store(spark, path))
    assert get_rewritten_partitions(*versions) == {
        *[
            (table_name, "2024-01-29")
            for table_name in ("seen_quotes", "hour_edges", "jumps")
        ],
        ("jumps", "2024-02-05"),
    }
    main(["compact", path])
    assert get_rewritten_partitions(versions[1], Store(spark, path)) == {
        ("seen_quotes", "2024-01-29")
    }


def test_new_rate_updates_only_affected_delivery_partitions_and_is_compacted(
    spark, path, landing
):
    inputs = (landing.stream("requests"), landing.stream("responses"))
    days = range(0, 70, 7)
    landing.land(
        "requests",
        *[
            request(day + id_offset, at(days=day))
            for day in days
            for id_offset in (0, 1)
        ],
    )
    versions = []
    for request_ids in (days, [29]):
        landing.land(
            "responses",
            *[response(n, n, "EUR", "1", at(1, days=n // 7 * 7)) for n in request_ids],
        )
        delivery.start_rate_delivery(
            *inputs, path, deadline=timedelta(minutes=1), interval=None
        ).awaitTermination()
        versions.append(Store(spark, path))
    assert get_rewritten_partitions(*versions) == {
        ("deliveries", "2024-01-29"),
        ("undelivered", "2024-01-29"),
    }
    main(["compact", path])
    assert len(Store(spark, path).paths(delivery.DELIVERIES)) == len(days)


def test_late_error_merges_bursts_across_month_boundary(spark, path, landing):
    requests = landing.stream("requests")

    def process_and_get_bursts(*minutes):
        landing.land(
            "requests", *[request(minute, at(minute), "error") for minute in minutes]
        )
        errors.start_error_bursts(requests, path, interval=None).awaitTermination()
        return sorted(
            row[1:]
            for row in collect_rows(Store(spark, path).read(errors.ERROR_BURSTS))
        )

    assert process_and_get_bursts(-14, 16) == [
        (at(-14), at(-14), 1),
        (at(16), at(16), 1),
    ]
    assert process_and_get_bursts(1) == [(at(-14), at(16), 3)]


def assert_same_statistics(service_store, batch_store):
    expected_df = ingest.store_statistics(batch_store).drop(
        "request_rows", "response_rows"
    )
    assert_same_rows(
        collect_rows(service.read_statistics(service_store)), collect_rows(expected_df)
    )


def test_service_statistics_match_batch_statistics(
    spark, path, run_with_mishaps, landing, awkward_dir
):
    requests, responses = read_history(spark, awkward_dir)
    for store_path in (path, f"{path}-batch"):
        loading.load_history(
            spark,
            store_path,
            requests.filter("id < 150"),
            responses.filter("request_id < 150"),
        )
    polls = landing.stream("polls")
    store = run_with_mishaps(service.start_service, polls)
    batch_store = ingest.ingest(
        read_table(spark, awkward_dir, "polls"), f"{path}-batch"
    )
    assert_same_statistics(store, batch_store)

    recent_poll_ids = store.read(service.RECENT_RATES).select("poll_id")
    for target in (store, batch_store):
        maintenance.cascade_delete(
            target.read(INGESTED_POLLS).join(recent_poll_ids, "poll_id"), target.path
        )
    landing.land("polls", *read_table(spark, awkward_dir, "polls").take(1))
    service.start_service(polls, store.path, interval=None).awaitTermination()
    assert_same_statistics(Store(spark, store.path), Store(spark, batch_store.path))
    assert collect_rows(
        service.read_statistics(Store(spark, store.path))
    ) != collect_rows(service.read_statistics(store))


@pytest.mark.parametrize("direction", [1, -1])
def test_service_statistics_break_ties_by_poll_id(spark, path, landing, direction):
    polls = landing.stream("polls")
    failed_polls = [poll(n, requested_at=at(), http_status=500) for n in range(3, 52)]
    low_id_poll, high_id_poll = (
        poll(n, requested_at=at(), body=make_rates_body(EUR=n)) for n in (1, 2)
    )
    for batch in [[low_id_poll], [high_id_poll, *failed_polls]][::direction]:
        landing.land("polls", *batch)
        service.start_service(polls, path, interval=None).awaitTermination()
    assert collect_rows(service.read_statistics(Store(spark, path))) == [
        ("EUR", 2, at(), 1, 49)
    ]


def test_processing_time_trigger_runs_first_batch_immediately(spark, path, landing):
    requests = landing.stream("requests")
    landing.land("requests", request(1, at()))
    query = collection.start_status_counts(requests, path, interval=timedelta(days=1))
    deadline = time.monotonic() + 120
    while query.isActive and query.lastProgress is None and time.monotonic() < deadline:
        time.sleep(0.1)
    assert query.isActive
    query.stop()
    assert collect_rows(Store(spark, path).read(collection.STATUS_COUNTS)) == [(1, 0)]


def test_rejects_stale_checkpoint(spark, path):
    apply_batch_once(spark.range(1), 5, lambda store, batch_df: None, path, "any")
    with pytest.raises(RuntimeError, match="behind the store"):
        apply_batch_once(spark.range(1), 0, lambda store, batch_df: None, path, "any")


def test_replay_delivers_each_row_exactly_once_across_batches(spark, path):
    batches = []
    writer = replay_as_stream(spark.range(100).coalesce(1), path).writeStream.trigger(
        availableNow=True
    )
    writer = writer.option("checkpointLocation", f"{path}-checkpoint")
    writer.foreachBatch(
        lambda batch_df, _: batches.append(collect_rows(batch_df))
    ).start().awaitTermination()
    assert len(batches) == 3 and sorted(sum(batches, [])) == [(n,) for n in range(100)]
