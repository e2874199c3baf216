"""Tests of batch job output after a successful run, a mid-run failure, and a rerun."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from ratewell.jobs import derived, ingest, loading, maintenance, publishing, sync
from ratewell.session import session_options
from ratewell.sources.external import StoreSource
from ratewell.sources.rate_store import (
    REJECTED_LINES,
    REJECTED_RATES,
    REJECTED_REQUESTS,
    REJECTED_SNAPSHOTS,
    REQUESTS,
    RESPONSES,
    STAGED_FINGERPRINTS,
    TABLES,
    read_stored_history,
)
from ratewell.sources.store import Store
from tests.support import (
    at,
    make_capture_line,
    poll,
    make_rates_body,
    request,
    response,
    collect_rows,
    stopping_at,
    read_stored_rows,
    table,
)

EXISTING_REQUESTS = [
    request(10, at(days=-100)),
    request(20, at()),
    request(30, at(days=1)),
    request(40, None),
]
EXISTING_RESPONSES = [
    response(1, 10, "EUR", "0.7", at()),
    response(2, 20, "EUR", "0.8", at(days=-100)),
    response(3, 30, "EUR", "0.00000001", at(days=2)),
    response(4, None, "EUR", "1", at(days=-100)),
    response(5, 20, "EUR", "0.85", at()),
]
POLLS = [
    poll(9, at(1), body=make_rates_body(EUR=0.9, CHF=0.88, CNY="n/a")),
    poll(3, at(2), body=make_rates_body(EUR=0.9, GBP=1e8, CHF=0.87)),
    poll(5, at(3), http_status=429),
    poll(7, at(4), probe_ok=False),
    poll(2**63 - 1, at(days=3), probe_ok=None),
]


@pytest.fixture
def filled(spark, path):
    history = table(spark, "requests", EXISTING_REQUESTS), table(
        spark, "responses", EXISTING_RESPONSES
    )
    return loading.load_history(spark, path, *history).path


@pytest.fixture
def polls(spark):
    return table(spark, "polls", POLLS + POLLS[:1])


def column(rows, at_index=0):
    return sorted(row[at_index] for row in Counter(rows).elements())


def assert_idempotent(spark, path, job):
    version = Store(spark, path).version
    job()
    assert Store(spark, path).version == version


def test_load_history_is_idempotent(spark, filled):
    history = read_stored_history(Store(spark, filled))
    assert_idempotent(
        spark, filled, lambda: loading.load_history(spark, filled, *history)
    )


def test_collection_cycle_appends_with_new_ids_and_quarantines_whole_snapshots(
    spark, filled, polls
):
    statistics = collect_rows(ingest.run_collection_cycle(polls, filled))
    requests, responses, rejected = read_stored_rows(
        spark, filled, REQUESTS, RESPONSES, REJECTED_SNAPSHOTS
    )
    assert requests >= Counter(EXISTING_REQUESTS) and responses >= Counter(
        EXISTING_RESPONSES
    )
    lineage_df = (
        ingest.read_ingested_rows(Store(spark, filled))
        .select("request_id", "poll_id")
        .distinct()
    )
    assert sorted(collect_rows(lineage_df)) == list(
        zip(range(41, 49), [3, 3, 5, 5, 9, 9, 2**63 - 1, 2**63 - 1])
    )
    inserted = responses - Counter(EXISTING_RESPONSES)
    assert (
        column(inserted, 1) == [46, 48, 48]
        and len(set(column(inserted))) == 3
        and min(column(inserted)) > 5
    )
    assert set(rejected) == {
        (3, 42, "EUR", 0.9, "batch_rejected"),
        (3, 42, "GBP", 1e8, "rate_out_of_range"),
    }
    assert_idempotent(spark, filled, lambda: ingest.ingest(polls, filled))
    assert collect_rows(ingest.store_statistics(Store(spark, filled))) == statistics


@pytest.mark.parametrize(
    ("method", "call"), [("append", 2), ("append", 4), ("publish", 1)]
)
def test_failed_ingest_commits_nothing_and_rerun_succeeds(
    spark, path, polls, method, call
):
    loading.create_tables(spark, path)
    with stopping_at(method, call):
        ingest.ingest(polls, path)
    assert not any(read_stored_rows(spark, path, *TABLES))
    ingest.ingest(polls, path)
    requests, responses = read_stored_rows(spark, path, REQUESTS, RESPONSES)
    assert column(requests) == list(range(1, 9)) and column(responses, 1) == [6, 8, 8]


def test_ingest_folder_loads_captures_and_quarantines_malformed_lines_once(
    spark, path, tmp_path
):
    captures_dir = tmp_path / "captures"
    captures_dir.mkdir()
    # The third line is intentionally truncated.
    (captures_dir / "a.jsonl").write_text(
        "\n".join(
            [
                make_capture_line(1),
                "  ",
                make_capture_line(2)[:30],
                make_capture_line(1),
            ]
        )
    )
    ingest.ingest_folder(spark, str(captures_dir), path, ["GBP"])
    assert_idempotent(
        spark,
        path,
        lambda: ingest.ingest_folder(spark, str(captures_dir), path, ["GBP"]),
    )
    responses, rejected = read_stored_rows(spark, path, RESPONSES, REJECTED_LINES)
    assert list(responses.elements()) == [response(1, 2, "GBP", "0.8", at())]
    assert list(rejected.elements()) == [
        (f"file:{captures_dir}/a.jsonl", 3, make_capture_line(2)[:30], "not_json")
    ]


def test_backfill_only_applies_to_polls_with_rates(spark, path, polls):
    ingest.ingest(polls, path)
    requests, responses = read_stored_rows(spark, path, REQUESTS, RESPONSES)
    ingest.backfill_targets(polls, path, ["CHF", "CNY", "EUR"])
    backfilled = response(max(column(responses)) + 1, 6, "CHF", "0.88", at(1))
    assert read_stored_rows(spark, path, REQUESTS, RESPONSES) == [
        requests,
        responses + Counter([backfilled]),
    ]
    assert_idempotent(
        spark, path, lambda: ingest.backfill_targets(polls, path, ["CHF", "CNY"])
    )


def test_invalid_staged_requests_are_rejected_with_reasons(spark, filled):
    rows = [
        request(50, at(), "x" * 21),
        request(50, None),
        request(50, at()),
        request(20, at()),
        request(None, at()),
    ]
    staged_df = table(
        spark, "staged_requests", [(n, *row) for n, row in enumerate(rows)]
    )
    assert collect_rows(loading.append_requests(staged_df, filled)) == [
        request(50, None)
    ]
    assert_idempotent(spark, filled, lambda: loading.append_requests(staged_df, filled))
    reasons = [
        (row[0], row[-1])
        for row in read_stored_rows(spark, filled, REJECTED_REQUESTS)[0].elements()
    ]
    assert sorted(reasons) == [
        (0, "long_status"),
        (2, "duplicate_id"),
        (3, "duplicate_id"),
        (4, "null_id"),
    ]


def test_staged_rates_are_accepted_or_rejected_per_batch(spark, filled):
    rows = [
        (11, 20, "GBP", 0.8),
        (12, 20, "EURO", 1.0),
        (13, 30, "GBP", 0.8),
        (14, None, "GBP", None),
    ]
    rows += [(15, None, "GBP", 0.8), (16, 99, "GBP", 0.8), (1, 40, "GBP", 0.8)]
    staged_df = table(
        spark, "staged_rates", [(n, *row, at()) for n, row in enumerate(rows)]
    )
    with stopping_at("publish"):
        loading.append_rates(staged_df, filled)
    assert column(collect_rows(loading.append_rates(staged_df, filled))) == [13, 15]
    assert_idempotent(spark, filled, lambda: loading.append_rates(staged_df, filled))
    reasons = [
        row[-1]
        for row in sorted(read_stored_rows(spark, filled, REJECTED_RATES)[0].elements())
    ]
    assert reasons == [
        "batch_rejected",
        "long_currency_code",
        "null_rate",
        "unknown_request",
        "duplicate_id",
    ]

    loading.append_requests(
        table(spark, "staged_requests", [(0, *request(99, at()))]), filled
    )
    assert column(collect_rows(loading.append_rates(staged_df, filled))) == [16]


@pytest.fixture
def files_read(monkeypatch):
    """Track the number of input files in the most recent read of each table."""
    file_counts, original_read = {}, Store.read

    def read_and_count_files(store, table, periods=None):
        df = original_read(store, table, periods)
        file_counts[table.name] = len(df.inputFiles())
        return df

    monkeypatch.setattr(Store, "read", read_and_count_files)
    return file_counts


def test_replayed_staged_row_reads_only_its_fingerprint_partition(
    spark, path, files_read
):
    staged_df = table(
        spark,
        "staged_requests",
        [(day, *request(day, at(days=day))) for day in range(9)],
    )
    loading.append_requests(staged_df, path)
    assert_idempotent(
        spark, path, lambda: loading.append_requests(staged_df.filter("id = 4"), path)
    )
    assert (
        files_read[STAGED_FINGERPRINTS.name] == 1
        and len(Store(spark, path).paths(STAGED_FINGERPRINTS)) == 9
    )


def test_replayed_file_reads_only_its_quarantine_partition(
    spark, path, tmp_path, files_read
):
    (tmp_path / "captures").mkdir()
    for file_index in range(12):
        (tmp_path / "captures" / f"{file_index}.jsonl").write_text("broken on purpose")
    ingest.ingest_folder(spark, f"{tmp_path}/captures", path)
    assert_idempotent(
        spark,
        path,
        lambda: ingest.ingest_folder(spark, f"{tmp_path}/captures/3.jsonl", path),
    )
    assert (
        files_read[REJECTED_LINES.name]
        == 1
        < len(Store(spark, path).paths(REJECTED_LINES))
    )


def test_sync_applies_and_logs_each_change_exactly_once(spark, filled, tmp_path):
    replica_path = str(tmp_path / "copy")
    before = sync.sync_replica(spark, StoreSource(filled), replica_path)
    maintenance.cascade_delete(
        table(spark, "request_deletes", [(30, None), (40, None)]), filled
    )
    late_requests = [request(1, at(days=-100)), request(40, None, "error")]
    loading.load_history(
        spark, filled, requests=table(spark, "requests", late_requests)
    )
    with stopping_at("publish"):
        sync.sync_replica(spark, StoreSource(filled), replica_path)
    after = sync.sync_replica(spark, StoreSource(filled), replica_path)
    assert_idempotent(
        spark,
        replica_path,
        lambda: sync.sync_replica(spark, StoreSource(filled), replica_path),
    )

    assert read_stored_rows(
        spark, replica_path, REQUESTS, RESPONSES
    ) == read_stored_rows(spark, filled, REQUESTS, RESPONSES)
    changes_df = sync.rows_with_actions(after, after.version).filter(
        "action != 'unchanged'"
    )
    assert sorted(collect_rows(changes_df["action", "table_name", "id"])) == [
        *[
            ("deleted", "requests", 30),
            ("deleted", "requests", 40),
            ("deleted", "responses", 3),
        ],
        *[("inserted", "requests", 1), ("inserted", "requests", 40)],
    ]
    assert len(set(before.current_paths()) - set(after.current_paths())) == 3


def test_sync_labels_replica_rows_without_shuffle(spark, filled, tmp_path, capsys):
    replica = sync.sync_replica(spark, StoreSource(filled), str(tmp_path / "copy"))
    ids = [-(2**63), -65, -1, 0, 11, 63, 64, 74, 2**63 - 1]
    loading.load_history(
        spark,
        filled,
        requests=table(
            spark, "requests", [request(request_id, at()) for request_id in ids]
        ),
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        replica = sync.sync_replica(spark, StoreSource(filled), replica.path)
        labelled_df = sync.rows_with_actions(replica, replica.version)
        labelled_df.explain()
    assert (
        "Exchange hashpartitioning" not in capsys.readouterr().out
        and labelled_df.columns[-1] == "action"
    )
    changes_df = labelled_df.filter("action != 'unchanged'")[
        "action", "table_name", "id"
    ]
    assert sorted(collect_rows(changes_df)) == [
        ("inserted", "requests", request_id) for request_id in ids
    ]


def test_append_generates_missing_id_and_timestamp_columns(spark, filled):
    staged_df = table(
        spark,
        "staged_requests",
        [(7, *request(None, None)), (2, *request(None, None, "pending"))],
    )
    accepted = sorted(
        collect_rows(loading.append_requests(staged_df.drop("id", "timestamp"), filled))
    )
    assert [(row[0], row[3]) for row in accepted] == [
        (41, "pending"),
        (42, "success"),
    ] and accepted[0][1] > at()
    rates_df = table(spark, "staged_rates", [(1, None, 42, "EUR", 0.9, at())]).drop(
        "id"
    )
    assert collect_rows(loading.append_rates(rates_df, filled)) == [
        response(6, 42, "EUR", "0.9", at())
    ]


def test_cascade_delete_is_atomic_and_can_empty_partitions(spark, filled):
    deletes_df = table(
        spark, "request_deletes", [(30, None), (30, None), (None, None), (99, None)]
    )
    unaffected_paths = Store(spark, filled).paths(RESPONSES, [date(2024, 1, 1)])
    with stopping_at("replace", 2):
        maintenance.cascade_delete(deletes_df, filled)
    assert read_stored_rows(spark, filled, REQUESTS, RESPONSES) == [
        Counter(EXISTING_REQUESTS),
        Counter(EXISTING_RESPONSES),
    ]

    store = maintenance.cascade_delete(deletes_df, filled)
    assert list(map(column, read_stored_rows(spark, filled, REQUESTS, RESPONSES))) == [
        [10, 20, 40],
        [1, 2, 4, 5],
    ]
    assert store.read(RESPONSES, [date(2024, 1, 3)]).isEmpty()
    assert store.paths(RESPONSES, [date(2024, 1, 1)]) == unaffected_paths
    assert_idempotent(
        spark, filled, lambda: maintenance.cascade_delete(deletes_df, filled)
    )


@pytest.mark.parametrize("failing_publish", [1, 2])
def test_expiry_archives_each_row_exactly_once_after_failure(
    spark, filled, tmp_path, failing_publish
):
    archive_path = str(tmp_path / "archive")

    def expire():
        maintenance.expire_old_history(
            spark, filled, archive_path, at(), timedelta(days=90)
        )

    with stopping_at("publish", failing_publish):
        expire()
    assert read_stored_rows(spark, filled, REQUESTS, RESPONSES) == [
        Counter(EXISTING_REQUESTS),
        Counter(EXISTING_RESPONSES),
    ]
    expire()
    assert list(
        map(column, read_stored_rows(spark, archive_path, REQUESTS, RESPONSES))
    ) == [[10], [1, 4]]
    assert list(map(column, read_stored_rows(spark, filled, REQUESTS, RESPONSES))) == [
        [20, 30, 40],
        [2, 3, 5],
    ]
    assert_idempotent(spark, archive_path, expire)


def test_expiry_rejects_source_store_as_archive(spark, filled):
    with pytest.raises(ValueError, match="another store"):
        maintenance.expire_old_history(spark, filled, f"file://{filled}/")


def test_compaction_leaves_one_file_per_day(spark, filled):
    appended = [response(10 + n, None, "GBP", "1", at(n)) for n in range(3)]
    for row in appended:
        loading.load_history(spark, filled, responses=table(spark, "responses", [row]))
    with stopping_at("publish"):
        maintenance.compact_rates(spark, filled)
    assert len(Store(spark, filled).read(RESPONSES).inputFiles()) == 6

    compacted_df = maintenance.compact_small_files(spark, filled).read(RESPONSES)
    assert (
        Counter(collect_rows(compacted_df)) == Counter(EXISTING_RESPONSES + appended)
        and len(compacted_df.inputFiles()) == 3
    )
    for _ in range(2):
        deduped_df = maintenance.compact_rates(spark, filled).read(RESPONSES)
        assert (
            column(collect_rows(deduped_df)) == [1, 3, 4, 5, 10, 11, 12]
            and len(deduped_df.inputFiles()) == 3
        )


def test_current_rates_report_actions_from_last_upsert_with_changes(spark, path):
    def upsert(*rows):
        store = derived.upsert_current_rates(table(spark, "responses", rows), path)
        return sorted(
            (code, row_id, action)
            for code, row_id, *_, action in collect_rows(
                derived.read_current_rates(store)
            )
        )

    initial_rates = [response(1, 1, "EUR", "1", at()), response(2, 1, "GBP", "1", at())]
    derived.init_current_rates(table(spark, "responses", initial_rates), path)
    updates = (
        response(3, 2, "EUR", "1", at(1)),
        response(4, 2, "GBP", "2", at(-1)),
        response(5, 2, "JPY", "3", at()),
    )
    assert (
        upsert(*updates)
        == upsert(*updates)
        == [("EUR", 3, "updated"), ("GBP", 2, "unchanged"), ("JPY", 5, "inserted")]
    )
    assert [row[2] for row in upsert(response(6, 3, "JPY", "3", None))] == [
        "unchanged",
        "unchanged",
        "updated",
    ]


def test_overlapping_refreshes_count_each_rate_once(spark, path):
    rates = [
        response(n, 1, "EUR", str(n), at() if n < 4 else None) for n in range(1, 6)
    ]
    derived.init_daily_trends(table(spark, "responses", rates[:1]), path)
    for batch in (rates[1:4], rates[1:4], rates[2:]):
        store = derived.refresh_daily_trends(table(spark, "responses", batch), path)
    assert set(collect_rows(derived.read_daily_trends(store))) == {
        ("EUR", date(2024, 1, 1), 2, 1, 3, 3, "unchanged"),
        ("EUR", None, 4.5, 4, 5, 2, "updated"),
    }


def test_reports_read_consistent_snapshot_and_rerun_overwrites(
    spark, filled, tmp_path, monkeypatch
):
    output_path = str(tmp_path / "reports")
    original_publish = publishing.publish_tables

    def delete_then_publish(*args):
        maintenance.cascade_delete(
            table(spark, "request_deletes", [(20, None)]), filled
        )
        return original_publish(*args)

    monkeypatch.setattr(publishing, "publish_tables", delete_then_publish)
    for request_count, history_count in ((4, 5), (3, 3)):
        counts = dict(
            collect_rows(
                publishing.publish_reports(
                    spark, StoreSource(filled), output_path, at()
                )
            )
        )
        assert counts["request_summary"] == counts["currency_coverage"] == request_count
        assert counts["request_rate_history"] == history_count and len(counts) == 10


def test_snapshot_export_writes_plain_csv_and_rerun_overwrites(spark, filled, tmp_path):
    output_path = str(tmp_path / "snapshots")
    requests_df, responses_df = read_stored_history(Store(spark, filled))
    publishing.export_snapshots(requests_df, responses_df, output_path)
    publishing.export_snapshots(
        requests_df.filter("id >= 30"), responses_df, output_path, ["EUR", "CHF"]
    )
    (export_dir,) = Store(spark, output_path).current_paths()
    file_contents = [
        csv_file.read_text().splitlines() for csv_file in Path(export_dir).glob("*.csv")
    ]
    assert {lines[0] for lines in file_contents} == {"request_id,request_time,eur,chf"}
    exported = sorted(line for lines in file_contents for line in lines[1:])
    assert exported == ["30,2024-01-02T00:00:00.000000,0.00000001,", "40,,,"]
