"""Test store publishing, snapshot isolation and file layout."""

import shutil
from datetime import date

import pytest

from ratewell.sources.store import Store, Table
from tests.support import at, collect_rows

EVENTS = Table(
    "events", "id bigint, timestamp timestamp_ntz", "to_date(timestamp)", id_column="id"
)


def events(spark, *rows):
    return spark.createDataFrame(list(rows), EVENTS.schema)


def ids(df):
    return sorted(row[0] for row in collect_rows(df))


@pytest.fixture
def store(spark, path):
    event_store = Store(spark, path)
    event_store.append(EVENTS, events(spark, (1, at()), (2, at(days=1)), (3, None)))
    event_store.publish()
    return event_store


def test_read_prunes_partitions_by_date(store):
    day_df = store.read(EVENTS, [date(2024, 1, 2)])
    assert ids(day_df) == [2] and len(day_df.inputFiles()) == 1
    assert ids(store.read(EVENTS, [None])) == [3]


def test_changes_are_visible_only_to_readers_opened_after_publish(spark, path, store):
    reader = Store(spark, path)
    store.replace(
        EVENTS, events(spark, (4, at())), [date(2024, 1, 1), date(2024, 1, 2)]
    )
    assert ids(store.read(EVENTS)) == [3, 4] and ids(
        store.read_unpublished(EVENTS)
    ) == [4]
    assert ids(Store(spark, path).read(EVENTS)) == [1, 2, 3]
    store.publish()
    assert ids(Store(spark, path).read(EVENTS)) == [3, 4]
    assert ids(reader.read(EVENTS)) == [1, 2, 3]


def test_second_concurrent_writer_fails_to_publish(spark, path, store):
    concurrent_writer = Store(spark, path)
    concurrent_writer.append(EVENTS, events(spark, (5, at())))
    store.append(EVENTS, events(spark, (4, at())))
    store.publish()
    with pytest.raises(FileExistsError):
        concurrent_writer.publish()
    with pytest.raises(FileExistsError):
        concurrent_writer.publish()
    assert ids(Store(spark, path).read(EVENTS)) == [1, 2, 3, 4]


def test_create_is_idempotent_and_rejects_schema_mismatch(spark, path, store):
    reopened_store = Store(spark, path).create(EVENTS)
    reopened_store.publish()
    assert reopened_store.version == store.version
    with pytest.raises(ValueError, match="another schema"):
        reopened_store.create(Table("events", "id string"))


def test_reading_missing_table_raises(spark, path):
    with pytest.raises(FileNotFoundError):
        Store(spark, path).read(EVENTS)


def test_highest_id_is_preserved_after_deleting_rows(spark, path, store):
    store.replace(EVENTS, events(spark))
    store.publish()
    reopened_store = Store(spark, path)
    assert (
        ids(reopened_store.read(EVENTS)) == []
        and reopened_store.highest_id(EVENTS) == 3
    )


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, store):
    unaffected_paths = store.paths(EVENTS, [date(2024, 1, 2)])
    store.upsert(EVENTS, events(spark, (7, None), (8, at())), ["timestamp"])
    assert (
        ids(store.read(EVENTS)) == [2, 7, 8]
        and store.paths(EVENTS, [date(2024, 1, 2)]) == unaffected_paths
    )


def test_unused_paths_can_be_removed_without_data_loss(spark, path, store, tmp_path):
    Store(spark, path).append(EVENTS, events(spark, (9, at())))
    store.replace(EVENTS, events(spark, (4, at())), [date(2024, 1, 1)])
    store.publish()
    active_writer = Store(spark, path)
    active_writer.append(EVENTS, events(spark, (5, at())))
    unused_paths = set(Store(spark, path).unused_paths())
    active_writer.publish()

    copy_path = tmp_path / "copy"
    shutil.copytree(
        path,
        copy_path,
        ignore=lambda folder, names: [
            n for n in names if f"{folder}/{n}" in unused_paths
        ],
    )
    assert ids(Store(spark, str(copy_path)).read(EVENTS)) == [2, 3, 4, 5]
    assert len(list(copy_path.rglob("*.parquet"))) == 4


def test_failed_parallel_write_raises_and_preserves_session_config(spark, store):
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="on purpose"), store.in_parallel():
        store.append(EVENTS, events(spark, (4, at())))
        store.append(
            Table("other", "id bigint"),
            spark.range(1).selectExpr("raise_error('on purpose') AS id"),
        )
    assert spark.conf.getAll == original_conf
