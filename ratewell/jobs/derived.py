"""Summary tables that are updated incrementally from new rates, without rescanning the history.

Each row records the merge versions that created it and last updated it; the initial load is version 0.
Readers see these as an ``action`` column, relative to the last merge that changed any rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.operators.rate_reports import (
    TOTALS_SCHEMA,
    daily_totals,
    merge_daily_totals,
    latest_n_per_currency,
    trends_from_totals,
)
from ratewell.schemas import RATE_TYPE
from ratewell.sources.scratch import checkpoint
from ratewell.sources.store import Store, Table

_MERGE_VERSION_SCHEMA = "created_in bigint, changed_in bigint"

CURRENT_RATES = Table(
    "current_rates",
    f"currency_code string, id bigint, rate {RATE_TYPE}, timestamp timestamp_ntz, {_MERGE_VERSION_SCHEMA}",
)
DAILY_TOTALS = Table(
    "daily_totals", f"{TOTALS_SCHEMA}, {_MERGE_VERSION_SCHEMA}", "trunc(date, 'month')"
)
COUNTED_RATES = Table(
    "counted_rates",
    "id bigint, timestamp timestamp_ntz",
    "trunc(to_date(timestamp), 'week')",
    sort_by=("id",),
)


def init_current_rates(rates: DataFrame, path: str) -> None:
    """Initialize the current rates table with the latest of the given valid rates for each currency."""
    store = Store(rates.sparkSession, path)
    _init_table(store, CURRENT_RATES, latest_n_per_currency(rates))
    store.publish()


def upsert_current_rates(new_rates: DataFrame, path: str) -> Store:
    """Upsert valid rates by currency. Late-arriving rates never overwrite newer ones, so replays are idempotent."""
    store = Store(new_rates.sparkSession, path)
    merge_version = _last_merge_version(store, CURRENT_RATES) + 1
    existing = store.read(CURRENT_RATES)
    incoming = latest_n_per_currency(new_rates).join(existing, "id", "left_anti")
    candidates = existing.unionByName(
        _with_merge_version(incoming, merge_version).select(*existing.columns)
    )
    created_versions = existing.select(
        "currency_code", F.col("created_in").alias("origin")
    )
    merged = checkpoint(
        latest_n_per_currency(candidates)
        .join(created_versions, "currency_code", "left")
        .withColumn("created_in", F.coalesce("origin", "created_in"))
    )
    if not merged.filter(F.col("changed_in") == merge_version).isEmpty():
        store.replace(CURRENT_RATES, merged)
        _publish_merge(store, CURRENT_RATES, merge_version)
    return store


def read_current_rates(store: Store) -> DataFrame:
    return store.read(CURRENT_RATES).select(
        "currency_code",
        F.col("id").alias("response_id"),
        "rate",
        "timestamp",
        _merge_action(store, CURRENT_RATES),
    )


def init_daily_trends(rates: DataFrame, path: str) -> None:
    """Initialize the trend table with the daily totals of the given valid rates."""
    store = Store(rates.sparkSession, path)
    _init_table(store, DAILY_TOTALS, daily_totals(rates))
    store.create(COUNTED_RATES).clear(COUNTED_RATES)
    store.publish()


def refresh_daily_trends(new_rates: DataFrame, path: str) -> Store:
    """Merge valid rates accepted since initialization into the daily totals, however late they arrive.

    The processed rate ids are committed together with the totals, so no rate is counted twice.
    """
    store = Store(new_rates.sparkSession, path)
    merge_version = _last_merge_version(store, DAILY_TOTALS) + 1
    counted_rates = store.read(COUNTED_RATES, COUNTED_RATES.periods_of(new_rates))
    uncounted_rates = checkpoint(new_rates.join(counted_rates, "id", "left_anti"))
    incremental_totals = _with_merge_version(
        daily_totals(uncounted_rates), merge_version
    )
    affected_months = DAILY_TOTALS.periods_of(incremental_totals)
    if affected_months:
        merged = merge_daily_totals(
            store.read(DAILY_TOTALS, affected_months).unionByName(incremental_totals),
            F.min("created_in").alias("created_in"),
            F.max("changed_in").alias("changed_in"),
        )
        with store.in_parallel():
            store.replace(DAILY_TOTALS, merged, affected_months)
            store.append(COUNTED_RATES, uncounted_rates)
        _publish_merge(store, DAILY_TOTALS, merge_version)
    return store


def read_daily_trends(store: Store) -> DataFrame:
    return trends_from_totals(
        store.read(DAILY_TOTALS).select("*", _merge_action(store, DAILY_TOTALS)),
        "action",
    )


def _init_table(store: Store, table: Table, df: DataFrame) -> None:
    store.replace(table, _with_merge_version(df, 0))
    store.marks[_merge_version_key(table)] = 0


def _publish_merge(store: Store, table: Table, merge_version: int) -> None:
    store.marks[_merge_version_key(table)] = merge_version
    store.publish()


def _with_merge_version(df: DataFrame, merge_version: int) -> DataFrame:
    return df.withColumns(
        {"created_in": F.lit(merge_version), "changed_in": F.lit(merge_version)}
    )


def _merge_version_key(table: Table) -> str:
    return f"last_merge.{table.name}"


def _last_merge_version(store: Store, table: Table) -> int:
    return store.marks.get(_merge_version_key(table), 0)


def _merge_action(store: Store, table: Table) -> Column:
    merge_version = max(_last_merge_version(store, table), 1)
    return (
        F.when(F.col("created_in") == merge_version, "inserted")
        .when(F.col("changed_in") == merge_version, "updated")
        .otherwise("unchanged")
        .alias("action")
    )
