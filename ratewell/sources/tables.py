"""Readers for input tables at ``<folder>/<table>.parquet``. History can also come from a rate store in ``folder``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewell import schemas
from ratewell.sources.rate_store import REQUESTS, RESPONSES, read_stored_history
from ratewell.sources.store import Store

_STORE_TABLES_BY_NAME = {table.name: table for table in (REQUESTS, RESPONSES)}


def read_table(
    spark: SparkSession, folder: str, name: str, start_date: date | None = None
) -> DataFrame:
    """Read an input table. For store tables only, ``start_date`` prunes earlier and null-date partitions."""
    if name in _STORE_TABLES_BY_NAME and (store := Store(spark, folder)).version:
        days = start_date and [
            day
            for day in store.periods(_STORE_TABLES_BY_NAME[name])
            if day and day >= start_date
        ]
        return store.read(_STORE_TABLES_BY_NAME[name], days)
    return _read_file(spark, folder, name)


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spread(read_table(spark, folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions.

    Payloads compress so well that a single small input split can take seconds to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the audit log and rate history as ``(requests, responses)``."""
    store = Store(spark, folder)
    if store.version:
        return read_stored_history(store)
    return _read_file(spark, folder, "requests"), _read_file(spark, folder, "responses")


def read_staged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the staging tables as ``(staged_requests, staged_rates)``."""
    return read_table(spark, folder, "staged_requests"), read_table(
        spark, folder, "staged_rates"
    )


def _read_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{folder}/{name}.parquet"
    )
