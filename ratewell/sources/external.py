"""Batch data sources for the ``requests`` and ``responses`` tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ratewell import schemas
from ratewell.sources.rate_store import read_stored_history
from ratewell.sources.scratch import checkpoint
from ratewell.sources.store import Store, conform_to_schema

_TABLES = ("requests", "responses")


class Source(Protocol):
    def load(self, spark: SparkSession) -> tuple[DataFrame, ...]:
        """Return ``(requests, responses)`` with the source's native column types."""


@dataclass(frozen=True)
class FolderSource:
    """Reads ``requests.parquet`` and ``responses.parquet`` from a folder."""

    folder: str

    def load(self, spark: SparkSession) -> tuple[DataFrame, ...]:
        return tuple(
            spark.read.parquet(f"{self.folder}/{name}.parquet") for name in _TABLES
        )


@dataclass(frozen=True)
class StoreSource:
    """Reads the latest version of a rate store."""

    path: str

    def load(self, spark: SparkSession) -> tuple[DataFrame, ...]:
        return read_stored_history(Store(spark, self.path))


@dataclass(frozen=True)
class CatalogSource:
    """Reads both tables from a database in the Spark catalog."""

    database: str

    def load(self, spark: SparkSession) -> tuple[DataFrame, ...]:
        return tuple(spark.table(f"{self.database}.{name}") for name in _TABLES)


@dataclass(frozen=True)
class JdbcSource:
    """Reads both tables from a relational database over parallel JDBC connections.

    Spark's built-in partitioning uses equal-width id ranges, which causes skew when ids are unevenly
    distributed. This source instead queries the database for boundaries that give equal row counts.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def load(self, spark: SparkSession) -> tuple[DataFrame, ...]:
        return tuple(self._load(spark, name) for name in _TABLES)

    def _load(self, spark: SparkSession, table: str) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        ntile_query = f"SELECT id, NTILE({self.connections}) OVER (ORDER BY id) AS part FROM {table}"
        lower_bounds_query = f"(SELECT MIN(id) AS first_id FROM ({ntile_query}) parts GROUP BY part) first_ids"
        lower_bounds = spark.read.jdbc(
            self.url, lower_bounds_query, properties=properties
        ).collect()
        boundaries = sorted(row[0] for row in lower_bounds)[1:]
        return spark.read.jdbc(
            self.url,
            table,
            predicates=build_id_range_predicates(boundaries),
            properties=properties,
        )


def build_id_range_predicates(boundaries: list[int]) -> list[str]:
    """Build SQL predicates on id ranges such that every row matches exactly one."""
    if not boundaries:
        return ["1 = 1"]
    bounded_predicates = [
        f"id >= {low} AND id < {high}" for low, high in zip(boundaries, boundaries[1:])
    ]
    return [
        f"id < {boundaries[0]} OR id IS NULL",
        *bounded_predicates,
        f"id >= {boundaries[-1]}",
    ]


def parse_source(
    source_spec: str, jdbc_properties: Mapping[str, str] | None = None
) -> Source:
    """Parse ``jdbc:<url>``, ``catalog:<database>``, ``store:<path>`` or a plain folder path into a source."""
    scheme, _, location = source_spec.partition(":")
    if scheme == "jdbc":
        return JdbcSource(source_spec, jdbc_properties or {})
    if scheme == "catalog":
        return CatalogSource(location)
    return StoreSource(location) if scheme == "store" else FolderSource(source_spec)


def source_at(spark: SparkSession, path: str) -> Source:
    """Return a :class:`StoreSource` if ``path`` contains a store, otherwise a :class:`FolderSource`."""
    return StoreSource(path) if Store(spark, path).version else FolderSource(path)


def load_source(
    spark: SparkSession, source: Source, stable: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load ``(requests, responses)`` conformed to their declared schemas; raise if the source cannot be read.

    With ``stable``, every later action sees the same rows. Stores and folders already guarantee this, since their
    files are listed once. Live tables are checkpointed, rates first, so that concurrent inserts cannot orphan a rate.
    """
    requests, responses = source.load(spark)
    requests = conform_to_schema(requests, schemas.REQUESTS_SCHEMA)
    responses = conform_to_schema(responses, schemas.RESPONSES_SCHEMA)
    if stable and not isinstance(source, (FolderSource, StoreSource)):
        responses = checkpoint(responses)
        requests = checkpoint(requests)
    return requests, responses
