"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions: a failed append leaves partial output, and a failed overwrite loses rows.
Each write therefore goes to a new directory and is committed by publishing a small versioned manifest that
lists the active directories::

    <path>/<table>/<write>/period=2024-01-31/part-*.parquet
    <path>/_versions/0000000007.json

Files are never overwritten or deleted. :meth:`Store.unused_paths` lists the paths eligible for cleanup.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewell.session import run_concurrently, session_options
from ratewell.sources.files import Folder

PartitionValue = date | int | None
_NULL_PARTITION = "undated"


@dataclass(frozen=True)
class Table:
    """A table's schema, partitioning and storage options."""

    name: str
    schema: str
    # SQL expression for the partition date, so a day or month can be read or overwritten independently.
    # Tables without a suitable date can partition by a fixed number of hash buckets instead.
    period: str | None = None
    # Sort order within files, which lets readers skip row groups.
    sort_by: tuple[str, ...] = ()
    # Column whose high-water mark is tracked, so new ids can be assigned without a scan.
    id_column: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def like(cls, name: str, rows: DataFrame, **layout) -> "Table":
        """Create a table definition from the schema of ``rows``."""
        return cls(
            name,
            ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes),
            **layout,
        )

    def periods_of(self, rows: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values of ``rows`` for this table."""
        return collect_distinct_dates(rows, F.expr(self.period))


def collect_distinct_dates(rows: DataFrame, date_col: Column) -> set[PartitionValue]:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result is small."""
    return {row[0] for row in rows.select(date_col).distinct().collect()}


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    fields = StructType.fromDDL(schema)
    return rows.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        ]
    )


class Store:
    """A snapshot of the tables under ``path``, at the latest version when opened.

    An instance sees its own writes immediately; other readers see them after :meth:`publish`. The store assumes a
    single writer. If two writers start from the same version, the second commit fails and the job must be rerun.
    For simultaneous commits, conflict detection is only guaranteed on HDFS.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")
        self.version = self._newest_version()
        manifest = (
            json.loads(self._versions.read_text(_version_filename(self.version)))
            if self.version
            else {}
        )
        # Metadata committed atomically with the tables, such as a stream's last batch id.
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._schemas: dict[str, str] = manifest.get("schemas", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._published = self._describe()
        self._deferred: list[Callable[[], None]] | None = None

    def create(self, *tables: Table) -> "Store":
        """Create tables if they do not exist. Existing tables keep their rows and must have a matching schema."""
        for table in tables:
            if self._schemas.setdefault(table.name, table.schema) != table.schema:
                raise ValueError(
                    f"{self.path}/{table.name} has another schema: {self._schemas[table.name]}"
                )
            self._folders.setdefault(table.name, [])
        return self

    def holds(self, table: Table) -> bool:
        """Return whether a table with this name and schema exists."""
        return self._schemas.get(table.name) == table.schema

    def periods(self, table: Table) -> set[PartitionValue]:
        """Return the table's non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._folders_of(table)}

    def scattered_periods(self, table: Table) -> set[PartitionValue]:
        """Return the partitions that are fragmented across multiple writes."""
        write_counts = Counter(
            _parse_partition_value(folder) for folder in self._folders_of(table)
        )
        return {partition for partition, count in write_counts.items() if count > 1}

    def paths(
        self, table: Table, periods: Iterable[PartitionValue] | None = None
    ) -> list[str]:
        """Return the table's active data directories, optionally limited to the given partitions."""
        selected = self.periods(table) if periods is None else set(periods)
        return [
            f"{self.path}/{table.name}/{f}"
            for f in self._folders_of(table)
            if _parse_partition_value(f) in selected
        ]

    def read(
        self, table: Table, periods: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions, without listing files in any other partition."""
        return self._load(table, self.paths(table, periods))

    def read_with_period(self, table: Table, column: str) -> DataFrame:
        """Read a date-partitioned table with the partition date as ``column``, which supports partition pruning."""
        # A partition can span several write directories, which Spark would otherwise treat as separate tables.
        options = {
            **table.options,
            "basePath": f"{self.path}/{table.name}",
            "ignoreInvalidPartitionPaths": "true",
        }
        paths = self.paths(table)
        partitioned = replace(
            table,
            schema=f"{table.schema}, period string",
            options=options if paths else {},
        )
        return self._load(partitioned, paths).selectExpr(
            "* EXCEPT (period)", f"try_cast(period AS date) AS `{column}`"
        )

    def read_unpublished(self, table: Table) -> DataFrame:
        """Read the uncommitted rows written to the table since the store was opened or last published."""
        prefix = f"{self.path}/{table.name}/{self.version + 1:010d}-"
        return self._load(
            table, [path for path in self.paths(table) if path.startswith(prefix)]
        )

    def highest_id(self, table: Table) -> int:
        """Return the high-water mark of all ids ever written to the table."""
        return self.marks.get(f"highest_id.{table.name}", 0)

    def append(self, table: Table, rows: DataFrame) -> None:
        self.replace(table, rows, periods=())

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        periods: Iterable[PartitionValue] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``. By default, overwrite the whole table and its schema."""
        if periods is None:
            self._schemas.pop(table.name, None)
        self.create(table)

        def write() -> None:
            new_folders = self._write(table, conform_to_schema(rows, table.schema))
            self.clear(table, periods)
            self._folders[table.name] += new_folders

        if self._deferred is None:
            write()
        else:
            self._deferred.append(write)

    @contextmanager
    def in_parallel(self) -> Iterator[None]:
        """Defer the block's writes and run them concurrently on exit. Each must target a different table."""
        self._deferred = writes = []
        try:
            yield
        finally:
            self._deferred = None
        # Set the options around all writes, so one that finishes cannot reset them while others are running.
        with session_options(self.spark, self._task_sizes()):
            run_concurrently(self.spark, writes)

    def clear(
        self, table: Table, periods: Iterable[PartitionValue] | None = None
    ) -> None:
        """Logically truncate the given partitions or the whole table. Data files remain on disk."""
        cleared = self.periods(table) if periods is None else set(periods)
        self._folders[table.name] = [
            f
            for f in self._folders_of(table)
            if _parse_partition_value(f) not in cleared
        ]

    def upsert(self, table: Table, rows: DataFrame, keys: Iterable[str]) -> None:
        """Upsert ``rows`` on ``keys``, rewriting only the affected partitions.

        The keys must determine the partition. Checkpoint ``rows`` first, as it is read three times.
        """
        periods = table.periods_of(rows)
        if periods:
            existing = self.read(table, periods)
            unchanged = existing.join(
                rows, [existing[key].eqNullSafe(rows[key]) for key in keys], "left_anti"
            )
            self.replace(
                table,
                unchanged.unionByName(conform_to_schema(rows, table.schema)),
                periods,
            )

    def publish(self) -> None:
        """Atomically commit all pending changes. No version is created if nothing has changed."""
        manifest = self._describe()
        if manifest == self._published:
            return
        if self._newest_version() != self.version:
            raise FileExistsError(
                f"Another writer has changed the store at {self.path}; run the job again."
            )
        self._versions.write_new(_version_filename(self.version + 1), manifest)
        self.version, self._published = self.version + 1, manifest

    def current_paths(self) -> list[str]:
        """Return the active data directories of all tables, for tools that read them directly."""
        return [
            f"{self.path}/{table}/{folder}"
            for table, folders in self._folders.items()
            for folder in folders
        ]

    def unused_paths(self) -> list[str]:
        """List old manifests and data directories that were superseded or orphaned by failed jobs.

        They are safe to delete once no reader is using an older version. Writes that may still be committed
        in the next version are excluded.
        """
        old_manifests = [
            name
            for name in self._versions.names()
            if name < _version_filename(self.version)
        ]
        unused = [f"{self.path}/_versions/{name}" for name in old_manifests]
        for table, folders in self._folders.items():
            root, active_folders = f"{self.path}/{table}", set(folders)
            active_write_dirs = {folder.partition("/")[0] for folder in folders}
            for write_dir in Folder(self.spark, root).names():
                if write_dir in active_write_dirs:
                    unused += [
                        f"{root}/{f}"
                        for f in self._period_folders(root, write_dir)
                        if f not in active_folders
                    ]
                elif write_dir[:10].isdigit() and int(write_dir[:10]) <= self.version:
                    unused.append(f"{root}/{write_dir}")
        return unused

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read.format(table.file_format)
            .schema(table.schema)
            .options(**table.options)
        )
        # By default Spark starts one listing task per directory, and the task overhead exceeds the listing cost.
        num_tasks = str(self.spark.sparkContext.defaultParallelism)
        with session_options(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks},
        ):
            return reader.load(paths)

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        """Write rows to a new directory and return the non-empty output paths, relative to the table root."""
        root = f"{self.path}/{table.name}"
        write_dir = f"{self.version + 1:010d}-{uuid4().hex[:12]}"
        partition_cols, options = [], {}
        if table.period:
            partition_value = F.expr(
                f"coalesce(string({table.period}), '{_NULL_PARTITION}')"
            )
            # Rebalance so that a small partition produces one file and a large one is split across tasks.
            partition_cols = ["period"]
            rows = rows.withColumn("period", partition_value).hint(
                "rebalance", "period"
            )
            options = self._task_sizes()
        metrics = [
            F.expr("count(*) AS row_count"),
            F.expr(f"max({table.id_column or 0}) AS highest_id"),
        ]
        observation = Observation()
        rows = rows.observe(observation, *metrics)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *table.sort_by)
        with session_options(rows.sparkSession, options):
            rows.write.format(table.file_format).options(**table.options).partitionBy(
                *partition_cols
            ).save(f"{root}/{write_dir}")

        folders = (
            self._period_folders(root, write_dir) if partition_cols else [write_dir]
        )
        # Spark reports no metrics for a plan it determines to be empty, so fall back to scanning the output files.
        stats = folders and (
            observation.get
            or self._load(table, [f"{root}/{write_dir}"]).agg(*metrics).first()
        )
        if not stats or not stats["row_count"]:
            return []
        if table.id_column:
            self.marks[f"highest_id.{table.name}"] = max(
                self.highest_id(table), stats["highest_id"]
            )
        return folders

    def _task_sizes(self) -> dict[str, str]:
        """Return AQE settings that produce large files on large clusters and use every core on small ones."""
        target_size_mb = min(
            max(2 * self.spark.sparkContext.defaultParallelism, 16), 512
        )
        return {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_size_mb}m",
            # Opening files dominates a write of many small partitions, so avoid coalescing it into one task.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        }

    def _period_folders(self, root: str, write_dir: str) -> list[str]:
        names = Folder(self.spark, f"{root}/{write_dir}").names()
        return [f"{write_dir}/{name}" for name in names if name.startswith("period=")]

    def _folders_of(self, table: Table) -> list[str]:
        if table.name not in self._folders:
            raise FileNotFoundError(
                f"No table {table.name!r} in the store at {self.path}"
            )
        return self._folders[table.name]

    def _describe(self) -> str:
        manifest = {
            "marks": self.marks,
            "schemas": self._schemas,
            "folders": self._folders,
        }
        return json.dumps(manifest, indent=1, sort_keys=True)

    def _newest_version(self) -> int:
        return max(
            (
                int(name[:10])
                for name in self._versions.names()
                if name.endswith(".json")
            ),
            default=0,
        )


def _version_filename(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_value(folder: str) -> PartitionValue:
    raw_value = folder.partition("/period=")[2]
    if raw_value in ("", _NULL_PARTITION):
        return None
    return int(raw_value) if raw_value.isdigit() else date.fromisoformat(raw_value)
