"""Spark session configuration and utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams checkpoint every batch; this lets Spark delete those files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Session option: target number of rows per task for steps that hold a whole partition in memory.
ROWS_PER_TASK_KEY = "spark.ratewell.taskRows"

_DEFAULT_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options. Query results do not depend on these options."""
    builder = SparkSession.builder.appName("ratewell").config(
        map={**DEFAULT_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate a partition count by counting the rows in ``dfs``, with the default parallelism as the minimum.

    By default Spark sizes tasks by compressed bytes, but narrow rows use far more memory in a sort or hash table.
    """
    spark = dfs[0].sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        1 + sum(df.count() for df in dfs) // get_rows_per_task(spark),
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Set runtime options for the duration of a ``with`` block."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], None]], max_workers: int = 4
) -> None:
    """Run independent Spark actions concurrently in the caller's job group; raise if any of them fails."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
