"""Write a stream to a store with exactly-once semantics.

The jobs set no watermark because late rows must never be dropped. They keep their state in date-partitioned
tables, so each micro-batch reads and overwrites only the affected partitions.
"""

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewell.session import session_options
from ratewell.sources.store import Store, Table

BatchHandler = Callable[[Store, DataFrame], None]


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    path: str,
    name: str,
    tables: Iterable[Table],
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Create ``tables`` if they do not exist, then run ``handler`` on each micro-batch of ``stream``.

    The first batch runs immediately and later ones trigger every ``interval``. With ``None``, the query processes
    all available data and stops. The checkpoint is kept under the store path, so a restarted query resumes from it.
    """
    Store(stream.sparkSession, path).create(*tables).publish()
    trigger = (
        {"processingTime": f"{interval.total_seconds()} seconds"}
        if interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: apply_batch_once(
                batch, batch_id, handler, path, name
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def apply_batch_once(
    batch: DataFrame, batch_id: int, handler: BatchHandler, path: str, name: str
) -> None:
    """Commit a batch's changes atomically with its id, so a replayed batch is detected and skipped."""
    store = Store(batch.sparkSession, path)
    last_batch_key = f"last_batch.{name}"
    last_batch_id = store.marks.get(last_batch_key, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"The checkpoint of stream {name!r} is behind the store at {path}."
        )
    if batch_id == last_batch_id:
        # Spark only rebuilds its own state store if the replayed batch is consumed.
        batch.write.format("noop").mode("append").save()
        return
    # Spark disables AQE in a stateful stream's session. Re-enable it, as the handler only runs batch queries.
    with session_options(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
        handler(store, batch)
    store.marks[last_batch_key] = batch_id
    store.publish()


def prune_requests(rates: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter ``requests`` to the id range referenced by ``rates``, allowing predicate pushdown to the scan."""
    min_id, max_id = rates.agg(F.min("request_id"), F.max("request_id")).first()
    return requests.filter(F.col("id").between(min_id, max_id))
