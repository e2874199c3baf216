"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewell.session import session_options, get_shuffle_partitions
from ratewell.sources.scratch import (
    temporary_scratch_folder,
    broadcast_if_small,
    create_scratch_folder,
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to Parquet in the shared checkpoint folder and clean up the upstream shuffle files."""
    return _checkpoint_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "corpus"), "zstd"
    )


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but use lighter compression and delete the checkpoint when the ``with`` block exits."""
    with temporary_scratch_folder(rows.sparkSession, "corpus") as folder:
        yield _checkpoint_to_parquet(rows, folder, "snappy")


def _checkpoint_to_parquet(rows: DataFrame, folder: str, compression: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with session_options(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def join_summary(rows: DataFrame, summary: DataFrame, join_key: str) -> DataFrame:
    """Join ``rows`` to a ``summary`` with one row per ``join_key``, letting Spark split a skewed key across tasks.

    Spark's skew join optimisation applies only if both sides are shuffled for the join, not if one comes directly
    from an aggregation.
    """
    return rows.join(materialize(summary), join_key)


def pack_rows(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_columns`` beside it."""
    return docs.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in working_columns.items()],
    )


def unpack_rows(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Reverse :func:`pack_rows` and add the ``outputs``, which replace input columns of the same name."""
    retained_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in outputs
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in retained_columns],
        *[column.alias(name) for name, column in outputs.items()],
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each non-null ``doc_id``. Texts are shuffled only if there are duplicates."""
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    return unpack_rows(pack_rows(docs, place=row_number).filter("place = 1"))


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``excluded_df`` on ``doc_id``. Small id sets are broadcast; larger ones are shuffled."""
    ids = broadcast_if_small(materialize(excluded_df.select("doc_id")))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def rank_by_draw(
    rows: DataFrame, group_key: str, *tie_breakers: str, size: Column | int = 1
) -> DataFrame:
    """Add ``rank``, the cumulative ``size`` of the preceding rows for each non-null ``group_key``, ordered by ``draw``.

    ``draw`` is a 64-bit hash. To avoid sorting a whole group in one task, its leading bits split the group into
    even slices, which are ranked independently and offset by the total size of the preceding slices. The number of
    slices does not affect the result.
    """

    def sum_preceding(amount: Column, window: WindowSpec) -> Column:
        return (
            F.sum(amount).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - amount
        )

    slice_bits = (2 * get_shuffle_partitions(rows.sparkSession)).bit_length()
    rows = rows.withColumn("slice", F.shiftright("draw", 64 - slice_bits))
    size = F.lit(size)
    slice_offset = sum_preceding(
        F.col("total"), Window.partitionBy(group_key).orderBy("slice")
    ).alias("before")
    offsets = (
        rows.groupBy(group_key, "slice")
        .agg(F.sum(size).alias("total"))
        .select(group_key, "slice", slice_offset)
    )
    return (
        rows.withColumn(
            "rank",
            sum_preceding(
                size,
                Window.partitionBy(group_key, "slice").orderBy("draw", *tie_breakers),
            ),
        )
        .join(offsets, [group_key, "slice"])
        .withColumn("rank", F.col("before") + F.col("rank"))
        .drop("slice", "before")
    )


def salt_duplicate_draws(rows: DataFrame) -> DataFrame:
    """Salt duplicate values of ``draw``, a 64-bit hash, to spread their rows across tasks and sort positions.

    Only the duplicates are moved. They are numbered in arbitrary order, but the set of new draws is deterministic.
    """
    duplicate_draws = materialize(
        rows.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_draws.isEmpty():
        return rows
    duplicate_draws = broadcast_if_small(duplicate_draws)
    duplicates_df = rows.join(duplicate_draws, "draw", "left_semi").withColumnRenamed(
        "draw", "shared"
    )
    # Materialize so that the non-deterministic order stays stable across task retries.
    duplicates_df = materialize(
        duplicates_df.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    )
    salted_df = (
        rank_by_draw(duplicates_df, "shared")
        .withColumn("draw", F.xxhash64("shared", "rank"))
        .drop("shared", "rank")
    )
    return rows.join(duplicate_draws, "draw", "left_anti").unionByName(
        materialize(salted_df)
    )
