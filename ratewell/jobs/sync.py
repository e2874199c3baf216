"""Keep a replica of the history in sync with its source.

Rows may arrive with any id and timestamp and may be deleted, so a high-water mark cannot detect changes. Both sides
are checksummed per day instead, which shuffles one row for each day. Mismatched days are checksummed again per block
of adjacent ids, and only mismatched blocks are compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell import schemas
from ratewell.operators.integrity import union_tables
from ratewell.operators.lookup import flag_ids
from ratewell.sources.external import Source, load_source
from ratewell.sources.rate_store import REQUESTS, RESPONSES, open_for_writing
from ratewell.sources.scratch import checkpoint
from ratewell.sources.store import Store, Table

# ``version`` is the replica version in which the change was applied.
CHANGE_LOG = Table(
    "change_log",
    f"table_name string, {schemas.REQUESTS_SCHEMA}, request_id bigint, currency_code string, rate {schemas.RATE_TYPE}, "
    "action string, version bigint",
    sort_by=("version", "table_name", "id"),
)
# Ids that differ only in this many low-order bits belong to the same block.
_BLOCK_BITS = 6


def sync_replica(spark: SparkSession, source: Source, replica_path: str) -> Store:
    """Sync the store at ``replica_path`` with ``source``, logging each ``inserted`` or ``deleted`` row.

    An update is logged as a delete and an insert. Unchanged partitions keep their files, and insert-only partitions
    are appended to. The tables and change log are published atomically, so a retry never logs a change twice.
    """
    replica = open_for_writing(spark, replica_path).create(CHANGE_LOG)
    source_tables = zip((REQUESTS, RESPONSES), load_source(spark, source, stable=True))
    table_changes = [
        (table, checkpoint(_compute_changes(df, replica, table)))
        for table, df in source_tables
    ]
    with replica.in_parallel():
        for table, changes in table_changes:
            inserted, deleted = (
                changes.filter(F.col("action") == action)
                for action in ("inserted", "deleted")
            )
            partitions = table.periods_of(deleted)
            existing = flag_ids(
                replica.read(table, partitions),
                F.col("id"),
                deleted.select("id"),
                "is_deleted",
            )
            retained = existing.filter("NOT is_deleted").drop("is_deleted")
            replica.replace(
                table, retained.unionByName(inserted.drop("action")), partitions
            )
        log_entries = union_tables(
            **{table.name: changes for table, changes in table_changes}
        )
        replica.append(
            CHANGE_LOG, log_entries.withColumn("version", F.lit(replica.version + 1))
        )
    replica.publish()
    return replica


def rows_with_actions(replica: Store, version: int) -> DataFrame:
    """Return the replica's rows labelled ``inserted`` or ``unchanged`` in ``version``, plus its ``deleted`` rows."""
    change_log = (
        replica.read(CHANGE_LOG).filter(F.col("version") == version).drop("version")
    )

    def read_with_action(table: Table) -> DataFrame:
        inserted = change_log.filter(
            (F.col("table_name") == table.name) & (F.col("action") == "inserted")
        )
        flagged = flag_ids(
            replica.read(table), F.col("id"), inserted.select("id"), "action"
        )
        return flagged.withColumn(
            "action", F.when(F.col("action"), "inserted").otherwise("unchanged")
        )

    combined = union_tables(
        requests=read_with_action(REQUESTS), responses=read_with_action(RESPONSES)
    )
    return combined.select(change_log.columns).unionByName(
        change_log.filter("action = 'deleted'")
    )


def _compute_changes(source_df: DataFrame, replica: Store, table: Table) -> DataFrame:
    day = F.expr(table.period)
    block = F.shiftright(F.coalesce("id", F.lit(0)), _BLOCK_BITS)
    changed_days = {
        row[0]
        for row in _find_mismatched_groups(
            _union_with_sign(source_df, replica.read(table)), day
        ).collect()
    }
    source_subset = source_df.filter(
        day.isin(changed_days - {None}) | (day.isNull() & F.lit(None in changed_days))
    )
    signed_df = _union_with_sign(source_subset, replica.read(table, changed_days))
    return (
        flag_ids(signed_df, block, _find_mismatched_groups(signed_df, block), "differs")
        .filter("differs")
        # Matching rows come from different sides of the union, so map-side aggregation would only fill memory and spill.
        .repartition(*source_df.columns)
        .groupBy(source_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
        .select(
            *source_df.columns, F.expr("if(sign > 0, 'inserted', 'deleted') AS action")
        )
    )


def _find_mismatched_groups(signed_df: DataFrame, group_key: Column) -> DataFrame:
    """Return the values of ``group_key`` for which the source and replica rows differ."""
    columns = signed_df.drop("sign").columns
    sign = F.col("sign")
    # Hashing skips nulls, so include each column's null flag in the hash.
    fingerprint = F.xxhash64(*columns, *map(F.isnull, columns))
    # A row duplicated on one side cancels out in the XOR, but not in the sum.
    differs = (
        (F.sum(sign) != 0)
        | (F.bit_xor(fingerprint) != 0)
        | (F.sum(sign * F.shiftright(fingerprint, 40)) != 0)
    )
    return (
        signed_df.groupBy(group_key.alias("group"))
        .agg(differs.alias("differs"))
        .filter("differs")
        .select("group")
    )


def _union_with_sign(source_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    return source_df.withColumn("sign", F.lit(1)).unionByName(
        replica_df.withColumn("sign", F.lit(-1))
    )
