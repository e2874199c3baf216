"""Filter and flag rows using id lists of any size."""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.sources.scratch import broadcast_if_small, checkpoint

MAX_PUSHED_IDS = 1000
# Parquet checks longer IN lists only by their min and max, which prunes nothing when the range is wide.
_IDS_PER_LIST = 10


def filter_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is in ``ids``, a checkpointed bigint column of unique values.

    Small id lists use predicate pushdown, so the scan skips row groups and pages that cannot match.
    Larger lists use a semi join.
    """
    ids = ids.toDF(column).dropna()
    id_values = sorted(row[0] for row in ids.take(MAX_PUSHED_IDS + 1))
    if len(id_values) > MAX_PUSHED_IDS:
        return rows.join(broadcast_if_small(ids), column, "left_semi").select(
            rows.columns
        )
    predicates = [
        f"`{column}` IN ({', '.join(f'{x}L' for x in batch)})"
        for batch in batched(id_values, _IDS_PER_LIST)
    ]
    return rows.filter(" OR ".join(predicates) or "false")


def flag_ids(
    rows: DataFrame, id_col: Column, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` marking rows whose ``id_col`` is in ``ids``, a bigint column.

    The ids are packed into a bitmap, 64 consecutive ids per word. This lets far more ids be broadcast, which avoids
    shuffling ``rows``. If the bitmap is still too large, it falls back to a regular join.
    """

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
        )

    by_word = ids.toDF("id").groupBy(F.shiftright("id", 6).alias("id_word"))
    bitmap = broadcast_if_small(
        checkpoint(by_word.agg(F.bit_or(bit_mask(F.col("id"))).alias("id_bits")))
    )
    is_match = F.coalesce(
        F.col("id_bits").bitwiseAND(bit_mask(id_col)) != 0, F.lit(False)
    )
    joined = rows.join(bitmap, F.shiftright(id_col, 6) == F.col("id_word"), "left")
    return joined.select(*rows.columns, is_match.alias(flag_col))
