"""Range-partition rows by sort key into slices of roughly equal size.

Slice boundaries come from a sample, which affects how rows are distributed but never the results. The
boundaries are literals in the query plan, so slice assignment is deterministic across task retries.
"""

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.session import get_shuffle_partitions

SLICE = "slice"
MAX_SLICES = 2**16
# Session config key for the minimum number of rows per slice.
MIN_SLICE_ROWS = "spark.ratewell.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 25_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 12
_LOWEST_BIGINT = -(2**63)


def sample_boundaries(sort_keys: DataFrame) -> list[tuple]:
    """Pick evenly spaced boundaries from a sorted sample, sized by the slice count rather than the data volume."""
    spark = sort_keys.sparkSession
    row_count = sort_keys.count()
    num_slices = min(
        math.ceil(
            row_count
            / int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
        ),
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark),
        MAX_SLICES,
    )
    if num_slices <= 1:
        return []
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
    sample = sorted(
        tuple(row) for row in sort_keys.sample(fraction, seed=1).dropna().collect()
    )
    return sorted(
        {sample[len(sample) * i // num_slices] for i in range(1, num_slices) if sample}
    )


def isolate_ties(boundaries: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Adjust ``(sort_key, id)`` boundaries so that each sort key either falls in one slice or gets dedicated slices."""
    boundary_counts = Counter(sort_key for sort_key, _ in boundaries)
    starts = {(sort_key, _LOWEST_BIGINT) for sort_key in boundary_counts}
    splits = {boundary for boundary in boundaries if boundary_counts[boundary[0]] > 1}
    ends = {(sort_key + 1, _LOWEST_BIGINT) for sort_key, _ in splits}
    return sorted(starts | splits | ends)


def with_slice_number(
    df: DataFrame, boundaries: list[tuple], dtypes: list[tuple[str, str]]
) -> DataFrame:
    """Add ``slice``, the number of sorted ``boundaries`` less than or equal to each row's sort key.

    ``dtypes`` gives the name and type of each boundary field: numeric, date, timestamp_ntz or boolean.
    The binary search is unrolled into one projection per tree level, so it runs as generated code.
    """
    df = df.withColumn(SLICE, F.lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = boundaries[2**level - 1 :: 2 ** (level + 1)]
        at_or_after_pivot = "true"
        for (name, dtype), values in reversed(list(zip(dtypes, zip(*pivots)))):
            pivot = f"get(CAST(split('{','.join(map(str, values))}', ',') AS array<{dtype}>), {SLICE})"
            at_or_after_pivot = (
                f"({pivot} < `{name}` OR {pivot} = `{name}` AND {at_or_after_pivot})"
            )
        df = df.withColumn(
            SLICE, F.expr(f"2 * {SLICE} + if({at_or_after_pivot}, 1, 0)")
        )
    # Spark traces a join key back through projections by inlining them, at a cost exponential in the number
    # of levels. The generator acts as an optimisation barrier that prevents this.
    return df.withColumn(SLICE, F.expr(f"explode(array({SLICE}))"))
