"""Uniform shuffle into exact-size shards using a hypergeometric communication matrix (Gustedt, 2008).

When rows in partitions of known sizes are shuffled uniformly into shards of known sizes, the row counts sent from each
partition to each shard follow a multivariate hypergeometric distribution. Sampling that matrix first leaves only local
work: each partition permutes its rows and splits them by its row of the matrix, the splits are exchanged, and each
shard permutes the rows it receives. Only built-in functions are used, and all randomness comes from hashes of the
seed, so task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewell.llm.frames import (
    materialize,
    pack_rows,
    rank_by_draw,
    unpack_rows,
    salt_duplicate_draws,
)
from ratewell.session import get_shuffle_partitions

_LEVELS_PER_STAGE = 5


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, key: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot``, its consecutive zero-based position in that shard.

    Shard sizes differ by at most one row, with the larger shards first. The result depends only on the ``key`` values
    and the seed, not on the order or partitioning of the input. Every row is returned once, regardless of its text;
    rows with duplicate or null keys are treated as interchangeable and get distinct positions. Empty input returns no
    rows. Input columns named ``shard`` or ``slot`` are replaced.

    The ``n`` rows are hashed into about ``sqrt(n)`` partitions, regardless of key skew, and no task sorts a whole
    shard.
    """
    if num_shards < 1:
        raise ValueError("There is at least one shard.")
    num_rows = docs.count()
    levels = num_rows.bit_length() // 2
    rows = salt_duplicate_draws(
        pack_rows(
            docs, key=F.struct(*key), draw=F.xxhash64(F.lit("send"), F.lit(seed), *key)
        )
    )
    rows = rows.withColumn("part", F.pmod(F.xxhash64("draw"), F.lit(2**levels)))
    shard_sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    matrix = communication_matrix(
        rows.groupBy("part").count(), levels, shard_sizes, seed
    )
    running_totals = "aggregate(counts, array(0L), (cuts, n) -> array_append(cuts, element_at(cuts, -1) + n)) AS cuts"
    steps = ", ".join(str(2**bit) for bit in reversed(range(num_shards.bit_length())))
    binary_search_sql = f"aggregate(array({steps}), 0, (at, step) -> if(get(cuts, at + step) <= place, at + step, at))"
    assigned = (
        rows.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("part").orderBy("draw", "key")) - 1,
        )
        .join(materialize(matrix.selectExpr("part", running_totals)), "part")
        .select(
            "row",
            "part",
            "place",
            F.explode(F.array(F.expr(binary_search_sql))).alias("shard"),
        )
        .withColumn("draw", F.xxhash64(F.lit("receive"), F.lit(seed), "part", "place"))
    )
    return unpack_rows(
        rank_by_draw(assigned, "shard", "part", "place"),
        shard=F.col("shard"),
        slot=F.col("rank"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write each ``rows_per_file`` consecutive slots to a new ``shard=S/piece=P`` Parquet partition, sorted by slot."""
    pieces = sharded.withColumn(
        "piece", F.expr(f"slot DIV {rows_per_file}")
    ).repartition("shard", "piece")
    pieces.sortWithinPartitions("shard", "piece", "slot").write.partitionBy(
        "shard", "piece"
    ).parquet(path)


def communication_matrix(
    sizes: DataFrame, levels: int, shard_sizes: Sequence[int], seed: int
) -> DataFrame:
    """Sample ``counts``, the number of rows sent to each shard, for each ``part`` from 0 to ``2**levels - 1``.

    ``sizes`` holds the row ``count`` of each ``part``. The counts for a shard sum to its size across all partitions.
    Each level bisects the partition ranges and samples, shard by shard, how many rows the first half sends.
    """
    all_partitions = (
        sizes.sparkSession.range(2**levels)
        .toDF("part")
        .join(sizes, "part", "left")
        .fillna(0)
    )
    ranges = all_partitions.agg(
        F.sort_array(F.collect_list(F.struct("part", "count")))["count"].alias("sizes")
    )
    ranges = ranges.selectExpr(
        "1L AS node",
        "sizes",
        f"array({', '.join(f'{n}L' for n in shard_sizes)}) AS counts",
    )
    draw_sql = _hypergeometric(
        "urn.rows", "counts[shard]", "urn.wanted", f"{seed}L, node, shard"
    )
    for level in range(levels):
        if level and level % _LEVELS_PER_STAGE == 0:
            ranges = ranges.repartition(
                min(2**level, get_shuffle_partitions(sizes.sparkSession)), "node"
            )
        half = 2 ** (levels - level - 1)
        first_half_sql = f"""aggregate(
            sequence(0, size(counts) - 1),
            named_struct(
                'rows', aggregate(counts, 0L, (sum, n) -> sum + n),
                'wanted', aggregate(slice(sizes, 1, {half}), 0L, (sum, n) -> sum + n),
                'drawn', CAST(array() AS array<bigint>)),
            (urn, shard) -> transform(array({draw_sql}), n -> named_struct(
                'rows', urn.rows - counts[shard], 'wanted', urn.wanted - n, 'drawn', array_append(urn.drawn, n)))[0],
            urn -> urn.drawn)"""
        ranges = ranges.selectExpr("*", f"{first_half_sql} AS drawn").selectExpr(
            f"""stack(2, 2 * node, slice(sizes, 1, {half}), drawn,
                2 * node + 1, slice(sizes, {half + 1}, {half}), zip_with(counts, drawn, (n, taken) -> n - taken)
            ) AS (node, sizes, counts)"""
        )
    return ranges.select((F.col("node") - 2**levels).alias("part"), "counts")


def _hypergeometric(total: str, successes: str, taken: str, seed: str) -> str:
    """Build SQL that samples how many of ``successes`` rows are in ``taken`` draws from ``total`` without replacement.

    Adjacent outcomes have a simple probability ratio, so one pass computes all log probabilities up to a constant,
    and the Gumbel-max trick selects the outcome. The pass skips tails whose mass is below 1e-20 by Bernstein's
    inequality, since 52-bit noise could never select them.
    """
    mean = f"(double({taken}) * {successes} / greatest({total}, 1))"
    max_deviation = f"(10 * sqrt({mean}) + 40)"
    lower_bound = f"greatest(0L, {taken} + {successes} - {total}, floor({mean} - {max_deviation}))"
    upper_bound = f"least({taken}, {successes}, ceil({mean} + {max_deviation}))"
    gumbel_noise = (
        f"-ln(-ln((shiftrightunsigned(xxhash64({seed}, k), 12) + 0.5D) / {2**52}L))"
    )
    ratio = f"double({successes} - k) * ({taken} - k) / ((k + 1D) * ({total} - {successes} - {taken} + k + 1))"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('log_p', 0D, 'best', named_struct('score', double('-inf'), 'k', 0L)),
        (walk, k) -> named_struct(
            'log_p', walk.log_p + ln({ratio}),
            'best', greatest(walk.best, named_struct('score', walk.log_p + {gumbel_noise}, 'k', k))),
        walk -> walk.best.k)"""
