"""Interleave sources in target proportions using proportionate-fair scheduling (Baruah et al., 1996).

For a source with share ``w`` of the mix, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and must be
scheduled before slot ``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline, so
after any ``t`` slots, each source's block count differs from ``w * t`` by less than one. With integer weights the
schedule repeats with a period equal to their sum, so Spark computes a single period and joins all blocks to it.
Only built-in Spark functions are used.
"""

from collections.abc import Mapping
from numbers import Integral

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewell.llm.frames import (
    materialize,
    pack_rows,
    rank_by_draw,
    unpack_rows,
    salt_duplicate_draws,
)
from ratewell.sources.scratch import broadcast_if_small

_OTHERS_KEY = "others"
# Aggregates over the slots of one period. ``picks`` holds each slot's source as an index into ``weights``.
_EARLIEST_DEADLINE_FIRST = """
aggregate(
    sequence(0L, period - 1),
    named_struct('sent', array_repeat(0L, size(weights)), 'picks', CAST(array() AS array<int>)),
    (state, slot) -> transform(
        array(array_min(transform(weights, (weight, source) -> if(
            state.sent[source] * period DIV weight <= slot,
            named_struct('deadline', ((state.sent[source] + 1) * period + weight - 1) DIV weight, 'source', source),
            NULL))).source),
        pick -> named_struct(
            'sent', transform(state.sent, (sent, source) -> sent + if(source = pick, 1, 0)),
            'picks', array_append(state.picks, pick)))[0],
    state -> state.picks)
"""


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int],
    others: int = 0,
    slots: int | None = None,
    block_size: int = 1,
    seed: int = 0,
    size: Column | int = 1,
) -> DataFrame:
    """Interleave rows so that each ``source`` appears in proportion to its integer weight.

    Sources missing from ``weights`` are pooled into one source with weight ``others``. Each source's rows are ordered
    pseudorandomly by ``doc_id`` and ``seed`` and split into blocks of ``block_size``; the last may be partial. Adds
    the columns ``target_share``, ``block``, the block's ``release``, ``deadline`` and ``slot``, and ``in_mix``, which
    is true for the first ``slots`` slots. By default the mix ends when the first source is exhausted; in a longer
    mix, an exhausted source's slots stay empty. Existing columns with these names are overwritten.

    Blocks and weights are measured in rows unless ``size`` gives each row's length, e.g. in tokens or bytes. Each row
    is assigned entirely to the block in which it starts. Sizes that are null or below 1 are treated as 1.

    Every input row is returned once, including duplicates, and its text is not used. Null is treated as a regular
    source. Zero-weight sources get no slots and are excluded from the mix; weights of sources with no rows are
    ignored. Deadline ties are broken by source sort order. Rows with duplicate or null ids are randomized like any
    others and treated as interchangeable within a source. Empty input produces an empty result.

    Ranking a large source is distributed across tasks. The period is computed once, in O(sum(weights) * len(weights)).
    """
    if block_size < 1 or not all(
        isinstance(value, Integral) and value >= 0
        for value in (*weights.values(), others)
    ):
        raise ValueError(
            "Weights are whole numbers from 0, and the size of a block is at least 1."
        )
    weights_by_key = {
        "" if source is None else f"={source}": int(weight)
        for source, weight in weights.items()
    }
    key = F.when(_source_key().isin(list(weights_by_key)), _source_key()).otherwise(
        _OTHERS_KEY
    )
    packed = _pack_with_draws(
        docs, key, F.greatest(F.lit(size).cast("long"), F.lit(1)), seed
    )
    weight = F.map_from_arrays(
        F.lit([*weights_by_key, _OTHERS_KEY]), F.lit([*weights_by_key.values(), others])
    )[F.col("key")].cast("long")
    block_counts = packed.groupBy("key").agg(
        F.expr(f"(sum(size) + {block_size - 1}) DIV {block_size}").alias("blocks")
    )
    schedule = materialize(
        _build_schedule(block_counts.withColumn("weight", weight).filter("weight > 0"))
    )
    if slots is None:
        first_empty_slot = schedule.filter("turn = blocks % weight").selectExpr(
            "min(blocks DIV weight * period + offset)"
        )
        slots = first_empty_slot.first()[0] or 0
    blocks = rank_by_draw(packed, "key", "id", size=F.col("size")).withColumn(
        "block", F.expr(f"rank DIV {block_size}")
    )
    return unpack_rows(
        _with_slots(blocks, schedule),
        target_share=F.coalesce(F.col("weight") / F.col("period"), F.lit(0.0)),
        block=F.col("block"),
        release=F.expr("block * period DIV weight"),
        deadline=F.expr("((block + 1) * period + weight - 1) DIV weight"),
        slot=F.col("slot"),
        in_mix=F.coalesce(F.col("slot") < slots, F.lit(False)),
    )


def balance_sources(
    docs: DataFrame,
    max_share: float = 0.2,
    named_sources: int = 200,
    slots_per_source: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Interleave rows like :func:`mix_sources`, preserving the input proportions but capping dominant sources.

    Each source's quota is its row count, capped at the larger of ``max_share`` of the input and the mean source size.
    Quotas are scaled and rounded up to integer weights averaging about ``slots_per_source``. Each source stops at its
    own quota and leaves its remaining slots empty, so a source below the cap keeps all of its rows.

    The ``named_sources`` largest sources each get their own weight. To bound the period, the rest share one pooled
    weight in proportion to their quotas and fill its slots in deadline order. A pooled source never misses a deadline,
    but may run ahead of its share by less than one row plus the ratio of its quota to the mean pooled quota.
    """
    source_counts = materialize(docs.groupBy(_source_key().alias("key")).count())
    total_rows, num_sources = source_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.greatest(F.count("*"), F.lit(1))
    ).first()
    top_keys = [
        key
        for key, _ in source_counts.orderBy(F.desc("count"), "key").take(named_sources)
    ]
    row_cap = max(int(max_share * total_rows), -(-total_rows // num_sources))
    is_top_source = F.col("key").isin(top_keys)
    quotas = source_counts.select("key", F.least("count", F.lit(row_cap)).alias("aim"))
    total_quota, pooled_quota = (
        value or 0
        for value in quotas.agg(
            F.sum("aim"), F.sum(F.when(~is_top_source, F.col("aim")))
        ).first()
    )
    num_periods = max(1, total_quota // (slots_per_source * max(1, len(top_keys))))
    weights = quotas.groupBy(
        F.when(is_top_source, F.col("key")).otherwise(_OTHERS_KEY).alias("key")
    ).agg(
        F.sum("aim").alias("blocks"),
        F.expr(f"(sum(aim) + {num_periods - 1}) DIV {num_periods}").alias("weight"),
    )
    ranked = rank_by_draw(
        _pack_with_draws(docs, _source_key(), F.lit(1), seed), "key", "id"
    )
    # ``part / whole`` is the source's fraction of its key's weight.
    blocks = ranked.filter(is_top_source).selectExpr(
        "row", "key", "rank", "rank AS block", "1L AS part", "1L AS whole"
    )
    if pooled_quota:
        pooled_blocks = _assign_blocks_by_deadline(
            ranked.filter(~is_top_source).join(broadcast_if_small(quotas), "key")
        )
        blocks = blocks.union(
            pooled_blocks.selectExpr(
                "row", f"'{_OTHERS_KEY}'", "rank", "block", "aim", f"{pooled_quota}L"
            )
        )
    share_denominator = "CAST(period AS decimal(19)) * whole"
    share_numerator = "(weight * part)"
    return unpack_rows(
        _with_slots(blocks, materialize(_build_schedule(weights))),
        target_share=F.expr(f"{share_numerator} / (period * whole)"),
        block=F.col("rank"),
        release=F.expr(f"{share_denominator} * rank DIV {share_numerator}"),
        deadline=F.expr(
            f"({share_denominator} * (rank + 1) + {share_numerator} - 1) DIV {share_numerator}"
        ),
        slot=F.col("slot"),
        in_mix=F.col("rank") < row_cap,
    )


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that preserves the sort order of source names."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _pack_with_draws(
    docs: DataFrame, key: Column, size: Column, seed: int
) -> DataFrame:
    draw = F.xxhash64(F.lit(seed), key, "doc_id")
    return salt_duplicate_draws(
        pack_rows(docs, key=key, id=F.col("doc_id"), size=size, draw=draw)
    )


def _assign_blocks_by_deadline(df: DataFrame) -> DataFrame:
    """Add ``block``, the row's global position when ordered by its relative deadline, ``(rank + 1) / aim``.

    Many rows can share a deadline, so distinct deadlines are sorted first and rows are randomly ordered within each.
    """
    df = df.withColumn("due", F.expr("(rank + 1) / aim")).withColumnRenamed(
        "rank", "own_rank"
    )
    # ``draw`` increases with the deadline, so ranking is range-partitioned by deadline.
    deadlines = (
        df.groupBy("due")
        .count()
        .selectExpr(
            "*", "0 AS pool", "bigint((least(due, 1D) - 0.5D) * 1.8E19) AS draw"
        )
    )
    deadlines = materialize(
        rank_by_draw(deadlines, "pool", "due", size=F.col("count")).selectExpr(
            "due", "rank AS earlier"
        )
    )
    return (
        rank_by_draw(df, "due", "key")
        .join(broadcast_if_small(deadlines), "due")
        .selectExpr("row", "aim", "own_rank AS rank", "earlier + rank AS block")
    )


def _with_slots(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add the ``slot`` of each row's ``block``, and the ``weight`` and ``period`` of its ``key``."""
    return (
        df.join(
            broadcast_if_small(
                schedule.filter("turn = 0").select("key", "weight", "period")
            ),
            "key",
            "left",
        )
        .withColumn("turn", F.col("block") % F.col("weight"))
        .join(
            broadcast_if_small(schedule.select("key", "turn", "offset")),
            ["key", "turn"],
            "left",
        )
        .withColumn("slot", F.expr("block DIV weight * period + offset"))
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Return one row per slot in the period, with its ``offset``, source and index within that source (``turn``)."""
    return (
        sources.agg(
            F.sort_array(F.collect_list(F.struct("key", "weight", "blocks"))).alias(
                "sources"
            ),
            F.sum("weight").alias("period"),
        )
        .withColumn("weights", F.explode(F.array("sources.weight")))
        .select(
            "sources",
            "period",
            F.posexplode(F.expr(_EARLIEST_DEADLINE_FIRST)).alias("offset", "pick"),
        )
        .select("period", "offset", F.inline(F.array(F.get("sources", "pick"))))
        .withColumn(
            "turn",
            F.row_number()
            .over(Window.partitionBy("key").orderBy("offset"))
            .cast("long")
            - 1,
        )
    )
