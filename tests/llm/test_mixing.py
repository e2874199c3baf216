"""Tests for source mixing, checked against a sequential reference scheduler."""

import math
from collections import Counter
from fractions import Fraction
from itertools import count

import pytest

from ratewell.llm import mixing
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_rows_preserved,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_rows


def corpus(spark, sizes):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, None, None, source) for n, source in enumerate(Counter(sizes).elements())],
    )


def reference_schedule(weights, block_counts):
    """Yield (slot, source, block, release, deadline) for each slot until the selected source is exhausted."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    emitted = Counter()
    for slot in count():
        candidates = [
            (math.ceil((emitted[name] + 1) / share), name, emitted[name] // share)
            for name, share in shares.items()
        ]
        deadline, source, release = min(
            candidate for candidate in candidates if candidate[2] <= slot
        )
        if emitted[source] == block_counts[source]:
            return
        yield slot, source, emitted[source], release, deadline
        emitted[source] += 1


@pytest.mark.parametrize(
    ("weights", "block_rows"),
    [({"a": 7, "b": 4, "c": 2}, 1), ({"a": 12} | dict.fromkeys("bcdefghijklm", 1), 3)],
    ids=["uneven", "one heavy among many"],
)
def test_earliest_deadline_first_stays_within_one_block_of_target(
    spark, weights, block_rows
):
    mixed_df = mixing.mix_sources(
        corpus(spark, dict.fromkeys(weights, 200)), weights, block_size=block_rows
    )
    slots = sorted(
        set(
            collect_rows(
                mixed_df.filter("in_mix")[
                    "slot", "source", "block", "release", "deadline"
                ]
            )
        )
    )
    assert slots == list(
        reference_schedule(weights, dict.fromkeys(weights, math.ceil(200 / block_rows)))
    )
    emitted, period = Counter(), sum(weights.values())
    for slot, source, _, release, deadline in slots:
        emitted[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(emitted[name] * period - weight * (slot + 1)) < period
            for name, weight in weights.items()
        )


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = corpus(spark, {"a": 50, "b": 50})
    baseline, repartitioned, reseeded = (
        sorted(collect_rows(mixing.mix_sources(df, {"a": 1, "b": 2}, seed=seed)))
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_weights_can_apply_to_token_counts(spark):
    rows = [(n, "long", 40 + n % 21) for n in range(200)] + [
        (n, "short", [None, 0, 4, 9][n % 4]) for n in range(4000)
    ]
    docs_df = create_df(spark, "doc_id long, source string, tokens int", rows)
    mixed_df = mixing.mix_sources(
        docs_df, {"long": 3, "short": 1}, block_size=200, size=docs_df.tokens
    ).filter("in_mix")
    token_counts = Counter()
    for _, source, tokens in sorted(
        collect_rows(mixed_df.selectExpr("slot", "source", "greatest(tokens, 1)"))
    ):
        token_counts[source] += tokens
        assert abs(token_counts["long"] - 0.75 * token_counts.total()) < 200 + 60
    assert token_counts["long"] == sum(tokens for _, _, tokens in rows[:200])


def test_duplicate_rows_are_evenly_distributed(spark):
    docs_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'a' AS source"
    )
    mixed_rows = collect_rows(mixing.mix_sources(docs_df, {"a": 1})["slot", "doc_id"])
    assert sorted(slot for slot, _ in mixed_rows) == list(range(3000))
    duplicates_per_decile = Counter(
        slot // 300 for slot, doc_id in mixed_rows if doc_id == 0
    )
    assert (
        len(duplicates_per_decile) == 10 and max(duplicates_per_decile.values()) < 140
    )


def test_edge_case_rows(spark):
    rows = [
        (1, "x" * 10**6, None, "a"),
        (2, "", None, "a"),
        (2, "", None, "a"),
        (None, None, None, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, (3, "", None, ""), (4, "", None, "unwanted")],
        )
    )
    mixed_df = mixing.mix_sources(
        docs_df, {"a": 3, None: 1, "unwanted": 0, "absent": 5}
    )
    assert_rows_preserved(mixed_df, docs_df, "block", "slot", "in_mix")
    assert set(collect_rows(mixed_df["source", "target_share", "slot", "in_mix"])) == {
        *[("a", 0.75, slot, True) for slot in (0, 1, 3)],
        (None, 0.25, 2, True),
        ("", 0.0, None, False),
        ("unwanted", 0.0, None, False),
    }


def test_balancing_downsamples_dominant_source_and_keeps_small_source(spark):
    sizes = {"hot": 2000, "tiny": 2} | dict.fromkeys("abcde", 400)
    mixed_df = mixing.balance_sources(corpus(spark, sizes))
    assert dict(
        collect_rows(mixed_df.filter("in_mix").groupBy("source").count())
    ) == sizes | {"hot": 800}


def test_balancing_meets_exact_target_count_per_source(spark):
    sizes = {"hot": 3300, "small": 85, None: 371} | dict.fromkeys("abcdefgh", 777)
    mixed_df = mixing.balance_sources(corpus(spark, sizes)).filter("in_mix")
    rows = collect_rows(mixed_df["source", "release", "slot", "deadline"])
    assert Counter(row[0] for row in rows) == sizes | {"hot": sum(sizes.values()) // 5}
    assert len({row[2] for row in rows}) == len(rows)
    assert all(release <= slot < deadline for _, release, slot, deadline in rows)


def test_many_small_sources_are_pooled_under_one_weight(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS source"
    )
    mixed_df = mixing.balance_sources(
        docs_df, named_sources=1, slots_per_source=130
    ).filter("in_mix")
    assert dict(collect_rows(mixed_df.groupBy(mixed_df.source == "hot").count())) == {
        True: 12_000,
        False: 40_000,
    }
    assert collect_rows(mixed_df.selectExpr("count(DISTINCT slot)", "max(slot)")) == [
        (52_000, 51_999)
    ]


def test_pooled_sources_keep_individual_shares_and_deadlines(spark):
    sizes = {"large": 300} | {f"site{n}": 1 + n % 40 for n in range(80)}
    total, emitted = sum(sizes.values()), Counter()
    mean_target_count = (total - 300) / 80
    mixed_df = mixing.balance_sources(
        corpus(spark, sizes), named_sources=1, slots_per_source=97
    ).filter("in_mix")
    rows = sorted(
        collect_rows(
            mixed_df["slot", "source", "target_share", "block", "release", "deadline"]
        )
    )
    assert [row[0] for row in rows] == list(range(total))
    for slot, source, target_share, block, release, deadline in rows:
        share = Fraction(sizes[source], total)
        assert target_share == pytest.approx(float(share))
        assert (block, release, deadline) == (
            emitted[source],
            block // share,
            math.ceil((block + 1) / share),
        )
        emitted[source] += 1
        assert (
            slot < deadline
            and emitted[source] - share * (slot + 1)
            < 1 + sizes[source] / mean_target_count
        )


def test_rejects_fractional_weights(spark):
    with pytest.raises(ValueError, match="whole numbers"):
        mixing.mix_sources(corpus(spark, {"a": 1}), {"a": 0.5})


def test_empty_tables(spark):
    assert collect_rows(mixing.balance_sources(corpus(spark, {}))) == []
    assert collect_rows(
        mixing.mix_sources(corpus(spark, {"a": 1}), {}).select("in_mix")
    ) == [(False,)]
