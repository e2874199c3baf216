"""Extract templates from log messages without a predefined pattern list.

Three steps each replace variable content with a wildcard. Only the first scans every record; the others operate
on the remaining distinct patterns, using aggregation rather than pairwise comparison.

1. Mask tokens containing digits, addresses and quoted text, then collapse adjacent wildcards.
2. Mask a token when several patterns differ only in that token.
3. Mask the last clause when several single-occurrence patterns differ only there, e.g. free-form exception text.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.functions.numbers import percent_of
from ratewell.functions.times import interval
from ratewell.sources.scratch import checkpoint

WILDCARD = "<*>"
_VARIABLE = r'"[^"\n]*+"|(?<![\w.@/-])(?:\w++://\S++|(?=[\w.@/-]*?[\d@])[\w.@/-]++)'
_WILDCARD_RUN = r"<\*>(?:[ :,-]*+<\*>)++"
_SOURCE_COLUMNS = ["logger", "level"]


def log_message_templates(
    records: DataFrame, min_variants: int = 4, new_within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return counts, first and last seen times and the earliest message per logger, level and ``template``.

    Every record is assigned to exactly one template. ``is_new`` flags templates first seen in the last
    ``new_within`` of the logs. Results are sorted with new templates first, then by ascending record count.
    """
    masked = F.col("message")
    for pattern, replacement in (
        (_VARIABLE, WILDCARD),
        (r"\s+", " "),
        (_WILDCARD_RUN, WILDCARD),
    ):
        masked = F.regexp_replace(masked, pattern, replacement)
    patterns = records.select(
        *_SOURCE_COLUMNS,
        F.trim(masked).alias("template"),
        F.lit(1).alias("record_count"),
        F.struct("logged_at", "message").alias("earliest"),
        F.col("logged_at").alias("last_seen"),
    )
    templates = _merge_templates(
        _mask_clauses(
            _merge_templates(_mask_words(_merge_templates(patterns), min_variants)),
            min_variants,
        )
    )
    total_count, log_end = (
        templates.select(agg).scalar()
        for agg in (F.sum("record_count"), F.max("last_seen"))
    )
    return templates.select(
        *_SOURCE_COLUMNS,
        "template",
        "record_count",
        percent_of(F.col("record_count"), total_count).alias("share_percent"),
        F.col("earliest.logged_at").alias("first_seen"),
        "last_seen",
        (F.col("earliest.logged_at") > log_end - interval(new_within)).alias("is_new"),
        F.col("earliest.message").alias("example"),
    ).orderBy(F.desc("is_new"), "record_count", "template", *_SOURCE_COLUMNS)


def _merge_templates(patterns: DataFrame) -> DataFrame:
    return checkpoint(
        patterns.groupBy(*_SOURCE_COLUMNS, "template").agg(
            F.sum("record_count").alias("record_count"),
            F.min("earliest").alias("earliest"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _mask_words(patterns: DataFrame, min_variants: int) -> DataFrame:
    def hash_word(word: Column, pos: Column) -> Column:
        return F.xxhash64(pos, word)

    # XOR the word hashes so that one more XOR gives the hash of the pattern without a given word.
    words = F.split("template", " ")
    pattern_id = F.aggregate(
        F.transform(words, hash_word),
        F.xxhash64(*_SOURCE_COLUMNS),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    patterns = patterns.withColumn("pattern_id", pattern_id)
    positions = (
        patterns.filter(F.size(words) > 2)
        .select("pattern_id", F.posexplode(words).alias("at", "word"))
        .withColumn(
            "rest",
            F.col("pattern_id").bitwiseXOR(hash_word(F.col("word"), F.col("at"))),
        )
    )
    variant_groups = (
        positions.groupBy("rest").count().filter(F.col("count") >= min_variants)
    )
    mask_positions = (
        positions.join(variant_groups, "rest", "left_semi")
        .groupBy("pattern_id")
        .agg(F.collect_set("at").alias("open"))
    )
    masked = F.transform(
        words,
        lambda word, pos: F.when(F.array_contains("open", pos), WILDCARD).otherwise(
            word
        ),
    )
    return patterns.join(mask_positions, "pattern_id", "left").withColumn(
        "template", F.array_join(masked, " ")
    )


def _mask_clauses(patterns: DataFrame, min_variants: int) -> DataFrame:
    prefix = F.nullif(F.regexp_extract("template", r"(?s)\A(.*: )", 1), F.lit(""))
    patterns = patterns.withColumn(
        "lead_in", F.when(F.col("record_count") == 1, prefix)
    )
    keys = [*_SOURCE_COLUMNS, "lead_in"]
    variant_groups = (
        patterns.groupBy(*keys).count().filter(F.col("count") >= min_variants)
    )
    masked = F.when(F.col("count").isNotNull(), F.concat("lead_in", F.lit(WILDCARD)))
    return patterns.join(variant_groups, keys, "left").withColumn(
        "template", F.coalesce(masked, "template")
    )
