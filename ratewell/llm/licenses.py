"""License detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization lowercases the text, normalizes spelling variants, and strips punctuation, whitespace, list markers
and copyright lines. Two texts are the same license if their canonical forms have the same SHA-256 digest. Any other
difference in wording prevents a match, since a single word can change what a license permits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.llm import license_texts
from ratewell.llm.frames import materialize
from ratewell.sources.scratch import broadcast_if_small

# Require a copyright symbol, year or placeholder, since a wrapped line of license text can start "copyright notice".
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *+\d{4})[^\n]*+"
)
_LIST_MARKER_PATTERN = r"(?:\d{1,2}[.)]|\(?[a-z]\)|\(\d{1,2}\)) (?= *+\p{L})"
_IGNORED_PREFIX_PATTERN = (
    rf"(?md)^[ \t#*/;%!<>-]*+(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})"
)
_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}\n]{2,}|[^\p{L}\p{N}\n ]"


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Match each document's ``text`` against a catalog of known licenses.

    ``known`` has the columns ``license`` and ``text`` and defaults to the built-in catalog.

    Returns ``doc_id``; ``digest``, the hash of the full canonical text; ``license``, the license matching the full
    text, if any; and ``licenses``, the sorted licenses matching the full text or any complete paragraph or line, which
    also detects notices embedded in longer documents. Other input columns are ignored.

    The result has one row per id and digest, so duplicate rows are collapsed; null is treated as a regular id. Text
    that is null or empty after canonicalization has a null digest and no licenses. If several licenses share a text,
    all appear in ``licenses`` and ``license`` is the first by name. Catalog rows containing nulls are skipped.

    Only digests are shuffled. The catalog is broadcast if its row count is small enough.
    """
    known = built_in_licenses(docs.sparkSession) if known is None else known
    known_digests = materialize(
        known.select(
            "license",
            _join_canonical_lines(_canonicalize_lines(F.col("text"))).alias("text"),
        )
        .select("license", F.sha2("text", 256).alias("part"))
        .dropna()
        .distinct()
    )
    lines = docs.select(
        "doc_id",
        F.explode(F.array(_canonicalize_lines(F.col("text").cast("string")))).alias(
            "lines"
        ),
    )
    segments = F.array_remove(
        F.concat(F.split("lines", "\n\n"), F.split("lines", "\n")), F.col("lines")
    )
    hashed = lines.withColumns(
        {"digest": _digest(F.col("lines")), "parts": F.transform(segments, _digest)}
    )
    parts = hashed.select(
        "doc_id",
        "digest",
        F.explode_outer(F.array_prepend("parts", F.col("digest"))).alias("part"),
    )
    is_full_text = F.col("part").eqNullSafe(F.col("digest"))
    return (
        parts.join(broadcast_if_small(known_digests), "part", "left")
        .filter(is_full_text | F.col("license").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.array_min(F.collect_set(F.when(is_full_text, F.col("license")))).alias(
                "license"
            ),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for common licenses: titled and untitled texts, one-line notices, SPDX tags."""
    names = [
        (spdx, name)
        for spdx, aliases in license_texts.NAMES.items()
        for name in aliases
    ]
    texts = [*license_texts.FULL_TEXTS.items()]
    texts += [
        (spdx, f"SPDX-License-Identifier: {spdx}") for spdx in license_texts.NAMES
    ]
    texts += [
        (spdx, f"{article}{name}\n{license_texts.FULL_TEXTS[spdx]}")
        for spdx, name in names
        if spdx in license_texts.FULL_TEXTS
        for article in ("", "The ")
    ]
    notices = (
        _literal_rows(spark, names)
        .withColumn("subject", F.explode(F.lit(license_texts.NOTICE_SUBJECTS)))
        .withColumn("verb", F.explode(F.lit(license_texts.NOTICE_VERBS)))
        .withColumn("article", F.explode(F.lit(license_texts.ARTICLES)))
        .select(
            "license",
            F.concat_ws(
                " ", "subject", "verb", F.lit("under"), "article", "text"
            ).alias("text"),
        )
    )
    return _literal_rows(spark, texts).union(notices)


def _literal_rows(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    columns = [F.lit(list(column)) for column in zip(*rows)]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(*columns)))
        .toDF("license", "text")
    )


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize each line of ``text``, preserving line breaks."""
    text = F.regexp_replace(
        F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n")), "\r", "\n"
    )
    text = F.replace(
        F.regexp_replace(text, _IGNORED_PREFIX_PATTERN, ""), F.lit("&"), F.lit(" and ")
    )
    spaced = F.regexp_replace(
        F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit("\n "))),
        _PUNCTUATION_PATTERN,
        " ",
    )
    return F.replace(F.transform(F.array(spaced), _normalize_spelling)[0], F.lit(" "))


def _normalize_spelling(spaced: Column) -> Column:
    """Normalize spelling variants. Most texts have none, so a single regex check skips the replacements."""
    replacements = {
        variant.replace(" ", r"\s+"): canonical
        for variant, canonical in license_texts.EQUIVALENT_SPELLINGS.items()
    }
    normalized = spaced
    for pattern, canonical in replacements.items():
        normalized = F.regexp_replace(normalized, f" {pattern}", f" {canonical}")
    return F.when(spaced.rlike(f" (?:{'|'.join(replacements)})"), normalized).otherwise(
        spaced
    )


def _join_canonical_lines(lines: Column) -> Column:
    """Join canonical lines, stripping "all rights reserved" as copyright boilerplate unless it is the only content."""

    def strip_rights_reserved(text: Column) -> Column:
        return F.coalesce(
            F.nullif(F.replace(text, F.lit("allrightsreserved")), F.lit("")),
            F.nullif(text, F.lit("")),
        )

    return F.transform(F.array(F.replace(lines, F.lit("\n"))), strip_rights_reserved)[0]


def _digest(lines: Column) -> Column:
    return F.sha2(_join_canonical_lines(lines), 256)
