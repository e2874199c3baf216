"""Profile provider payloads over time to detect schema drift and changes in currency coverage.

Payloads have few distinct shapes. Each payload is reduced to its shape before any shuffle, and shapes are
counted before being exploded into one row per field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.functions import json
from ratewell.operators.payloads import ANSWERED, is_success_sql, with_json_members


def payload_schema_drift(polls: DataFrame) -> DataFrame:
    """Return the poll count and first and last seen times for each top-level field and JSON type."""
    first_char = f"left({json.get_member('members', 'name')}, 1)"
    fields = f"transform(array_distinct(map_keys(members)), name -> struct(name AS name, {first_char} AS initial))"
    return (
        _count_shapes(with_json_members(polls), fields=fields)
        .select("*", F.inline_outer("fields"))
        .dropna(subset="name")
        .groupBy(
            F.expr(json.token_text("name")).alias("field_name"),
            F.expr(json.kind("initial")).alias("json_type"),
        )
        .agg(F.sum("polls").alias("poll_count"), *_first_last_seen_aggs())
    )


def payload_currency_catalog(polls: DataFrame, currencies: DataFrame) -> DataFrame:
    """Reconcile the currency codes in successful payloads with the catalog, returning every code found in either."""
    rates_if_successful = F.expr(
        f"CASE WHEN {is_success_sql('members')} THEN offers END"
    )
    parsed = with_json_members(polls.filter(ANSWERED)).withColumn(
        "offers", rates_if_successful
    )
    # Looking up a code's last value is expensive, so only check codes with at least one non-numeric value.
    candidate_codes = (
        f"map_keys(map_filter(offers, (code, token) -> NOT {json.is_number('token')}))"
    )
    shapes = _count_shapes(
        parsed,
        codes="map_keys(offers)",
        non_numbers=f"filter({candidate_codes}, code -> NOT {json.is_number(json.get_member('offers', 'code'))})",
    )
    observed_codes = (
        shapes.withColumn("code", F.explode_outer(F.array_distinct("codes")))
        .dropna(subset="code")
        .withColumn("currency_code", F.expr(json.token_text("code")))
    )
    catalog_codes = currencies.selectExpr(
        "currency_code", "0 AS polls", "true AS listed"
    )
    return (
        observed_codes.unionByName(catalog_codes, allowMissingColumns=True)
        .groupBy("currency_code")
        .agg(
            F.sum("polls").alias("poll_count"),
            F.sum(F.expr("if(array_contains(non_numbers, code), polls, 0)")).alias(
                "non_number_count"
            ),
            *_first_last_seen_aggs(),
            (F.count("listed") > 0).alias("in_catalog"),
        )
    )


def _count_shapes(polls: DataFrame, **shape_exprs: str) -> DataFrame:
    """Return the distinct poll count and first and last seen times, grouped by ``shape_exprs``.

    Explode the result with an outer generator; otherwise Spark infers a filter that parses the bodies again.
    """
    return (
        polls.selectExpr(
            "poll_id",
            "completed_at",
            *[f"{sql} AS {name}" for name, sql in shape_exprs.items()],
        )
        .distinct()
        .groupBy(*shape_exprs)
        .agg(
            F.count("*").alias("polls"),
            F.min("completed_at").alias("first_seen"),
            F.max("completed_at").alias("last_seen"),
        )
    )


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
