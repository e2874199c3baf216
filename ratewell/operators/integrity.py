"""Table-level constraint validation and data quality checks for the store.

Per-batch and per-key results are aggregated first and joined back. A window would pull all rows of a
request, or all rows with a null id, into one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.functions.numbers import to_storable_rate
from ratewell.functions.times import interval
from ratewell.operators.history import is_error, is_success
from ratewell.session import estimate_num_partitions, get_rows_per_task
from ratewell.settings import (
    ERROR,
    MAX_CODE_LENGTH,
    MAX_REQUEST_TYPE_LENGTH,
    MAX_STATUS_LENGTH,
    PENDING,
    POLL_INTERVAL,
    SUCCESS,
)


def union_tables(**tables: DataFrame) -> DataFrame:
    """Union tables by column name with a leading ``table_name`` column, filling missing columns with null."""
    result, *rest = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def flag_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` marking rows that match ``keys``, which must be unique."""
    joined = df.join(keys.withColumn(flag_col, F.lit(True)), keys.columns, "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def validate_rows(staged_requests: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Return the first column constraint each staged row violates, or null. Key constraints are not checked."""
    rates = propagate_batch_rejections(
        staged_rates.withColumn("reject_reason", _rate_violation())
    )
    return union_tables(
        staged_requests=staged_requests.select(
            "row_id", _request_violation().alias("reject_reason")
        ),
        staged_rates=rates.select("row_id", "reject_reason"),
    )


def validate_requests(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` to incoming audit rows; null means the row is accepted.

    If several valid rows share an unused id, the one with the lowest ``row_id`` is accepted.
    """
    checked = incoming.withColumn(
        "flaw", F.when(F.col("id").isNull(), "null_id").otherwise(_request_violation())
    )
    first_per_id = (
        checked.filter(F.col("flaw").isNull())
        .groupBy("id")
        .agg(F.min("row_id").alias("row_id"))
    )
    accepted = first_per_id.join(
        _find_existing_keys(stored, incoming, "id"), "id", "left_anti"
    ).select("row_id")
    reason = F.coalesce("flaw", F.when(~F.col("wins"), "duplicate_id"))
    return flag_matches(checked, accepted, "wins").select(
        *incoming.columns, reason.alias("reject_reason")
    )


def validate_rates(
    incoming: DataFrame, stored: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add a row-level ``reject_reason`` to incoming rates; see :func:`propagate_batch_rejections` for batches."""
    ids = incoming.select("id").unionByName(_find_existing_keys(stored, incoming, "id"))
    duplicate_ids = ids.groupBy("id").count().filter(F.col("count") > 1).select("id")
    parent_ids = _find_existing_keys(
        requests.selectExpr("id AS request_id"), incoming, "request_id"
    )
    reason = F.coalesce(
        _rate_violation(),
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("contested"), "duplicate_id")
        .when(
            F.col("request_id").isNotNull() & ~F.col("has_parent"), "unknown_request"
        ),
    )
    flagged = flag_matches(
        flag_matches(incoming, duplicate_ids, "contested"), parent_ids, "has_parent"
    )
    return flagged.select(*incoming.columns, reason.alias("reject_reason"))


def propagate_batch_rejections(rates: DataFrame) -> DataFrame:
    """Reject all rates of a request if any is rejected. Rates with a null ``request_id`` are unaffected."""
    rejected_ids = (
        rates.filter(F.col("reject_reason").isNotNull()).select("request_id").distinct()
    )
    reason = F.coalesce("reject_reason", F.when(F.col("spoiled"), "batch_rejected"))
    return (
        flag_matches(rates, rejected_ids, "spoiled")
        .withColumn("reject_reason", reason)
        .select(*rates.columns)
    )


def key_violations(
    requests: DataFrame,
    responses: DataFrame,
    staged_requests: DataFrame,
    staged_rates: DataFrame,
) -> DataFrame:
    """Report the null ids, duplicate ids and orphans that would result from loading staged rows unvalidated."""

    def union_keys(stored: DataFrame, staged: DataFrame, key: str) -> DataFrame:
        return stored.select(key).unionByName(staged.select(key)).toDF("key_value")

    def to_report(keys: DataFrame, violation: str) -> DataFrame:
        return keys.select(
            F.lit(violation).alias("violation"),
            "key_value",
            F.col("count").alias("row_count"),
        )

    def count_by_key(keys: DataFrame) -> DataFrame:
        """Repartition, then count: keys are mostly distinct, so pre-aggregation would hold a task's input in memory."""
        return (
            keys.filter("key_value IS NOT NULL")
            .repartition(num_partitions, "key_value")
            .groupBy("key_value")
            .count()
        )

    def find_invalid_ids(ids: DataFrame) -> DataFrame:
        nulls = ids.filter("key_value IS NULL").groupBy("key_value").count()
        return to_report(nulls, "null_id").union(
            to_report(count_by_key(ids).filter("count > 1"), "duplicate_id")
        )

    request_ids = union_keys(requests, staged_requests, "id")
    rate_ids = union_keys(responses, staged_rates, "id")
    num_partitions = estimate_num_partitions(request_ids, rate_ids)
    parent_ids = count_by_key(union_keys(responses, staged_rates, "request_id"))
    orphans = to_report(
        parent_ids.join(count_by_key(request_ids), "key_value", "left_anti"), "orphan"
    )
    return union_tables(
        requests=find_invalid_ids(request_ids),
        responses=find_invalid_ids(rate_ids).union(orphans),
    )


def audit_store(
    requests: DataFrame, responses: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Run the data quality checks not enforced by constraints, returning one finding per row and failed check."""
    return union_tables(
        requests=_audit_requests(requests, responses),
        responses=_audit_responses(requests, responses, currencies),
    )


def _audit_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    return _explode_findings(
        flag_matches(
            requests, responses.selectExpr("request_id AS id").distinct(), "has_rates"
        ),
        unknown_status=~F.col("status").isin(PENDING, SUCCESS, ERROR),
        no_timestamp=F.col("timestamp").isNull(),
        success_without_rates=is_success() & ~F.col("has_rates"),
        error_without_message=is_error()
        & (F.coalesce("error_message", F.lit("")) == ""),
    )


def _audit_responses(
    requests: DataFrame, responses: DataFrame, currencies: DataFrame
) -> DataFrame:
    duplicate_codes = (
        responses.filter(F.col("request_id").isNotNull())
        .groupBy("request_id", "currency_code")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .groupBy("request_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("currency_code", "first_id"))
            ).alias("first_ids")
        )
    )
    # Combine the request-level data first so the rates are shuffled for only one join.
    parents = requests.selectExpr(
        "id AS request_id", "timestamp AS request_time", "status"
    )
    per_request = parents.join(duplicate_codes, "request_id", "full")
    rates = flag_matches(responses, currencies.select("currency_code"), "in_catalog")
    return _explode_findings(
        rates.join(per_request, "request_id", "left"),
        no_request=F.col("status").isNull(),
        request_not_success=~is_success(),
        repeated_code=F.col("id") > F.col("first_ids")[F.col("currency_code")],
        non_positive_rate=F.col("rate") <= 0,
        unknown_code=~F.col("in_catalog"),
        no_timestamp=F.col("timestamp").isNull(),
        late_rate=F.col("timestamp") - F.col("request_time") > interval(POLL_INTERVAL),
    )


def _explode_findings(df: DataFrame, **conditions: Column) -> DataFrame:
    findings = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return df.select("id", F.explode(findings).alias("finding")).filter(
        F.col("finding").isNotNull()
    )


def _find_existing_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the stored keys that also appear in ``incoming``.

    With this join order, a small batch only needs a scan of the store, and the lower bound lets it skip older rows.
    A large batch uses a shuffle hash join, so no task has to buffer and sort its partition of the store.
    """
    candidates = stored.select(key).filter(
        F.col(key) >= incoming.select(F.min(key)).scalar()
    )
    keys = incoming.select(key).distinct()
    is_large = incoming.count() > get_rows_per_task(incoming.sparkSession)
    return candidates.join(
        keys.hint("shuffle_hash") if is_large else keys, key, "left_semi"
    )


def _text_violation(column: str, max_length: int) -> Column:
    too_long = F.length(column) > max_length
    return F.when(F.col(column).isNull(), f"null_{column}").when(
        too_long, f"long_{column}"
    )


def _request_violation() -> Column:
    return F.coalesce(
        _text_violation("request_type", MAX_REQUEST_TYPE_LENGTH),
        _text_violation("status", MAX_STATUS_LENGTH),
    )


def _rate_violation() -> Column:
    return (
        _text_violation("currency_code", MAX_CODE_LENGTH)
        .when(F.col("rate").isNull(), "null_rate")
        .when(to_storable_rate(F.col("rate")).isNull(), "rate_out_of_range")
    )
