"""Parameters and SQL fragments shared across query modules."""

from datetime import datetime

from ratewell.settings import TARGET_CURRENCIES

# Reporting time for the predefined queries, fixed so that their results are reproducible.
AS_OF = datetime(2024, 1, 31)
AS_OF_SQL = f"TIMESTAMP '{AS_OF}'"

TARGETS_CTE = "targets(pos, currency_code) AS (VALUES {})".format(
    ", ".join(f"({pos}, '{code}')" for pos, code in enumerate(TARGET_CURRENCIES, 1))
)

GOOD_RATES_CTE = """good_rates AS (
    SELECT * FROM responses WHERE request_id IN (SELECT id FROM requests WHERE status = 'success')
)"""

QUOTES_CTE = f"""{GOOD_RATES_CTE},
quotes AS (SELECT * FROM good_rates WHERE timestamp IS NOT NULL AND rate > 0)"""

STORED_ROWS_CTE = """stored_rows AS (
    SELECT 'requests' AS table_name, * FROM requests
    UNION ALL BY NAME SELECT 'responses' AS table_name, * FROM responses
)"""

NEWEST_FIRST_SQL = "timestamp DESC NULLS FIRST, id DESC"
ERROR_CLASS_SQL = "string_split(error_message, ':')[1]"
HISTORY_WINDOW_SQL = (
    "WINDOW history AS (PARTITION BY currency_code ORDER BY timestamp, id)"
)


def units_sql(rate: str) -> str:
    """Build SQL that converts a rate to a fixed-point integer in units of 1e-8."""
    return f"(({rate})::DECIMAL(29,8) * 100000000)::HUGEINT"


def storable_sql(value: str) -> str:
    """Build SQL that rounds a double to 8 decimal places via its shortest string form, giving null on overflow."""
    return f"try_cast(if(abs({value}) < 1e-9, 0, {value})::VARCHAR AS DECIMAL(16,8))"


def quotient_sql(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """The quotient of two whole numbers, rounded half away from zero without leaving the integers."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = (
        f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor}))"
    )
    unscaled = (
        f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL({precision},0)"
    )
    return f"({unscaled} * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def percent_sql(part: str, total: str) -> str:
    return quotient_sql(f"100 * {part}", total, 5, 2)


def percent_change_sql(current: str, previous: str) -> str:
    return quotient_sql(
        f"100 * {units_sql(f'{current} - {previous}')}", units_sql(previous), 24, 4
    )


def mean_rate_sql(precision: int, scale: int) -> str:
    return quotient_sql(
        f"sum({units_sql('rate')})", "count(*) * 100000000", precision, scale
    )


CLOSES_CTE = f"""{QUOTES_CTE},
closes AS (
    SELECT currency_code, timestamp::DATE AS date, last(rate ORDER BY timestamp, id) AS close
    FROM quotes GROUP BY ALL
)"""

RETURNS_CTE = f"""{CLOSES_CTE},
daily_returns AS (
    SELECT *, ln({units_sql("close")}::DOUBLE / {units_sql("previous_close")}::DOUBLE) AS log_return
    FROM (SELECT *, lag(close) OVER (PARTITION BY currency_code ORDER BY date) AS previous_close FROM closes)
    WHERE previous_close IS NOT NULL
)"""
