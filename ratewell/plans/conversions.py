"""Queries for rate rebasing, currency conversion and rate validation."""

from pyspark.sql import DataFrame, SparkSession

from ratewell.operators import conversions
from ratewell.plans.common import GOOD_RATES_CTE, QUOTES_CTE, TARGETS_CTE
from ratewell.plans.polls import DECODED_CTE
from ratewell.sources.tables import read_for_parsing, read_history, read_table

_INSTANTS_CTE = f"""{QUOTES_CTE},
instants AS (
    SELECT currency_code, timestamp, arg_min(rate, id) AS first_rate, arg_max(rate, id) AS last_rate
    FROM quotes GROUP BY ALL
)"""


def rebase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase every stored snapshot to EUR."""
    return conversions.rebase_rates(*read_history(spark, data_dir), base="EUR")


REBASE_RATES_SQL = f"""
WITH {GOOD_RATES_CTE},
kept AS (
    SELECT request_id, currency_code, arg_max(rate, id)::DOUBLE AS rate
    FROM good_rates WHERE rate > 0 AND currency_code <> 'USD' GROUP BY ALL
    UNION ALL SELECT id, 'USD', 1 FROM requests
)
SELECT request_id, other.currency_code, timestamp AS request_time, other.rate / base.rate AS rate_per_base
FROM kept base JOIN kept other USING (request_id) JOIN requests ON id = request_id
WHERE base.currency_code = 'EUR' AND other.currency_code <> 'EUR'
"""


def daily_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cross rates for each pair of target currencies, using rates from the same request."""
    return conversions.daily_cross_rates(*read_history(spark, data_dir))


DAILY_CROSS_RATES_SQL = f"""
WITH {QUOTES_CTE}, {TARGETS_CTE},
kept AS (
    FROM quotes JOIN targets USING (currency_code)
    QUALIFY id = max(id) OVER (PARTITION BY request_id, currency_code)
),
crosses AS (
    SELECT a.currency_code AS from_code, b.currency_code AS to_code, a.timestamp::DATE AS date,
           b.rate::DOUBLE / a.rate::DOUBLE AS rate
    FROM kept a JOIN kept b ON a.request_id = b.request_id AND a.pos <> b.pos
)
SELECT from_code, to_code, date, avg(rate) AS avg_cross, min(rate) AS min_cross, max(rate) AS max_cross,
       count(*) AS sample_count
FROM crosses GROUP BY ALL
"""


def convert_amounts_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the USD amounts in ``events`` to each target currency, using the rate as of the event time."""
    return conversions.convert_amounts_asof(
        read_table(spark, data_dir, "events"), *read_history(spark, data_dir)
    )


CONVERT_AMOUNTS_ASOF_SQL = f"""
WITH {_INSTANTS_CTE}, {TARGETS_CTE}
SELECT event_id, ts, value, wanted.currency_code, last_rate AS rate, timestamp AS rate_timestamp,
       value * last_rate AS converted
FROM (FROM events, targets) wanted
ASOF LEFT JOIN instants ON instants.currency_code = wanted.currency_code AND ts >= timestamp
"""


def fill_missing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the target rates missing from successful requests."""
    return conversions.fill_missing_targets(*read_history(spark, data_dir))


FILL_MISSING_TARGETS_SQL = f"""
WITH {_INSTANTS_CTE}, {TARGETS_CTE},
lacking AS (
    SELECT id AS request_id, timestamp AS asked, currency_code AS code FROM requests, targets
    WHERE status = 'success' AND timestamp IS NOT NULL
      AND NOT EXISTS (FROM quotes WHERE request_id = requests.id AND currency_code = targets.currency_code)
)
SELECT request_id, code AS currency_code,
       coalesce(a.last_rate + (b.first_rate - a.last_rate) * (epoch_us(asked) - epoch_us(a.timestamp))::DOUBLE
                              / (epoch_us(b.timestamp) - epoch_us(a.timestamp)),
                a.last_rate, b.first_rate) AS estimated_rate,
       ['none', 'nearest', 'interpolated'][1 + list_count([a.timestamp, b.timestamp])] AS method
FROM lacking
ASOF LEFT JOIN instants a ON a.currency_code = code AND asked >= a.timestamp
ASOF LEFT JOIN instants b ON b.currency_code = code AND asked < b.timestamp
"""


def screen_captured_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each captured target rate against the stored history."""
    polls = read_for_parsing(spark, data_dir, "polls")
    return conversions.screen_captured_rates(polls, *read_history(spark, data_dir))


SCREEN_CAPTURED_RATES_SQL = f"""
WITH {_INSTANTS_CTE}, {DECODED_CTE}
SELECT poll_id, captured.currency_code, rate AS captured_rate,
       if(timestamp >= completed_at - INTERVAL 24 HOUR, last_rate, NULL) AS stored_rate,
       CASE WHEN stored_rate IS NULL THEN 'no_reference'
            WHEN try_cast(rate::VARCHAR AS DECIMAL(38,26))
                 BETWEEN stored_rate::DECIMAL(24,8) * 0.98 AND stored_rate::DECIMAL(24,8) * 1.02 THEN 'ok'
            ELSE 'suspect' END AS verdict
FROM captured
ASOF LEFT JOIN instants ON instants.currency_code = captured.currency_code AND completed_at >= timestamp
"""
