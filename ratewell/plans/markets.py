"""Queries on the daily closing rates of all currencies."""

from pyspark.sql import DataFrame, SparkSession

from ratewell.operators import markets
from ratewell.operators.history import daily_closes
from ratewell.plans.common import CLOSES_CTE, RETURNS_CTE, percent_change_sql, units_sql
from ratewell.sources.tables import read_history

_CORRELATIONS_CTE = f"""{RETURNS_CTE},
correlations AS (
    SELECT a.currency_code AS code_a, b.currency_code AS code_b, count(*) AS shared_days,
           if(count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1,
              corr(a.log_return, b.log_return), NULL) AS correlation
    FROM daily_returns a JOIN daily_returns b ON a.date = b.date AND a.currency_code < b.currency_code
    GROUP BY 1, 2 HAVING count(*) >= 20
)"""


def rolling_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and their volatility over a trailing 30-day window."""
    return markets.rolling_return_volatility(
        daily_closes(*read_history(spark, data_dir))
    )


ROLLING_RETURN_VOLATILITY_SQL = f"""
WITH {RETURNS_CTE}
SELECT currency_code, date, log_return, count(*) OVER recent AS return_count,
       stddev_samp(log_return) OVER recent AS volatility
FROM daily_returns
WINDOW recent AS (PARTITION BY currency_code ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)
"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily log returns for each pair of currencies."""
    return markets.return_correlations(daily_closes(*read_history(spark, data_dir)))


RETURN_CORRELATIONS_SQL = f"WITH {_CORRELATIONS_CTE} FROM correlations"


def currency_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated currencies into blocs using connected components."""
    return markets.currency_blocs(daily_closes(*read_history(spark, data_dir)))


CURRENCY_BLOCS_SQL = f"""
WITH RECURSIVE {_CORRELATIONS_CTE},
links AS (
    SELECT unnest([code_a, code_b]) AS one, unnest([code_b, code_a]) AS other
    FROM correlations WHERE correlation >= 0.7
),
reach(currency_code, member) AS (
    SELECT DISTINCT currency_code, currency_code FROM closes
    UNION SELECT currency_code, other FROM reach JOIN links ON one = member
)
SELECT currency_code, min(member) AS bloc, count(*) AS bloc_size FROM reach GROUP BY 1
"""


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five currencies per day by absolute percentage change against USD."""
    return markets.top_daily_movers(daily_closes(*read_history(spark, data_dir)))


TOP_DAILY_MOVERS_SQL = f"""
WITH {CLOSES_CTE},
moves AS (
    SELECT today.date, today.currency_code, today.close AS close_rate, earlier.close AS previous_close,
           {percent_change_sql("today.close", "earlier.close")} AS percentage_change
    FROM closes today JOIN closes earlier
        ON today.currency_code = earlier.currency_code AND today.date = earlier.date + 1
)
SELECT date, row_number() OVER ranking::INTEGER AS place, * EXCLUDE (date)
FROM moves WHERE percentage_change <> 0
WINDOW ranking AS (PARTITION BY date ORDER BY abs(percentage_change) DESC, currency_code) QUALIFY place <= 5
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's maximum drawdown in USD value from its daily closing rates."""
    return markets.max_drawdown(daily_closes(*read_history(spark, data_dir)))


MAX_DRAWDOWN_SQL = f"""
WITH {CLOSES_CTE},
losses AS (
    SELECT currency_code, a.date AS from_date, b.date AS to_date,
           {units_sql("b.close - a.close")}::DOUBLE / {units_sql("b.close")}::DOUBLE AS loss
    FROM closes a JOIN closes b USING (currency_code) WHERE a.date < b.date AND a.close < b.close
    QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY loss DESC, to_date, from_date) = 1
)
SELECT currency_code, coalesce(100 * loss, 0) AS drawdown_percent, from_date, to_date
FROM (SELECT DISTINCT currency_code FROM closes) LEFT JOIN losses USING (currency_code)
"""
