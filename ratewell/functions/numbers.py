"""Decimal arithmetic on rates. Each result is rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewell.schemas import RATE_TYPE

UNITS_PER_ONE = 10**8


def to_storable_rate(value: Column) -> Column:
    """Round a double's shortest decimal representation to 8 places; return null if it is non-finite or overflows."""
    return value.try_cast(RATE_TYPE)


def format_rate(rate: Column) -> Column:
    """Format a rate in plain notation with 8 decimal places. Outside ANSI mode, ``cast`` would produce ``1E-8``."""
    return rate.try_cast("string")


def to_units(rate: Column) -> Column:
    """Convert a rate to a fixed-point integer in units of 10^-8."""
    return (rate * UNITS_PER_ONE).cast("bigint")


def from_units(units: Column) -> Column:
    return (units.cast("decimal(18,0)") / UNITS_PER_ONE).cast(RATE_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two rates as a double. Dividing integer units gives identical doubles for equal ratios."""
    return to_units(numerator) / to_units(denominator)


def sum_rates(rate: Column) -> Column:
    """Aggregate rates into an exact sum, with enough precision for 10^14 maximum-value rates."""
    return F.sum(rate.cast("decimal(20,8)"))


def exact_mean(total: Column, count: Column, result_type: str) -> Column:
    """Return ``total / count`` rounded to a decimal type with a scale of at most 12.

    Spark rounds the quotient and the cast rounds it again. To avoid double rounding, the remainder below
    the 13th decimal place is subtracted first, which makes the division exact.
    """
    total = total.cast("decimal(30,8)")
    count = count.cast("decimal(14,0)")
    remainder = total % (count * F.lit(Decimal("1e-13")))
    return ((total - remainder) / count).cast(result_type)


def exact_stddev(rate: Column, frequency: Column) -> Column:
    """Aggregate rates into a frequency-weighted sample standard deviation, rounded to 6 decimal places.

    Returns null for a single observation. Instead of taking a square root, a binary search in integer units finds the
    largest rounding boundary whose square does not exceed the variance. The sum of squares can overflow 38 digits,
    so it is accumulated in three parts.
    """

    def stddev_from_sums(sums: Column) -> Column:
        count, total, *square_sums = (sums[index] for index in range(5))
        mean = _integer_divide(total, count)
        remainder = total % count
        # Equal to ``ceil(total**2 / count) - count * mean**2``.
        correction = 2 * mean * remainder + _integer_divide(
            remainder * remainder + count - 1, count
        )

        def binary_search_step(millionths: Column, step: Column) -> Column:
            boundary = 100 * (millionths + step) - 50
            parts = zip(square_sums, _square_parts(mean), _square_parts(boundary))
            high, mid, low = (
                sum_sq - count * mean_sq - (count - 1) * bound_sq
                for sum_sq, mean_sq, bound_sq in parts
            )
            return millionths + F.when(
                high + _carry(mid + _carry(low - correction)) >= 0, step
            ).otherwise(0)

        steps = F.expr("transform(sequence(47, 0), bit -> shiftleft(1L, bit))")
        stddev_millionths = F.aggregate(
            steps, F.lit(0).cast("bigint"), binary_search_step
        )
        return F.when(
            count > 1,
            (stddev_millionths.cast("decimal(15,0)") / 10**6).cast("decimal(15,6)"),
        )

    terms = [F.lit(1), to_units(rate), *_square_parts(to_units(rate))]
    sums = F.array(
        *[
            F.sum(term.cast("decimal(18,0)") * frequency.cast("decimal(18,0)"))
            for term in terms
        ]
    )
    return F.transform(F.array(sums), stddev_from_sums)[0]


def percent_of(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to 2 decimal places, or null if ``total`` is zero."""
    return F.try_divide(
        count.cast("decimal(16,0)") * 100, total.cast("decimal(16,0)")
    ).cast("decimal(5,2)")


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``(current - previous) / previous`` to 21 decimal places, or null if ``previous`` is zero."""
    return F.try_divide(current - previous, previous)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change between two rates to 4 decimal places, or null if ``previous`` is zero."""
    return (F.round(relative_change(current, previous), 6) * 100).cast("decimal(24,4)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _square_parts(units: Column) -> list[Column]:
    """Split ``units**2`` into the coefficients of ``UNITS_PER_ONE**2``, ``UNITS_PER_ONE`` and 1, without carrying."""
    whole = _integer_divide(units, F.lit(UNITS_PER_ONE))
    fraction = units % UNITS_PER_ONE
    return [whole * whole, 2 * whole * fraction, fraction * fraction]


def _carry(part: Column) -> Column:
    """Return ``floor(part / UNITS_PER_ONE)``."""
    return ((part - F.pmod(part, UNITS_PER_ONE)) / UNITS_PER_ONE).cast("decimal(38,0)")
