"""Rounding and exact aggregation.

Two rounding rules are in use and must not be mixed up:

- ``round2``: the daily transform rounds like Python's ``round(x, 2)``: on
  the exact binary value of the double, with exact halves going to the even
  digit (2.675 -> 2.67 because the double is slightly below 2.675; 9.625 ->
  9.62 because it is an exact half). Spark's ``round`` and ``bround`` work on
  the decimal reading of the double and give 2.68 for 2.675. Java's
  ``DecimalFormat`` (behind ``format_number``) rounds the exact binary value
  half-even, so formatting to two places and parsing back is the exact rule,
  and stays inside generated JVM code.
- ``half_up_round``: reports read stored 2-dp values as decimals, aggregate
  them exactly and round halves away from zero, as SQL ``ROUND`` does.

Sums of readings are taken in decimal so that the result does not depend on
the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type readings are summed in: exact for values with up to 12 decimals, and wide
# enough for every reading below READING_LIMIT.
READING_DECIMAL = "decimal(28,12)"
# Decimal type stored 2-dp values are read as by the reports.
REPORT_DECIMAL = "decimal(18,2)"


def round2(col: Column) -> Column:
    """Round a double to 2 places like Python's ``round(x, 2)``."""
    return F.regexp_replace(F.format_number(col, 2), ",", "").cast("double")


# Readings of this magnitude or more are no measurements; they count as missing and are
# reported by ``hourly.broken_readings``.
READING_LIMIT = 1e15


def exact_sum(col: Column) -> Column:
    """Aggregate: order-independent sum of readings, taken in decimal, as a double."""
    return F.sum(col.try_cast(READING_DECIMAL)).cast("double")


def exact_mean(col: Column) -> Column:
    """Aggregate: ``round2`` of (exact sum as a double / count); NULL if no value."""
    return round2(F.try_divide(exact_sum(col), F.count(col).cast("double")))


def half_up_round(col: Column, places: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(col, places).cast("double")


def half_up_mean(col: Column, places: int) -> Column:
    """Aggregate: mean of 2-dp values computed in decimal, rounded half up.

    A value that the stored type can't hold is neither summed nor counted. The
    quotient carries at least 12 decimals, so the rounding is exact for
    any group of fewer than ten billion values.
    """
    value = col.try_cast(REPORT_DECIMAL)
    return half_up_round(F.try_divide(F.sum(value), F.count(value).cast("decimal(20,0)")), places)


def half_up_sum(col: Column, places: int) -> Column:
    """Aggregate: sum of 2-dp values in decimal, rounded half up."""
    return half_up_round(F.sum(col.try_cast(REPORT_DECIMAL)), places)


def half_up_max(col: Column, places: int) -> Column:
    """Aggregate: max of 2-dp values, rounded half up."""
    return half_up_round(F.max(col.try_cast(REPORT_DECIMAL)), places)
