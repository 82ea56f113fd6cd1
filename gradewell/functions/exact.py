"""Correctly rounded means and percentages that do not depend on row order.

A plain `avg` over doubles accumulates floating-point error that varies between runs. This affects whether
a mean of 10.705 is reported as 10.70 or 10.71 and whether two agents tie. Decimal sums avoid the problem but
are several times slower. This module instead sums fixed-point values: integer millionths (micros) stored as
doubles. These sums are exact up to 2**53, lose only low-order bits beyond that, and never overflow. The single
final division is correctly rounded, so equal means produce equal doubles and rounding ties are preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when

from gradewell.functions.reuse import built_once

MICROS = 1e6


@built_once
def micros(column: str) -> Column:
    """Scale a column to millionths. Values with up to six decimals become exact integers; others are not rounded."""
    value = col(column)
    scaled = value * MICROS
    rounded = rint(scaled)
    return when(rounded / MICROS == value, rounded).otherwise(scaled)


def mean(total_micros: Column, count: Column, decimals: int | None = None) -> Column:
    """Compute the mean from a sum of `micros`, or null if there are no values.

    Rounds half away from zero if `decimals` is given.
    """
    if decimals is None:
        return try_divide(total_micros, count * MICROS)
    scale = 10.0**decimals
    return F.round(try_divide(total_micros, count * (MICROS / scale))) / scale


def percent(part: Column, whole: Column, decimals: int | None = None) -> Column:
    """Compute `part` as a percentage of `whole`, or null if `whole` is 0.

    Rounds half away from zero if `decimals` is given.
    """
    if decimals is None:
        return try_divide(part * 100.0, whole)
    scale = 10.0**decimals
    return F.round(try_divide(part * (100.0 * scale), whole)) / scale


def whole_sum(
    total: Column, total_micros: Column, _decimals: int | None = None
) -> Column:
    """Return `total`, an integer `try_sum`, or null if `total_micros` indicates that a partial sum overflowed."""
    return when(F.abs(total_micros) <= 2**63 * MICROS, total)
