"""Exact decimal rounding used by every measure.

Measures are rounded to two places with halves away from zero, on exact
decimals (``round`` on a decimal column, never ``bround`` and never a double).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plant_metrics.schemas import MEASURE

# Minutes logged per hour.
MINUTES_PER_HOUR = 60


def round2(value: Column) -> Column:
    """Round to two places, halves away from zero, as a ``decimal(28,2)`` measure."""
    return F.round(value, 2).cast(MEASURE)


def minutes_to_hours(total_minutes: Column) -> Column:
    """Rounded hours from a summed minutes column.

    The sum is kept at scale 4 before the division; Spark then divides at
    scale 7, and since minutes carry at most four places the quotient is never
    close enough to a rounding boundary for the two-place result to be off.
    """
    return round2(total_minutes.cast("decimal(30,4)") / F.lit(MINUTES_PER_HOUR))


def zero_if_null(value: Column) -> Column:
    """A measure that is 0 when nothing qualified."""
    return F.coalesce(value, F.lit(0).cast(MEASURE)).cast(MEASURE)
