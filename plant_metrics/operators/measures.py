"""From qualifying facts to series and per-period measures.

The reports round twice: each instant's (or month's) sum is rounded to two
places, and the period value is the sum of those rounded values.  These
helpers keep that order on exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.functions.numeric import minutes_to_hours, round2, zero_if_null
from plant_metrics.operators.periods import PeriodSet, assign_instants, assign_months
from plant_metrics.schemas import MEASURE


def instant_series(facts: DataFrame, instant: str, by: Sequence[str] = (),
                   name: str = "weight") -> DataFrame:
    """One row per instant (and ``by``): the rounded sum, null when all values were null."""
    return facts.select(F.col(instant), *by, round2(F.col("value")).alias(name))


def daily_series(facts: DataFrame, instant: str) -> DataFrame:
    """The daily weight series ``(day, weight)`` ordered by instant."""
    return (instant_series(facts, instant)
            .select(F.col(instant).alias("day"), "weight")
            .orderBy("day"))


def monthly_hours(minutes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(month_start, *by, hours)`` from summed minutes per month."""
    return minutes.select("month_start", *by, minutes_to_hours(F.col("value")).alias("hours"))


def weight_per_period(facts: DataFrame, periods: PeriodSet, instant: str, name: str,
                      by: Sequence[str] = ()) -> DataFrame:
    """Sum of rounded instant values per period (and ``by``); only periods with rows appear."""
    rounded = instant_series(facts, instant, by, "_w")
    return (assign_instants(rounded, periods, instant)
            .groupBy("period_start", *by)
            .agg(F.sum("_w").cast(MEASURE).alias(name)))


def hours_per_period(minutes: DataFrame, periods: PeriodSet, name: str,
                     by: Sequence[str] = ()) -> DataFrame:
    """Rounded hours of the calendar month of each period start."""
    return (assign_months(minutes, periods)
            .groupBy("period_start", *by)
            .agg(minutes_to_hours(F.sum("value")).alias(name)))


def both_hours_per_period(minutes: DataFrame, periods: PeriodSet) -> DataFrame:
    """``(period_start, total_hours, project_hours)`` from the total and project minutes of each month."""
    return (assign_months(minutes, periods).groupBy("period_start")
            .agg(minutes_to_hours(F.sum("total")).alias("total_hours"), minutes_to_hours(F.sum("project")).alias("project_hours")))


def with_all_periods(periods: PeriodSet, measures: Sequence[DataFrame],
                     names: Sequence[str]) -> DataFrame:
    """Every period, left-joined to each per-period measure, zeros where absent."""
    out = periods.periods
    for m in measures:
        out = out.join(m, "period_start", "left")
    return out.select("period_start", "period_end", *[zero_if_null(F.col(n)).alias(n) for n in names])
