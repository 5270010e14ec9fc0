"""Report periods and how facts are assigned to them.

A period is a row ``(period_start DATE, period_end DATE)``.  The weight
measures count an instant when ``period_start 00:00 <= instant <= period_end
00:00``, so later times on the last day fall out; the hour measures take the
calendar month of ``period_start``.

Facts are never range-joined to periods.  Periods are expanded into their
calendar days (a week is five rows, a month at most 31), and facts are matched
on their date with an equi-join, the end bound applied as a residual condition.
That keeps the join a hash join whatever the number of periods, handles
overlapping periods, and lets the date-range filter reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import midnight, month_start
from plant_metrics.session import checkpoint_root

# Periods expanded to more calendar days than this are joined by shuffle
# rather than broadcast; a broadcast calendar of this size is a few MB.
BROADCAST_CALENDAR_ROWS = 200_000

PERIOD_SCHEMA = "period_start date, period_end date"


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def weekly_periods(spark: SparkSession, first_monday="2023-01-02",
                   last_monday="2026-12-28", length_days: int = 5) -> DataFrame:
    """Every Monday from ``first_monday`` to ``last_monday``, ending four days later."""
    first, last = _date(first_monday), _date(last_monday)
    if first > last:
        return spark.createDataFrame([], PERIOD_SCHEMA)
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(first), F.lit(last),
                                         F.expr("INTERVAL 7 DAYS"))).alias("period_start"))
            .select("period_start",
                    F.date_add("period_start", length_days - 1).alias("period_end")))


def monthly_periods(spark: SparkSession, first_month="2023-01-01",
                    last_month="2026-12-01") -> DataFrame:
    """Every calendar month from ``first_month`` to ``last_month``, ending on its last day."""
    first, last = _date(first_month).replace(day=1), _date(last_month).replace(day=1)
    if first > last:
        return spark.createDataFrame([], PERIOD_SCHEMA)
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(first), F.lit(last),
                                         F.expr("INTERVAL 1 MONTH"))).alias("period_start"))
            .select("period_start", F.last_day("period_start").alias("period_end")))


def periods_from_rows(spark: SparkSession, rows) -> DataFrame:
    """Periods from ``(start, end)`` pairs given by a caller."""
    data = [(_date(s), _date(e)) for s, e in rows]
    return spark.createDataFrame(data, PERIOD_SCHEMA)


def work_weeks(mondays) -> list[tuple[dt.date, dt.date]]:
    """Monday and Friday of each week given by its Monday."""
    days = sorted({_date(d) for d in mondays})
    if wrong := [d for d in days if d.weekday()]:
        raise ValueError(f"{wrong[0]} is not a Monday")
    return [(d, d + dt.timedelta(days=4)) for d in days]


def calendar_months(days) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each calendar month given by a day in it."""
    firsts = sorted({_date(d).replace(day=1) for d in days})
    return [(d, (d + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)) for d in firsts]


def period_days(periods: DataFrame) -> DataFrame:
    """Each period expanded into its calendar days: ``(day_date, period_start, period_end)``."""
    return (periods
            .select("period_start", "period_end",
                    F.explode(F.sequence("period_start", "period_end")).alias("day_date")))


def _local_facts(rows) -> dict:
    """What a :class:`PeriodSet` needs to know of periods that are on the driver."""
    lengths = [(end - start).days for start, end in rows]
    starts = Counter(start for start, _ in rows)
    return {"lo": min(starts, default=None), "hi": max((end for _, end in rows), default=None), "n": len(rows),
            "days": sum(lengths) + len(lengths), "shortest": min(lengths, default=None),
            "repeated": min((start for start, n in starts.items() if n > 1), default=None)}


def _facts(periods: DataFrame) -> dict:
    """The same of any number of periods, in one aggregate."""
    length = F.datediff("period_end", "period_start")
    return periods.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("n"), F.max("period_end").alias("hi"), F.sum(length + 1).alias("days"), F.min(length).alias("shortest"),
    ).agg(F.min("period_start").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"), F.sum("days").alias("days"),
          F.min("shortest").alias("shortest"), F.min(F.when(F.col("n") > 1, F.col("period_start"))).alias("repeated"),
          ).first().asDict()


class PeriodSet:
    """A set of report periods with the facts about it that plans need.

    Built once per report. The periods are fixed first, so that a report may write
    what its periods were derived from: up to ``BROADCAST_CALENDAR_ROWS`` of them as
    local rows, more in the session's checkpoint folder. Their overall bounds are used
    as literal scan filters, so pushdown survives; the number of calendar days is the
    proven size of the broadcast calendar.

    Every period gives one row, keyed by its start: two periods with one start, and a
    period that ends before it starts, are errors.
    """

    def __init__(self, periods: DataFrame):
        typed = periods.select(F.col("period_start").cast("date").alias("period_start"),
                               F.col("period_end").cast("date").alias("period_end"))
        head = typed.take(BROADCAST_CALENDAR_ROWS + 1)
        if len(head) <= BROADCAST_CALENDAR_ROWS:
            self.periods = typed.sparkSession.createDataFrame(head, PERIOD_SCHEMA)
            facts = _local_facts(head)
        else:
            checkpoint_root(typed.sparkSession)
            self.periods = typed.checkpoint()
            facts = _facts(self.periods)
        if facts["repeated"] is not None:
            raise ValueError(f"more than one period starts on {facts['repeated']}")
        if (facts["shortest"] or 0) < 0:
            raise ValueError("a period ends before it starts")
        self.lo: dt.date | None = facts["lo"]
        self.hi: dt.date | None = facts["hi"]
        self.count, self.days = int(facts["n"] or 0), int(facts["days"] or 0)
        self._read_with: tuple[PeriodSet, ...] = (self,)

    def calendar(self) -> DataFrame:
        """Period days, broadcast only when the calendar is small."""
        days = period_days(self.periods)
        return F.broadcast(days) if self.days <= BROADCAST_CALENDAR_ROWS else days

    def keyed_by_month(self) -> DataFrame:
        """Periods keyed by the calendar month of their start."""
        keyed = self.periods.select("period_start", "period_end",
                                    month_start(F.col("period_start")).alias("_period_month"))
        return F.broadcast(keyed) if self.count <= BROADCAST_CALENDAR_ROWS else keyed

    def instant_filter(self, instant: Column) -> Column:
        """Literal bounds on the bare instant column, so Parquet can skip row groups.

        They also let through what sets of the same :func:`read_together` need.
        """
        return reduce(or_, [s._bounds(instant) for s in self._read_with])

    def _bounds(self, instant: Column) -> Column:
        if self.lo is None or self.hi is None:
            return F.lit(False)
        lo = dt.datetime.combine(self.lo, dt.time())
        hi = dt.datetime.combine(self.hi, dt.time())
        return (instant >= F.lit(lo).cast("timestamp_ntz")) & (instant <= F.lit(hi).cast("timestamp_ntz"))

    def month_filter(self, instant: Column) -> Column:
        """Literal bounds covering the calendar months of every period start."""
        if self.lo is None or self.hi is None:
            return F.lit(False)
        lo = dt.datetime.combine(self.lo.replace(day=1), dt.time())
        last = self.hi.replace(day=1)
        nxt = (last.replace(year=last.year + 1, month=1) if last.month == 12
               else last.replace(month=last.month + 1))
        hi = dt.datetime.combine(nxt, dt.time())
        return (instant >= F.lit(lo).cast("timestamp_ntz")) & (instant < F.lit(hi).cast("timestamp_ntz"))


def read_together(*sets: PeriodSet) -> tuple[PeriodSet, ...]:
    """``sets`` for reports that one query computes over the same tables.

    Their facts then pass the same filter, so Spark reads and sums them once for all
    reports; :func:`assign_instants` still gives each period only its own.
    """
    for s in sets:
        s._read_with = sets
    return sets


def as_period_set(periods) -> PeriodSet:
    return periods if isinstance(periods, PeriodSet) else PeriodSet(periods)


def assign_instants(facts: DataFrame, periods: PeriodSet, instant: str) -> DataFrame:
    """Attach every period containing each fact's instant (midnight end bound).

    ``facts`` keeps all its columns and gains ``period_start`` and
    ``period_end``; a fact in no period disappears and a fact in two
    overlapping periods appears twice.
    """
    calendar = periods.calendar()
    joined = facts.join(calendar, F.to_date(F.col(instant)) == calendar["day_date"], "inner")
    return (joined
            .where(F.col(instant) <= midnight(F.col("period_end")))
            .drop("day_date"))


def assign_months(monthly: DataFrame, periods: PeriodSet, month_col: str = "month_start") -> DataFrame:
    """Attach each period whose ``period_start`` falls in the fact's calendar month."""
    keyed = periods.keyed_by_month()
    return (monthly.join(keyed, F.col(month_col) == F.col("_period_month"), "inner")
            .drop("_period_month"))
