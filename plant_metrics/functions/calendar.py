"""Reporting calendar as column expressions.

All functions take and return ``Column`` objects, so a whole table of run
dates resolves its periods in one projection instead of a loop over dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from plant_metrics.rules import DEFAULT_RULES, ReportRules


def as_date(value) -> Column:
    """A date column from a column, a ``date``/``datetime`` or ISO text."""
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(value).cast("date")


def work_week_start(as_of: Column) -> Column:
    """The latest Monday strictly before ``as_of`` (a Monday gives the week before)."""
    return F.trunc(F.date_sub(as_date(as_of), 1), "week")


def work_week_end(as_of: Column) -> Column:
    """The Friday of :func:`work_week_start`."""
    return F.date_add(work_week_start(as_of), 4)


def previous_month_start(as_of: Column) -> Column:
    """First day of the calendar month before ``as_of``'s month."""
    return F.add_months(F.trunc(as_date(as_of), "month"), -1)


def previous_month_end(as_of: Column) -> Column:
    """Last day of the calendar month before ``as_of``'s month, leap years included."""
    return F.last_day(previous_month_start(as_of))


def month_close_due(as_of: Column, rules: ReportRules = DEFAULT_RULES) -> Column:
    """True on the days of the month when the monthly row is due."""
    return F.dayofmonth(as_date(as_of)).between(rules.month_close_first_day,
                                                rules.month_close_last_day)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(ts, "month")


def midnight(d: Column) -> Column:
    """A date as a local timestamp at 00:00."""
    return as_date(d).cast("timestamp_ntz")


def week_label(start: Column, end: Column, rules: ReportRules = DEFAULT_RULES) -> Column:
    """The report's period label, e.g. ``02/01/23 - 06/01/23``."""
    return F.concat_ws(rules.label_separator,
                       F.date_format(start, rules.label_date_format),
                       F.date_format(end, rules.label_date_format))


def parse_label_date(text: Column) -> Column:
    """Read one ``dd/MM/yy`` half of a label back into a date (years 2000-2099)."""
    return F.to_date(F.trim(text), "dd/MM/yy")


def label_bounds(label: Column, rules: ReportRules = DEFAULT_RULES) -> tuple[Column, Column]:
    """Both dates of a week label."""
    parts = F.split(label, rules.label_separator, 2)
    return parse_label_date(parts.getItem(0)), parse_label_date(parts.getItem(1))


def parse_day_first(text: Column) -> Column:
    """Day-first date text with a four- or two-digit year (``25/05/1998`` or ``25/05/98``).

    Two-digit years are read as 2000-2099.
    """
    clean = F.trim(text)
    return F.coalesce(F.try_to_date(clean, "dd/MM/yyyy"), F.try_to_date(clean, "dd/MM/yy"))


def report_time(as_of=None):
    """The report time as a literal, resolved once: the caller's value or the local time now."""
    value = dt.datetime.now().replace(microsecond=0) if as_of is None else as_of
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")
