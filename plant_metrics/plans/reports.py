"""The production measures and the weekly and monthly report rows.

Weights (released, consumed, shipped) are summed per instant, rounded, and
the rounded values summed over ``period_start 00:00 .. period_end 00:00``.
Hours are summed per calendar month of the period start, up to ``as_of``,
divided by 60 and rounded; other hours are total minus project hours, each
already rounded.  Every period yields a row, zeros where nothing qualified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import report_time, week_label
from plant_metrics.functions.numeric import zero_if_null
from plant_metrics.operators import facts as fx
from plant_metrics.operators.measures import (
    both_hours_per_period, daily_series, hours_per_period, monthly_hours, weight_per_period, with_all_periods,
)
from plant_metrics.operators.periods import PeriodSet, as_period_set
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.schemas import MEASURE, MONTHLY_METRICS, WEIGHT_METRICS
from plant_metrics.sources.parquet import Tables


def _ts(value):
    return report_time(value)


# --------------------------------------------------------------------------
# Per-period weights
# --------------------------------------------------------------------------

def released_weight_by_period(t: Tables, periods: PeriodSet, rules: ReportRules = DEFAULT_RULES,
                              by=()) -> DataFrame:
    facts = fx.released_facts(t, rules, periods.instant_filter(F.col("released_at")), by)
    return weight_per_period(facts, periods, "released_at", "released_weight", by)


def consumed_weight_by_period(t: Tables, periods: PeriodSet, rules: ReportRules = DEFAULT_RULES,
                              by=()) -> DataFrame:
    facts = fx.consumed_facts(t, rules, periods.instant_filter(F.col("moved_at")), by)
    return weight_per_period(facts, periods, "moved_at", "consumed_weight", by)


def shipped_weight_by_period(t: Tables, periods: PeriodSet, rules: ReportRules = DEFAULT_RULES,
                             by=()) -> DataFrame:
    facts = fx.shipped_facts(t, rules, periods.instant_filter(F.col("closed_at")), by)
    return weight_per_period(facts, periods, "closed_at", "shipped_weight", by)


def _one_measure(periods, measure: DataFrame, name: str) -> DataFrame:
    return with_all_periods(periods, [measure], [name])


def released_weight(t: Tables, periods, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Released weight per period: ``(period_start, period_end, released_weight)``."""
    ps = as_period_set(periods)
    return _one_measure(ps, released_weight_by_period(t, ps, rules), "released_weight")


def consumed_weight(t: Tables, periods, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Consumed raw-material weight per period."""
    ps = as_period_set(periods)
    return _one_measure(ps, consumed_weight_by_period(t, ps, rules), "consumed_weight")


def shipped_weight(t: Tables, periods, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Net weight shipped on closed loads per period."""
    ps = as_period_set(periods)
    return _one_measure(ps, shipped_weight_by_period(t, ps, rules), "shipped_weight")


# --------------------------------------------------------------------------
# Per-period hours
# --------------------------------------------------------------------------

def report_minutes(t: Tables, periods: PeriodSet, as_of) -> DataFrame:
    """Minutes per (step, month) over the report months up to ``as_of``."""
    return fx.minutes_per_step(t, as_of, periods.month_filter(F.col("logged_at")))


def project_hours_by_period(t: Tables, periods: PeriodSet, as_of,
                            rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    per_step = report_minutes(t, periods, as_of)
    return hours_per_period(fx.project_minutes(t, rules, per_step=per_step), periods, "project_hours")


def total_hours_by_period(t: Tables, periods: PeriodSet, as_of) -> DataFrame:
    minutes = fx.total_minutes(t, as_of, periods.month_filter(F.col("logged_at")))
    return hours_per_period(minutes, periods, "total_hours")


def both_hours_by_period(t: Tables, periods: PeriodSet, as_of, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Total and project hours of each period's month; the time entries are read once."""
    minutes = fx.month_minutes(report_minutes(t, periods, as_of), fx.links_per_step(t, rules))
    return both_hours_per_period(minutes, periods)


def project_hours(t: Tables, periods, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Hours on orders linked to the project employee, in each period's month up to ``as_of``."""
    ps = as_period_set(periods)
    return _one_measure(ps, project_hours_by_period(t, ps, _ts(as_of), rules), "project_hours")


def total_hours(t: Tables, periods, as_of=None) -> DataFrame:
    """All hours logged in each period's month up to ``as_of``."""
    ps = as_period_set(periods)
    return _one_measure(ps, total_hours_by_period(t, ps, _ts(as_of)), "total_hours")


def other_hours(t: Tables, periods, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Total minus project hours per period, each rounded first; may be negative."""
    ps = as_period_set(periods)
    both = with_all_periods(ps, [both_hours_by_period(t, ps, _ts(as_of), rules)], ["total_hours", "project_hours"])
    return both.select("period_start", "period_end",
                       (F.col("total_hours") - F.col("project_hours")).cast(MEASURE).alias("other_hours"))


# --------------------------------------------------------------------------
# Report rows
# --------------------------------------------------------------------------

def weekly_report(t: Tables, periods, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Label and the three weights for each period (normally Monday to Friday)."""
    ps = as_period_set(periods)
    rows = with_all_periods(ps, [released_weight_by_period(t, ps, rules),
                                 consumed_weight_by_period(t, ps, rules),
                                 shipped_weight_by_period(t, ps, rules)], WEIGHT_METRICS)
    return rows.select("period_start", "period_end",
                       week_label(F.col("period_start"), F.col("period_end"), rules).alias("label"),
                       *WEIGHT_METRICS)


def monthly_report(t: Tables, periods, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The three weights and other, project and total hours for each period (normally a month)."""
    ps = as_period_set(periods)
    rows = with_all_periods(ps, [released_weight_by_period(t, ps, rules),
                                 consumed_weight_by_period(t, ps, rules),
                                 shipped_weight_by_period(t, ps, rules),
                                 both_hours_by_period(t, ps, _ts(as_of), rules)],
                            WEIGHT_METRICS + ("project_hours", "total_hours"))
    return rows.select("period_start", "period_end", *WEIGHT_METRICS,
                       (F.col("total_hours") - F.col("project_hours")).cast(MEASURE).alias("other_hours"),
                       "project_hours", "total_hours")


def metric_matrix(report: DataFrame, metrics, keys=("period_start",)) -> DataFrame:
    """A report laid out long: one row per period and metric."""
    return report.unpivot(list(keys), list(metrics), "metric", "value").select(
        *keys, "metric", F.col("value").cast(MEASURE).alias("value"))


def pivot_matrix(matrix: DataFrame, metrics, keys=("period_start",)) -> DataFrame:
    """The inverse of :func:`metric_matrix`: one wide row per period."""
    return (matrix.groupBy(*keys).pivot("metric", list(metrics)).agg(F.first("value"))
            .select(*keys, *[F.col(m).cast(MEASURE).alias(m) for m in metrics]))


def weekly_metric_matrix(t: Tables, periods, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Weekly measures laid out as metric-by-period rows."""
    return metric_matrix(weekly_report(t, periods, rules), WEIGHT_METRICS,
                         ("period_start", "label"))


def monthly_metric_matrix(t: Tables, periods, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Monthly measures laid out as metric-by-period rows."""
    return metric_matrix(monthly_report(t, periods, as_of, rules), MONTHLY_METRICS)


# --------------------------------------------------------------------------
# Series
# --------------------------------------------------------------------------

def _range_filter(col: str, start=None, end=None):
    cond = None
    if start is not None:
        cond = F.col(col) >= _ts(start)
    if end is not None:
        upper = F.col(col) <= _ts(end)
        cond = upper if cond is None else cond & upper
    return cond


def released_weight_daily(t: Tables, start=None, end=None,
                          rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Rounded released weight per release instant, ordered by instant."""
    return daily_series(fx.released_facts(t, rules, _range_filter("released_at", start, end)),
                        "released_at")


def consumed_weight_daily(t: Tables, start=None, end=None,
                          rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Rounded consumed weight per movement instant, ordered by instant."""
    return daily_series(fx.consumed_facts(t, rules, _range_filter("moved_at", start, end)),
                        "moved_at")


def shipped_weight_daily(t: Tables, start=None, end=None,
                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Rounded shipped weight per shipment close instant, ordered by instant."""
    return daily_series(fx.shipped_facts(t, rules, _range_filter("closed_at", start, end)),
                        "closed_at")


def _year_to_date(as_of):
    as_of = _ts(as_of)
    return (F.col("logged_at") >= F.trunc(as_of, "year").cast("timestamp_ntz")) & (
        F.col("logged_at") <= as_of)


def project_hours_ytd(t: Tables, as_of, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Project hours per month from 1 January of ``as_of``'s year through ``as_of``."""
    minutes = fx.project_minutes(t, rules, None, _year_to_date(as_of))
    return monthly_hours(minutes).select("month_start", F.month("month_start").alias("month"), "hours")


def total_hours_ytd(t: Tables, as_of) -> DataFrame:
    """All logged hours per month from 1 January of ``as_of``'s year through ``as_of``."""
    minutes = fx.total_minutes(t, None, _year_to_date(as_of))
    return monthly_hours(minutes).select("month_start", F.month("month_start").alias("month"), "hours")


def project_hours_monthly(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Project hours per calendar month over the whole history."""
    return monthly_hours(fx.project_minutes(t, rules))


def total_hours_monthly(t: Tables) -> DataFrame:
    """All logged hours per calendar month over the whole history."""
    return monthly_hours(fx.total_minutes(t))


def other_hours_monthly(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Total, project and other hours for every month with any logged time."""
    total = total_hours_monthly(t).withColumnRenamed("hours", "total_hours")
    project = project_hours_monthly(t, rules).withColumnRenamed("hours", "project_hours")
    both = total.join(project, "month_start", "full_outer")
    tot, prj = zero_if_null(F.col("total_hours")), zero_if_null(F.col("project_hours"))
    return both.select("month_start", tot.alias("total_hours"), prj.alias("project_hours"),
                       (tot - prj).cast(MEASURE).alias("other_hours"))

