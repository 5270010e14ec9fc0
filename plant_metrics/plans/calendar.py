"""The reporting calendar resolved for a table of run dates.

Given any set of run dates, these plans say which work week, which previous
month, and which single period a run on that date reports, and whether the
monthly row is due.  The run dates used by the jobs are the distinct release
dates of the orders, so every calendar case that occurs in the data is
exercised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.functions import calendar as cal
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.sources.parquet import Tables


def release_dates(t: Tables) -> DataFrame:
    """Distinct calendar dates of order releases, as ``as_of``."""
    return (t.production_order.where(F.col("released_at").isNotNull())
            .select(F.to_date("released_at").alias("as_of")).distinct())


def work_week(run_dates: DataFrame) -> DataFrame:
    """``(as_of, period_start, period_end)``: the week a run on ``as_of`` reports."""
    d = F.col("as_of")
    return run_dates.select(d, cal.work_week_start(d).alias("period_start"),
                            cal.work_week_end(d).alias("period_end"))


def previous_month(run_dates: DataFrame) -> DataFrame:
    """``(as_of, period_start, period_end)``: the calendar month before ``as_of``."""
    d = F.col("as_of")
    return run_dates.select(d, cal.previous_month_start(d).alias("period_start"),
                            cal.previous_month_end(d).alias("period_end"))


def month_close_due(run_dates: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """``(as_of, due)``: whether a run on ``as_of`` also writes the monthly row."""
    d = F.col("as_of")
    return run_dates.select(d, cal.month_close_due(d, rules).alias("due"))


def reporting_period(run_dates: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """``(as_of, kind, period_start, period_end)``: the previous month when due, else the work week."""
    d = F.col("as_of")
    due = cal.month_close_due(d, rules)
    return run_dates.select(
        d,
        F.when(due, F.lit("month")).otherwise(F.lit("week")).alias("kind"),
        F.when(due, cal.previous_month_start(d)).otherwise(cal.work_week_start(d)).alias("period_start"),
        F.when(due, cal.previous_month_end(d)).otherwise(cal.work_week_end(d)).alias("period_end"),
    )


def period_labels(run_dates: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each distinct work week with its text label and the label read back into dates."""
    weeks = work_week(run_dates).select("period_start", "period_end").distinct()
    label = cal.week_label(F.col("period_start"), F.col("period_end"), rules)
    labelled = weeks.withColumn("label", label)
    start, end = cal.label_bounds(F.col("label"), rules)
    return labelled.select("period_start", "period_end", "label",
                           start.alias("parsed_start"), end.alias("parsed_end"))
