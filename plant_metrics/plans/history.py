"""Weekly and monthly report histories: rerun-safe upserts, backfill and drift checks.

A history is a Parquet table partitioned by ``period_start`` with one row per
period.  Writing a period replaces exactly its partition (dynamic partition
overwrite), so a rerun, or a restart after a failed run, rewrites the same
rows and never duplicates a period; partitions of other periods are never
touched.  The periods a run writes are fixed before it writes, so the rows it
reports are read back from the history for exactly those periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_metrics.functions import calendar as cal
from plant_metrics.operators import facts as fx
from plant_metrics.operators.measures import instant_series, with_all_periods
from plant_metrics.operators.periods import (
    BROADCAST_CALENDAR_ROWS, PeriodSet, as_period_set, assign_instants, monthly_periods, weekly_periods,
)
from plant_metrics.plans import reports
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.schemas import (
    MEASURE, MONTHLY_METRICS, MONTHLY_REPORT, REPORT_ROW, WEEKLY_REPORT, WEIGHT_METRICS,
)
from plant_metrics.sources.parquet import Tables

WEEK, MONTH = "week", "month"


def read_history(spark: SparkSession, path: str, schema=WEEKLY_REPORT) -> DataFrame:
    """A stored history in its declared column order; empty when nothing is stored yet."""
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def upsert(rows: DataFrame, path: str) -> None:
    """Replace the partitions of the given periods in a history; others stay as they are."""
    (rows.repartition("period_start")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("period_start")
     .parquet(path))


def write_weekly(rows: DataFrame, path: str) -> None:
    """Upsert weekly report rows by ``period_start``."""
    upsert(rows.select(*WEEKLY_REPORT.fieldNames()), path)


def write_monthly(rows: DataFrame, path: str) -> None:
    """Upsert monthly report rows by ``period_start``."""
    upsert(rows.select(*MONTHLY_REPORT.fieldNames()), path)


def stored_rows(spark: SparkSession, path: str, periods: PeriodSet, schema=WEEKLY_REPORT) -> DataFrame:
    """The stored rows of the given periods."""
    keys = periods.periods.select("period_start")
    if periods.count <= BROADCAST_CALENDAR_ROWS:
        keys = F.broadcast(keys)
    return read_history(spark, path, schema).join(keys, "period_start", "left_semi")


def export_csv(rows: DataFrame, path: str, columns=None) -> None:
    """A history (or any report) as one CSV file with a header, for spreadsheet users.

    Rows are sorted by period; the whole history is small (one row per period),
    so it is gathered into a single file. ``columns`` picks what the file holds.
    """
    (rows.orderBy("period_start").coalesce(1).select(*(columns or rows.columns))
     .write.mode("overwrite").option("header", True).csv(path))


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Report rows with the labels people keep for periods (``period_start, label``).

    Labels live in their own table so that writing a period's measures never
    overwrites what a person typed; periods without a label get null.
    """
    kept = labels.select("period_start", F.col("label").alias("kept_label"))
    return rows.join(kept, "period_start", "left")


def pending_periods(periods: DataFrame, stored: DataFrame) -> DataFrame:
    """Periods that have no stored row yet."""
    return periods.join(stored.select("period_start"), "period_start", "left_anti")


def as_report_rows(weekly: DataFrame | None, monthly: DataFrame | None) -> DataFrame:
    """Weekly and monthly rows in one shape: ``kind`` plus all six measures (null hours for weeks)."""
    parts = []
    none = F.lit(None).cast(MEASURE)
    if weekly is not None:
        parts.append(weekly.select(F.lit(WEEK).alias("kind"), "period_start", "period_end",
                                   *WEIGHT_METRICS, none.alias("other_hours"),
                                   none.alias("project_hours"), none.alias("total_hours")))
    if monthly is not None:
        parts.append(monthly.select(F.lit(MONTH).alias("kind"), "period_start", "period_end",
                                    *MONTHLY_METRICS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_ROW.fields])


# --------------------------------------------------------------------------
# Entry points
# --------------------------------------------------------------------------

def _as_of_date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.datetime.fromisoformat(str(as_of)).date()


def _single_period(spark: SparkSession, start_col, end_col, as_of) -> DataFrame:
    day = F.lit(_as_of_date(as_of))
    return spark.range(1).select(start_col(day).alias("period_start"), end_col(day).alias("period_end"))


def weekly_refresh(t: Tables, history_path: str, as_of, rules: ReportRules = DEFAULT_RULES,
                   weeks: DataFrame | None = None) -> DataFrame:
    """Upsert the row of the work week of ``as_of``, or of ``weeks``; returns the history afterwards."""
    spark = t.spark
    if weeks is None:
        weeks = _single_period(spark, cal.work_week_start, cal.work_week_end, as_of)
    write_weekly(reports.weekly_report(t, weeks, rules), history_path)
    return read_history(spark, history_path, WEEKLY_REPORT)


def monthly_refresh(t: Tables, history_path: str, as_of, rules: ReportRules = DEFAULT_RULES,
                    months: DataFrame | None = None) -> DataFrame:
    """Upsert the rows of ``months``, or on days 1-7 that of the month before; returns the history afterwards."""
    spark = t.spark
    day = _as_of_date(as_of)
    if months is None and rules.month_close_first_day <= day.day <= rules.month_close_last_day:
        months = _single_period(spark, cal.previous_month_start, cal.previous_month_end, as_of)
    if months is not None:
        write_monthly(reports.monthly_report(t, months, as_of, rules), history_path)
    return read_history(spark, history_path, MONTHLY_REPORT)


def report_schedule(run_dates: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Distinct ``(kind, period_start, period_end)`` that a set of runs must write."""
    d = F.to_date(F.col("run_at"))
    weeks = run_dates.select(F.lit(WEEK).alias("kind"), cal.work_week_start(d).alias("period_start"),
                             cal.work_week_end(d).alias("period_end"))
    months = (run_dates.where(cal.month_close_due(d, rules))
              .select(F.lit(MONTH).alias("kind"), cal.previous_month_start(d).alias("period_start"),
                      cal.previous_month_end(d).alias("period_end")))
    return weeks.unionByName(months).distinct()


def refresh_reports(t: Tables, run_dates: DataFrame, weekly_path: str, monthly_path: str,
                    rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Run the weekly and monthly refresh for every run date (column ``run_at``) in one job.

    Hours use the latest run time as ``as_of``; every month reported is
    closed by then.  Returns the rows written, one per (kind, period_start).
    """
    spark = t.spark
    as_of = run_dates.agg(F.max("run_at")).first()[0]
    schedule = report_schedule(run_dates, rules)
    weeks = PeriodSet(schedule.where(F.col("kind") == WEEK).select("period_start", "period_end"))
    months = PeriodSet(schedule.where(F.col("kind") == MONTH).select("period_start", "period_end"))
    write_weekly(reports.weekly_report(t, weeks, rules), weekly_path)
    write_monthly(reports.monthly_report(t, months, as_of, rules), monthly_path)
    return as_report_rows(stored_rows(spark, weekly_path, weeks, WEEKLY_REPORT),
                          stored_rows(spark, monthly_path, months, MONTHLY_REPORT))


def report_history_backfill(t: Tables, weekly_path: str, monthly_path: str,
                            span_start, span_end, as_of,
                            rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Add the weeks and months of a span that have no stored row; stored rows stay untouched.

    Candidates are the Monday-Friday weeks starting in the span and the
    calendar months inside it.  Returns the rows added; a second run adds none.
    """
    spark = t.spark
    first = _as_of_date(span_start)
    last = _as_of_date(span_end)
    first_monday = first + dt.timedelta(days=(7 - first.weekday()) % 7)
    last_monday = last - dt.timedelta(days=last.weekday())
    weeks = weekly_periods(spark, first_monday, last_monday)
    first_month = first if first.day == 1 else (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    months = (monthly_periods(spark, first_month, last.replace(day=1))
              .where(F.col("period_end") <= F.lit(last)))
    # The missing periods are fixed before anything is written.
    missing_weeks = PeriodSet(pending_periods(weeks, read_history(spark, weekly_path, WEEKLY_REPORT)))
    missing_months = PeriodSet(pending_periods(months, read_history(spark, monthly_path, MONTHLY_REPORT)))
    write_weekly(reports.weekly_report(t, missing_weeks, rules), weekly_path)
    write_monthly(reports.monthly_report(t, missing_months, as_of, rules), monthly_path)
    return as_report_rows(stored_rows(spark, weekly_path, missing_weeks, WEEKLY_REPORT),
                          stored_rows(spark, monthly_path, missing_months, MONTHLY_REPORT))


def history_drift_check(t: Tables, weekly: DataFrame, monthly: DataFrame, as_of,
                        rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Every stored measure whose value differs from a recomputation on current data.

    A null stored value counts as different.  Columns: ``kind``,
    ``period_start``, ``metric``, ``stored``, ``recomputed``, ``difference``.
    """
    week_periods = weekly.select("period_start", "period_end")
    month_periods = monthly.select("period_start", "period_end")
    fresh = as_report_rows(reports.weekly_report(t, week_periods, rules),
                           reports.monthly_report(t, month_periods, as_of, rules))
    stored = as_report_rows(weekly, monthly)

    def long(rows: DataFrame, name: str) -> DataFrame:
        return rows.unpivot(["kind", "period_start"], list(MONTHLY_METRICS), "metric", name)

    s = long(stored, "stored")
    r = long(fresh, "recomputed")
    # Weekly rows carry no hours; only their three weights are compared.
    s = s.where((F.col("kind") == MONTH) | F.col("metric").isin(list(WEIGHT_METRICS)))
    joined = s.join(r, ["kind", "period_start", "metric"], "left")
    return (joined.where(F.col("stored").isNull() | ~F.col("stored").eqNullSafe(F.col("recomputed")))
            .select("kind", "period_start", "metric",
                    F.col("stored").cast(MEASURE), F.col("recomputed").cast(MEASURE),
                    (F.col("recomputed") - F.col("stored")).cast(MEASURE).alias("difference")))


def as_recorded(t: Tables, cut) -> Tables:
    """The source tables as they stood at ``cut``: rows with a recording time after it left out.

    Only movements and time entries carry a recording time; the other tables
    are taken as they are.  Replaying a report on this view gives the values
    a run at ``cut`` would have stored.
    """
    cut = F.lit(cut).cast("timestamp_ntz")
    return t.replace(stock_movement=t.stock_movement.where(F.col("recorded_at") <= cut),
                     time_entry=t.time_entry.where(F.col("recorded_at") <= cut))


def run_dates_table(spark: SparkSession, first_run, last_run, hour: int = 8) -> DataFrame:
    """Weekly run times: every Monday from ``first_run`` to ``last_run`` at ``hour``:00."""
    return (weekly_periods(spark, first_run, last_run)
            .select((F.col("period_start").cast("timestamp_ntz")
                     + F.make_dt_interval(F.lit(0), F.lit(hour))).alias("run_at")))


def weekly_report_as_run(t: Tables, periods, run_hour: int = 8,
                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Weekly rows as the run after each week (its next Monday, ``run_hour``:00) computed them.

    Movements recorded after that run are left out of the consumed weight, as
    they were missing when the row was stored; demand, orders and shipments
    carry no recording time and count as they are.  Comparing this with
    :func:`plant_metrics.plans.reports.weekly_report` shows what late
    recording changed in the stored weeks.
    """
    ps = as_period_set(periods)
    run_time = (F.date_add("period_start", 7).cast("timestamp_ntz")
                + F.make_dt_interval(F.lit(0), F.lit(run_hour)))
    mov = fx.consumption_movements(t, rules, ps.instant_filter(F.col("moved_at")))
    known = (assign_instants(mov.select("stock_item_id", "moved_at", "recorded_at", "qty"), ps, "moved_at")
             .where(F.col("recorded_at") <= run_time))
    facts = fx.consumed_facts(t, rules, by=["period_start"], movements=known)
    consumed = (instant_series(facts, "moved_at", ["period_start"], "_w")
                .groupBy("period_start").agg(F.sum("_w").cast(MEASURE).alias("consumed_weight")))
    rows = with_all_periods(ps, [reports.released_weight_by_period(t, ps, rules), consumed,
                                 reports.shipped_weight_by_period(t, ps, rules)], WEIGHT_METRICS)
    return rows.select("period_start", "period_end",
                       cal.week_label(F.col("period_start"), F.col("period_end"), rules).alias("label"),
                       *WEIGHT_METRICS)
