"""Ready-to-run jobs: each takes a session and the folder of source extracts.

Every job reads the twelve source tables from ``root`` (Parquet extracts
written by :mod:`plant_metrics.sources.extract` or any other loader), runs
one report or audit over the plant's full reporting history, and returns a
lazy ``DataFrame``.  Jobs that write (history refreshes, backfills,
extracts, streams) put their tables in a fresh folder under the session's
``spark.checkpoint.dir`` unless given one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plant_metrics.operators.periods import (
    calendar_months, monthly_periods, periods_from_rows, weekly_periods, work_weeks,
)
from plant_metrics.plans import audits, breakdowns, calendar, evidence, history, materials, orders, overcount, reports, revisions
from plant_metrics.schemas import MONTHLY_METRICS, WEIGHT_METRICS
from plant_metrics.session import fresh_folder
from plant_metrics.sources import extract, jdbc, validation
from plant_metrics.sources.parquet import load_tables
from plant_metrics.streaming import aggregates, ingest

# The plant's reporting history: weekly rows for every Monday of 2023-2026,
# monthly rows for every month of 2023-2026, and the report time of the first
# run after it (Monday 4 January 2027, 08:00).
HISTORY_FIRST_MONDAY = "2023-01-02"
HISTORY_LAST_MONDAY = "2026-12-28"
HISTORY_FIRST_FRIDAY, HISTORY_LAST_FRIDAY = dt.date(2023, 1, 6), dt.date(2027, 1, 1)
HISTORY_FIRST_MONTH = "2023-01-01"
HISTORY_LAST_MONTH = "2026-12-01"
REPORT_AS_OF = "2027-01-04 08:00:00"
LAST_RUN_OF_HISTORY = "2026-12-28 08:00:00"
# The span the history covers, and the first weekly run after it.
HISTORY_SPAN = ("2023-01-01", "2026-12-31")
FIRST_RUN_AFTER_HISTORY = "2027-01-04"
# The year-to-date series are shown as of the last working day of 2026.
YTD_AS_OF = "2026-12-31 12:00:00"


def history_weeks(spark: SparkSession) -> DataFrame:
    return weekly_periods(spark, HISTORY_FIRST_MONDAY, HISTORY_LAST_MONDAY)


def history_months(spark: SparkSession) -> DataFrame:
    return monthly_periods(spark, HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH)


# --------------------------------------------------------------------------
# Measures and reports
# --------------------------------------------------------------------------

def released_weight(spark: SparkSession, root: str) -> DataFrame:
    return reports.released_weight(load_tables(spark, root), history_weeks(spark))


def consumed_weight(spark: SparkSession, root: str) -> DataFrame:
    return reports.consumed_weight(load_tables(spark, root), history_weeks(spark))


def shipped_weight(spark: SparkSession, root: str) -> DataFrame:
    return reports.shipped_weight(load_tables(spark, root), history_weeks(spark))


def project_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.project_hours(load_tables(spark, root), history_months(spark), REPORT_AS_OF)


def total_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_hours(load_tables(spark, root), history_months(spark), REPORT_AS_OF)


def other_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.other_hours(load_tables(spark, root), history_months(spark), REPORT_AS_OF)


def weekly_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_report(load_tables(spark, root), history_weeks(spark))


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_report(load_tables(spark, root), history_months(spark), REPORT_AS_OF)


def weekly_metric_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_metric_matrix(load_tables(spark, root), history_weeks(spark))


def monthly_metric_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_metric_matrix(load_tables(spark, root), history_months(spark),
                                         REPORT_AS_OF)


def monthly_report_overcount(spark: SparkSession, root: str) -> DataFrame:
    return overcount.monthly_report_overcount(load_tables(spark, root), history_months(spark), REPORT_AS_OF)


def material_balance_monthly(spark: SparkSession, root: str) -> DataFrame:
    return materials.material_balance_monthly(load_tables(spark, root))


def order_weights_and_times(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_weights_and_times(load_tables(spark, root))


def orders_by_stage_weekly(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_by_stage_weekly(load_tables(spark, root), HISTORY_FIRST_FRIDAY, HISTORY_LAST_FRIDAY)


def sales_order_book(spark: SparkSession, root: str) -> DataFrame:
    return orders.sales_order_book(load_tables(spark, root))


def report_evidence(spark: SparkSession, root: str) -> DataFrame:
    return evidence.report_evidence(load_tables(spark, root), history_months(spark), REPORT_AS_OF)


# --------------------------------------------------------------------------
# Series
# --------------------------------------------------------------------------

def released_weight_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.released_weight_daily(load_tables(spark, root))


def consumed_weight_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.consumed_weight_daily(load_tables(spark, root))


def shipped_weight_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.shipped_weight_daily(load_tables(spark, root))


def project_hours_ytd(spark: SparkSession, root: str) -> DataFrame:
    return reports.project_hours_ytd(load_tables(spark, root), YTD_AS_OF)


def total_hours_ytd(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_hours_ytd(load_tables(spark, root), YTD_AS_OF)


def project_hours_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.project_hours_monthly(load_tables(spark, root))


def total_hours_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_hours_monthly(load_tables(spark, root))


def other_hours_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.other_hours_monthly(load_tables(spark, root))


# --------------------------------------------------------------------------
# Calendar
# --------------------------------------------------------------------------

def work_week(spark: SparkSession, root: str) -> DataFrame:
    return calendar.work_week(calendar.release_dates(load_tables(spark, root)))


def previous_month(spark: SparkSession, root: str) -> DataFrame:
    return calendar.previous_month(calendar.release_dates(load_tables(spark, root)))


def month_close_due(spark: SparkSession, root: str) -> DataFrame:
    return calendar.month_close_due(calendar.release_dates(load_tables(spark, root)))


def reporting_period(spark: SparkSession, root: str) -> DataFrame:
    return calendar.reporting_period(calendar.release_dates(load_tables(spark, root)))


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    return calendar.period_labels(calendar.release_dates(load_tables(spark, root)))


# --------------------------------------------------------------------------
# Breakdowns
# --------------------------------------------------------------------------

def released_weight_by_work_center(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.released_weight_by_work_center(load_tables(spark, root), history_weeks(spark))


def released_weight_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.released_weight_by_warehouse(load_tables(spark, root), history_weeks(spark))


def consumed_weight_by_movement_type(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.consumed_weight_by_movement_type(load_tables(spark, root), history_weeks(spark))


def consumed_weight_by_source_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.consumed_weight_by_source_warehouse(load_tables(spark, root),
                                                          history_weeks(spark))


def consumed_weight_by_stock_item_monthly(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.consumed_weight_by_stock_item_monthly(load_tables(spark, root))


def top_consumed_items(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.top_consumed_items(load_tables(spark, root))


def shipped_weight_by_shipment(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.shipped_weight_by_shipment(load_tables(spark, root))


def project_hours_by_order(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.project_hours_by_order(load_tables(spark, root))


def project_hours_by_employee(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.project_hours_by_employee(load_tables(spark, root))


def project_hours_by_project_code(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.project_hours_by_project_code(load_tables(spark, root))


def hours_by_work_center(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.hours_by_work_center(load_tables(spark, root))


# --------------------------------------------------------------------------
# Audits
# --------------------------------------------------------------------------

def release_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.release_fanout_audit(load_tables(spark, root))


def shipment_line_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.shipment_line_fanout_audit(load_tables(spark, root))


def project_link_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return audits.project_link_duplicates(load_tables(spark, root))


def negative_other_hours_months(spark: SparkSession, root: str) -> DataFrame:
    return audits.negative_other_hours_months(load_tables(spark, root), history_months(spark),
                                              REPORT_AS_OF)


def week_month_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audits.week_month_reconciliation(load_tables(spark, root), history_weeks(spark),
                                            history_months(spark))


def end_bound_cutoff_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.end_bound_cutoff_audit(load_tables(spark, root), history_weeks(spark))


def late_movements_by_week(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_movements_by_week(load_tables(spark, root), history_weeks(spark))


def late_time_entries_by_month(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_time_entries_by_month(load_tables(spark, root), history_months(spark))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_references(load_tables(spark, root))


def duplicate_rows_by_table(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_rows_by_table(load_tables(spark, root))


def null_counts_by_column(spark: SparkSession, root: str) -> DataFrame:
    return audits.null_counts_by_column(load_tables(spark, root))


def code_variants(spark: SparkSession, root: str) -> DataFrame:
    return audits.code_variants(load_tables(spark, root))


def released_demand_drop_reasons(spark: SparkSession, root: str) -> DataFrame:
    return audits.released_demand_drop_reasons(load_tables(spark, root))


# --------------------------------------------------------------------------
# Histories
# --------------------------------------------------------------------------

def _history_path(spark: SparkSession, path: str | None, kind: str) -> str:
    """The given history location, or a new one under the checkpoint root."""
    return path or f"{fresh_folder(spark, 'histories')}/{kind}"


def _history_paths(spark: SparkSession, weekly_path: str | None, monthly_path: str | None):
    if weekly_path and monthly_path:
        return weekly_path, monthly_path
    base = fresh_folder(spark, "histories")
    return weekly_path or f"{base}/weekly", monthly_path or f"{base}/monthly"


def weekly_report_refresh(spark: SparkSession, root: str, weekly_path: str | None = None,
                          as_of=REPORT_AS_OF) -> DataFrame:
    return history.weekly_refresh(load_tables(spark, root), _history_path(spark, weekly_path, "weekly"),
                                  as_of)


def monthly_report_refresh(spark: SparkSession, root: str, monthly_path: str | None = None,
                           as_of=REPORT_AS_OF) -> DataFrame:
    return history.monthly_refresh(load_tables(spark, root), _history_path(spark, monthly_path, "monthly"),
                                   as_of)


def refresh_reports(spark: SparkSession, root: str, weekly_path: str | None = None,
                    monthly_path: str | None = None) -> DataFrame:
    weekly_path, monthly_path = _history_paths(spark, weekly_path, monthly_path)
    runs = history.run_dates_table(spark, HISTORY_FIRST_MONDAY, FIRST_RUN_AFTER_HISTORY)
    return history.refresh_reports(load_tables(spark, root), runs, weekly_path, monthly_path)


def scheduled_report_run(spark: SparkSession, root: str, weekly_path: str | None = None,
                         monthly_path: str | None = None, as_of=None, weeks=None, months=None,
                         spreadsheets: str | None = None) -> DataFrame:
    """Both report histories after a scheduled run at ``as_of``.

    A run stores its work week and, on days 1-7, the month before; what earlier runs
    stored stays. ``weeks`` (their Mondays) and ``months`` (any day in them) name the
    periods to store instead; with only one of them, the other history stays as it is.
    Without ``as_of``, the last two weekly runs of the plant's history are made, one
    after the other. Both histories are also written as CSV under ``spreadsheets``
    (default: a new folder): ``weekly`` and ``monthly``.
    """
    weekly_path, monthly_path = _history_paths(spark, weekly_path, monthly_path)
    t = load_tables(spark, root)
    chosen = bool(weeks or months)
    of_weeks = periods_from_rows(spark, work_weeks(weeks or [])) if chosen else None
    of_months = periods_from_rows(spark, calendar_months(months or [])) if chosen else None
    for run_time in [as_of or REPORT_AS_OF] if as_of or chosen else [LAST_RUN_OF_HISTORY, REPORT_AS_OF]:
        weekly = history.weekly_refresh(t, weekly_path, run_time, weeks=of_weeks)
        monthly = history.monthly_refresh(t, monthly_path, run_time, months=of_months)
    spreadsheets = spreadsheets or fresh_folder(spark, "spreadsheets")
    history.export_csv(weekly, f"{spreadsheets}/weekly", ["label", *WEIGHT_METRICS])
    history.export_csv(monthly, f"{spreadsheets}/monthly", MONTHLY_METRICS)
    return history.as_report_rows(weekly, monthly)


def report_revisions(spark: SparkSession, root: str, store: str | None = None, before: str | None = None,
                     as_of=REPORT_AS_OF) -> DataFrame:
    """Every version of each report row, after storing what is new or has changed.

    ``before`` is the folder of extracts that the last run saw; only periods that its
    differences from ``root`` can affect are computed again. Without it, all are.
    """
    return revisions.revise(load_tables(spark, root), store or fresh_folder(spark, "revisions"), history_weeks(spark),
                            history_months(spark), as_of, load_tables(spark, before) if before else None)


def weekly_report_as_run(spark: SparkSession, root: str) -> DataFrame:
    return history.weekly_report_as_run(load_tables(spark, root), history_weeks(spark))


def report_history_backfill(spark: SparkSession, root: str, weekly_path: str | None = None,
                            monthly_path: str | None = None) -> DataFrame:
    weekly_path, monthly_path = _history_paths(spark, weekly_path, monthly_path)
    return history.report_history_backfill(load_tables(spark, root), weekly_path, monthly_path,
                                           HISTORY_SPAN[0], HISTORY_SPAN[1], REPORT_AS_OF)


# --------------------------------------------------------------------------
# Sources
# --------------------------------------------------------------------------

def source_extract(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or fresh_folder(spark, "extracts")
    return extract.source_extract(load_tables(spark, root), out_root)


def database_load(spark: SparkSession, root: str, out_root: str | None = None,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Take over all source tables from a database, ``root`` being its JDBC address.

    Returns the control totals of the extracts written.
    """
    tables = jdbc.load_jdbc_tables(spark, root, properties=properties)
    return jdbc.land_tables(tables, out_root or fresh_folder(spark, "extracts"))


def source_validation(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or fresh_folder(spark, "validation")
    summary, _ = validation.validate_sources(spark, root, out_root)
    return summary


# --------------------------------------------------------------------------
# Streams
# --------------------------------------------------------------------------

def _stream(spark: SparkSession, root: str, table: str):
    # As a pattern, the table's own path may be one file as well as a folder of part files.
    return ingest.source_stream(spark, f"{root}/{table}.parque[t]", table)


def _ingest(spark: SparkSession, root: str, table: str, out: str | None) -> DataFrame:
    out = out or fresh_folder(spark, f"{table}_raw")
    query = ingest.ingest(_stream(spark, root, table), f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return ingest.read_raw(spark, f"{out}/table", table)


def stock_movement_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, "stock_movement", out)


def time_entry_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, "time_entry", out)


def _keyed(spark: SparkSession, facts: DataFrame, out: str | None, purpose: str) -> DataFrame:
    out = out or fresh_folder(spark, purpose)
    aggregates.run_keyed(facts, f"{out}/totals", f"{out}/checkpoint").awaitTermination()
    return aggregates.current_totals(spark, f"{out}/totals")


def consumed_weight_daily_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    facts = aggregates.consumed_stream_facts(_stream(spark, root, "stock_movement"), t)
    return aggregates.daily_from_totals(_keyed(spark, facts, out, "consumed_weight_daily"))


def released_weight_daily_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    facts = aggregates.released_stream_facts(_stream(spark, root, "material_demand"), t)
    return aggregates.daily_from_totals(_keyed(spark, facts, out, "released_weight_daily"))


def shipped_weight_daily_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    facts = aggregates.shipped_stream_facts(_stream(spark, root, "shipment_line"), t)
    return aggregates.daily_from_totals(_keyed(spark, facts, out, "shipped_weight_daily"))


def total_hours_monthly_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    facts = aggregates.total_hours_stream_facts(_stream(spark, root, "time_entry"))
    return aggregates.monthly_from_totals(_keyed(spark, facts, out, "total_hours_monthly"))


def project_hours_monthly_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    facts = aggregates.project_hours_stream_facts(_stream(spark, root, "time_entry"), t)
    return aggregates.monthly_from_totals(_keyed(spark, facts, out, "project_hours_monthly"))


def weekly_report_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    out = out or fresh_folder(spark, "weekly_report_stream")
    query = aggregates.run_weekly_report_stream(
        t, _stream(spark, root, "stock_movement"), _stream(spark, root, "material_demand"),
        _stream(spark, root, "shipment_line"), history_weeks(spark),
        f"{out}/totals", f"{out}/weekly", f"{out}/checkpoint")
    query.awaitTermination()
    return history.read_history(spark, f"{out}/weekly")
