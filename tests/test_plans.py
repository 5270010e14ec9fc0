"""Plan shape: period bounds and filters reach the Parquet scans, columns are pruned,
facts are summed before they are shuffled, and no join degenerates into pairs."""

import os

import pytest

from plant_metrics import jobs
from plant_metrics.operators.periods import PeriodSet, read_together
from plant_metrics.plans import reports
from plant_metrics.plans.history import as_report_rows
from plant_metrics.sources.parquet import load_tables


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["weekly_report", "monthly_report", "week_month_reconciliation",
                                  "end_bound_cutoff_audit", "orphan_references", "release_fanout_audit",
                                  "top_consumed_items", "project_hours_by_employee"])
def test_no_pairwise_joins_or_python(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_movement_scan_is_pruned_and_bounded(spark, root):
    plan = _plan(jobs.consumed_weight(spark, root))
    scan = next(line for line in plan.splitlines() if "stock_movement" in line and "FileScan" in line)
    assert "GreaterThanOrEqual(moved_at" in scan and "LessThanOrEqual(moved_at" in scan
    assert "In(source_warehouse_id" in scan
    assert "recorded_at" not in scan and "movement_id" not in scan


def test_movements_are_summed_before_the_item_shuffle(spark, root):
    plan = _plan(jobs.consumed_weight_daily(spark, root))
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "stock_movement" in line and "FileScan" in line)
    above = "\n".join(lines[max(0, scan - 6):scan])
    assert "HashAggregate(keys=[stock_item_id" in above and "partial_sum" in above


@pytest.mark.parametrize("name", ["monthly_report", "other_hours", "negative_other_hours_months"])
def test_time_entries_are_read_once(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    assert sum("FileScan" in line and "time_entry" in line for line in plan.splitlines()) == 1


def test_cutoff_audit_reads_each_fact_table_once(spark, root):
    plan = _plan(jobs.end_bound_cutoff_audit(spark, root))
    for table in ("stock_movement", "shipment", "shipment_line", "material_demand"):
        assert sum("FileScan" in line and f"/{table}.parquet" in line for line in plan.splitlines()) == 1, table


def test_demand_is_summed_before_the_item_shuffle(spark, root):
    lines = _plan(jobs.released_demand_drop_reasons(spark, root)).splitlines()
    by_item = [line for line in lines if "Exchange hashpartitioning(company_item_id" in line and "order_id" not in line]
    assert by_item and any("HashAggregate(keys=[company_item_id" in line and "partial_sum(qty" in line for line in lines)


def test_reports_over_periods_read_together_share_their_scans(spark, root):
    t, weeks, months = load_tables(spark, root), jobs.history_weeks(spark), jobs.history_months(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # otherwise shared steps show only once they have run
    try:
        weekly, monthly = read_together(PeriodSet(weeks), PeriodSet(months))
        plan = _plan(as_report_rows(reports.weekly_report(t, weekly), reports.monthly_report(t, monthly, jobs.REPORT_AS_OF)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    for table in ("stock_movement", "material_demand", "shipment", "shipment_line", "sales_line", "time_entry"):
        assert sum(f"/{table}.parquet" in line for line in scans) == 1, table
