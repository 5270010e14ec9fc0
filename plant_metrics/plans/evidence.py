"""The source rows behind each figure of the monthly report, and how often each counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import month_start
from plant_metrics.operators import facts as fx
from plant_metrics.operators.periods import PeriodSet, as_period_set, assign_instants, assign_months
from plant_metrics.plans import reports
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.sources.parquet import Tables

COLUMNS = ("metric", "source_id", "counted_at", "times", "amount")


def _evidence(rows: DataFrame, metric: str, source_id: str, counted_at: str, times: Column, value: str) -> DataFrame:
    """One row per source row: ``amount`` is its value times ``times``, null where the value is."""
    return (rows.withColumn("times", times.cast("bigint"))
            .select(F.lit(metric).alias("metric"), F.col(source_id).alias("source_id"), F.col(counted_at).alias("counted_at"),
                    "times", fx.scaled(F.col(value), "times").cast("decimal(38,8)").alias("amount")))


def released_evidence(t: Tables, periods: PeriodSet, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Demand rows behind the released weight."""
    code = F.col("item_code")
    demand = (t.material_demand.where(code.isNotNull() & (code != F.lit(rules.excluded_item_code)))
              .groupBy("demand_id", "order_id", "company_item_id", "qty").agg(F.count(F.lit(1)).alias("copies")))
    orders = (fx.released_orders(t, periods.instant_filter(F.col("released_at")))
              .join(fx.release_step_pairs(t, rules), "order_id"))
    rows = demand.join(orders, "order_id").join(fx.release_stock_rows(t, rules), "company_item_id")
    times = F.col("copies") * F.col("step_pairs") * F.col("stock_rows")
    return _evidence(rows, "released_weight", "demand_id", "released_at", times, "qty")


def consumed_evidence(t: Tables, periods: PeriodSet, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Movements behind the consumed weight."""
    movements = (fx.consumption_movements(t, rules, periods.instant_filter(F.col("moved_at")))
                 .groupBy("movement_id", "stock_item_id", "moved_at", "qty").agg(F.count(F.lit(1)).alias("copies")))
    rows = movements.join(fx.consumption_stock_rows(t), "stock_item_id")
    return _evidence(rows, "consumed_weight", "movement_id", "moved_at", F.col("copies") * F.col("stock_rows"), "qty")


def shipped_evidence(t: Tables, periods: PeriodSet, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sales lines behind the shipped weight, one row per instant at which loads with the line closed."""
    links = (t.shipment_line.join(fx.closed_shipments(t, rules, periods.instant_filter(F.col("closed_at"))), "shipment_id")
             .groupBy("sales_line_id", "closed_at").agg(F.count(F.lit(1)).alias("links")))
    items = t.commercial_item.where(F.col("item_type") == F.lit(rules.shipped_item_type))
    lines = (t.sales_line.join(items.select("commercial_item_id"), "commercial_item_id")
             .select("sales_line_id", (F.col("qty") * F.col("net_weight")).alias("weight")))
    return _evidence(lines.join(links, "sales_line_id"), "shipped_weight", "sales_line_id", "closed_at", F.col("links"), "weight")


def hours_evidence(t: Tables, periods: PeriodSet, as_of, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Time entries behind the total hours and, once more, those behind the project hours; ``amount`` is in minutes."""
    entries = (fx.entries_until(t, as_of, periods.month_filter(F.col("logged_at")))
               .groupBy("entry_id", "step_id", "logged_at", "minutes").agg(F.count(F.lit(1)).alias("copies"))
               .join(fx.links_per_step(t, rules), "step_id", "left"))
    counted = F.array(F.struct(F.lit("total_hours").alias("metric"), F.col("copies").alias("times")),
                      F.struct(F.lit("project_hours").alias("metric"), (F.col("copies") * F.col("links")).alias("times")))
    return (entries.select("entry_id", "logged_at", "minutes", F.inline(counted)).where(F.col("times").isNotNull())
            .select("metric", F.col("entry_id").alias("source_id"), F.col("logged_at").alias("counted_at"), "times",
                    fx.scaled(F.col("minutes"), "times").cast("decimal(38,8)").alias("amount")))


def report_evidence(t: Tables, periods, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Every source row that a figure of the monthly report counts: ``(period_start, *COLUMNS)``.

    For weights, the amounts summed and rounded per ``counted_at`` and then added up give
    the reported figure; for hours, the rounded sum of the period's amounts over 60 does.
    Other hours have no rows: they are the difference of the two.
    """
    ps = as_period_set(periods)
    weights = reduce(DataFrame.union, [source(t, ps, rules) for source in (released_evidence, consumed_evidence, shipped_evidence)])
    hours = hours_evidence(t, ps, reports.report_time(as_of), rules).withColumn("month_start", month_start(F.col("counted_at")))
    found = [assign_instants(weights, ps, "counted_at"), assign_months(hours, ps)]
    return reduce(DataFrame.union, [f.select("period_start", *COLUMNS) for f in found])
