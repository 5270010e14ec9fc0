"""How far repeated rows and multiple matches inflate the monthly report.

The report counts every combination that its joins produce and every copy of a
row. Here each source row counts once, under the same conditions, period bounds and
rounding; the difference is what the repeats add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import month_start
from plant_metrics.operators import facts as fx
from plant_metrics.operators.measures import both_hours_per_period, weight_per_period, with_all_periods
from plant_metrics.operators.periods import PeriodSet, as_period_set
from plant_metrics.plans import reports
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.schemas import MEASURE, MONTHLY_METRICS, WEIGHT_METRICS
from plant_metrics.sources.parquet import Tables


def released_once(t: Tables, periods: PeriodSet, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Released weight per instant; a demand row counts once if any stock row and any routing pair match."""
    code = F.col("item_code")
    demand = t.material_demand.where(code.isNotNull() & (code != F.lit(rules.excluded_item_code))).distinct()
    orders = (fx.released_orders(t, periods.instant_filter(F.col("released_at"))).distinct()
              .join(fx.release_step_pairs(t, rules), "order_id", "left_semi"))
    # A common material is summed per instant before it meets its stock rows.
    per_item = demand.join(orders, "order_id").groupBy("released_at", "company_item_id").agg(F.sum("qty").alias("value"))
    return (per_item.join(fx.release_stock_rows(t, rules), "company_item_id", "left_semi")
            .groupBy("released_at").agg(F.sum("value").alias("value")))


def consumed_once(t: Tables, periods: PeriodSet, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Consumed weight per instant; equal movement rows count once."""
    movements = fx.consumption_movements(t, rules, periods.instant_filter(F.col("moved_at"))).distinct()
    per_item = movements.groupBy("stock_item_id", "moved_at").agg(F.sum("qty").alias("value"))
    return (per_item.join(fx.consumption_stock_rows(t), "stock_item_id", "left_semi")
            .groupBy("moved_at").agg(F.sum("value").alias("value")))


def shipped_once(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Shipped weight per instant; a sales line counts at the first closing of all its qualifying shipments."""
    first = (t.shipment_line.join(fx.closed_shipments(t, rules), "shipment_id")
             .groupBy("sales_line_id").agg(F.min("closed_at").alias("closed_at")))
    finished = t.commercial_item.where(F.col("item_type") == F.lit(rules.shipped_item_type))
    lines = t.sales_line.distinct().join(finished, "commercial_item_id", "left_semi")
    return (lines.join(first, "sales_line_id")
            .groupBy("closed_at").agg(F.sum(F.col("qty") * F.col("net_weight")).alias("value")))


def minutes_once(t: Tables, periods: PeriodSet, as_of, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Total and project minutes per month; equal entries count once, whatever links their order has."""
    entries = fx.entries_until(t, as_of, periods.month_filter(F.col("logged_at"))).distinct()
    per_step = (entries.groupBy("step_id", month_start(F.col("logged_at")).alias("month_start"))
                .agg(F.sum("minutes").alias("value")))
    linked = fx.links_per_step(t, rules).select("step_id", F.lit(1).cast("bigint").alias("links"))
    return fx.month_minutes(per_step, linked)


def counted_once(t: Tables, periods, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The monthly report's figures with every source row counted once."""
    ps = as_period_set(periods)
    hours = both_hours_per_period(minutes_once(t, ps, reports.report_time(as_of), rules), ps)
    rows = with_all_periods(ps, [weight_per_period(released_once(t, ps, rules), ps, "released_at", "released_weight"),
                                 weight_per_period(consumed_once(t, ps, rules), ps, "moved_at", "consumed_weight"),
                                 weight_per_period(shipped_once(t, rules), ps, "closed_at", "shipped_weight"), hours],
                            WEIGHT_METRICS + ("project_hours", "total_hours"))
    return rows.withColumn("other_hours", (F.col("total_hours") - F.col("project_hours")).cast(MEASURE))


def monthly_report_overcount(t: Tables, periods, as_of=None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each figure of the monthly report beside its value with every source row counted once.

    One row per period and metric: ``reported``, ``counted_once`` and ``overcount``, their
    difference, which corrections with negative quantities can make negative.
    """
    ps = as_period_set(periods)
    reported = reports.metric_matrix(reports.monthly_report(t, ps, as_of, rules), MONTHLY_METRICS)
    once = reports.metric_matrix(counted_once(t, ps, as_of, rules), MONTHLY_METRICS)
    return (reported.withColumnRenamed("value", "reported")
            .join(once.withColumnRenamed("value", "counted_once"), ["period_start", "metric"])
            .select("period_start", "metric", "reported", "counted_once",
                    (F.col("reported") - F.col("counted_once")).cast(MEASURE).alias("overcount")))
