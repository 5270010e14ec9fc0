"""The report measures split by the dimension that explains them.

Each breakdown keeps the measure's own rounding: per instant (or per month)
within each group, then summed over the period.  Only groups with at least one
qualifying row appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import month_start
from plant_metrics.functions.numeric import minutes_to_hours, round2
from plant_metrics.operators import facts as fx
from plant_metrics.operators.measures import monthly_hours
from plant_metrics.operators.periods import as_period_set
from plant_metrics.plans import reports
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.sources.parquet import Tables


def released_weight_by_work_center(t: Tables, periods, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Released weight per period and qualifying work centre of the routing step."""
    ps = as_period_set(periods)
    return reports.released_weight_by_period(t, ps, rules, ["work_center_id"]).select(
        "period_start", "work_center_id", "released_weight")


def released_weight_by_warehouse(t: Tables, periods, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Released weight per period and stocking warehouse of the matched stock item."""
    ps = as_period_set(periods)
    return reports.released_weight_by_period(t, ps, rules, ["warehouse_id"]).select(
        "period_start", "warehouse_id", "released_weight")


def consumed_weight_by_movement_type(t: Tables, periods, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Consumed weight per period and movement type code."""
    ps = as_period_set(periods)
    return reports.consumed_weight_by_period(t, ps, rules, ["type_code"]).select(
        "period_start", "type_code", "consumed_weight")


def consumed_weight_by_source_warehouse(t: Tables, periods,
                                        rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Consumed weight per period and the warehouse the goods left."""
    ps = as_period_set(periods)
    return reports.consumed_weight_by_period(t, ps, rules, ["source_warehouse_id"]).select(
        "period_start", "source_warehouse_id", "consumed_weight")


def consumed_weight_by_stock_item_monthly(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Consumed weight and movement count per calendar month and stock item, rounded once."""
    per_month = (fx.consumption_movements(t, rules)
                 .groupBy(month_start(F.col("moved_at")).alias("month_start"), "stock_item_id")
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("value")))
    return (per_month.join(fx.consumption_stock_rows(t), "stock_item_id")
            .select("month_start", "stock_item_id", (F.col("rows") * F.col("stock_rows")).alias("rows"),
                    round2(fx.scaled(F.col("value"), "stock_rows")).alias("consumed_weight")))


def top_consumed_items(t: Tables, top: int = 10, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The ``top`` stock items by consumed weight in each month (ties by stock item id)."""
    monthly = consumed_weight_by_stock_item_monthly(t, rules).where(F.col("consumed_weight").isNotNull())
    order = Window.partitionBy("month_start").orderBy(F.col("consumed_weight").desc(),
                                                      F.col("stock_item_id").asc())
    return (monthly.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("month_start", F.col("rank").cast("int").alias("rank"),
                    "stock_item_id", "consumed_weight"))


def shipped_weight_by_shipment(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Net weight and line count of each qualifying closed shipment, rounded once."""
    facts = fx.shipped_facts(t, rules, by=["shipment_id", "shipment_no"])
    return (facts.groupBy("shipment_id", "shipment_no", "closed_at")
            .agg(F.sum("rows").alias("lines"), round2(F.sum("value")).alias("shipped_weight")))


def project_hours_by_order(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Project hours of the project employee per month and production order."""
    return monthly_hours(fx.project_minutes(t, rules, by=["order_id"]), ["order_id"])


def project_hours_by_employee(t: Tables) -> DataFrame:
    """Monthly project hours for every employee with order project links."""
    return monthly_hours(fx.project_minutes(t, None, by=["employee_id"]), ["employee_id"])


def project_hours_by_project_code(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Monthly project hours of the project employee split by the links' project code.

    An order linked twice under two codes counts under each; the codes of a
    month add up to that month's project hours (before rounding per code).
    """
    return monthly_hours(fx.project_minutes(t, rules, by=["project_code"]), ["project_code"])


def hours_by_work_center(t: Tables) -> DataFrame:
    """Monthly hours per work centre of the booked routing step (null centre kept as a group)."""
    per_step = (t.time_entry.where(F.col("step_id").isNotNull())
                .groupBy("step_id", month_start(F.col("logged_at")).alias("month_start"))
                .agg(F.sum("minutes").alias("minutes")))
    steps = t.routing_step.groupBy("step_id", "work_center_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_step.join(steps, "step_id")
            .groupBy("month_start", "work_center_id")
            .agg(minutes_to_hours(F.sum(F.col("minutes") * F.col("n").cast(fx.COUNT))).alias("hours")))
