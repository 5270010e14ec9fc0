"""Weight, times and progress of production orders across their stages, and the order book of sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plant_metrics.functions.numeric import minutes_to_hours, round2, zero_if_null
from plant_metrics.operators import facts as fx
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.schemas import MEASURE
from plant_metrics.sources.parquet import Tables


def released_weight_per_order(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """``(order_id, released_weight)`` of released orders, as often as the released weight counts their demand."""
    routed = fx.released_orders(t).join(fx.release_step_pairs(t, rules), "order_id")
    per_item = fx.qualifying_demand(t, rules).groupBy("order_id", "company_item_id").agg(F.sum("qty").alias("value"))
    return (per_item.join(fx.release_stock_rows(t, rules), "company_item_id").join(routed, "order_id")
            .groupBy("order_id")
            .agg(round2(F.sum(fx.scaled(F.col("value"), "stock_rows", "step_pairs"))).alias("released_weight")))


def work_per_order(t: Tables) -> DataFrame:
    """Per order its steps, those worked on, the first and last entry on them and their minutes."""
    per_step = t.time_entry.where(F.col("step_id").isNotNull()).groupBy("step_id").agg(
        F.sum("minutes").alias("minutes"), F.min("logged_at").alias("first"), F.max("logged_at").alias("last"),
        F.lit(1).alias("worked"))
    return (t.routing_step.where(F.col("order_id").isNotNull()).select("step_id", "order_id")
            .join(per_step, "step_id", "left").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("steps"), F.count("worked").alias("steps_worked"),
                 F.min("first").alias("first_logged_at"), F.max("last").alias("last_logged_at"),
                 F.sum("minutes").alias("minutes")))


def order_weights_and_times(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """One row per production order: release, released weight, steps, first and last work, hours.

    Demand, steps and project links are each summed per order before they meet, so
    repeats in one do not multiply another. Orders without any of them have zeros, and
    null times. ``project_hours`` counts the hours once per link of the project employee.
    """
    links = fx.project_links(t, rules)
    none = F.lit(0).cast("bigint")
    return (t.production_order.select("order_id", "order_no", "created_at", "released_at")
            .join(released_weight_per_order(t, rules), "order_id", "left")
            .join(work_per_order(t), "order_id", "left").join(links, "order_id", "left")
            .select("order_id", "order_no", "created_at", "released_at",
                    zero_if_null(F.col("released_weight")).alias("released_weight"),
                    F.coalesce("steps", none).alias("steps"), F.coalesce("steps_worked", none).alias("steps_worked"),
                    "first_logged_at", "last_logged_at",
                    zero_if_null(minutes_to_hours(F.col("minutes"))).alias("hours"),
                    zero_if_null(minutes_to_hours(fx.scaled(F.col("minutes"), "links"))).alias("project_hours")))


def weeks_until(instant: Column, first_day: dt.date) -> Column:
    """How many weeks after ``first_day`` the first week's end lies that has seen ``instant``."""
    return F.greatest(F.lit(0), F.ceil(F.datediff(instant, F.lit(first_day)) / 7)).cast("int")


def waiting_times(t: Tables, worked: DataFrame, first_day: dt.date, weeks: int) -> DataFrame:
    """``(order_id, work_center_id, since, until)``: from which week's end an order waits at a step, until which.

    Work on a step also completes those before it, so an order waits at a step from the
    first work on the step before, or its release, until the first work on this or a
    later step. ``worked`` holds ``(step_id, week)``; ``until`` is ``weeks`` where no work follows.
    """
    from_last = Window.partitionBy("order_id").orderBy(F.desc("seq"), F.desc("step_id"))
    begun = worked.groupBy("step_id").agg(F.min("week").alias("week"))
    steps = (t.routing_step.where(F.col("order_id").isNotNull()).join(begun, "step_id", "left")
             .withColumn("until", F.min(F.coalesce("week", F.lit(weeks))).over(from_last))
             .withColumn("before", F.lead("until", 1, 0).over(from_last)))
    released = fx.released_orders(t).select("order_id", weeks_until(F.col("released_at"), first_day).alias("released"))
    return (steps.join(released, "order_id")
            .select("order_id", "work_center_id", F.greatest("before", "released").alias("since"), "until")
            .where(F.col("since") < F.col("until")))


def orders_by_stage_weekly(t: Tables, first_day: dt.date, last_day: dt.date, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Orders waiting at each work centre at the end of each week, with their weight and the hours booked on them.

    ``first_day`` and each seventh day after it up to ``last_day`` are the weeks' ends.
    Orders are not repeated for every week: each adds to its work centre when it starts
    to wait and is taken off when it leaves, and running totals give the weeks between.
    """
    weeks = (last_day - first_day).days // 7 + 1
    booked = (t.time_entry.where(F.col("step_id").isNotNull())
              .groupBy("step_id", weeks_until(F.col("logged_at"), first_day).alias("week")).agg(F.sum("minutes").alias("minutes"))
              .where(F.col("week") < weeks))
    waiting = waiting_times(t, booked, first_day, weeks)
    weight = (fx.qualifying_demand(t, rules).join(fx.release_stock_rows(t, rules), "company_item_id", "left_semi")
              .groupBy("order_id").agg(F.sum("qty").alias("weight")))
    # At most one row per order and week, however many entries there are.
    minutes = (booked.join(t.routing_step.select("step_id", "order_id"), "step_id")
               .groupBy("order_id", "week").agg(F.sum("minutes").alias("minutes")))

    def entering_and_leaving(stays: DataFrame, orders: Column, weight: Column, minutes: Column) -> DataFrame:
        both = F.array(*[F.struct(F.col(at).alias("week"), (orders * sign).cast("bigint").alias("orders"), (weight * sign).cast("decimal(28,4)").alias("weight"),
                                  (minutes * sign).cast("decimal(28,4)").alias("minutes")) for at, sign in (("since", 1), ("until", -1))])
        return stays.select("work_center_id", F.inline(both)).where(F.col("week") < weeks)

    zero = F.lit(0)
    moves = entering_and_leaving(waiting.join(weight, "order_id", "left"), F.lit(1), F.coalesce("weight", zero), zero)
    work = (waiting.join(minutes, "order_id").where(F.col("week") < F.col("until"))
            .withColumn("since", F.greatest("since", "week")))
    changes = (moves.union(entering_and_leaving(work, zero, zero, F.coalesce("minutes", zero)))
               .groupBy("work_center_id", "week").agg(*[F.sum(c).alias(c) for c in ("orders", "weight", "minutes")]))
    by_week = Window.partitionBy("work_center_id").orderBy("week")
    totals = changes.select("work_center_id", "week", (F.lead("week", 1, weeks).over(by_week) - 1).alias("last"),
                            *[F.sum(c).over(by_week).alias(c) for c in ("orders", "weight", "minutes")])
    return (totals.where("orders > 0").withColumn("week", F.explode(F.sequence("week", "last")))
            .select(F.date_add(F.lit(first_day), F.col("week") * 7).alias("day"), "work_center_id", "orders",
                    round2(F.col("weight")).alias("weight"), minutes_to_hours(F.col("minutes")).alias("hours")))


def sales_order_book(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Weight ordered, shipped and still open of every sales order with finished items.

    A line is shipped once any closed load holds it, and counts once however many do.
    Loads of all numbers count. Lines without a quantity or unit weight add no weight.
    """
    finished = t.commercial_item.where(F.col("item_type") == F.lit(rules.shipped_item_type))
    loads = t.shipment.where((F.col("status") == F.lit(rules.shipment_status)) & F.col("closed_at").isNotNull())
    shipped = (t.shipment_line.join(loads.select("shipment_id", "closed_at"), "shipment_id").groupBy("sales_line_id")
               .agg(F.min("closed_at").alias("first"), F.max("closed_at").alias("last")))
    lines = (t.sales_line.join(finished, "commercial_item_id", "left_semi").join(shipped, "sales_line_id", "left")
             .withColumn("weight", F.col("qty") * F.col("net_weight")))
    weight_shipped = F.when(F.col("first").isNotNull(), F.col("weight"))
    return (lines.groupBy("sales_order_no")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("first").alias("shipped_lines"),
                 zero_if_null(round2(F.sum("weight"))).alias("ordered_weight"),
                 zero_if_null(round2(F.sum(weight_shipped))).alias("shipped_weight"),
                 F.min("first").alias("first_closed_at"), F.max("last").alias("last_closed_at"))
            .select("sales_order_no", "lines", "shipped_lines", "ordered_weight", "shipped_weight",
                    (F.col("ordered_weight") - F.col("shipped_weight")).cast(MEASURE).alias("open_weight"),
                    "first_closed_at", "last_closed_at"))
