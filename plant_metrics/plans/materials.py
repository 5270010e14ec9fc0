"""Released against consumed weight per raw material."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import month_start
from plant_metrics.functions.numeric import round2, zero_if_null
from plant_metrics.operators import facts as fx
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.schemas import MEASURE
from plant_metrics.sources.parquet import Tables

KEYS = ("month_start", "company_item_id")


def released_per_material(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Released quantity per month and material, summed before a common material meets its stock rows."""
    orders = fx.released_orders(t).join(fx.release_step_pairs(t, rules), "order_id")
    per_month = (fx.qualifying_demand(t, rules).join(orders, "order_id")
                 .groupBy(month_start(F.col("released_at")).alias("month_start"), "company_item_id")
                 .agg(F.sum(fx.scaled(F.col("qty"), "step_pairs")).alias("value")))
    return (per_month.join(fx.release_stock_rows(t, rules), "company_item_id")
            .select(*KEYS, fx.scaled(F.col("value"), "stock_rows").alias("value")))


def consumed_per_material(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Consumed quantity per month and material; the stock items of all warehouses come together."""
    per_month = (fx.consumption_movements(t, rules)
                 .groupBy("stock_item_id", month_start(F.col("moved_at")).alias("month_start"))
                 .agg(F.sum("qty").alias("value")))
    stock = (t.stock_item.where(F.col("item_class_id").isNotNull() & F.col("item_code").isNotNull())
             .select("stock_item_id", "company_item_id"))
    return per_month.join(stock, "stock_item_id").select(*KEYS, F.col("value").cast(fx.VALUE).alias("value"))


def material_balance_monthly(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """``(month_start, company_item_id, released_weight, consumed_weight, difference)``.

    A row for every month and material with a released or a consumed row, each counted
    as often as the reports count it. Large differences show where planning and actual
    consumption part.
    """
    released = released_per_material(t, rules).withColumn("released", F.lit(True))
    both = released.unionByName(consumed_per_material(t, rules).withColumn("released", F.lit(False)))
    return (both.groupBy(*KEYS)
            .agg(zero_if_null(round2(F.sum(F.when(F.col("released"), F.col("value"))))).alias("released_weight"),
                 zero_if_null(round2(F.sum(F.when(~F.col("released"), F.col("value"))))).alias("consumed_weight"))
            .withColumn("difference", (F.col("released_weight") - F.col("consumed_weight")).cast(MEASURE)))
