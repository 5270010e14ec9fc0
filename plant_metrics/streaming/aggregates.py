"""Measures kept up to date while fact rows stream in.

One fact table streams (movements, demand, shipment links or time entries);
the tables it joins to are static.  Each streamed row is joined to the static
side with the measure's own filters and multiplicities and summed per key
(instant, or month for hours) in Structured Streaming state.  There is no
watermark: a row recorded weeks after its event still updates its key, and
no key is ever dropped.

Every micro-batch emits the keys it changed, with their new totals, and
writes them under its batch id in a keyed result table; replaying a batch
after a failure rewrites the same folder, so results are exactly-once.  The
current value of a key is its row from the latest batch.  Rounding is
applied on read, to the exact total, so the series equal the batch queries.
Every ``COMPACT_AFTER`` batches their latest totals are brought together, so a
reader opens a bounded number of files however long the stream has run.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import month_start, week_label
from plant_metrics.functions.numeric import minutes_to_hours, round2, zero_if_null
from plant_metrics.operators import facts as fx
from plant_metrics.operators.periods import PeriodSet, as_period_set, assign_instants
from plant_metrics.plans import history
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.schemas import MEASURE, WEIGHT_METRICS
from plant_metrics.sources.parquet import Tables
from plant_metrics.versions import VersionLog

KEYS = ("metric", "instant")
# Exact totals are stored at this type whatever the metric.
TOTAL = "decimal(38,8)"
TOTALS = f"metric string, instant timestamp_ntz, total {TOTAL}, rows bigint"
# Batches whose changes are read one by one before they are brought together.
COMPACT_AFTER = 50


# --------------------------------------------------------------------------
# Streamed facts: (metric, instant, value) rows from one streamed table
# --------------------------------------------------------------------------

def released_stream_facts(demand: DataFrame, t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Released weight contributions of streamed ``material_demand`` rows."""
    orders = fx.released_orders(t).join(fx.release_step_pairs(t, rules), "order_id")
    stock = fx.release_stock_rows(t, rules)
    d = (demand.where(F.col("item_code").isNotNull()
                      & (F.col("item_code") != F.lit(rules.excluded_item_code)))
         .select("order_id", "company_item_id", "qty"))
    return (d.join(orders, "order_id").join(stock, "company_item_id")
            .select(F.lit("released_weight").alias("metric"), F.col("released_at").alias("instant"),
                    (F.col("qty") * F.col("step_pairs").cast(fx.COUNT)
                     * F.col("stock_rows").cast(fx.COUNT)).alias("value"),
                    (F.col("step_pairs") * F.col("stock_rows")).alias("rows")))


def consumed_stream_facts(movements: DataFrame, t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Consumed weight contributions of streamed ``stock_movement`` rows."""
    mov = movements.where(F.col("type_code").isin(list(rules.consumption_type_codes))
                          & F.col("source_warehouse_id").isin(list(rules.consumption_warehouses)))
    return (mov.join(fx.consumption_stock_rows(t), "stock_item_id")
            .select(F.lit("consumed_weight").alias("metric"), F.col("moved_at").alias("instant"),
                    (F.col("qty") * F.col("stock_rows").cast(fx.COUNT)).alias("value"),
                    F.col("stock_rows").alias("rows")))


def shipped_stream_facts(links: DataFrame, t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Shipped weight contributions of streamed ``shipment_line`` rows."""
    ships = fx.closed_shipments(t, rules).select("shipment_id", "closed_at")
    return (links.select("shipment_id", "sales_line_id").join(ships, "shipment_id")
            .join(fx.shipped_lines(t, rules), "sales_line_id")
            .select(F.lit("shipped_weight").alias("metric"), F.col("closed_at").alias("instant"),
                    F.col("line_value").alias("value"), F.col("item_rows").alias("rows")))


def total_hours_stream_facts(entries: DataFrame) -> DataFrame:
    """Minutes of streamed ``time_entry`` rows per month."""
    return entries.select(F.lit("total_hours").alias("metric"),
                          month_start(F.col("logged_at")).cast("timestamp_ntz").alias("instant"),
                          F.col("minutes").alias("value"), F.lit(1).cast("bigint").alias("rows"))


def project_hours_stream_facts(entries: DataFrame, t: Tables,
                               rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Project minutes of streamed ``time_entry`` rows per month."""
    steps = (t.routing_step.where(F.col("order_id").isNotNull())
             .groupBy("step_id", "order_id").agg(F.count(F.lit(1)).alias("step_rows")))
    links = fx.project_links(t, rules)
    return (entries.where(F.col("step_id").isNotNull())
            .join(steps, "step_id").join(links, "order_id")
            .select(F.lit("project_hours").alias("metric"),
                    month_start(F.col("logged_at")).cast("timestamp_ntz").alias("instant"),
                    (F.col("minutes") * F.col("step_rows").cast(fx.COUNT)
                     * F.col("links").cast(fx.COUNT)).alias("value"),
                    (F.col("step_rows") * F.col("links")).alias("rows")))


# --------------------------------------------------------------------------
# Keyed result table
# --------------------------------------------------------------------------

def running_totals(facts: DataFrame) -> DataFrame:
    """Streaming totals per (metric, instant), kept in state without a watermark."""
    return facts.groupBy(*KEYS).agg(F.sum("value").alias("total"), F.sum("rows").alias("rows"))


def batch_folder(result_path: str, batch_id: int) -> str:
    return os.path.join(result_path, f"batch_id={batch_id}")


def write_changes(changes: DataFrame, result_path: str, batch_id: int) -> None:
    """Store one micro-batch's changed keys; a replayed batch overwrites its own folder."""
    (changes.select(*KEYS, F.col("total").cast(TOTAL).alias("total"), F.col("rows").cast("bigint"))
     .write.mode("overwrite").parquet(batch_folder(result_path, batch_id)))


def compacted(spark: SparkSession, result_path: str) -> VersionLog:
    """Where the totals of many batches are kept as one table."""
    return VersionLog(spark, f"{result_path}/_compacted")


def compact(spark: SparkSession, result_path: str, before: int) -> None:
    """Bring the latest totals of all batches earlier than ``before`` into one table.

    Readers switch to it in one step, so a stop at any time changes nothing, and a later
    run compacts again. The batches' own folders stay.
    """
    log = compacted(spark, result_path)
    base = log.latest()
    folder = log.new_folder("totals")
    current_totals(spark, result_path, before=before).write.parquet(folder)
    log.switch(base, {"totals": [folder]}, before=before)


def current_totals(spark: SparkSession, result_path: str, instant_filter=None, before: int | None = None) -> DataFrame:
    """The latest total of every key in a keyed result table.

    ``instant_filter`` restricts the instants, ``before`` the batches. Only batches that
    are not yet compacted are read one by one.
    """
    log = compacted(spark, result_path)
    base = log.latest()
    done = base.facts.get("before", 0)
    numbers = [int(n.removeprefix("batch_id=")) for n in log.folders(result_path) if n.startswith("batch_id=")]
    parts = [spark.read.schema(TOTALS).parquet(*folders).withColumn("batch_id", F.lit(done - 1).cast("bigint"))
             for folders in base.tables.values()]
    recent = [batch_folder(result_path, n) for n in numbers if n >= done and (before is None or n < before)]
    if recent:
        parts.append(spark.read.schema(f"{TOTALS}, batch_id bigint").option("basePath", result_path).parquet(*recent))
    if not parts:
        return spark.createDataFrame([], TOTALS)
    totals = reduce(DataFrame.unionByName, parts)
    if instant_filter is not None:
        totals = totals.where(instant_filter)
    latest = F.max_by(F.struct("total", "rows"), "batch_id")
    return (totals.groupBy(*KEYS).agg(latest.alias("_last"))
            .select(*KEYS, F.col("_last.total").alias("total"), F.col("_last.rows").alias("rows")))


def run_keyed(facts: DataFrame, result_path: str, checkpoint: str, on_batch=None,
              available_now: bool = True):
    """Start the streaming aggregation that maintains a keyed result table."""

    spark = facts.sparkSession

    def handle(changes: DataFrame, batch_id: int) -> None:
        write_changes(changes, result_path, batch_id)
        # This batch may run again after a failure; those before it are final.
        if batch_id - compacted(spark, result_path).latest().facts.get("before", 0) >= COMPACT_AFTER:
            compact(spark, result_path, batch_id)
        if on_batch is not None:
            on_batch(changes, batch_id)

    writer = (running_totals(facts).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_from_totals(totals: DataFrame) -> DataFrame:
    """A daily weight series ``(day, weight)`` from running totals."""
    return (totals.select(F.col("instant").alias("day"), round2(F.col("total")).alias("weight"))
            .orderBy("day"))


def monthly_from_totals(totals: DataFrame) -> DataFrame:
    """A monthly hours series ``(month_start, hours)`` from running totals."""
    return totals.select(F.to_date("instant").alias("month_start"),
                         minutes_to_hours(F.col("total")).alias("hours"))


# --------------------------------------------------------------------------
# Weekly report rows maintained from three streams
# --------------------------------------------------------------------------

def weekly_rows_for(spark: SparkSession, result_path: str, periods: PeriodSet,
                    affected: DataFrame | None = None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Weekly report rows from the current per-instant totals (only ``affected`` periods if given).

    With ``affected`` the totals are read only over those weeks' instant
    range, so batch files of other weeks are skipped by their statistics.
    """
    target = periods if affected is None else PeriodSet(
        periods.periods.join(F.broadcast(affected), "period_start", "left_semi"))
    totals = (current_totals(spark, result_path, target.instant_filter(F.col("instant")))
              .select("metric", "instant", round2(F.col("total")).alias("w")))
    per = assign_instants(totals, target, "instant")
    wide = (per.groupBy("period_start").pivot("metric", list(WEIGHT_METRICS)).agg(F.sum("w")))
    rows = target.periods.join(wide, "period_start", "left")
    return rows.select("period_start", "period_end",
                       week_label(F.col("period_start"), F.col("period_end"), rules).alias("label"),
                       *[zero_if_null(F.col(m)).cast(MEASURE).alias(m) for m in WEIGHT_METRICS])


def run_weekly_report_stream(t: Tables, movements: DataFrame, demand: DataFrame, links: DataFrame,
                             periods, result_path: str, weekly_path: str, checkpoint: str,
                             rules: ReportRules = DEFAULT_RULES, available_now: bool = True):
    """Maintain the weekly history from streamed movements, demand and shipment links.

    Every period gets a row before the stream starts (zeros, written only
    where the history has none); each micro-batch then recomputes and upserts
    the weeks its changed instants fall in.
    """
    spark = t.spark
    ps = as_period_set(periods)
    stored = history.read_history(spark, weekly_path)
    missing = ps.periods.join(stored.select("period_start"), "period_start", "left_anti")
    history.write_weekly(weekly_rows_for(spark, result_path, ps, missing, rules), weekly_path)

    facts = (consumed_stream_facts(movements, t, rules)
             .unionByName(released_stream_facts(demand, t, rules))
             .unionByName(shipped_stream_facts(links, t, rules)))

    def refresh_weeks(changes: DataFrame, batch_id: int) -> None:
        # The batch's changed keys are read back from where they were just
        # written, so the streaming aggregate is not evaluated a second time.
        written = spark.read.parquet(batch_folder(result_path, batch_id)).select("instant")
        affected = assign_instants(written, ps, "instant").select("period_start").distinct()
        history.write_weekly(weekly_rows_for(spark, result_path, ps, affected, rules), weekly_path)

    return run_keyed(facts, result_path, checkpoint, refresh_weeks, available_now)
