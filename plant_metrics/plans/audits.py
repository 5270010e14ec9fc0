"""Data-quality and reconciliation audits around the reports.

The reports count every repeated row and every join match, use exact code
filters, cut each week at midnight of its last day and are stored once, at
report time.  These audits show where each of those choices moves a number:
fan-out per order or sales line, duplicate project links, orphan and null
references, repeated rows, code variants, the end-bound cutoff, rows recorded
after the report was due, and gaps between weeks and months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import midnight, month_start
from plant_metrics.functions.numeric import minutes_to_hours, round2, zero_if_null
from plant_metrics.operators import facts as fx
from plant_metrics.operators.measures import instant_series, weight_per_period, with_all_periods
from plant_metrics.operators.periods import as_period_set, assign_instants
from plant_metrics.plans import reports
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.schemas import MEASURE, SOURCE_SCHEMAS, SOURCE_TABLES, WEIGHT_METRICS, first_column
from plant_metrics.sources.parquet import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --------------------------------------------------------------------------
# Fan-out
# --------------------------------------------------------------------------

def release_fanout_audit(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per released order: step pairs, matched demand rows, combinations, and both quantities."""
    stock = fx.release_stock_rows(t, rules)
    # Demand is summed per (order, company item) before it meets the item key,
    # which a common raw material can dominate.
    per_item = (fx.qualifying_demand(t, rules)
                .groupBy("order_id", "company_item_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty")))
    demand = (per_item.join(stock, "company_item_id")
              .groupBy("order_id")
              .agg(F.sum("n").alias("demand_rows"),
                   F.sum("qty").alias("demand_qty"),
                   F.sum(F.col("qty") * F.col("stock_rows").cast(fx.COUNT)).alias("stock_qty"),
                   F.sum(F.col("n") * F.col("stock_rows")).alias("stock_combinations")))
    orders = (fx.released_orders(t).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("order_rows")))
    pairs = fx.release_step_pairs(t, rules)
    fan = F.col("step_pairs") * F.col("order_rows")
    return (orders.join(pairs, "order_id").join(demand, "order_id")
            .select("order_id",
                    F.col("step_pairs").cast("bigint").alias("step_pairs"),
                    F.col("demand_rows").cast("bigint").alias("demand_rows"),
                    (F.col("stock_combinations") * fan).cast("bigint").alias("combinations"),
                    F.col("demand_qty").cast("decimal(38,4)").alias("demand_qty"),
                    (F.col("stock_qty") * fan.cast(fx.COUNT)).cast("decimal(38,4)").alias("counted_qty")))


def shipment_line_fanout_audit(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sales lines counted more than once by the shipped measure: links and distinct shipments."""
    ships = fx.closed_shipments(t, rules).select("shipment_id")
    items = (t.commercial_item.where(F.col("item_type") == F.lit(rules.shipped_item_type))
             .select("commercial_item_id"))
    lines = t.sales_line.select("sales_line_id", "commercial_item_id").join(
        items, "commercial_item_id", "left_semi").select("sales_line_id")
    links = (t.shipment_line.join(ships, "shipment_id", "left_semi")
             .join(lines, "sales_line_id", "left_semi"))
    return (links.groupBy("sales_line_id")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.countDistinct("shipment_id").alias("shipments"))
            .where(F.col("links") > 1))


def project_link_duplicates(t: Tables) -> DataFrame:
    """Orders linked more than once to the same employee, with the distinct project codes."""
    return (t.order_project.groupBy("order_id", "employee_id")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.countDistinct("project_code").alias("project_codes"))
            .where(F.col("links") > 1))


def negative_other_hours_months(t: Tables, periods, as_of,
                                rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Report months whose project hours exceed their total hours."""
    ps = as_period_set(periods)
    as_of = F.lit(as_of).cast("timestamp_ntz")
    both = with_all_periods(ps, [reports.both_hours_by_period(t, ps, as_of, rules)],
                            ["project_hours", "total_hours"])
    return (both.select("period_start", "project_hours", "total_hours",
                        (F.col("total_hours") - F.col("project_hours")).cast(MEASURE).alias("other_hours"))
            .where(F.col("other_hours") < 0))


# --------------------------------------------------------------------------
# Period boundaries
# --------------------------------------------------------------------------

INSTANT_COLUMNS = {"released_weight": "released_at", "consumed_weight": "moved_at",
                   "shipped_weight": "closed_at"}


def _metric_facts(t: Tables, metric: str, rules: ReportRules, instant_filter=None) -> DataFrame:
    """A weight's qualifying facts per instant, unrounded (see :mod:`plant_metrics.operators.facts`)."""
    if metric == "released_weight":
        return fx.released_facts(t, rules, instant_filter)
    if metric == "consumed_weight":
        return fx.consumed_facts(t, rules, instant_filter)
    return fx.shipped_facts(t, rules, instant_filter)


def week_month_reconciliation(t: Tables, weeks, months, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each month's weights against the sum of the weekly rows starting in that month.

    Each weight's facts are computed once, over both calendars' bounds, and
    then assigned to the weeks and to the months.
    """
    wps, mps = as_period_set(weeks), as_period_set(months)
    weekly_parts, monthly_parts = [], []
    for metric in WEIGHT_METRICS:
        instant = F.col(INSTANT_COLUMNS[metric])
        facts = _metric_facts(t, metric, rules, wps.instant_filter(instant) | mps.instant_filter(instant))
        weekly_parts.append(weight_per_period(facts, wps, INSTANT_COLUMNS[metric], metric))
        monthly_parts.append(weight_per_period(facts, mps, INSTANT_COLUMNS[metric], metric))
    weekly = (reports.metric_matrix(with_all_periods(wps, weekly_parts, WEIGHT_METRICS), WEIGHT_METRICS)
              .groupBy(month_start(F.col("period_start")).alias("month_start"), "metric")
              .agg(F.sum("value").alias("weekly_sum")))
    monthly = (reports.metric_matrix(with_all_periods(mps, monthly_parts, WEIGHT_METRICS), WEIGHT_METRICS)
               .select(F.col("period_start").alias("month_start"), "metric",
                       F.col("value").alias("monthly")))
    joined = monthly.join(weekly, ["month_start", "metric"], "left")
    ws = zero_if_null(F.col("weekly_sum"))
    return joined.select("month_start", "metric", F.col("monthly").cast(MEASURE).alias("monthly"),
                         ws.alias("weekly_sum"), (F.col("monthly") - ws).cast(MEASURE).alias("difference"))


def end_bound_cutoff_audit(t: Tables, periods, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per week and metric: weight on the last day after 00:00 (left out) and the reported value.

    Each per-instant value meets its period once, by the day, and falls on one side of
    the end bound; the scan reaches to the end of the last period's last day.
    """
    ps = as_period_set(periods)
    calendar, parts = ps.calendar(), []
    for metric in WEIGHT_METRICS:
        instant = F.col(INSTANT_COLUMNS[metric])
        day_after = F.date_add(F.lit(ps.hi), 1).cast("timestamp_ntz")
        facts = _metric_facts(t, metric, rules, ps.instant_filter(instant) | ((instant >= F.lit(ps.hi).cast("timestamp_ntz")) & (instant < day_after)))
        in_time = instant <= midnight(F.col("period_end"))
        parts.append(instant_series(facts, INSTANT_COLUMNS[metric], name="w")
                     .join(calendar, F.to_date(instant) == F.col("day_date")).groupBy("period_start")
                     .agg(F.sum(F.when(~in_time, F.col("w"))).alias("excluded"), F.sum(F.when(in_time, F.col("w"))).alias("reported"))
                     .withColumn("metric", F.lit(metric)))
    every = ps.periods.select("period_start", F.explode(F.lit(list(WEIGHT_METRICS))).alias("metric"))
    return (every.join(_union(parts), ["period_start", "metric"], "left")
            .select("period_start", "metric", zero_if_null(F.col("excluded")).alias("excluded"),
                    zero_if_null(F.col("reported")).alias("reported")))


# --------------------------------------------------------------------------
# Late rows
# --------------------------------------------------------------------------

def late_movements_by_week(t: Tables, periods, rules: ReportRules = DEFAULT_RULES,
                           report_hour: int = 8) -> DataFrame:
    """Consumed rows of each week recorded after the following Monday's report run."""
    ps = as_period_set(periods)
    mov = fx.consumption_movements(t, rules, ps.instant_filter(F.col("moved_at")))
    report_time = (F.date_add("period_start", 7).cast("timestamp_ntz")
                   + F.make_dt_interval(F.lit(0), F.lit(report_hour)))
    late = (assign_instants(mov.select("stock_item_id", "moved_at", "recorded_at", "qty"), ps, "moved_at")
            .where(F.col("recorded_at") > report_time)
            .groupBy("period_start", "stock_item_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty")))
    stock = fx.consumption_stock_rows(t)
    return (late.join(stock, "stock_item_id")
            .groupBy("period_start")
            .agg(F.sum(F.col("n") * F.col("stock_rows")).alias("late_rows"),
                 round2(F.sum(F.col("qty") * F.col("stock_rows").cast(fx.COUNT))).alias("late_qty")))


def late_time_entries_by_month(t: Tables, periods, report_hour: int = 8) -> DataFrame:
    """Time entries of each month recorded after 08:00 on the first day of the next month."""
    ps = as_period_set(periods)
    te = (t.time_entry.where(ps.month_filter(F.col("logged_at")))
          .select(month_start(F.col("logged_at")).alias("month_start"), "recorded_at", "minutes"))
    months = ps.keyed_by_month()
    report_time = (F.add_months(F.col("_period_month"), 1).cast("timestamp_ntz")
                   + F.make_dt_interval(F.lit(0), F.lit(report_hour)))
    return (te.join(months, F.col("month_start") == F.col("_period_month"))
            .where(F.col("recorded_at") > report_time)
            .groupBy("period_start")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 minutes_to_hours(F.sum("minutes")).alias("late_hours")))


# --------------------------------------------------------------------------
# Source profiles
# --------------------------------------------------------------------------

# References the reports join on, as "child.column->parent.column".
REFERENCES: tuple[str, ...] = (
    "stock_movement.stock_item_id->stock_item.stock_item_id",
    "material_demand.order_id->production_order.order_id",
    "material_demand.company_item_id->stock_item.company_item_id",
    "routing_step.order_id->production_order.order_id",
    "step_detail.step_id->routing_step.step_id",
    "time_entry.step_id->routing_step.step_id",
    "shipment_line.shipment_id->shipment.shipment_id",
    "shipment_line.sales_line_id->sales_line.sales_line_id",
    "sales_line.commercial_item_id->commercial_item.commercial_item_id",
    "order_project.order_id->production_order.order_id",
)


def orphan_references(t: Tables, references=REFERENCES) -> DataFrame:
    """Per reference: child rows with a value, those whose value has no parent, and null values."""
    out = []
    for ref in references:
        child, parent = ref.split("->")
        ctab, ccol = child.split(".")
        ptab, pcol = parent.split(".")
        keys = t[ptab].select(F.col(pcol).alias("_key")).where(F.col("_key").isNotNull()).distinct()
        # Child values are summed per distinct value before meeting the parent keys,
        # so a hot value costs one row, not one per child row.
        values = t[ctab].groupBy(F.col(ccol).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        marked = values.join(keys.withColumn("_found", F.lit(True)),
                             F.col("_value") == F.col("_key"), "left")
        out.append(marked.agg(
            F.coalesce(F.sum(F.when(F.col("_value").isNotNull(), F.col("_n"))), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_value").isNotNull() & F.col("_found").isNull(), F.col("_n"))),
                       F.lit(0)).alias("orphans"),
            F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0)).alias("null_refs"),
        ).select(F.lit(ref).alias("reference"),
                 F.col("child_rows").cast("bigint"), F.col("orphans").cast("bigint"),
                 F.col("null_refs").cast("bigint")))
    return _union(out)


def duplicate_rows_by_table(t: Tables, tables=SOURCE_TABLES) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal), repeated rows and repeated first-column values."""
    out = []
    for name in tables:
        df = t[name]
        key = first_column(name)
        # Equal rows share their first column, so whole rows are compared only
        # where its value repeats.
        by_key = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        suspects = df.join(by_key.where(F.col("_n") > 1).select("_key"), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
        extra = (suspects.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_more"))
                 .agg(F.sum("_more").alias("repeated")))
        counts = by_key.agg(F.sum("_n").alias("rows"),
                            F.count_if((F.col("_n") > 1) & F.col("_key").isNotNull()).alias("repeated_keys"))
        none = F.lit(None).cast("bigint")
        both = (counts.select("rows", none.alias("repeated"), "repeated_keys")
                .unionByName(extra.select(none.alias("rows"), "repeated", none.alias("repeated_keys")))
                .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("rows", "repeated", "repeated_keys")])
                .withColumn("distinct_rows", F.col("rows") - F.col("repeated")))
        out.append(both.select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
            F.col("repeated").cast("bigint"),
            F.col("repeated_keys").cast("bigint")))
    return _union(out)


def null_counts_by_column(t: Tables, tables=SOURCE_TABLES) -> DataFrame:
    """Per table and declared column: the table's rows and the column's nulls."""
    out = []
    for name in tables:
        cols = [f.name for f in SOURCE_SCHEMAS[name].fields]
        agg = t[name].agg(F.count(F.lit(1)).alias("_rows"),
                          *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = agg.unpivot(["_rows"], cols, "column_name", "nulls")
        out.append(long.select(F.lit(name).alias("table_name"), "column_name",
                               F.col("_rows").cast("bigint").alias("rows"),
                               F.col("nulls").cast("bigint").alias("nulls")))
    return _union(out)


def code_filters(rules: ReportRules = DEFAULT_RULES):
    """Code columns with exact report filters, and the codes each accepts."""
    return (("stock_movement", "type_code", rules.consumption_type_codes),
            ("shipment", "status", (rules.shipment_status,)),
            ("commercial_item", "item_type", (rules.shipped_item_type,)))


def code_variants(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Code values that miss an exact filter only by case or surrounding blanks."""
    out = []
    for table, column, accepted in code_filters(rules):
        raw = F.col(column)
        canonical = F.upper(F.trim(raw))
        out.append(t[table]
                   .where(~raw.isin(list(accepted)) & canonical.isin(list(accepted)))
                   .groupBy(raw.alias("raw_value"))
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(f"{table}.{column}").alias("column_name"), "raw_value",
                           F.upper(F.trim(F.col("raw_value"))).alias("canonical"), "rows"))
    return _union(out)


# --------------------------------------------------------------------------
# Why demand is or is not released weight
# --------------------------------------------------------------------------

# Conditions of the released measure, in the order they are checked.
DROP_REASONS: tuple[str, ...] = (
    "order_missing",
    "order_not_released",
    "item_code_missing",
    "item_code_excluded",
    "no_stock_in_release_warehouse",
    "no_routing_at_release_work_center",
    "counted",
)


def released_demand_drop_reasons(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each demand row once, by the first released-weight condition it fails.

    Columns: ``reason`` (``counted`` for rows that reach the measure),
    ``demand_rows`` and ``qty`` (their quantity, counted once, nulls skipped).
    The rows of all reasons add up to the demand table.
    """
    orders = (t.production_order.groupBy("order_id")
              .agg(F.max(F.col("released_at").isNotNull().cast("int")).alias("released")))
    routed = fx.release_step_pairs(t, rules).select("order_id", F.lit(True).alias("routed"))
    stocked = fx.release_stock_rows(t, rules).select("company_item_id", F.lit(True).alias("stocked"))
    of_order = (F.when(F.col("released").isNull(), F.lit(DROP_REASONS[0]))
                .when(F.col("released") == 0, F.lit(DROP_REASONS[1]))
                .when(F.col("item_code").isNull(), F.lit(DROP_REASONS[2]))
                .when(F.col("item_code") == F.lit(rules.excluded_item_code), F.lit(DROP_REASONS[3])))
    # One row per item and outcome so far meets the item key, which a common material can dominate.
    per_item = (t.material_demand.select("order_id", "company_item_id", "item_code", "qty")
                .join(orders, "order_id", "left").join(routed, "order_id", "left")
                .groupBy("company_item_id", of_order.alias("failed"), "routed")
                .agg(F.count(F.lit(1)).alias("demand_rows"), F.sum("qty").alias("qty")))
    reason = (F.when(F.col("failed").isNotNull(), F.col("failed"))
              .when(F.col("stocked").isNull(), F.lit(DROP_REASONS[4]))
              .when(F.col("routed").isNull(), F.lit(DROP_REASONS[5]))
              .otherwise(F.lit(DROP_REASONS[6])))
    return (per_item.join(stocked, "company_item_id", "left").groupBy(reason.alias("reason"))
            .agg(F.sum("demand_rows").alias("demand_rows"), F.sum("qty").cast("decimal(38,4)").alias("qty")))
