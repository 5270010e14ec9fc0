"""Qualifying rows of the five measures, with join fan-out collapsed into counts.

Each measure counts every combination its inner joins produce: a demand row
is counted once per matching stock row and once per (routing step, step
detail) pair of its order; a sales line once per shipment link; a time entry
once per project link.  Materialising those combinations multiplies rows, and
a hot key (a raw material referenced everywhere) multiplies them in one task.

Instead, each side of a fan-out is reduced to a count per join key, the fact
rows are pre-aggregated per (join key, instant) before they are shuffled on a
possibly skewed key, and the value is scaled by the counts.  The sums are the
same as over the explicit combinations, exactly, because multiplication
distributes over the sum and every factor is a whole number.

Every function returns partial sums ``value`` (and ``rows``, the number of
combinations) per instant and optional breakdown columns.  ``value`` is null
when every contributing quantity is null, like ``SUM`` over the joined rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import month_start
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.sources.parquet import Tables

# Quantity times unit weight has eight places. A product of these two types has 38
# digits, the most there are, so all eight places stay; anything wider would lose some.
VALUE = "decimal(28,8)"
COUNT = "decimal(9,0)"


def scaled(value: Column, *counts: str) -> Column:
    out = value
    for c in counts:
        out = out.cast(VALUE) * F.col(c).cast(COUNT)
    return out


def _rows(*counts: str) -> Column:
    out = F.lit(1).cast("bigint")
    for c in counts:
        out = out * F.col(c)
    return out


# --------------------------------------------------------------------------
# Released weight
# --------------------------------------------------------------------------

def release_step_pairs(t: Tables, rules: ReportRules = DEFAULT_RULES,
                       by_work_center: bool = False) -> DataFrame:
    """(routing step at a release work centre, step detail) pairs per order."""
    steps = (t.routing_step
             .where(F.col("work_center_id").isin(list(rules.release_work_centers)))
             .select("step_id", "order_id", "work_center_id"))
    details = t.step_detail.groupBy("step_id").agg(F.count(F.lit(1)).alias("n_details"))
    keys = ["order_id"] + (["work_center_id"] if by_work_center else [])
    return (steps.join(details, "step_id")
            .groupBy(*keys).agg(F.sum("n_details").alias("step_pairs")))


def release_stock_rows(t: Tables, rules: ReportRules = DEFAULT_RULES,
                       by_warehouse: bool = False) -> DataFrame:
    """Stock rows in the release warehouses per company item."""
    keys = ["company_item_id"] + (["warehouse_id"] if by_warehouse else [])
    return (t.stock_item
            .where(F.col("warehouse_id").isin(list(rules.release_warehouses)))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("stock_rows")))


def released_orders(t: Tables, instant_filter: Column | None = None) -> DataFrame:
    """Orders released by planning: ``(order_id, released_at)``, one row per order row."""
    orders = t.production_order.where(F.col("released_at").isNotNull())
    if instant_filter is not None:
        orders = orders.where(instant_filter)
    return orders.select("order_id", "released_at")


def qualifying_demand(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Demand rows with an item code other than the excluded one (a null code fails)."""
    return (t.material_demand
            .where(F.col("item_code").isNotNull()
                   & (F.col("item_code") != F.lit(rules.excluded_item_code)))
            .select("order_id", "company_item_id", "qty"))


def released_facts(t: Tables, rules: ReportRules = DEFAULT_RULES,
                   instant_filter: Column | None = None,
                   by: Sequence[str] = ()) -> DataFrame:
    """Released weight per ``released_at`` instant (and ``by`` in work_center_id, warehouse_id).

    Columns: ``released_at``, ``*by``, ``value`` (sum of demand quantity over
    all combinations) and ``rows`` (number of combinations).
    """
    by = list(by)
    by_wc, by_wh = "work_center_id" in by, "warehouse_id" in by
    order_side = (released_orders(t, instant_filter)
                  .join(release_step_pairs(t, rules, by_wc), "order_id"))
    wc = ["work_center_id"] if by_wc else []
    # Demand meets its order first (a well-spread key), then is summed per
    # (instant, company item) before meeting the possibly skewed item key.
    per_item = (qualifying_demand(t, rules)
                .join(order_side, "order_id")
                .groupBy("released_at", "company_item_id", *wc)
                .agg(F.sum(scaled(F.col("qty"), "step_pairs")).alias("value"),
                     F.sum("step_pairs").alias("rows")))
    stock = release_stock_rows(t, rules, by_wh)
    wh = ["warehouse_id"] if by_wh else []
    return (per_item.join(stock, "company_item_id")
            .groupBy("released_at", *wc, *wh)
            .agg(F.sum(scaled(F.col("value"), "stock_rows")).alias("value"),
                 F.sum(_rows("rows", "stock_rows")).alias("rows")))


# --------------------------------------------------------------------------
# Consumed weight
# --------------------------------------------------------------------------

def consumption_stock_rows(t: Tables) -> DataFrame:
    """Stock items that are classified and in the item catalogue, counted per id."""
    return (t.stock_item
            .where(F.col("item_class_id").isNotNull() & F.col("item_code").isNotNull())
            .groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("stock_rows")))


def consumption_movements(t: Tables, rules: ReportRules = DEFAULT_RULES,
                          instant_filter: Column | None = None) -> DataFrame:
    """Movements of a consumption type (exact code) leaving a raw-material warehouse."""
    mov = t.stock_movement.where(
        F.col("type_code").isin(list(rules.consumption_type_codes))
        & F.col("source_warehouse_id").isin(list(rules.consumption_warehouses)))
    if instant_filter is not None:
        mov = mov.where(instant_filter)
    return mov


def consumed_facts(t: Tables, rules: ReportRules = DEFAULT_RULES,
                   instant_filter: Column | None = None,
                   by: Sequence[str] = (), movements: DataFrame | None = None) -> DataFrame:
    """Consumed weight per ``moved_at`` instant and ``by`` (movement columns).

    Movements are summed per (stock item, instant) map-side first, so the hot
    raw material that carries a large share of all rows shuffles one row per
    instant rather than one per movement.
    """
    by = list(by)
    mov = movements if movements is not None else consumption_movements(t, rules, instant_filter)
    keep = [c for c in by if c != "stock_item_id"]
    per_item = (mov.groupBy("stock_item_id", "moved_at", *keep)
                .agg(F.sum("qty").alias("value"), F.count(F.lit(1)).alias("rows")))
    stock = consumption_stock_rows(t)
    keys = ["moved_at"] + (["stock_item_id"] if "stock_item_id" in by else []) + keep
    return (per_item.join(stock, "stock_item_id")
            .groupBy(*keys)
            .agg(F.sum(scaled(F.col("value"), "stock_rows")).alias("value"),
                 F.sum(_rows("rows", "stock_rows")).alias("rows")))


# --------------------------------------------------------------------------
# Shipped weight
# --------------------------------------------------------------------------

def closed_shipments(t: Tables, rules: ReportRules = DEFAULT_RULES,
                     instant_filter: Column | None = None) -> DataFrame:
    """Closed shipments above the number threshold with an end date."""
    ship = t.shipment.where(
        (F.col("status") == F.lit(rules.shipment_status))
        & (F.col("shipment_no") > F.lit(rules.min_shipment_no))
        & F.col("closed_at").isNotNull())
    if instant_filter is not None:
        ship = ship.where(instant_filter)
    return ship.select("shipment_id", "shipment_no", "closed_at")


def shipped_lines(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sales lines of finished items: ``(sales_line_id, line_value, item_rows)``.

    ``line_value`` is quantity times net weight (null if either is null) and
    ``item_rows`` the number of matching commercial items.
    """
    items = (t.commercial_item
             .where(F.col("item_type") == F.lit(rules.shipped_item_type))
             .groupBy("commercial_item_id").agg(F.count(F.lit(1)).alias("item_rows")))
    return (t.sales_line
            .select("sales_line_id", "commercial_item_id",
                    (F.col("qty") * F.col("net_weight")).alias("line_value"))
            .join(items, "commercial_item_id")
            .groupBy("sales_line_id")
            .agg(F.sum(scaled(F.col("line_value"), "item_rows")).alias("line_value"),
                 F.sum("item_rows").alias("item_rows"),
                 F.count(F.lit(1)).alias("sales_rows")))


def shipped_facts(t: Tables, rules: ReportRules = DEFAULT_RULES,
                  instant_filter: Column | None = None,
                  by: Sequence[str] = (), links: DataFrame | None = None) -> DataFrame:
    """Shipped weight per ``closed_at`` instant (``by`` may hold shipment_id, shipment_no)."""
    by = list(by)
    ship = closed_shipments(t, rules, instant_filter)
    link = links if links is not None else t.shipment_line
    per_line = (link.select("shipment_id", "sales_line_id")
                .join(ship, "shipment_id")
                .groupBy("sales_line_id", "closed_at", *by)
                .agg(F.count(F.lit(1)).alias("links")))
    return (per_line.join(shipped_lines(t, rules), "sales_line_id")
            .groupBy("closed_at", *by)
            .agg(F.sum(scaled(F.col("line_value"), "links")).alias("value"),
                 F.sum(_rows("links", "item_rows")).alias("rows")))


# --------------------------------------------------------------------------
# Hours
# --------------------------------------------------------------------------

def entries_until(t: Tables, as_of=None, instant_filter: Column | None = None,
                  entries: DataFrame | None = None) -> DataFrame:
    """Time entries logged no later than ``as_of`` (all of them when ``as_of`` is None)."""
    te = entries if entries is not None else t.time_entry
    if as_of is not None:
        te = te.where(F.col("logged_at") <= F.lit(as_of).cast("timestamp_ntz"))
    if instant_filter is not None:
        te = te.where(instant_filter)
    return te


LINK_COLUMNS = ("employee_id", "project_code")


def project_links(t: Tables, rules: ReportRules | None = DEFAULT_RULES,
                  by: Sequence[str] = ()) -> DataFrame:
    """Project links per order that exists, times its order rows.

    With ``rules`` None every employee's links count; otherwise only the
    project employee's.  ``by`` (employee_id, project_code) keeps links apart.
    """
    links = t.order_project
    if rules is not None:
        links = links.where(F.col("employee_id") == F.lit(rules.project_employee))
    keys = ["order_id"] + [c for c in by if c in LINK_COLUMNS]
    links = links.groupBy(*keys).agg(F.count(F.lit(1)).alias("links"))
    orders = t.production_order.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))
    return links.join(orders, "order_id").select(
        *keys, (F.col("links") * F.col("order_rows")).alias("links"))


def minutes_per_step(t: Tables, as_of=None, instant_filter: Column | None = None,
                     entries: DataFrame | None = None) -> DataFrame:
    """Logged minutes per (step, calendar month of ``logged_at``); entries without a step form one group.

    A few steps carry many entries; summing here collapses them before any join.
    """
    te = entries_until(t, as_of, instant_filter, entries)
    return (te.groupBy("step_id", month_start(F.col("logged_at")).alias("month_start"))
            .agg(F.sum("minutes").alias("value"), F.count(F.lit(1)).alias("rows")))


def project_minutes(t: Tables, rules: ReportRules | None = DEFAULT_RULES, as_of=None,
                    instant_filter: Column | None = None, by: Sequence[str] = (),
                    entries: DataFrame | None = None, per_step: DataFrame | None = None) -> DataFrame:
    """Project minutes per calendar month of ``logged_at`` (``by``: order_id, employee_id, project_code).

    ``per_step`` (from :func:`minutes_per_step`) may be shared with the total
    hours of the same report.
    """
    by = list(by)
    if per_step is None:
        per_step = minutes_per_step(t, as_of, instant_filter, entries)
    per_step = per_step.where(F.col("step_id").isNotNull())
    steps = (t.routing_step.where(F.col("order_id").isNotNull())
             .groupBy("step_id", "order_id").agg(F.count(F.lit(1)).alias("step_rows")))
    per_order = (per_step.join(steps, "step_id")
                 .groupBy("order_id", "month_start")
                 .agg(F.sum(scaled(F.col("value"), "step_rows")).alias("value"),
                      F.sum(_rows("rows", "step_rows")).alias("rows")))
    links = project_links(t, rules, by)
    keep = [c for c in by if c == "order_id" or c in LINK_COLUMNS]
    return (per_order.join(links, "order_id")
            .groupBy("month_start", *keep)
            .agg(F.sum(scaled(F.col("value"), "links")).alias("value"),
                 F.sum(_rows("rows", "links")).alias("rows")))


def total_minutes(t: Tables, as_of=None, instant_filter: Column | None = None,
                  entries: DataFrame | None = None, per_step: DataFrame | None = None) -> DataFrame:
    """All logged minutes per calendar month of ``logged_at``, no join."""
    if per_step is not None:
        return (per_step.groupBy("month_start")
                .agg(F.sum("value").alias("value"), F.sum("rows").alias("rows")))
    te = entries_until(t, as_of, instant_filter, entries)
    return (te.groupBy(month_start(F.col("logged_at")).alias("month_start"))
            .agg(F.sum("minutes").alias("value"), F.count(F.lit(1)).alias("rows")))


def links_per_step(t: Tables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """How often the project hours count a time entry on each step: ``(step_id, links)``."""
    steps = t.routing_step.where(F.col("order_id").isNotNull()).select("step_id", "order_id")
    return (steps.join(project_links(t, rules), "order_id")
            .groupBy("step_id").agg(F.sum("links").alias("links")))


def month_minutes(per_step: DataFrame, links: DataFrame) -> DataFrame:
    """Total and project minutes per month, ``(month_start, total, project)``, from one reading of the entries."""
    return (per_step.join(links, "step_id", "left").groupBy("month_start")
            .agg(F.sum("value").alias("total"), F.sum(scaled(F.col("value"), "links")).alias("project")))
