"""Declared schemas of the twelve source tables and the report outputs.

Every source is read with these schemas, never inferred, so that a missing or
retyped column fails at the scan rather than deep inside a join.  The first
column of each table is its identifying column; it is what validation treats
as mandatory.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
QTY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()
TEXT = T.StringType()

# Report measures: exact decimals with two places.
MEASURE = T.DecimalType(28, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "production_order": _struct(
        ("order_id", ID),
        ("order_no", TEXT),
        ("status", TEXT),
        ("created_at", TS),
        ("released_at", TS),
        ("note", TEXT),
    ),
    "material_demand": _struct(
        ("demand_id", ID),
        ("order_id", ID),
        ("planning_item_id", ID),
        ("company_item_id", ID),
        ("item_code", ID),
        ("qty", QTY),
    ),
    "stock_item": _struct(
        ("stock_item_id", ID),
        ("company_item_id", ID),
        ("warehouse_id", ID),
        ("item_class_id", ID),
        ("item_code", ID),
        ("description", TEXT),
    ),
    "routing_step": _struct(
        ("step_id", ID),
        ("order_id", ID),
        ("seq", T.IntegerType()),
        ("work_center_id", ID),
    ),
    "step_detail": _struct(
        ("detail_id", ID),
        ("step_id", ID),
        ("detail_kind", TEXT),
        ("planned_qty", QTY),
    ),
    "stock_movement": _struct(
        ("movement_id", ID),
        ("stock_item_id", ID),
        ("movement_type_id", ID),
        ("type_code", TEXT),
        ("source_warehouse_id", ID),
        ("moved_at", TS),
        ("recorded_at", TS),
        ("qty", QTY),
    ),
    "shipment": _struct(
        ("shipment_id", ID),
        ("shipment_no", ID),
        ("status", TEXT),
        ("closed_at", TS),
        ("remarks", TEXT),
    ),
    "shipment_line": _struct(
        ("shipment_id", ID),
        ("sales_line_id", ID),
    ),
    "sales_line": _struct(
        ("sales_line_id", ID),
        ("sales_order_no", TEXT),
        ("commercial_item_id", ID),
        ("qty", QTY),
        ("net_weight", QTY),
    ),
    "commercial_item": _struct(
        ("commercial_item_id", ID),
        ("company_item_id", ID),
        ("item_type", TEXT),
        ("description", TEXT),
    ),
    "time_entry": _struct(
        ("entry_id", ID),
        ("step_id", ID),
        ("logged_at", TS),
        ("recorded_at", TS),
        ("minutes", QTY),
    ),
    "order_project": _struct(
        ("order_id", ID),
        ("employee_id", ID),
        ("project_code", TEXT),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)


def first_column(table: str) -> str:
    """The identifying column of a source table."""
    return SOURCE_SCHEMAS[table].fields[0].name


DAILY_SERIES = _struct(("day", TS), ("weight", MEASURE))
MONTHLY_SERIES = _struct(("month_start", T.DateType()), ("hours", MEASURE))

WEEKLY_REPORT = _struct(
    ("period_start", T.DateType()),
    ("period_end", T.DateType()),
    ("label", TEXT),
    ("released_weight", MEASURE),
    ("consumed_weight", MEASURE),
    ("shipped_weight", MEASURE),
)

MONTHLY_REPORT = _struct(
    ("period_start", T.DateType()),
    ("period_end", T.DateType()),
    ("released_weight", MEASURE),
    ("consumed_weight", MEASURE),
    ("shipped_weight", MEASURE),
    ("other_hours", MEASURE),
    ("project_hours", MEASURE),
    ("total_hours", MEASURE),
)

WEIGHT_METRICS: tuple[str, ...] = ("released_weight", "consumed_weight", "shipped_weight")
HOUR_METRICS: tuple[str, ...] = ("other_hours", "project_hours", "total_hours")
MONTHLY_METRICS: tuple[str, ...] = WEIGHT_METRICS + HOUR_METRICS

# One row of either history, as written by the refresh and backfill jobs.
REPORT_ROW = _struct(
    ("kind", TEXT),
    ("period_start", T.DateType()),
    ("period_end", T.DateType()),
    ("released_weight", MEASURE),
    ("consumed_weight", MEASURE),
    ("shipped_weight", MEASURE),
    ("other_hours", MEASURE),
    ("project_hours", MEASURE),
    ("total_hours", MEASURE),
)
