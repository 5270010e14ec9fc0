"""Hand-worked progress of orders, the order book, and rows that add up to the report they explain."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from fixtures import GOLDEN
from plant_metrics.operators.periods import periods_from_rows
from plant_metrics.plans import evidence, orders, reports
from plant_rows import D, T, make_tables

MARCH = [("2024-03-01", "2024-03-31")]


def cents(value):
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_orders_wait_at_the_first_step_that_no_work_has_reached(spark):
    seen = T("2024-02-01")
    t = make_tables(spark, {
        "production_order": [(1, "O1", "L", seen, T("2024-01-05 18:00"), None), (2, "O2", "L", seen, T("2024-01-09"), None),
                             (3, "O3", "L", seen, None, None), (4, "O4", "L", seen, T("2023-01-01"), None)],  # 4 has no steps
        "routing_step": [(11, 1, 10, 53), (12, 1, 20, 40), (13, 1, 20, None), (21, 2, 10, 53), (31, 3, 10, 53)],
        "time_entry": [(1, 11, T("2024-01-12 23:00"), seen, D("30")), (1, 11, T("2024-01-12 23:00"), seen, D("30")),
                       (2, 13, T("2024-01-20"), seen, D("6")),     # the last step: those before it count as reached
                       (3, 21, T("2024-02-20"), seen, D("60"))],   # after the last week
        "material_demand": [(1, 1, 1, 101, 1001, D("1.005")), (1, 1, 1, 101, 1001, D("1.005")), (2, 2, 1, 102, 1001, D("5"))],
        "stock_item": [(1, 101, 590, None, None, None), (2, 101, 591, None, None, None), (3, 102, 600, None, None, None)]})
    rows = orders.orders_by_stage_weekly(t, dt.date(2024, 1, 5), dt.date(2024, 1, 26)).collect()
    assert {(str(r.day), r.work_center_id): (r.orders, str(r.weight), str(r.hours)) for r in rows} == {
        ("2024-01-05", 53): (1, "2.01", "0.00"),
        ("2024-01-12", 53): (1, "0.00", "0.00"), ("2024-01-12", 40): (1, "2.01", "1.00"),
        ("2024-01-19", 53): (1, "0.00", "0.00"), ("2024-01-19", 40): (1, "2.01", "1.00"),
        ("2024-01-26", 53): (1, "0.00", "0.00")}


def test_order_book_counts_each_line_once(spark):
    t = make_tables(spark, {
        "sales_line": [(1, "S1", 61, D("2"), D("1.5")), (2, "S1", 61, D("1"), D("0.005")), (3, "S1", 61, None, D("9")),
                       (4, "S1", 62, D("7"), D("7")), (5, "S2", 62, D("7"), D("7"))],
        "commercial_item": [(61, 1, "F", None), (62, 1, " F", None)],
        "shipment": [(1, 1, "F", T("2024-03-01"), None), (2, 2, "F", T("2024-03-05"), None), (3, 3, "A", T("2024-03-09"), None)],
        "shipment_line": [(1, 1), (1, 1), (2, 1), (3, 2)]})
    assert [tuple(r) for r in orders.sales_order_book(t).collect()] == [
        ("S1", 3, 1, D("3.01"), D("3.00"), D("0.01"), T("2024-03-01"), T("2024-03-05"))]


def test_evidence_adds_up_to_the_monthly_report(spark):
    # Repeated rows and links must count as often as the report counts them.
    rows = {name: list(of) + list(of[:2]) * (name in ("material_demand", "stock_movement", "shipment_line", "time_entry")) for name, of in GOLDEN.items()}
    t, months = make_tables(spark, rows), periods_from_rows(spark, [*MARCH, ("2023-12-01", "2023-12-31")])
    instants, periods = defaultdict(Decimal), defaultdict(Decimal)
    for r in evidence.report_evidence(t, months, "2024-04-01 08:00:00").collect():
        instants[r.period_start, r.metric, r.counted_at if r.metric.endswith("weight") else None] += r.amount or 0
    for (start, metric, _), amount in instants.items():
        periods[start, metric] += cents(amount if metric.endswith("weight") else amount / 60)
    for r in reports.monthly_report(t, months, "2024-04-01 08:00:00").collect():
        for metric in ("released_weight", "consumed_weight", "shipped_weight", "project_hours", "total_hours"):
            assert periods[r.period_start, metric] == r[metric], (r.period_start, metric)


def test_evidence_names_rows_and_their_counts(spark):
    t = make_tables(spark, GOLDEN)
    rows = evidence.report_evidence(t, periods_from_rows(spark, MARCH), "2024-04-01 08:00:00").collect()
    found = {(r.metric, r.source_id, r.counted_at): (r.times, r.amount) for r in rows}
    assert len(found) == len(rows)
    assert found["released_weight", 1, T("2024-03-25")] == (2, D("20.005"))
    assert found["consumed_weight", 4, T("2024-03-28")] == (1, None)
    assert {k[1:] for k in found if k[0] == "shipped_weight"} == {(51, T("2024-03-27")), (51, T("2024-03-31"))}
    assert ("project_hours", 4, T("2024-03-05 11:00")) not in found
