"""Exact report rows on the hand-made plant; each likely mistake gives a recognisable wrong number."""

import datetime as dt
from decimal import Decimal

import pytest

from plant_rows import make_tables
from fixtures import GOLDEN
from plant_metrics.operators.periods import periods_from_rows
from plant_metrics.plans import breakdowns, reports
from plant_metrics.schemas import WEIGHT_METRICS


@pytest.fixture(scope="module")
def plant(spark):
    return make_tables(spark, GOLDEN)


def test_weekly_row(spark, plant):
    week = periods_from_rows(spark, [("2024-03-25", "2024-03-29")])
    row = reports.weekly_report(plant, week).first()
    assert row.label == "25/03/24 - 29/03/24"
    # 25.01 would mean rounding once instead of per instant; 10.63 consumed would
    # mean the Friday afternoon was counted.
    assert (row.released_weight, row.consumed_weight, row.shipped_weight) == (
        Decimal("25.02"), Decimal("8.63"), Decimal("7.50"))


@pytest.mark.parametrize("start,end,as_of,expected", [
    ("2024-03-01", "2024-03-31", "2024-04-01 08:00:00",
     ("32.02", "10.63", "15.00", "2.66", "1.67", "4.33")),
    ("2024-02-01", "2024-02-29", "2024-03-04 08:00:00",
     ("0.00", "0.00", "0.00", "0.50", "0.00", "0.50")),
    ("2023-12-01", "2023-12-31", "2024-01-01 08:00:00",
     ("3.00", "0.00", "0.00", "-2.00", "4.00", "2.00")),
])
def test_monthly_rows(spark, plant, start, end, as_of, expected):
    month = periods_from_rows(spark, [(start, end)])
    row = reports.monthly_report(plant, month, as_of).first()
    got = (row.released_weight, row.consumed_weight, row.shipped_weight,
           row.other_hours, row.project_hours, row.total_hours)
    assert got == tuple(Decimal(x) for x in expected)


def test_hours_respect_as_of(spark, plant):
    month = periods_from_rows(spark, [("2024-03-01", "2024-03-31")])
    row = reports.monthly_report(plant, month, "2024-03-26 00:00:00").first()
    # Only the entries of the 5th and 25th are logged by then.
    assert (row.total_hours, row.project_hours) == (Decimal("1.83"), Decimal("0.83"))


def test_daily_series_keeps_null_instants(spark, plant):
    rows = reports.consumed_weight_daily(plant).collect()
    by_day = {r.day: r.weight for r in rows}
    assert by_day[dt.datetime(2024, 3, 28)] is None
    assert by_day[dt.datetime(2024, 3, 25)] == Decimal("4.13")
    assert [r.day for r in rows] == sorted(by_day)


def test_empty_period_gives_zeros(spark, plant):
    week = periods_from_rows(spark, [("2030-01-07", "2030-01-11")])
    row = reports.weekly_report(plant, week).first()
    assert (row.released_weight, row.consumed_weight, row.shipped_weight) == (Decimal("0.00"),) * 3


def test_other_hours_law(spark, plant):
    months = periods_from_rows(spark, [("2023-12-01", "2023-12-31"), ("2024-03-01", "2024-03-31")])
    for r in reports.monthly_report(plant, months, "2024-04-01 08:00:00").collect():
        assert r.other_hours + r.project_hours == r.total_hours


def test_metric_matrix_pivots_back(spark, plant):
    weeks = periods_from_rows(spark, [("2024-03-18", "2024-03-22"), ("2024-03-25", "2024-03-29")])
    report = reports.weekly_report(plant, weeks)
    matrix = reports.metric_matrix(report, WEIGHT_METRICS)
    assert matrix.count() == 6
    back = reports.pivot_matrix(matrix, WEIGHT_METRICS)
    expected = report.select("period_start", *WEIGHT_METRICS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_project_codes_add_up_to_project_minutes(spark, plant):
    from pyspark.sql import functions as F
    from plant_metrics.operators import facts as fx

    by_code = (fx.project_minutes(plant, by=["project_code"])
               .groupBy("month_start").agg(F.sum("value").alias("value")))
    whole = fx.project_minutes(plant).select("month_start", "value")
    assert sorted(map(tuple, by_code.collect())) == sorted(map(tuple, whole.collect()))
    codes = {(r.month_start.isoformat(), r.project_code): str(r.hours)
             for r in breakdowns.project_hours_by_project_code(plant).collect()}
    assert codes[("2023-12-01", "P3")] == "4.00"
