"""The reporting calendar against plain date arithmetic for every date from 1995 to 2030."""

import datetime as dt

from pyspark.sql import functions as F

from plant_metrics.functions import calendar as cal
from plant_metrics.plans import calendar as plan


def _expected(d: dt.date):
    back = d.weekday() or 7          # a Monday reports the week before
    monday = d - dt.timedelta(days=back)
    first = d.replace(day=1)
    prev_last = first - dt.timedelta(days=1)
    return monday, monday + dt.timedelta(days=4), prev_last.replace(day=1), prev_last, 1 <= d.day <= 7


def test_every_date(spark):
    dates = spark.sql("SELECT explode(sequence(DATE'1995-01-01', DATE'2030-12-31')) AS as_of")
    rows = (plan.work_week(dates).join(plan.previous_month(dates), "as_of")
            .join(plan.month_close_due(dates), "as_of")
            .toDF("as_of", "ws", "we", "ms", "me", "due").collect())
    assert len(rows) == (dt.date(2030, 12, 31) - dt.date(1995, 1, 1)).days + 1
    for r in rows:
        assert (r.ws, r.we, r.ms, r.me, r.due) == _expected(r.as_of), r.as_of


def test_reporting_period_switches_on_day_8(spark):
    dates = spark.createDataFrame([(dt.date(2024, 3, 7),), (dt.date(2024, 3, 8),), (dt.date(2024, 1, 1),)],
                                  "as_of date")
    got = {r.as_of: (r.kind, r.period_start, r.period_end) for r in plan.reporting_period(dates).collect()}
    assert got[dt.date(2024, 3, 7)] == ("month", dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert got[dt.date(2024, 3, 8)] == ("week", dt.date(2024, 3, 4), dt.date(2024, 3, 8))
    assert got[dt.date(2024, 1, 1)] == ("month", dt.date(2023, 12, 1), dt.date(2023, 12, 31))


def test_labels_round_trip(spark):
    dates = spark.sql("SELECT explode(sequence(DATE'2000-01-03', DATE'2099-12-31', INTERVAL 5 DAYS)) AS as_of")
    # Two-digit years read back as 2000-2099, so weeks reaching outside them are left out.
    labelled = plan.period_labels(dates).where(
        (F.year("period_start") >= 2000) & (F.year("period_end") <= 2099))
    bad = labelled.where((F.col("parsed_start") != F.col("period_start"))
                         | (F.col("parsed_end") != F.col("period_end")))
    assert bad.count() == 0
    sample = labelled.where(F.col("period_start") == F.lit(dt.date(2023, 1, 2))).first()
    assert sample.label == "02/01/23 - 06/01/23"


def test_label_parses_two_digit_years_as_2000s(spark):
    row = spark.range(1).select(cal.parse_label_date(F.lit("25/05/98")).alias("d")).first()
    assert row.d == dt.date(2098, 5, 25)


def test_day_first_text_with_either_year(spark):
    df = spark.createDataFrame([("25/05/1998",), ("25/05/98",), (" 01/02/24 ",), ("bad",)], "s string")
    got = [r.d for r in df.select(cal.parse_day_first(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(1998, 5, 25), dt.date(2098, 5, 25), dt.date(2024, 2, 1), None]
