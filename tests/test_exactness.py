"""Weights keep all their places, periods are checked, and streams read every table layout."""

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN
from plant_metrics import __main__ as command
from plant_metrics import jobs
from plant_metrics.operators import facts as fx
from plant_metrics.operators import periods
from plant_metrics.plans import reports
from plant_metrics.schemas import SOURCE_SCHEMAS
from plant_metrics.sources import casting, extract, validation
from plant_rows import D, T, make_tables


def one_line(spark, links=1):
    rows = {"shipment": [(1, 265000, "F", T("2024-03-18"), None)], "shipment_line": [(1, 1)] * links,
            "sales_line": [(1, "S1", 1, D("0.0025"), D("1.9999"))], "commercial_item": [(1, 1, "F", None)]}
    return make_tables(spark, rows)


def test_shipped_weight_keeps_eight_places(spark):
    assert fx.shipped_facts(one_line(spark)).first()["value"] == D("0.00499975")
    assert fx.shipped_facts(one_line(spark, 3)).first()["value"] == D("0.01499925")
    weeks = periods.periods_from_rows(spark, [("2024-03-18", "2024-03-22")])
    assert reports.shipped_weight(one_line(spark), weeks).first()["shipped_weight"] == D("0.00")


@pytest.mark.parametrize("most_local", [periods.BROADCAST_CALENDAR_ROWS, 1])
def test_periods_are_checked_at_every_size(spark, monkeypatch, most_local):
    monkeypatch.setattr(periods, "BROADCAST_CALENDAR_ROWS", most_local)
    good = periods.periods_from_rows(spark, [("2024-03-18", "2024-03-22"), ("2024-03-25", "2024-03-29")])
    found = reports.shipped_weight(one_line(spark, 3), good).orderBy("period_start").collect()
    assert [r["shipped_weight"] for r in found] == [D("0.01"), D("0.00")]
    for wrong in ([("2024-03-18", "2024-03-22"), ("2024-03-18", "2024-03-29")], [("2024-03-18", "2024-03-17"), ("2024-04-01", "2024-04-02")]):
        with pytest.raises(ValueError):
            periods.PeriodSet(periods.periods_from_rows(spark, wrong))


def test_streams_read_single_files_and_folders(spark, data_dir, scratch):
    single = f"{data_dir}/sf0.001"
    extract.source_extract(jobs.load_tables(spark, single), scratch)
    expected = spark.read.parquet(f"{single}/stock_movement.parquet").count()
    for root in (single, scratch):
        assert jobs.stock_movement_stream_ingest(spark, root).count() == expected
    totals = [jobs.total_hours_monthly_stream(spark, root).agg(F.sum("hours")).first()[0] for root in (single, scratch)]
    assert totals[0] == totals[1] > 0


def test_validation_rejects_values_a_cast_would_change(spark):
    raw = spark.createDataFrame([(1.0, "1.2345"), (1.5, "1"), (2.0, "1.23456"), (3.0, "01.50")], "demand_id double, qty string")
    raw = raw.select("demand_id", "qty", *[F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS["material_demand"]
                                         if f.name not in ("demand_id", "qty")])
    reasons = [r["_reason"] for r in validation.classify(raw, "material_demand").collect()]
    assert reasons == [None, "bad bigint in demand_id", "bad decimal(18,4) in qty", None]


def test_database_rows_take_the_declared_schema(spark):
    source = SOURCE_SCHEMAS["stock_movement"]
    rows = spark.createDataFrame(GOLDEN["stock_movement"], source)
    named = rows.select(*[F.col(f.name).cast("decimal(38,10)" if "bigint" in f.dataType.simpleString() else f.dataType)
                          .alias(f.name.upper()) for f in reversed(source.fields)])
    typed = casting.restored(named, "stock_movement")
    assert [(f.name, f.dataType) for f in typed.schema] == [(f.name, f.dataType) for f in source]
    assert sorted(map(tuple, typed.collect())) == sorted(GOLDEN["stock_movement"])


def test_command_keeps_one_history_over_runs(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda *a, **k: spark)
    for day in ("2024-03-25", "2024-04-01"):
        command.main(["weekly_report_refresh", f"{data_dir}/sf0.001", "--weekly-history", f"{scratch}/weekly",
                      "--as-of", f"{day} 08:00:00", "--out", f"{scratch}/{day}"])
    assert spark.read.parquet(f"{scratch}/weekly").count() == 2


def test_scheduled_runs_add_to_the_histories(spark, data_dir):
    rows = jobs.scheduled_report_run(spark, f"{data_dir}/sf0.001").orderBy("kind", "period_start").collect()
    assert [(r["kind"], str(r["period_start"])) for r in rows] == [
        ("month", "2026-12-01"), ("week", "2026-12-21"), ("week", "2026-12-28")]
