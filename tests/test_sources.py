"""Typed reads, extracts that replace themselves, and validation with a quarantine."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from plant_rows import make_tables
from fixtures import GOLDEN
from plant_metrics.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from plant_metrics.sources import extract, validation
from plant_metrics.sources.casting import restored
from plant_metrics.sources.jdbc import land_tables
from plant_metrics.sources.parquet import Tables, load_tables


def test_tables_load_with_declared_types(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    for name in SOURCE_TABLES:
        assert t[name].schema == SOURCE_SCHEMAS[name]


def test_extract_rerun_replaces(spark, scratch):
    t = make_tables(spark, GOLDEN)
    first = {r.table_name: r.rows for r in extract.source_extract(t, scratch).collect()}
    again = {r.table_name: r.rows for r in extract.source_extract(t, scratch).collect()}
    assert first == again
    assert first == {name: len(GOLDEN.get(name, [])) for name in SOURCE_TABLES}
    landed = load_tables(spark, scratch)
    assert sorted(map(tuple, landed.stock_movement.collect())) == sorted(GOLDEN["stock_movement"])


def test_validation_quarantines_unusable_rows(spark, scratch):
    raw_root = f"{scratch}/raw"
    # Raw rows made up for the test: ids arrive as text, one is not a number, one is missing.
    spark.createDataFrame(
        [("1", "O1", "L", "2024-03-01 00:00:00", None, None),
         ("x7", "O2", "L", "2024-03-01 00:00:00", None, None),
         (None, "O3", "L", "2024-03-01 00:00:00", None, None),
         ("4", "O4", None, "not a time", None, "  ")],
        "order_id string, order_no string, status string, created_at string, released_at string, note string",
    ).write.parquet(f"{raw_root}/production_order.parquet")
    summary, run = validation.validate_sources(spark, raw_root, f"{scratch}/out", ["production_order"])
    row = summary.first()
    assert (row.rows_read, row.rows_valid, row.rows_quarantined) == (4, 1, 3)
    reasons = sorted(r.reason for r in spark.read.parquet(run.quarantine_path).collect())
    assert reasons == ["bad bigint in order_id", "bad timestamp_ntz in created_at", "null order_id"]
    valid = spark.read.parquet(os.path.join(run.valid_root, "production_order.parquet"))
    assert valid.schema == SOURCE_SCHEMAS["production_order"]
    assert [r.order_id for r in valid.collect()] == [1]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_loaded_tables_equal_the_source(spark, scratch, zone):
    source = make_tables(spark, GOLDEN)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # As a database may return them: other case and order, one more column.
        raw = {n: source[n].selectExpr("1 AS EXTRA", *[f"{c} AS {c.upper()}" for c in reversed(source[n].columns)]) for n in SOURCE_TABLES}
        totals = {(r.table_name, r.column_name): r for r in
                  land_tables(Tables(spark, None, {n: restored(df, n) for n, df in raw.items()}), scratch).collect()}
        landed = load_tables(spark, scratch)
        for name in SOURCE_TABLES:
            assert sorted(map(repr, landed[name].collect())) == sorted(map(repr, source[name].collect()))
            assert landed[name].schema == source[name].schema
            for i, column in enumerate(source[name].columns):
                values = [r[i] for r in GOLDEN.get(name, [])]
                given = [v for v in values if v is not None]
                number, time, text = (bool(given) and isinstance(given[0], k) for k in ((int, Decimal), dt.datetime, str))
                row = totals[name, column]
                assert (row.rows, row.nulls) == (len(values), len(values) - len(given))
                assert (row.total, row.characters) == (sum(given) if number else None, sum(map(len, given)) if text else None)
                assert (row.earliest, row.latest) == ((min(given), max(given)) if time else (None, None))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_loading_never_changes_a_value(spark):
    raw = spark.sql("SELECT 7BD AS STEP_ID, 1.23456BD AS planned_qty, 'K' AS detail_kind, 9.0BD AS detail_id")
    with pytest.raises(PySparkException, match="step_detail.planned_qty cannot hold 1.23456"):
        restored(raw, "step_detail").collect()
    fine = restored(raw.withColumn("planned_qty", raw["planned_qty"] - raw["planned_qty"]), "step_detail").first()
    assert tuple(fine) == (9, 7, "K", Decimal("0"))
    with pytest.raises(ValueError, match="step_detail lacks the columns detail_id, detail_kind"):
        restored(raw.drop("detail_id", "detail_kind"), "step_detail")
    zoned = spark.sql("SELECT 1L AS shipment_id, 2L AS shipment_no, 'F' AS status, current_timestamp() AS closed_at, '' AS remarks")
    with pytest.raises(ValueError, match="closed_at comes with a time zone"):
        restored(zoned, "shipment")
