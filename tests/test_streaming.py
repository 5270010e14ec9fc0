"""Streams stopped and restarted from their checkpoints end equal to the batch queries."""

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from plant_rows import normalized
from plant_metrics.plans import reports
from plant_metrics.sources.parquet import load_tables, read_table
from plant_metrics.streaming import aggregates, ingest
from plant_metrics.versions import VersionLog


def _land(df, landing, name):
    """Write rows as one file named ``name`` in the landing folder."""
    staged = f"{landing}-staged/{name}"
    df.coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.link(f"{staged}/{part}", f"{landing}/{name}")


def _land_in_pieces(spark, data_dir, table, landing, pieces=4):
    """Split one extract into several files, as if it arrived in batches."""
    df = read_table(spark, os.path.join(data_dir, "sf0.001"), table)
    for i, part in enumerate(df.randomSplit([1.0] * pieces, seed=7)):
        _land(part, landing, f"{table}-{i}.parquet")
    return df


def test_ingest_restart_is_exactly_once(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    source = _land_in_pieces(spark, data_dir, "stock_movement", landing)
    stream = ingest.source_stream(spark, landing, "stock_movement", "stock_movement-*.parquet", 1)
    # First run: stop after one micro-batch.
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck")
         .trigger(processingTime="0 seconds").start(f"{scratch}/raw"))
    while q.lastProgress is None:
        q.awaitTermination(0.5)
    q.stop()
    # Restart from the checkpoint and drain the rest.
    ingest.ingest(ingest.source_stream(spark, landing, "stock_movement", "stock_movement-*.parquet", 1),
                  f"{scratch}/raw", f"{scratch}/ck").awaitTermination()
    raw = ingest.read_raw(spark, f"{scratch}/raw", "stock_movement")
    assert normalized(raw.collect()) == normalized(source.collect())


def test_consumed_stream_equals_batch(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land_in_pieces(spark, data_dir, "stock_movement", landing)
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))

    def run():
        stream = ingest.source_stream(spark, landing, "stock_movement", "stock_movement-*.parquet", 1)
        facts = aggregates.consumed_stream_facts(stream, t)
        return aggregates.run_keyed(facts, f"{scratch}/totals", f"{scratch}/ck")

    run().awaitTermination()
    run().awaitTermination()  # a restart with nothing new changes nothing
    got = aggregates.daily_from_totals(aggregates.current_totals(spark, f"{scratch}/totals"))
    assert normalized(got.collect()) == normalized(reports.consumed_weight_daily(t).collect())
    batches = spark.read.parquet(f"{scratch}/totals").select("batch_id").distinct().count()
    assert batches == 4


def test_late_rows_revise_their_instant(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    late = F.col("recorded_at") > F.col("moved_at") + F.expr("INTERVAL 2 DAYS")

    def run():
        stream = ingest.source_stream(spark, landing, "stock_movement")
        return aggregates.run_keyed(aggregates.consumed_stream_facts(stream, t),
                                    f"{scratch}/totals", f"{scratch}/ck")

    _land(t.stock_movement.where(~late), landing, "on_time.parquet")
    run().awaitTermination()
    partial = normalized(aggregates.daily_from_totals(
        aggregates.current_totals(spark, f"{scratch}/totals")).collect())
    _land(t.stock_movement.where(late), landing, "late.parquet")
    run().awaitTermination()
    final = normalized(aggregates.daily_from_totals(
        aggregates.current_totals(spark, f"{scratch}/totals")).collect())
    batch = normalized(reports.consumed_weight_daily(t).collect())
    assert final == batch
    assert partial != batch


def test_weekly_report_stream_restart_equals_batch(spark, data_dir, scratch):
    from plant_metrics.operators.periods import weekly_periods
    from plant_metrics.plans import history

    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    first, second = t.stock_movement.randomSplit([1.0, 1.0], seed=3)
    _land(first, landing, "stock_movement-0.parquet")
    _land(t.material_demand, landing, "material_demand-0.parquet")
    _land(t.shipment_line, landing, "shipment_line-0.parquet")
    weeks = weekly_periods(spark, "2024-01-01", "2024-12-30")

    def run():
        streams = [ingest.source_stream(spark, landing, name, f"{name}-*.parquet")
                   for name in ("stock_movement", "material_demand", "shipment_line")]
        return aggregates.run_weekly_report_stream(t, *streams, weeks, f"{scratch}/totals",
                                                   f"{scratch}/weekly", f"{scratch}/ck")

    run().awaitTermination()
    _land(second, landing, "stock_movement-1.parquet")
    run().awaitTermination()  # restarted from the checkpoint with the rest of the movements
    got = normalized(history.read_history(spark, f"{scratch}/weekly").collect())
    assert got == normalized(reports.weekly_report(t, weeks).collect())
    assert len(got) == 53


def test_totals_stay_right_when_compaction_is_stopped(spark, data_dir, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land_in_pieces(spark, data_dir, "stock_movement", landing, pieces=6)
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    monkeypatch.setattr(aggregates, "COMPACT_AFTER", 2)
    switch, calls = VersionLog.switch, []

    def stopped_once(log, *args, **facts):
        calls.append(facts)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return switch(log, *args, **facts)

    monkeypatch.setattr(VersionLog, "switch", stopped_once)

    def run():
        stream = ingest.source_stream(spark, landing, "stock_movement", "stock_movement-*.parquet", 1)
        aggregates.run_keyed(aggregates.consumed_stream_facts(stream, t), f"{scratch}/totals", f"{scratch}/ck").awaitTermination()

    with pytest.raises(StreamingQueryException, match="stopped"):
        run()
    assert aggregates.current_totals(spark, f"{scratch}/totals").count() > 0
    run()
    assert [c["before"] for c in calls] == [2, 4, 4]
    totals = aggregates.current_totals(spark, f"{scratch}/totals")
    assert normalized(aggregates.daily_from_totals(totals).collect()) == normalized(reports.consumed_weight_daily(t).collect())


def test_files_read_stay_bounded_over_many_batches(spark, scratch):
    path, read = f"{scratch}/totals", []
    for n in range(260):
        changes = f"{scratch}/changes-{n % 5}"
        if n < 5:
            rows = spark.sql(f"SELECT 'm' AS metric, timestamp_ntz'2024-01-01' + make_dt_interval({n}) AS instant, {n} AS total, 1 AS rows")
            aggregates.write_changes(rows.coalesce(1), changes, 0)
        shutil.copytree(aggregates.batch_folder(changes, 0), aggregates.batch_folder(path, n))
        if n % aggregates.COMPACT_AFTER == 0 and n:
            aggregates.compact(spark, path, n)
            read.append(len(aggregates.current_totals(spark, path).inputFiles()))
    assert max(read) <= min(read) + 10 and len(read) == 5
    found = aggregates.current_totals(spark, path)
    assert len(found.inputFiles()) <= aggregates.COMPACT_AFTER + 10
    assert sorted((r.instant.day, int(r.total)) for r in found.collect()) == [(n + 1, n) for n in range(5)]
