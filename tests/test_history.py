"""Histories are upserted by period: reruns change nothing, spans equal single runs."""

import datetime as dt

from pyspark.sql import functions as F

from plant_rows import D, make_tables, normalized
from fixtures import GOLDEN
from plant_metrics.plans import history, reports
from plant_metrics.operators.periods import periods_from_rows
from plant_metrics.schemas import MONTHLY_REPORT, WEEKLY_REPORT


def test_weekly_refresh_is_rerun_safe(spark, scratch):
    t = make_tables(spark, GOLDEN)
    path = f"{scratch}/weekly"
    first = normalized(history.weekly_refresh(t, path, "2024-04-01 08:00:00").collect())
    again = normalized(history.weekly_refresh(t, path, "2024-04-01 08:00:00").collect())
    assert first == again and len(first) == 1
    assert first[0][0] == dt.date(2024, 3, 25)
    other = history.weekly_refresh(t, path, "2024-04-09 08:00:00").collect()
    assert sorted(r.period_start for r in other) == [dt.date(2024, 3, 25), dt.date(2024, 4, 8)]


def test_monthly_refresh_only_when_due(spark, scratch):
    t = make_tables(spark, GOLDEN)
    path = f"{scratch}/monthly"
    assert history.monthly_refresh(t, path, "2024-04-15 08:00:00").count() == 0
    rows = history.monthly_refresh(t, path, "2024-04-01 08:00:00").collect()
    assert [(r.period_start, str(r.total_hours)) for r in rows] == [(dt.date(2024, 3, 1), "4.33")]
    assert history.monthly_refresh(t, path, "2024-04-02 08:00:00").count() == 1


def test_upsert_replaces_only_its_period(spark, scratch):
    t = make_tables(spark, GOLDEN)
    path = f"{scratch}/weekly"
    weeks = periods_from_rows(spark, [("2024-03-18", "2024-03-22"), ("2024-03-25", "2024-03-29")])
    history.write_weekly(reports.weekly_report(t, weeks), path)
    # A stored row edited by hand in another period must survive a refresh of this one.
    edited = (history.read_history(spark, path).where(F.col("period_start") == dt.date(2024, 3, 18))
              .withColumn("label", F.lit("kept")).collect())
    history.write_weekly(spark.createDataFrame(edited, WEEKLY_REPORT), path)
    history.weekly_refresh(t, path, "2024-04-01 08:00:00")
    stored = {r.period_start: r.label for r in history.read_history(spark, path).collect()}
    assert stored == {dt.date(2024, 3, 18): "kept", dt.date(2024, 3, 25): "25/03/24 - 29/03/24"}


def test_span_equals_single_runs(spark, scratch):
    t = make_tables(spark, GOLDEN)
    runs = history.run_dates_table(spark, "2024-03-04", "2024-04-08")
    span = normalized(history.refresh_reports(t, runs, f"{scratch}/w", f"{scratch}/m").collect())
    singles_w, singles_m = f"{scratch}/sw", f"{scratch}/sm"
    for r in runs.collect():
        history.weekly_refresh(t, singles_w, r.run_at)
    stored_w = history.read_history(spark, singles_w, WEEKLY_REPORT)
    span_weeks = [row for row in span if row[0] == "week"]
    assert sorted((r[1], r[3], r[4], r[5]) for r in span_weeks) == sorted(
        (r.period_start, r.released_weight, r.consumed_weight, r.shipped_weight) for r in stored_w.collect())
    months = [row for row in span if row[0] == "month"]
    assert [m[1] for m in months] == [dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    assert history.read_history(spark, f"{scratch}/m", MONTHLY_REPORT).count() == 2
    # A rerun of the whole span writes the same rows again and duplicates nothing.
    rerun = normalized(history.refresh_reports(t, runs, f"{scratch}/w", f"{scratch}/m").collect())
    assert rerun == span
    assert history.read_history(spark, f"{scratch}/w").count() == len(span_weeks)


def test_backfill_adds_only_missing_periods(spark, scratch):
    t = make_tables(spark, GOLDEN)
    w, m = f"{scratch}/w", f"{scratch}/m"
    history.weekly_refresh(t, w, "2024-03-19 08:00:00")
    added = history.report_history_backfill(t, w, m, "2024-03-01", "2024-03-31", "2024-04-01 08:00:00")
    kinds = sorted((r.kind, r.period_start) for r in added.collect())
    assert kinds == [("month", dt.date(2024, 3, 1)), ("week", dt.date(2024, 3, 4)),
                     ("week", dt.date(2024, 3, 11)), ("week", dt.date(2024, 3, 25))]
    again = history.report_history_backfill(t, w, m, "2024-03-01", "2024-03-31", "2024-04-01 08:00:00")
    assert again.count() == 0


def test_drift_check_finds_late_rows(spark, scratch):
    t = make_tables(spark, GOLDEN)
    w, m = f"{scratch}/w", f"{scratch}/m"
    stored = history.as_recorded(t, "2024-03-26 00:00:00")
    history.report_history_backfill(stored, w, m, "2024-03-25", "2024-03-29", "2024-04-01 08:00:00")
    drift = history.history_drift_check(t, history.read_history(spark, w),
                                        history.read_history(spark, m, MONTHLY_REPORT),
                                        "2024-04-01 08:00:00").collect()
    # Every movement and time entry of the fixture was recorded on 1 April, after the cut.
    assert [(r.kind, r.metric, str(r.stored), str(r.recomputed)) for r in drift] == [
        ("week", "consumed_weight", "0.00", "8.63")]


def test_weekly_report_as_run_leaves_out_late_movements(spark):
    rows = dict(GOLDEN)
    # One more made-up movement for the week, recorded a day after the Monday run.
    rows["stock_movement"] = GOLDEN["stock_movement"] + [
        (11, 21, 1, "REP", 590, dt.datetime(2024, 3, 26), dt.datetime(2024, 4, 2, 9, 0), D("5"))]
    t = make_tables(spark, rows)
    week = periods_from_rows(spark, [("2024-03-25", "2024-03-29")])
    as_run = history.weekly_report_as_run(t, week).first()
    now = reports.weekly_report(t, week).first()
    assert (str(as_run.consumed_weight), str(now.consumed_weight)) == ("8.63", "13.63")
    assert as_run.released_weight == now.released_weight and as_run.label == now.label


def test_csv_export_and_kept_labels(spark, scratch):
    t = make_tables(spark, GOLDEN)
    path = f"{scratch}/weekly"
    stored = history.weekly_refresh(t, path, "2024-04-01 08:00:00")
    history.export_csv(stored, f"{scratch}/weekly_csv")
    back = spark.read.option("header", True).csv(f"{scratch}/weekly_csv").collect()
    assert [(r.period_start, r.label, r.released_weight) for r in back] == [
        ("2024-03-25", "25/03/24 - 29/03/24", "25.02")]
    labels = spark.createDataFrame([(dt.date(2024, 3, 25), "Easter week")], "period_start date, label string")
    assert history.with_labels(stored, labels).first().kept_label == "Easter week"


def test_command_line_stores_chosen_periods_and_writes_spreadsheets(spark, data_dir, scratch, capsys):
    from plant_metrics.__main__ import main

    places = ["--weekly-history", f"{scratch}/w", "--monthly-history", f"{scratch}/m", "--spreadsheets", f"{scratch}/csv"]
    root = f"{data_dir}/sf0.001"
    main(["scheduled_report_run", root, "--as-of", "2026-12-28 08:00:00", *places])
    main(["scheduled_report_run", root, "--week", "2026-03-02", "--month", "2026-02-15", "--month", "2025-12-01", *places])
    weeks = history.read_history(spark, f"{scratch}/w").collect()
    assert {r.period_start for r in weeks} == {dt.date(2026, 3, 2), dt.date(2026, 12, 21)}
    months = history.read_history(spark, f"{scratch}/m", MONTHLY_REPORT).collect()
    assert {(r.period_start, r.period_end.day) for r in months} == {(dt.date(2025, 12, 1), 31), (dt.date(2026, 2, 1), 28)}
    weekly = spark.read.option("header", True).csv(f"{scratch}/csv/weekly")
    assert weekly.columns == ["label", "released_weight", "consumed_weight", "shipped_weight"]
    assert [r.label for r in weekly.collect()] == ["02/03/26 - 06/03/26", "21/12/26 - 25/12/26"]
    monthly = spark.read.option("header", True).csv(f"{scratch}/csv/monthly")
    assert monthly.columns == ["released_weight", "consumed_weight", "shipped_weight", "other_hours", "project_hours", "total_hours"]
    assert [D(r.total_hours) for r in monthly.collect()] == [r.total_hours for r in sorted(months)]
