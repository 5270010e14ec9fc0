"""Report versions: only affected periods are computed, and readers see whole versions."""

import datetime as dt

import pytest

from plant_rows import D, T, make_tables, normalized
from fixtures import GOLDEN, RECORDED
from plant_metrics.operators.periods import periods_from_rows
from plant_metrics.plans import reports, revisions
from plant_metrics.plans.history import as_report_rows
from plant_metrics.versions import ConcurrentVersion, VersionLog

AS_OF = "2024-04-01 08:00:00"
WEEKS = [("2024-03-18", "2024-03-22"), ("2024-03-25", "2024-03-29")]
MONTHS = [("2023-12-01", "2023-12-31"), ("2024-02-01", "2024-02-29"), ("2024-03-01", "2024-03-31")]


@pytest.fixture()
def periods(spark):
    return periods_from_rows(spark, WEEKS), periods_from_rows(spark, MONTHS)


def changed(table, row, now=None):
    """The golden plant with one row removed or, with ``now``, replaced."""
    rows = [r for r in GOLDEN[table] if r != row]
    assert len(rows) == len(GOLDEN[table]) - 1
    return {**GOLDEN, table: rows + ([now] if now else [])}


DECEMBER, FEBRUARY, MARCH = (dt.date(2023, 12, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1))
WEEK = dt.date(2024, 3, 25)
CASES = {
    "no change": (GOLDEN, set(), set()),
    "a note": (changed("production_order", GOLDEN["production_order"][1], (2, "O2", "L", T("2024-03-01"), T("2024-03-29"), "new")), set(), set()),
    "a movement": (changed("stock_movement", (1, 21, 1, "REP", 590, T("2024-03-25"), RECORDED, D("4.125"))), {WEEK}, {MARCH}),
    "an old order's release": (changed("production_order", GOLDEN["production_order"][5], (6, "O6", "L", T("2023-12-01"), None, None)), set(), {DECEMBER}),
    "a routing detail": (changed("step_detail", (908, 38, "K", D("1"))), set(), {DECEMBER}),
    "time of another month": (changed("time_entry", (5, 33, T("2024-02-10 08:00"), RECORDED, D("30"))), set(), {FEBRUARY}),
    "an item's type": (changed("commercial_item", (61, 101, "F", None), (61, 101, "C", None)), {WEEK}, {MARCH}),
    "a project link": (changed("order_project", (1, 1461, "P1")), set(), {MARCH}),
    "a repeated movement": ({**GOLDEN, "stock_movement": [*GOLDEN["stock_movement"], (1, 21, 1, "REP", 590, T("2024-03-25"), RECORDED, D("4.125"))]}, {WEEK}, {MARCH}),
    "rows without keys and times": ({**GOLDEN, "stock_movement": [*GOLDEN["stock_movement"], (None, None, None, None, None, None, None, None)],
                                     "time_entry": [*GOLDEN["time_entry"], (None, None, None, None, None)]}, set(), set()),
}


@pytest.mark.parametrize("case", CASES)
def test_changed_rows_lead_to_the_periods_they_affect(spark, periods, case):
    rows, weeks, months = CASES[case]
    found = revisions.affected(*periods, revisions.Changes(make_tables(spark, GOLDEN), make_tables(spark, rows)))
    assert tuple({r.period_start for r in f.collect()} for f in found) == (weeks, months)


def test_the_sources_are_compared_once_for_weeks_and_months(spark, periods):
    found = revisions.affected(*periods, revisions.Changes(make_tables(spark, GOLDEN), make_tables(spark, CASES["a movement"][0])))
    assert not any("moved_at" in f._jdf.queryExecution().optimizedPlan().toString() for f in found)


def test_versions_follow_the_corrections(spark, periods, scratch):
    before, after = make_tables(spark, GOLDEN), make_tables(spark, CASES["a movement"][0])
    first = revisions.revise(before, scratch, *periods, AS_OF).collect()
    assert len(first) == 5 and all(r.version == 1 and r.current for r in first)
    second = revisions.revise(after, scratch, *periods, AS_OF, before)
    assert {(r.kind, r.period_start) for r in second.where("version = 2").collect()} == {("week", WEEK), ("month", MARCH)}
    assert normalized(second.where("version = 1").drop("current").collect()) == normalized([(*r[:4], *r[5:]) for r in first])
    expected = as_report_rows(reports.weekly_report(after, periods[0]), reports.monthly_report(after, periods[1], AS_OF))
    assert normalized(second.where("current").drop("version", "current").collect()) == normalized(expected.collect())
    number = VersionLog(spark, scratch).latest().number
    assert normalized(revisions.revise(after, scratch, *periods, AS_OF).collect()) == normalized(second.collect())
    assert VersionLog(spark, scratch).latest().number == number


def test_a_stopped_or_overtaken_run_changes_nothing(spark, periods, scratch, monkeypatch):
    before, after = make_tables(spark, GOLDEN), make_tables(spark, CASES["a movement"][0])
    stored = normalized(revisions.revise(before, scratch, *periods, AS_OF).collect())
    switch = VersionLog.switch

    def stop(*args, **facts):
        raise RuntimeError("stopped")

    monkeypatch.setattr(VersionLog, "switch", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        revisions.revise(after, scratch, *periods, AS_OF, before)
    assert normalized(revisions.stored_versions(spark, scratch).collect()) == stored

    def overtaken(log, base, tables, **facts):
        switch(log, base, base.tables)  # another run comes first
        return switch(log, base, tables, **facts)

    monkeypatch.setattr(VersionLog, "switch", overtaken)
    with pytest.raises(ConcurrentVersion, match="another run has stored version 2"):
        revisions.revise(after, scratch, *periods, AS_OF, before)
    assert normalized(revisions.stored_versions(spark, scratch).collect()) == stored
