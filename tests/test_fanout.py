"""The fan-out collapse against brute force: every join combination materialised in pandas."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plant_rows import make_tables
from plant_metrics.functions.numeric import round2
from plant_metrics.operators import facts as fx
from plant_metrics.plans import reports

DAYS = [dt.datetime(2024, 3, d) for d in (25, 26, 27)] + [dt.datetime(2024, 3, 27, 15, 30)]
qty = st.one_of(st.none(), st.decimals(min_value=-50, max_value=50, places=4, allow_nan=False))

plants = st.fixed_dictionaries({
    "orders": st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.sampled_from(DAYS))),
                       min_size=1, max_size=6),
    "demand": st.lists(st.tuples(st.integers(1, 5), st.integers(100, 103),
                                 st.sampled_from([1, 2, 55955, None]), qty), max_size=12),
    "stock": st.lists(st.tuples(st.integers(100, 103), st.sampled_from([590, 591, 600])), max_size=6),
    "steps": st.lists(st.tuples(st.integers(1, 5), st.sampled_from([53, 40, 99, None])), max_size=8),
    "details": st.lists(st.integers(0, 9), max_size=10),
})


def _brute_force(p) -> dict:
    orders = pd.DataFrame(p["orders"], columns=["order_id", "released_at"]).astype({"order_id": "int64"})
    demand = pd.DataFrame(p["demand"], columns=["order_id", "company_item_id", "item_code", "qty"]).astype(
        {"order_id": "int64", "company_item_id": "int64"})
    stock = pd.DataFrame(p["stock"], columns=["company_item_id", "warehouse_id"]).astype("int64")
    steps = pd.DataFrame([(i, o, w) for i, (o, w) in enumerate(p["steps"])],
                         columns=["step_id", "order_id", "work_center_id"]).astype(
        {"step_id": "int64", "order_id": "int64"})
    details = pd.DataFrame({"step_id": p["details"]}).astype("int64")
    x = (orders.dropna(subset=["released_at"])
         .merge(demand, on="order_id").merge(stock, on="company_item_id")
         .merge(steps, on="order_id").merge(details, on="step_id"))
    x = x[x.item_code.notna() & (x.item_code != 55955) & x.warehouse_id.isin([590, 591])
          & x.work_center_id.isin([53, 40])]
    out = {}
    for instant, group in x.groupby("released_at"):
        values = [v for v in group.qty if v is not None and not pd.isna(v)]
        out[instant.to_pydatetime()] = sum(values, Decimal(0)) if values else None
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(p=plants)
def test_released_collapse_equals_explicit_joins(spark, p):
    t = make_tables(spark, {
        "production_order": [(o, f"O{i}", "L", DAYS[0], r, None) for i, (o, r) in enumerate(p["orders"])],
        "material_demand": [(i, o, None, c, code, q) for i, (o, c, code, q) in enumerate(p["demand"])],
        "stock_item": [(i, c, w, 1, 1, None) for i, (c, w) in enumerate(p["stock"])],
        "routing_step": [(i, o, 10, w) for i, (o, w) in enumerate(p["steps"])],
        "step_detail": [(i, s, None, None) for i, s in enumerate(p["details"])],
    })
    got = {r.released_at: r.value for r in fx.released_facts(t).collect()}
    expected = _brute_force(p)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None and v is None) or Decimal(got[k]) == v


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(p=plants, parts=st.integers(1, 5))
def test_partitioning_does_not_matter(spark, p, parts):
    rows = {
        "production_order": [(o, f"O{i}", "L", DAYS[0], r, None) for i, (o, r) in enumerate(p["orders"])],
        "material_demand": [(i, o, None, c, code, q) for i, (o, c, code, q) in enumerate(p["demand"])],
        "stock_item": [(i, c, w, 1, 1, None) for i, (c, w) in enumerate(p["stock"])],
        "routing_step": [(i, o, 10, w) for i, (o, w) in enumerate(p["steps"])],
        "step_detail": [(i, s, None, None) for i, s in enumerate(p["details"])],
    }
    t = make_tables(spark, rows)
    shuffled = t.replace(**{n: t[n].repartition(parts) for n in rows})
    one = sorted(map(tuple, reports.released_weight_daily(t).collect()))
    other = sorted(map(tuple, reports.released_weight_daily(shuffled).collect()))
    assert one == other


def test_round_is_half_away_from_zero(spark):
    rows = spark.createDataFrame([(Decimal("0.125"),), (Decimal("-0.125"),), (Decimal("2.675"),)],
                                 "x decimal(18,4)").select(round2("x").alias("r")).collect()
    assert [r.r for r in rows] == [Decimal("0.13"), Decimal("-0.13"), Decimal("2.68")]
