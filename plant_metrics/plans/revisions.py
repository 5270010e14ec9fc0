"""Report rows whose earlier versions stay, brought up to date after source corrections.

Once stored, a report row keeps its figures. When the sources are corrected, only
weeks and months that the changed rows can affect are computed again, and a period
whose figures differ from its latest version gets a further one. Weekly and monthly
rows are stored together: readers see both or neither.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plant_metrics.functions.calendar import month_start
from plant_metrics.operators.periods import PeriodSet, period_days, read_together
from plant_metrics.plans import reports
from plant_metrics.plans.history import MONTH, WEEK, as_report_rows
from plant_metrics.rules import DEFAULT_RULES, ReportRules
from plant_metrics.schemas import MONTHLY_METRICS, REPORT_ROW
from plant_metrics.session import checkpoint_root
from plant_metrics.sources.parquet import Tables
from plant_metrics.versions import VersionLog

# The columns that reach a report; a change in any other has no effect on it.
USED = {
    "production_order": ["order_id", "released_at"],
    "material_demand": ["order_id", "company_item_id", "item_code", "qty"],
    "stock_item": ["stock_item_id", "company_item_id", "warehouse_id", "item_class_id", "item_code"],
    "routing_step": ["step_id", "order_id", "work_center_id"],
    "step_detail": ["step_id"],
    "stock_movement": ["stock_item_id", "type_code", "source_warehouse_id", "moved_at", "qty"],
    "shipment": ["shipment_id", "shipment_no", "status", "closed_at"],
    "shipment_line": ["shipment_id", "sales_line_id"],
    "sales_line": ["sales_line_id", "commercial_item_id", "qty", "net_weight"],
    "commercial_item": ["commercial_item_id", "item_type"],
    "time_entry": ["step_id", "logged_at", "minutes"],
    "order_project": ["order_id", "employee_id"],
}
ROWS = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in REPORT_ROW.fields)}, version int"


class Changes:
    """Rows that were added, removed or changed between two states of the sources."""

    def __init__(self, before: Tables, after: Tables) -> None:
        self._before, self._after = before, after

    def of(self, table: str) -> DataFrame | None:
        """Rows that one state has more often than the other; None where both are the same table."""
        old, new = (t[table].select(*USED[table]) for t in (self._before, self._after))
        if old.sameSemantics(new):
            return None
        counted = old.withColumn("n", F.lit(1)).union(new.withColumn("n", F.lit(-1)))
        return counted.groupBy(*USED[table]).agg(F.sum("n").alias("n")).where("n <> 0").drop("n")

    def either(self, table: str) -> DataFrame:
        """The rows of both states."""
        old, new = (t[table].select(*USED[table]) for t in (self._before, self._after))
        return new if old.sameSemantics(new) else old.union(new)

    def keys(self, key: str, *tables: str, more: list[DataFrame | None] = ()) -> DataFrame | None:
        """Distinct values of ``key`` in the changed rows of ``tables``, and in ``more``."""
        found = [c.select(key) for c in (*map(self.of, tables), *more) if c is not None]
        return reduce(DataFrame.union, found).distinct() if found else None

    def reached(self, keys: DataFrame | None, table: str, column: str) -> DataFrame | None:
        """Values of ``column`` in rows of ``table`` that hold one of ``keys``."""
        if keys is None:
            return None
        return self.either(table).join(keys, keys.columns[0], "left_semi").select(column).distinct()

    def weight_days(self) -> DataFrame | None:
        """Days whose released, consumed or shipped weight may have changed: ``(day_date)``."""
        orders = self.keys("order_id", "production_order", "material_demand", "routing_step", more=[
            self.reached(self.keys("step_id", "step_detail"), "routing_step", "order_id"),
            self.reached(self.keys("company_item_id", "stock_item"), "material_demand", "order_id")])
        lines = self.keys("sales_line_id", "sales_line", more=[
            self.reached(self.keys("commercial_item_id", "commercial_item"), "sales_line", "sales_line_id")])
        loads = self.keys("shipment_id", "shipment", "shipment_line", more=[self.reached(lines, "shipment_line", "shipment_id")])
        return self._days(self.reached(orders, "production_order", "released_at"), self.keys("moved_at", "stock_movement"),
                          self.reached(self.keys("stock_item_id", "stock_item"), "stock_movement", "moved_at"),
                          self.reached(loads, "shipment", "closed_at"))

    def hour_days(self) -> DataFrame | None:
        """Days with time entries whose total or project hours may have changed."""
        orders = self.keys("order_id", "production_order", "order_project")
        steps = self.keys("step_id", "routing_step", more=[self.reached(orders, "routing_step", "step_id")])
        return self._days(self.keys("logged_at", "time_entry"), self.reached(steps, "time_entry", "logged_at"))

    @staticmethod
    def _days(*instants: DataFrame | None) -> DataFrame | None:
        found = [i.select(F.to_date(i.columns[0]).alias("day_date")) for i in instants if i is not None]
        return reduce(DataFrame.union, found).where("day_date IS NOT NULL").distinct() if found else None


def affected(weeks: DataFrame, months: DataFrame, changes: Changes) -> tuple[DataFrame, DataFrame]:
    """The weeks and months whose figures the changed rows can affect."""
    found = [days.withColumn("measure", F.lit(name)) for name, days in (("weight", changes.weight_days()), ("hours", changes.hour_days()))
             if days is not None]
    if not found:
        return weeks.limit(0), months.limit(0)
    checkpoint_root(weeks.sparkSession)
    days = reduce(DataFrame.union, found).checkpoint()  # so that weeks and months share one comparison of the sources
    weights = days.where("measure = 'weight'")

    def holding(periods: DataFrame) -> DataFrame:
        return period_days(periods).join(weights, "day_date", "left_semi").select("period_start", "period_end").distinct()

    worked = days.where("measure = 'hours'").select(month_start(F.col("day_date")).alias("month")).distinct()
    with_hours = months.join(worked, month_start(F.col("period_start")) == F.col("month"), "left_semi")
    return holding(weeks), holding(months).union(with_hours).distinct()


def stored_versions(spark: SparkSession, store: str) -> DataFrame:
    """All versions of all report rows, with ``current`` for each period's latest."""
    folders = VersionLog(spark, store).latest().tables.get("reports")
    rows = spark.read.schema(ROWS).parquet(*folders) if folders else spark.createDataFrame([], ROWS)
    last = F.max("version").over(Window.partitionBy("kind", "period_start"))
    return rows.select("kind", "period_start", "version", "period_end", (F.col("version") == last).alias("current"), *MONTHLY_METRICS)


def revise(t: Tables, store: str, weeks: DataFrame, months: DataFrame, as_of, before: Tables | None = None,
           rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Store a further version of every report row that is new or differs from its latest one.

    ``before`` is the state of the sources at the last run, with the same ``as_of``. With
    it, periods that no changed row can affect are not computed again, unless they have
    no stored row. Returns all versions. A run that finds nothing new stores nothing; one
    that another run has overtaken ends with an error and changes nothing.
    """
    spark, log = t.spark, VersionLog(t.spark, store)
    base, stored = log.latest(), stored_versions(spark, store).where("current")
    if before is not None:
        touched = affected(weeks, months, Changes(before, t))
        missing = [p.join(stored.where(F.col("kind") == k), "period_start", "left_anti") for p, k in ((weeks, WEEK), (months, MONTH))]
        weeks, months = (a.union(m).distinct() for a, m in zip(touched, missing))
    weekly, monthly = read_together(PeriodSet(weeks), PeriodSet(months))
    rows = as_report_rows(reports.weekly_report(t, weekly, rules), reports.monthly_report(t, monthly, as_of, rules))
    latest = stored.select("kind", "period_start", "version", F.struct("period_end", *MONTHLY_METRICS).alias("latest"))
    differs = F.col("version").isNull() | ~F.struct("period_end", *MONTHLY_METRICS).eqNullSafe(F.col("latest"))
    new = (rows.join(latest, ["kind", "period_start"], "left").where(differs)
           .select(*REPORT_ROW.fieldNames(), (F.coalesce("version", F.lit(0)) + 1).cast("int").alias("version")))
    folder = log.new_folder("reports")
    new.coalesce(1).write.parquet(folder)  # a row per changed period
    if not spark.read.schema(ROWS).parquet(folder).isEmpty():
        log.switch(base, {"reports": [*base.tables.get("reports", []), folder]})
    return stored_versions(spark, store)
