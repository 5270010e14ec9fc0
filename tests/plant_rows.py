"""Small source tables from literal rows, and rows made comparable."""

import datetime as dt
import decimal

from plant_metrics.schemas import SOURCE_SCHEMAS
from plant_metrics.sources.parquet import Tables


def D(x):
    return None if x is None else decimal.Decimal(str(x))


def T(s):
    if s is None:
        return None
    return dt.datetime.fromisoformat(s if " " in s else s + " 00:00:00")


def make_tables(spark, rows: dict[str, list[tuple]]) -> Tables:
    """Tables from literal rows in declared column order; absent tables are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SOURCE_SCHEMAS[name])
              for name in SOURCE_SCHEMAS}
    return Tables(spark, None, frames)


def normalized(rows):
    """Rows as sorted tuples with decimals normalized, for order-free comparison."""
    def norm(v):
        return v.normalize() if isinstance(v, decimal.Decimal) else v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
