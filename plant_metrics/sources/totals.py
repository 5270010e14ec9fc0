"""Control totals of the source tables: what a transfer must not change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plant_metrics.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from plant_metrics.sources.parquet import Tables


def _column_totals(field: T.StructField) -> Column:
    value = F.col(field.name)
    number, time, text = (isinstance(field.dataType, k) for k in (T.NumericType, T.TimestampNTZType, T.StringType))
    none = F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
        (F.sum(value.cast("decimal(38,4)")) if number else none).cast("decimal(38,4)").alias("total"),
        (F.min(value) if time else none).cast("timestamp_ntz").alias("earliest"),
        (F.max(value) if time else none).cast("timestamp_ntz").alias("latest"),
        (F.sum(F.length(value)) if text else none).cast("bigint").alias("characters"))


def control_totals(t: Tables, tables=SOURCE_TABLES) -> DataFrame:
    """One row per table and declared column: ``rows``, ``nulls`` and what fits the column's type.

    ``total`` is the sum of a number column, ``earliest`` and ``latest`` bound a time
    column, ``characters`` is the summed length of a text column. They are null for other
    types and for columns without any value. Each table is read once.
    """
    parts = [t[name].agg(F.array(*[_column_totals(f) for f in SOURCE_SCHEMAS[name].fields]).alias("totals"))
             .select(F.lit(name).alias("table_name"), F.inline("totals")) for name in tables]
    return reduce(DataFrame.unionByName, parts)
