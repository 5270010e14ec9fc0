"""Casts to the declared types that never change a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plant_metrics.schemas import SOURCE_SCHEMAS

# Holds every declared number with places to spare, to compare values before and after a cast.
EXACT = "decimal(38,18)"


def misfit(value: Column, dtype: T.DataType) -> Column:
    """True where ``value`` has no exact counterpart in ``dtype``."""
    typed = value.try_cast(dtype)
    lost = typed.isNull()
    if isinstance(dtype, T.NumericType):  # a cast may also drop places
        lost = lost | ~value.try_cast(EXACT).eqNullSafe(typed.cast(EXACT))
    return value.isNotNull() & lost


def restored(raw: DataFrame, name: str) -> DataFrame:
    """Rows as a database returns them, with the declared columns and types of source ``name``.

    Columns match whatever the case of their names; others are dropped. A missing column
    is an error here, and so is a time with a zone where a local one is declared: its
    value would depend on the session. A value that its type cannot hold exactly stops
    the job that meets it.
    """
    found = {c.lower(): c for c in raw.columns}
    fields = SOURCE_SCHEMAS[name].fields
    missing = [f.name for f in fields if f.name not in found]
    if missing:
        raise ValueError(f"table {name} lacks the column{'s' * (len(missing) > 1)} {', '.join(missing)}")
    columns = []
    for field in fields:
        value, given = F.col(f"`{found[field.name]}`"), raw.schema[found[field.name]].dataType
        if isinstance(field.dataType, T.TimestampNTZType) and isinstance(given, T.TimestampType):
            raise ValueError(f"{name}.{field.name} comes with a time zone; read it as a local time")
        if given != field.dataType:
            told = F.concat(F.lit(f"{name}.{field.name} cannot hold "), value.cast("string"), F.lit(f" as {field.dataType.simpleString()}"))
            value = F.when(misfit(value, field.dataType), F.raise_error(told)).otherwise(value.try_cast(field.dataType))
        columns.append(value.alias(field.name))
    return raw.select(*columns)
