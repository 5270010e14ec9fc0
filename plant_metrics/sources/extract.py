"""Typed Parquet extracts of the source tables.

An extract holds exactly the source rows, repeats included, with the declared
types.  Writing replaces the extract, so rerunning a failed or repeated
extract never appends a second copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from plant_metrics.sources.parquet import Tables, table_path


def write_extract(df: DataFrame, path: str) -> None:
    """Replace one extract with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def source_extract(t: Tables, out_root: str, tables=SOURCE_TABLES) -> DataFrame:
    """Land every source table as a typed extract under ``out_root``.

    Returns ``(table_name, rows)`` counted from the written extracts.
    """
    spark = t.spark
    counts = []
    for name in tables:
        schema = SOURCE_SCHEMAS[name]
        typed = t[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        path = table_path(out_root, name)
        write_extract(typed, path)
        counts.append(spark.read.schema(schema).parquet(path)
                      .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)

