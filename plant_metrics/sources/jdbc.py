"""Source tables read from a relational database in parallel ranges.

Each table is read with ``numPartitions`` range queries on a numeric column
(normally its id), so executors fetch disjoint slices at the same time
instead of one cursor pulling everything.  Rows are then cast to the declared
schema.  Parallel range reads do not share a snapshot; for a database that is
being written to, land an extract first (:mod:`plant_metrics.sources.extract`)
and report from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plant_metrics.schemas import SOURCE_SCHEMAS, first_column
from plant_metrics.sources.casting import restored
from plant_metrics.sources.extract import source_extract
from plant_metrics.sources.parquet import Tables, load_tables
from plant_metrics.sources.totals import control_totals


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (None if row["lo"] is None else int(row["lo"]),
            None if row["hi"] is None else int(row["hi"]))


def read_jdbc_table(spark: SparkSession, url: str, table: str, source_name: str | None = None,
                    num_partitions: int = 64, partition_column: str | None = None,
                    properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """One source table from a database, with its declared columns and types and unchanged values.

    ``table`` is the name in the database; ``source_name`` (default ``table``)
    picks the declared schema.  Columns are matched by declared name.
    """
    name = source_name or table
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    # The database keeps local times without a zone; read with one, they would shift
    # wherever the JVM's zone is not the session's.
    props["preferTimestampNTZ"] = "true"
    column = partition_column or first_column(name)
    lo, hi = column_bounds(spark, url, table, column, props)
    if lo is None or hi is None or num_partitions <= 1:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        raw = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                              numPartitions=num_partitions, properties=props)
    return restored(raw, name)


def load_jdbc_tables(spark: SparkSession, url: str, table_names: dict[str, str] | None = None,
                     num_partitions: int = 64, properties: dict[str, str] | None = None) -> Tables:
    """All source tables from one database; ``table_names`` maps source names to database names."""
    names = table_names or {n: n for n in SOURCE_SCHEMAS}
    frames = {src: read_jdbc_table(spark, url, db, src, num_partitions, properties=properties)
              for src, db in names.items()}
    return Tables(spark, None, frames)


def land_tables(t: Tables, out_root: str) -> DataFrame:
    """Write every table as a typed extract under ``out_root``; returns the control totals of what was written.

    Compare them with the totals of the source to see that nothing was lost, rounded or
    shifted on the way.
    """
    source_extract(t, out_root)
    return control_totals(load_tables(t.spark, out_root))
