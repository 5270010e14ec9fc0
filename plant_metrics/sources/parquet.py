"""Parquet extracts of the source tables, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plant_metrics.schemas import SOURCE_SCHEMAS


def table_path(root: str, table: str) -> str:
    """Location of one table's extract under ``root``."""
    return os.path.join(root, f"{table}.parquet")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one source table with its declared schema (no inference)."""
    schema = SOURCE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(table_path(root, table))


class Tables:
    """Lazily loaded source tables under one folder.

    Each table is read on first use, so a plan only scans what it joins, and
    column pruning and filter pushdown still reach the Parquet scan because
    the frames are plain ``spark.read`` relations.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if table not in SOURCE_SCHEMAS:
                raise KeyError(f"unknown source table {table!r}")
            if self.root is None:
                raise KeyError(f"table {table!r} was not supplied")
            self._frames[table] = read_table(self.spark, self.root, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self[table]
        except KeyError as exc:
            raise AttributeError(str(exc)) from exc

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, e.g. a streamed or filtered one."""
        merged = {name: self[name] for name in self._frames}
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """All source tables of one folder of extracts."""
    return Tables(spark, root)
