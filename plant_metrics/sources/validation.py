"""Validate raw source rows against the declared schemas and quarantine the unusable ones.

A row is quarantined when its identifying (first) column is null, when a
declared column is missing, or when a value does not fit its declared type.
Every other row is valid, including rows with other nulls, repeats, orphan
references or unusual codes: those are the reports' business, not the
loader's.  Valid rows go on with the declared types; quarantined rows keep
their raw values as JSON, with the table name and the reason.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_metrics.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from plant_metrics.sources.casting import misfit
from plant_metrics.sources.parquet import table_path

QUARANTINE_SCHEMA = "table_name string, reason string, record string"


def _reason(raw: DataFrame, table: str) -> Column:
    """The first rule a row breaks, or null when it is valid."""
    schema = SOURCE_SCHEMAS[table]
    present = set(raw.columns)
    first = schema.fields[0].name
    checks: list[tuple[Column, str]] = []
    if first not in present:
        checks.append((F.lit(True), f"missing column {first}"))
    else:
        checks.append((F.col(first).isNull(), f"null {first}"))
    for field in schema.fields:
        if field.name not in present:
            checks.append((F.lit(True), f"missing column {field.name}"))
            continue
        checks.append((misfit(F.col(field.name), field.dataType),
                       f"bad {field.dataType.simpleString()} in {field.name}"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def classify(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows with a ``_reason`` column (null for valid rows)."""
    return raw.withColumn("_reason", _reason(raw, table))


def typed_valid(classified: DataFrame, table: str) -> DataFrame:
    """Valid rows cast to the declared schema."""
    schema = SOURCE_SCHEMAS[table]
    return (classified.where(F.col("_reason").isNull())
            .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))


def quarantined(classified: DataFrame, table: str) -> DataFrame:
    """Rejected rows: table name, reason and the raw row as JSON."""
    raw_cols = [c for c in classified.columns if c != "_reason"]
    return (classified.where(F.col("_reason").isNotNull())
            .select(F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
                    F.to_json(F.struct(*raw_cols)).alias("record")))


def _counts(name: str, raw: DataFrame, valid: DataFrame, bad: DataFrame) -> DataFrame:
    """One summary row from three counts, each taken from its own table."""
    none = F.lit(None).cast("bigint")
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(
                 *[(F.col("n") if i == k else none).alias(c) for k, c in enumerate(COUNT_COLUMNS)])
             for i, df in enumerate((raw, valid, bad))]
    merged = reduce(DataFrame.unionByName, parts).agg(
        *[F.max(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    return merged.select(F.lit(name).alias("table_name"), *COUNT_COLUMNS)


COUNT_COLUMNS = ("rows_read", "rows_valid", "rows_quarantined")


@dataclass
class ValidationRun:
    """Where a validation run put its outputs."""
    valid_root: str
    quarantine_path: str


def validate_sources(spark: SparkSession, raw_root: str, out_root: str,
                     tables=SOURCE_TABLES) -> tuple[DataFrame, ValidationRun]:
    """Validate every raw table under ``raw_root`` and write valid extracts and a quarantine table.

    Returns ``(table_name, rows_read, rows_valid, rows_quarantined)`` counted
    from what was written, and the output locations.
    """
    run = ValidationRun(os.path.join(out_root, "valid"), os.path.join(out_root, "quarantine"))
    summaries = []
    for name in tables:
        raw = spark.read.parquet(table_path(raw_root, name))
        classified = classify(raw, name)
        valid_path = table_path(run.valid_root, name)
        typed_valid(classified, name).write.mode("overwrite").parquet(valid_path)
        (quarantined(classified, name).write.mode("overwrite")
         .parquet(os.path.join(run.quarantine_path, f"table_name={name}")))
        valid = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(valid_path)
        bad = (spark.read.schema("reason string, record string")
               .parquet(os.path.join(run.quarantine_path, f"table_name={name}")))
        summaries.append(_counts(name, raw, valid, bad))
    return reduce(DataFrame.unionByName, summaries), run
