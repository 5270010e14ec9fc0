"""Continuous ingestion of source rows arriving as Parquet files.

The file source reads new files with the declared schema (nothing inferred)
and the Parquet file sink appends them to a raw table.  The sink's commit log
and the checkpoint make it exactly-once: a stopped job restarted from its
checkpoint neither loses nor loads twice any file, and every row, repeats
and late arrivals included, lands as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plant_metrics.schemas import SOURCE_SCHEMAS


def source_stream(spark: SparkSession, landing: str, table: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one table's rows from files landing in ``landing``.

    ``file_glob`` restricts the files read (e.g. ``stock_movement*.parquet``
    when several tables land in one folder).
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def ingest(stream: DataFrame, raw_path: str, checkpoint: str, available_now: bool = True):
    """Append a stream to the raw table at ``raw_path``; returns the running query.

    With ``available_now`` the query processes what has landed and stops,
    which is how a scheduled job runs it; otherwise it keeps running.
    """
    writer = (stream.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(raw_path)


def read_raw(spark: SparkSession, raw_path: str, table: str) -> DataFrame:
    """The ingested raw table, with the declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(raw_path)
