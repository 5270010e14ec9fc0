"""Intermediate results written to shared storage, so that later steps start from files."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from plant_metrics.session import fresh_folder

# Folders that ``stored`` has written since the current ``stored_alone`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and read back.

    Everything after it depends on the files alone: a lost executor costs a
    re-read, not the whole lineage.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """What ``build`` returns, stored; the tables that ``build`` stored on the way are removed.

    They go only once the result is complete. After an error they stay.
    """
    outer, written = _written.get(), []
    token = _written.set(written)
    try:
        result = stored(build(), purpose)
    finally:
        _written.reset(token)
    context = result.sparkSession.sparkContext
    for folder in written[:-1]:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    if outer is not None:
        outer.append(written[-1])
    return result
