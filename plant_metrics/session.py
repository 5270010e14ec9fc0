"""Spark session settings the reports are written for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting) and a fixed session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Histories hold one partition per period; list them on the driver rather
    # than with a Spark job per read until there are thousands.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(master: str | None = None, app_name: str = "plant_metrics",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, history tables written by jobs without an explicit
    location, and lineage cuts go under it; it must be on storage every
    executor reaches.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own disk is
        # shared by every task, so a fresh folder there serves, and is set on the
        # session so later lookups agree.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plant_metrics-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at storage every executor reaches")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "plant_metrics", purpose, uuid.uuid4().hex)
