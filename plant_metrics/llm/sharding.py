"""Shards that all carry the corpus's own mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slices of the hash range within a stratum, and of the final order. Rows of one
# source are spread over all of them, so no source, however large, is one group.
SLICES = 4096


def interleaved_shards(rows: DataFrame, n_shards: int, key: str = "doc_id",
                       strata: str = "source", seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 .. n_shards-1) and ``slot`` (gapless from 0 in each shard).

    Every stratum is shuffled by a seeded hash of ``key`` and its rows get the
    fractional ranks (rank + start) / size, where the start in [0, 1) is drawn per
    stratum. Sorting all rows by that fraction interleaves the strata in
    proportion; equal cuts of the order give shards whose row counts differ by at
    most one and whose mixtures match.

    A null stratum is a stratum of its own. Rows with a null or repeated key keep
    places of their own. Input columns named ``shard`` or ``slot`` are replaced. An
    empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    named = F.coalesce(F.concat(F.lit("="), F.col(strata).cast("string")), F.lit(""))
    base = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        named.alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
        F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in kept]).alias("tie"),
    ).withColumn("part", F.shiftrightunsigned("draw", 52).cast("int"))

    # Ranks within a stratum: rows before the slice, plus the rank inside the slice.
    in_order = Window.partitionBy("stratum").orderBy("part")
    parts = (base.groupBy("stratum", "part").agg(F.count("*").alias("n"))
             .select("stratum", "part",
                     (F.sum("n").over(in_order) - F.col("n")).alias("before"),
                     F.sum("n").over(Window.partitionBy("stratum")).alias("size")))
    in_part = Window.partitionBy("stratum", "part").orderBy("draw", "tie")
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("stratum")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    placed = (base.withColumn("rank", F.row_number().over(in_part))
              .join(parts, ["stratum", "part"])
              .withColumn("rank", F.col("rank") - 1 + F.col("before"))
              .withColumn("place", (F.col("rank") + start) / F.col("size"))
              .withColumn("slice", F.least(F.floor(F.col("place") * SLICES), F.lit(SLICES - 1)).cast("int")))

    # Positions in the whole order, the same way; the table of slices has at most SLICES rows.
    whole = Window.partitionBy(F.lit(0))
    slices = (placed.groupBy("slice").agg(F.count("*").alias("n"))
              .select("slice",
                      (F.sum("n").over(whole.orderBy("slice")) - F.col("n")).alias("ahead"),
                      F.sum("n").over(whole).alias("total")))
    in_slice = Window.partitionBy("slice").orderBy("place", "stratum", "rank")
    return (placed.withColumn("nth", F.row_number().over(in_slice))
            .join(F.broadcast(slices), "slice")
            .withColumn("position", F.col("nth") - 1 + F.col("ahead"))
            .withColumn("shard", F.expr(f"position * {n_shards} div total"))
            .withColumn("slot", F.col("position") - F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}"))
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))
