"""A Merkle tree over a table: one digest for all rows, and a proof for each of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plant_metrics.llm.storage import stored

CHILDREN = 8  # nodes that one parent joins

# What the parent's digest takes in besides the node itself, to its left and to its right.
STEP = "struct<before:string,after:string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of a row's values.

    Each counts as its number of UTF-8 bytes, a colon and its text, a missing one as
    ``-``, so different rows never read the same.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank`` in their ``tree``, by ``place`` and ``digest``, and the tree's ``size``.

    Range partitions hold consecutive rows of any tree, however large; a rank is the
    rows of earlier partitions plus those before it in its own.
    """
    order = ["tree", "place", "digest"]
    numbered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("nth", F.monotonically_increasing_id()), "ranked")
    numbered = numbered.withColumn("part", F.shiftright("nth", 33))
    in_tree = Window.partitionBy("tree")
    # Stored, so that Spark knows their size: unless there are very many trees, they are broadcast and the rows stay in place.
    parts = stored(numbered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("nth").alias("first")).select(
        "tree", "part", F.sum("n").over(in_tree).alias("size"),
        (F.sum("n").over(in_tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")), "parts")
    return (numbered.join(parts, ["tree", "part"]).withColumn("rank", F.col("nth") + F.col("shift"))
            .drop("nth", "part", "shift", "place"))


def _parents(nodes: DataFrame, *more: str) -> DataFrame:
    """The next level: (tree, rank, size, digest, children), children in order with ``more`` columns.

    A tree's only node stands for itself.
    """
    by_rank = lambda a, b: F.when(a.rank < b.rank, -1).when(a.rank > b.rank, 1).otherwise(0)
    grouped = nodes.groupBy("tree", "size", F.expr(f"rank div {CHILDREN}").alias("above")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "digest", *more)), by_rank).alias("children"))
    digest = F.when(F.col("size") == 1, F.col("children")[0].digest).otherwise(F.sha2(F.array_join("children.digest", ""), 256))
    return grouped.select("tree", F.col("above").alias("rank"), F.ceil(F.col("size") / CHILDREN).alias("size"),
                          (F.col("size") > 1).alias("joined"), digest.alias("digest"), "children")


def _climb(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The last node of every tree, and the records (digest, children) of each level, lowest first."""
    records, most = [], nodes.agg(F.max("size")).first()[0] or 1
    while most > 1:
        level = stored(_parents(nodes), "nodes")
        records.append(level.where("joined").select("digest", F.col("children.digest").alias("children")))
        nodes, most = level.drop("joined", "children"), -(-most // CHILDREN)
    return nodes, records


def _step(siblings: Column, position: Column) -> Column:
    """The siblings' digests to the left and to the right of ``position`` (from 0)."""
    return F.named_struct(F.lit("before"), F.array_join(F.slice(siblings, F.lit(1), position), ""),
                          F.lit("after"), F.array_join(F.slice(siblings, position + 2, F.lit(CHILDREN)), ""))


def _descend(nodes: DataFrame, records: list[DataFrame]) -> DataFrame:
    """``nodes`` (digest, rank, path, ...) replaced by all that stand below them, level by level.

    Each record found by a node's digest leads on to its children: the child's place is
    the next digit of its rank, and the children not taken join the path. A node
    without a record is at its tree's lowest level and stays.
    """
    if not records:
        return nodes
    known = reduce(DataFrame.union, records).dropDuplicates(["digest"])
    others = [c for c in nodes.columns if c not in ("digest", "rank", "path")]
    for _ in records:
        below = nodes.join(known, "digest", "left").select(
            *others, "rank", "path", "children", F.posexplode(F.coalesce("children", F.array("digest"))).alias("digit", "digest"))
        step = F.array(_step(F.col("children"), F.col("digit")))
        nodes = below.select(
            *others, "digest", F.when(F.col("children").isNull(), F.col("rank")).otherwise(F.col("rank") * CHILDREN + F.col("digit")).alias("rank"),
            F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", step)).alias("path"))
    return nodes


def with_proofs(rows: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of the table) and ``proof``.

    Rows of a group are leaves in the order of ``order``, equal ones by their digest. As
    long as there are several nodes, every ``CHILDREN`` consecutive ones are joined into
    one whose digest covers theirs. The groups' last nodes, in the order of their
    names with the null group first, are joined in the same way. ``proof`` holds, from
    the leaf up to the root, the digests that :func:`folded` needs besides the leaf.

    Records of all nodes are stored by digest. Proofs come from one descent from the
    root: every leaf asks for its own, and those below a node travel together. All
    columns of ``rows`` pass through shuffles, so select what is needed. Input columns
    named like the added ones are replaced. An empty table gives an empty result.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"),
                                F.struct(*kept).alias("row")), "leaves")
    runs = stored(_parents(_ranked(leaves), "row"), "runs")
    subroots, records = _climb(runs.select("tree", "rank", "size", "digest"))
    groups = stored(_ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest",
                                            F.col("tree").alias("name"))), "groups")
    top, upper = _climb(groups.select("tree", "rank", "size", "digest"))

    start = top.select(F.col("digest").alias("root"), "digest", F.lit(0).cast("long").alias("rank"),
                       F.array().cast(f"array<{STEP}>").alias("path"))
    of_groups = _descend(start, upper).join(groups.select("rank", F.col("name").alias("tree")), "rank").select(
        "tree", "root", F.col("digest").alias("subroot"), "digest", F.lit(0).cast("long").alias("rank"), "path")
    # Paths grow with the tree, so they meet the runs only once for every parent of runs.
    parents = _descend(of_groups, records[1:])
    siblings = records[0].dropDuplicates(["digest"]) if records else parents.select("digest", F.array("digest").alias("children")).limit(0)
    parents = parents.join(siblings, "digest", "left").select(
        "tree", F.col("rank").alias("above"), "subroot", "root", "path", F.col("children").alias("siblings"))
    step = lambda joined, nodes, place: F.when(joined, F.array(_step(nodes, place))).otherwise(F.array().cast(f"array<{STEP}>"))
    of_run = step(F.col("siblings").isNotNull(), F.col("siblings"), (F.col("rank") % CHILDREN).cast("int"))
    of_leaf = step(F.col("joined"), F.col("children.digest"), F.col("nth"))
    return (runs.withColumn("above", F.expr(f"rank div {CHILDREN}")).join(parents, ["tree", "above"])
            .select("subroot", "root", F.concat("path", of_run).alias("path"), "joined", "children", F.posexplode("children").alias("nth", "leaf"))
            .select("leaf.row.*", "subroot", "root", F.reverse(F.concat("path", of_leaf)).alias("proof")))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's siblings up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)
