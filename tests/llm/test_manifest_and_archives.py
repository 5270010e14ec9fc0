"""Manifest proofs, web archives and fill-in-middle against plain re-computations on small rows."""

import gzip
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plant_metrics.llm.fill_in_middle import cut_points, fill_in_middle, restored
from plant_metrics.llm.manifest import _ranked, folded, proof_digest, row_digest, with_proofs
from plant_metrics.llm.web_archive import archive_pages, inflated, member, read_archives, records

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# --------------------------------------------------------------------------
# Fill in middle
# --------------------------------------------------------------------------

def odd_texts(n):
    draw = random.Random(4)
    return ["", None, " ", "\n\t ", "a", " a", "a ", "é ü", "x" * 9000, " " * 70 + "b"] + [
        "".join(draw.choice("ab \t\n\x0b\x0c\r\x08\x0e\x1f!é漢𝄞\x85　") for _ in range(draw.randint(0, 60))) for _ in range(n)]


def test_units_end_where_the_pattern_says():
    texts = odd_texts(500)
    draw = np.random.default_rng(1)
    first, second = draw.integers(0, 1 << 32, (2, len(texts)))
    n, start, end = cut_points(pa.array(["not part of it", *texts])[1:], first, second)
    for i, text in enumerate(texts):
        ends = [0] + [len((text or "")[:m.end()].encode()) for m in UNIT.finditer(text or "")]
        cuts = sorted(ends[int(d[i]) % len(ends)] for d in (first, second))
        assert (n[i], start[i], end[i]) == (len(ends) - 1, *cuts), repr(text)


def test_every_form_leads_back_to_the_text(spark):
    texts = odd_texts(200) + ["a <M> b", "<<S a", "a < b > c", "P> <P"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no key", "clash")],
                                 "doc_id long, text string, form string").withColumns({"whole": F.lit(1), "cut": F.lit(2), "row": F.lit(3)})
    rows = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 1
    assert all(r["back"] == (r["text"] or "") for r in rows)
    forms = Counter(r["form"] for r in rows)
    assert forms["spm"] > forms["psm"] > 5 and forms["plain"] > 50
    by_text = {r["text"]: r for r in rows}
    assert by_text["a <M> b"]["form"] == by_text[""]["form"] == by_text[None]["form"] == "plain"
    for r in rows:
        if r["form"] != "plain":
            marks = re.split("<P>|<S>|<M>", r["output"])
            prefix, middle = (marks[1] if r["form"] == "psm" else marks[2]), marks[3]
            assert (r["prefix_chars"], r["middle_chars"]) == (len(prefix), len(middle))
    assert fill_in_middle(docs.limit(0)).collect() == []


# --------------------------------------------------------------------------
# Manifest
# --------------------------------------------------------------------------

def level(nodes):
    return [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]


def top(nodes):
    while len(nodes) > 1:
        nodes = level(nodes)
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 8}, {None: 1, "": 8, "b": 9, "é": 65, "z": 600}])
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(i if i else None, lang, f"{lang}{i}") for lang, n in sizes.items() for i in range(n)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, lang string, text string, root string")
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    found = (with_proofs(leaves).withColumn("again", folded(F.col("leaf"), F.col("proof")))
             .withColumn("other", folded(F.sha2(F.lit("x"), 256), F.col("proof")))
             .withColumn("digest", proof_digest(F.col("proof"))).collect())

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    subroots = []
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        mine = sorted((r for r in rows if r[1] == lang), key=lambda r: r[0] or -1)
        subroots.append(top([sha(value(r[0]), value(r[2])) for r in mine]))
        assert {r["subroot"] for r in found if r["lang"] == lang} == {subroots[-1]}
    assert sorted(r["text"] for r in found) == sorted(r[2] for r in rows)
    assert {r["root"] for r in found} == {r["again"] for r in found} == {top(subroots)}
    assert len(rows) == 1 or all(r["other"] != r["root"] for r in found)
    one = next(r for r in found if r["text"] == f"{list(sizes)[0]}0")
    assert one["digest"] == sha(*(s["before"] + s["after"] for s in one["proof"]))


@pytest.mark.parametrize("n", [20, 200])
def test_manifest_of_repeated_rows_and_of_none(spark, n):
    docs = spark.createDataFrame([(1, "a")] * n, "doc_id long, lang string").withColumn("leaf", row_digest(F.col("doc_id")))
    found = with_proofs(docs).withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == n and {r["again"] for r in found} == {r["root"] for r in found} == {top([sha("1:1")] * n)}
    assert with_proofs(docs.limit(0)).collect() == []


def test_ranks_are_found_without_shuffling_sorted_rows_again(spark):
    rows = spark.range(5000).select(F.lit("=a").alias("tree"), F.col("id").alias("place"), row_digest(F.col("id")).alias("digest"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "20k")  # far less than the rows take, as with a large table
    try:
        ranked = _ranked(rows)
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        found = {r["digest"]: (r["rank"], r["size"]) for r in ranked.collect()}
    finally:
        spark.conf.set(limit, usual)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert found == {sha(f"{len(str(i))}:{i}"): (i, 5000) for i in range(5000)}


def test_paths_are_not_copied_for_every_run(spark):
    leaves = spark.range(130).select(F.col("id").alias("doc_id"), F.lit("a").alias("lang"), row_digest(F.col("id")).alias("leaf"))
    plan = with_proofs(leaves)._jdf.queryExecution().optimizedPlan().toString()
    # 17 runs stand below 3 nodes and those below one: rows multiply from the root to the 3 nodes, then from runs to leaves.
    assert plan.count("Generate posexplode") == 2


# --------------------------------------------------------------------------
# Web archives
# --------------------------------------------------------------------------

def test_archives_hold_every_page(spark, scratch):
    # Pages and addresses are made up for this test.
    shared, large = "é" * 500, "<p>page</p>\r\n\r\nWARC/1.1\r\n" * 100
    pages = ([(i, f"https://a.example/{i}", shared) for i in range(40)] + [(i, "https://b.example/x y\r\nz", large) for i in (50, 51)]
             + [(60, None, "short"), (61, "https://c.example/", "short"), (62, "https://c.example/", None), (63, "", ""),
                (70, "https://d.example/", large + "!"), (None, "https://e.example/", large)])
    source = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, archive string")
    archive_pages(source.repartition(3), scratch + "/out")
    found = {r["page"]: r for r in read_archives(spark, scratch + "/out/archives").collect()}
    assert len(found) == len(pages)
    for page, url, html in pages:
        payload = (html or "").encode()
        row = found[None if page is None else str(page)]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        holder = {shared: 39, large: 51}.get(html)
        if holder in (None, page):
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", str(holder), None)
    assert found["50"]["url"] == "https://b.example/x%20y%20%20z"

    # Each record can be read alone, by its place in the index.
    files = {r["path"].split("archive=")[1].split("/")[0]: bytes(r["content"]) for r in
             spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(scratch + "/out/archives").collect()}
    index = spark.read.parquet(scratch + "/out/index").collect()
    assert len(index) == len(pages)
    for r in index:
        alone = gzip.decompress(files[r["archive"]][r["offset"]:r["offset"] + r["length"]])
        (record,) = records(inflated(gzip.compress(alone)))
        assert (record.page(), record.fields["warc-type"]) == (r["page"], r["record_type"])


def test_archives_of_no_pages(spark, scratch):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/out")
    assert read_archives(spark, scratch + "/out/archives").collect() == []


def test_members_end_with_a_zero_byte():
    for data in (b"", b"abc", bytes(1 << 24), bytes((1 << 24) + 5)):
        packed = member(data, 1)
        assert packed[-1] == 0 and gzip.decompress(packed) == data


def test_cut_archives_are_an_error():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 10\r\n\r\nabc"
    with pytest.raises(ValueError, match="within a record"):
        list(records(inflated(gzip.compress(record))))
