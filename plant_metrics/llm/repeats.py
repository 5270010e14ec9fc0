"""Passages that repeat across or within documents, found by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plant_metrics.llm.hashing import StretchHashes
from plant_metrics.llm.storage import stored
from plant_metrics.llm.workers import tidied

# Bytes a passage must have to count as repeated.
LENGTH = 100
# Suffix starts are handled in runs that share an anchor, the least hash among all stretches
# of so many bytes in their window; the longer the stretch, the fewer starts share a run by
# chance. A stretch as long as the window makes every start a run of its own.
ANCHORS = (32, 80, LENGTH)
_BLOCK = 1 << 20  # bytes of one document looked at together
_PLACE = np.uint64((1 << 21) - 1)  # low bits that hold a place in such a block

LATER, OPEN, FIRST_ROW, LAST_ROW = 0, 1, 2, 3


def anchored_runs(stretches: list[bytes], anchor: int, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of passage starts with one anchor: (anchor hash, hash of the run's bytes, stretch, first start, number).

    The anchor of a start is the least hash among the ``anchor``-byte stretches
    of its passage, the leftmost one of equals. It depends on the passage alone, so
    equal passages have equal anchors in every document. All stretches are handled
    as one buffer; starts whose passage would cross into the next are left out.
    """
    sizes = np.array([len(s) for s in stretches])
    number = np.maximum(sizes - length + 1, 0)
    starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(number) + number, number) + np.arange(number.sum())
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    data = np.frombuffer(b"".join(stretches), np.uint8)
    hashes = StretchHashes(data)
    each = hashes.all_of_length(anchor)
    least = (each & ~_PLACE) | np.arange(len(each), dtype=np.uint64)
    width, covered = length - anchor + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    least, owner = least[starts], np.repeat(np.arange(len(sizes)), number)
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])]))
    number = np.diff(np.append(first, len(least)))
    place, owner = starts[first], owner[first]
    # Runs must agree in two independent hashes, also where the anchor is the whole passage.
    whole = StretchHashes(data, seed=2).of(place, place + number - 1 + length) ^ number.astype(np.uint64)
    return each[(least[first] & _PLACE).astype(np.int64)], whole, owner, place - (np.cumsum(sizes) - sizes)[owner], number


def _suffixes(batches: Iterator[pa.RecordBatch], anchor: int, length: int) -> Iterator[pa.RecordBatch]:
    """Suffix runs of regions (id, region, data): leading tokens, place and number of starts."""
    def runs(parts: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        token, whole, owner, first, number = anchored_runs([p[3] for p in parts], anchor, length)
        ids, region, low = (np.array([p[i] for p in parts], np.int64)[owner] for i in range(3))
        return pa.record_batch([pa.array(c) for c in (token.view(np.int64), whole.view(np.int64), ids, region + low + first,
                                                      number, region)], ["token", "whole", "id", "start", "n", "region"])

    for batch in batches:
        parts, size = [], 0
        for i, region, data in zip(*(c.to_pylist() for c in batch.columns)):
            for low in range(0, len(data or b"") - length + 1, _BLOCK):
                part = data[low:low + _BLOCK + length - 1]
                if parts and size + len(part) > _BLOCK:
                    yield runs(parts)
                    parts, size = [], 0
                parts.append((i, region, low, part))
                size += len(part)
        if parts:
            yield runs(parts)


def multikey_order(keys: list[np.ndarray], small: int = 4096) -> np.ndarray:
    """Order that sorts rows by ``keys``, the leading one first: three-way quicksort.

    Rows are split into those below, equal to and above a pivot of the current key;
    only equal ones go on to the next key. Small parts are sorted outright.
    """
    done, open_ = [], [(np.arange(len(keys[0])), 0)]
    while open_:
        rows, depth = open_.pop()
        if depth == len(keys) or len(rows) < 2:
            done.append(rows)
        elif len(rows) <= small:
            done.append(rows[np.lexsort([k[rows] for k in reversed(keys[depth:])])])
        else:
            value = keys[depth][rows]
            some = np.sort(value[:: 1 + len(value) // 256])
            pivot = some[len(some) // 2]
            open_ += [(rows[value > pivot], depth), (rows[value == pivot], depth + 1), (rows[value < pivot], depth)]
    return np.concatenate(done) if done else np.empty(0, np.int64)


def _compared(batches: Iterator[pa.RecordBatch], last_pass: bool) -> Iterator[pa.RecordBatch]:
    """Verdicts on one bucket of suffix runs: LATER repeats and OPEN ones; rows at the bucket's ends.

    In sorted order a run equal to the one before it is a later repeat. A run that
    shares only its anchor with a different one is open: parts of it may repeat.
    What the neighbouring buckets hold is unknown, so runs with the anchors at the
    bucket's ends count as open; in the last pass, where runs are single passages,
    the end rows are returned for comparison with those buckets.
    """
    from pyspark import TaskContext

    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    keys = [table.column(c).to_numpy() for c in ("token", "whole", "id", "start")]
    order = multikey_order(keys)
    token, whole, ids, start = (k[order] for k in keys)
    n, region = (table.column(c).to_numpy()[order] for c in ("n", "region"))
    same_token = np.concatenate([[False], token[1:] == token[:-1]])
    later = same_token & np.concatenate([[False], whole[1:] == whole[:-1]])
    verdict = np.where(later, LATER, -1)
    bucket = TaskContext.get().partitionId()
    if not last_pass:
        group = np.cumsum(~same_token) - 1
        mixed = np.bincount(group, ~later) > 1
        mixed[[0, -1]] = True
        verdict[~later & mixed[group]] = OPEN
    rows = np.flatnonzero(verdict >= 0)
    if last_pass:
        rows = np.concatenate([rows, [0, len(ids) - 1]])
        verdict = np.concatenate([verdict[rows[:-2]], [FIRST_ROW, LAST_ROW]])
    else:
        verdict = verdict[rows]
    yield pa.record_batch([pa.array(ids[rows]), pa.array(start[rows]), pa.array(n[rows]), pa.array(region[rows]), pa.array(verdict.astype(np.int32)),
                           pa.array(np.full(len(rows), bucket, np.int32)), pa.array(token[rows]), pa.array(whole[rows])],
                          ["id", "start", "n", "region", "verdict", "bucket", "token", "whole"])


def _across(ends: DataFrame) -> DataFrame:
    """First rows of buckets that repeat the last row of the bucket before; two rows per bucket."""
    before = Window.partitionBy(F.lit(0)).orderBy("bucket", "verdict")
    return (ends.withColumn("last", F.lag(F.struct("token", "whole")).over(before))
            .where((F.col("verdict") == FIRST_ROW) & (F.col("last") == F.struct("token", "whole")))
            .select("id", "start", "n"))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, start, n): starts of ``length``-byte passages that also start earlier, in runs of ``n``.

    Earlier means in a document with a smaller key, or before in the same document.
    Passages are compared as UTF-8 bytes and never cross documents.

    Suffixes are represented by leading tokens (the hash of an anchor inside the
    passage, then the hash of the whole run), range-partitioned by sampled splitters
    and sorted within each bucket, where repeats are neighbours. Keys and places
    are part of the order, so one very common passage spreads over many buckets.
    Runs that repeat only in part are cut finer and sorted again.
    """
    anchors = sorted({min(a, length) for a in ANCHORS} | {length})
    regions = docs.select(F.col(key).cast("long").alias("id"), F.lit(0).cast("long").alias("region"),
                          F.col(text).cast("binary").alias("data"))
    found = []
    for anchor in anchors:
        last_pass = anchor == length
        runs = regions.mapInArrow(lambda batches, a=anchor: tidied(_suffixes(batches, a, length)),
                                  "token long, whole long, id long, start long, n long, region long")
        compared = stored(runs.repartitionByRange("token", "whole", "id", "start").mapInArrow(
            lambda batches, last=last_pass: tidied(_compared(batches, last)),
            "id long, start long, n long, region long, verdict int, bucket int, token long, whole long"), "suffixes")
        found.append(compared.where(F.col("verdict") == LATER).select("id", "start", "n"))
        if last_pass:
            found.append(_across(compared.where(F.col("verdict") >= FIRST_ROW)))
        else:
            undecided = compared.where(F.col("verdict") == OPEN).select("id", "region", "start", "n")
            cut = F.expr(f"substring(data, cast(start - region + 1 as int), cast(n + {length - 1} as int))")
            regions = stored(regions.join(undecided.hint("shuffle_hash"), ["id", "region"])
                             .select("id", F.col("start").alias("region"), cut.alias("data")), "regions")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _without(batches: Iterator[pa.RecordBatch], length: int, as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for data, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
            data = data or b""
            if not spans.is_valid:
                rows.append((data, len(data), 0, 0))
                continue
            flat = spans.values
            start, n = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate((start + n + length - 1)[order])
            fresh = np.concatenate([[True], start[1:] > end[:-1]])
            low, high = start[fresh], end[np.append(fresh[1:], True)]
            edges = [0, *np.stack([low, high], 1).ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(data), len(data) - len(kept), len(low)))
        kept, size, gone, spans = zip(*rows) if rows else ((), (), (), ())
        # A passage may end inside a character; what is left of it goes from the text.
        left = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
        yield pa.record_batch([batch.column(0), left,
                               *(pa.array(c, pa.int64()) for c in (size, gone, spans))],
                              ["id", "kept_text" if as_text else "kept_bytes", "n_bytes", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                    as_text: bool = False) -> DataFrame:
    """Per document: ``key``, ``kept_bytes`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removes every byte covered by a passage of ``length`` bytes that also starts
    earlier; passages are judged on the input. Keys are unique integers. Null texts
    count as empty, and texts shorter than ``length`` stay whole. With ``as_text``,
    ``kept_text`` (string) takes the place of ``kept_bytes``; characters that a removal
    cuts through are left out of it.
    """
    passages = repeated_passages(docs, key, text, length)
    spans = passages.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("data"))
    return (source.join(spans.hint("shuffle_hash"), "id", "left").select("id", "data", "spans")
            .mapInArrow(lambda batches: tidied(_without(batches, length, as_text)),
                        f"id long, {'kept_text string' if as_text else 'kept_bytes binary'}, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("id", key))
