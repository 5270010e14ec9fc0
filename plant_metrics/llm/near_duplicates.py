"""Near-duplicate documents: minwise signatures, a Hamming join over them, exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.llm.components import connected_components, local_labels
from plant_metrics.llm.hashing import StretchHashes, mix
from plant_metrics.llm.storage import stored
from plant_metrics.llm.workers import tidied

# Values per signature, each kept to 16 bits.
SIGNATURE = 64
# Pairs are compared up to the distance beyond which at most this share of the pairs right at
# the threshold lies.
MISSED = 5e-6
# Documents per side in one comparison; larger groups are compared block by block.
BLOCK = 512
# Bytes of a text that count as one document there; a longer text counts as several.
TEXT = 8192
# The same for signatures, whose rows are small: the fewer blocks, the fewer links are found twice.
SIGNATURE_BLOCK = 4096
# Signatures that a task holds, and pairs of them that it compares, at a time.
COMPARED = 50_000
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_SALTS = np.random.default_rng(7).integers(0, 1 << 63, (2, SIGNATURE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when ``100 * common >= percent * union`` of their word shingles."""

    words: int = 5
    percent: int = 80

    @property
    def distance(self) -> int:
        """Signature positions in which a linked pair may differ."""
        miss, beyond, distance = 1 - self.percent / 100, 0.0, SIGNATURE
        while distance:  # the binomial tail, summed from its far end
            beyond += math.comb(SIGNATURE, distance) * miss ** distance * (1 - miss) ** (SIGNATURE - distance)
            if beyond > MISSED:
                break
            distance -= 1
        return min(SIGNATURE - 1, distance)

    @property
    def chunks(self) -> list[np.ndarray]:
        """Signature positions per chunk: so many chunks that one of them has at most one error."""
        return np.array_split(np.arange(SIGNATURE), self.distance // 2 + 1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text.

    Words are runs without white space, A-Z lower-cased. A text with fewer words
    has its whole sequence as its one shingle; one without words has none.
    """
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    space = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    word = StretchHashes(data).of(start, end)
    size = min(words, len(word))
    whole = np.zeros(len(word) - size + 1, np.uint64)
    for i in range(size):
        whole = mix(whole + word[i:len(word) - size + 1 + i])
    return np.unique(whole)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minimum of every salted hash, cut to 16 bits."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 2048):
        salted = (hashes[None, at:at + 2048] ^ _SALTS[0, :, None]) * _SALTS[1, :, None]
        np.minimum(low, salted.min(1), out=low)
    return (mix(low) >> np.uint64(48)).astype(np.uint16)


def _signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            found = shingles(text.as_py(), words)
            if len(found):
                whole = int(mix(found).sum(dtype=np.uint64)), int(mix(found ^ _SALTS[0, 0]).sum(dtype=np.uint64))
                rows.append((len(found), b"%016x%016x" % whole, signature(found).tobytes()))
            else:
                rows.append((0, None, None))
        n, digest, signed = zip(*rows) if rows else ((), (), ())
        n_bytes = pc.binary_length(batch.column(1)).cast(pa.int64())
        yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), n_bytes, pa.array(digest, pa.binary()),
                               pa.array(signed, pa.binary())], ["id", "n_shingles", "n_bytes", "digest", "signature"])


def chunk_keys(signatures: np.ndarray, chunks: list[np.ndarray]) -> np.ndarray:
    """Keys (documents x SIGNATURE): every chunk with each of its positions left out in turn.

    Two signatures within the distance have a chunk with at most one differing
    position, hence share the key that leaves that position out.
    """
    keys = np.empty(signatures.shape, np.uint64)
    for chunk in chunks:
        for left_out in chunk:
            key = np.full(len(signatures), left_out + 1, np.uint64)
            for position in chunk[chunk != left_out]:
                key = mix(key * np.uint64(65599) + signatures[:, position])
            keys[:, left_out] = key
    return keys


def _matrix(signatures: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, SIGNATURE)


def _keyed(batches: Iterator[pa.RecordBatch], chunks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = chunk_keys(_matrix(batch.column(1)), chunks).ravel().view(np.int64)
            ids = np.repeat(batch.column(0).to_numpy(), SIGNATURE)
            yield pa.record_batch([pa.array(keys), pa.array(ids)], ["key", "id"])


def in_blocks(members: DataFrame, key: str, size: int) -> DataFrame:
    """``members`` (with ``n``, the size of their group) dealt out for comparison: adds ``pair``.

    A group of up to ``size`` rows stays together. A larger one is cut into blocks and
    every two blocks meet once, so no task holds a whole large group and every two
    members still meet.
    """
    blocks = F.ceil(F.col("n") / size).cast("int")
    block = F.pmod(F.xxhash64("id", F.col(key)), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda other: (other != F.col("block")) | (blocks == 1))
    met = F.transform(others, lambda other: F.greatest(other, F.col("block")) * blocks + F.least(other, F.col("block")))
    return members.withColumn("block", block).withColumn("pair", F.explode(met)).drop("block", "n")


def text_blocks(members: DataFrame) -> DataFrame:
    """``members`` (id, component, n_bytes) dealt out by ``in_blocks`` so that the texts of two blocks fit in a task."""
    weight = F.sum(F.greatest(F.col("n_bytes") / TEXT, F.lit(1)))
    sized = members.groupBy("component").agg(F.least(weight, F.count("*") * BLOCK).alias("n"))  # no more blocks than texts
    return in_blocks(members.join(sized, "component"), "component", BLOCK).drop("n_bytes")


def _linked(table: pa.Table, distance: int) -> pa.RecordBatch:
    """Links (a, b) that join, within each key and pair of blocks, all signatures within ``distance``.

    Rows are sorted by key and pair.
    """
    key, pair, ids = (table.column(c).to_numpy() for c in ("key", "pair", "id"))
    signed = _matrix(table.column("signature"))
    label, ahead = np.arange(len(ids)), np.arange(len(ids))
    for step in range(1, len(ids)):  # every row against the next, the one after, ... while any shares its group
        ahead = ahead[ahead + step < len(ids)]
        ahead = ahead[(key[ahead] == key[ahead + step]) & (pair[ahead] == pair[ahead + step])]
        if not len(ahead):
            break
        apart = ahead[label[ahead] != label[ahead + step]]  # those joined already need no comparison
        near = np.concatenate([some[(signed[some] != signed[some + step]).sum(1) <= distance]
                               for some in np.array_split(apart, len(apart) // COMPARED + 1)])
        if len(near):
            label = local_labels(len(ids), label[near], label[near + step])[label]
    joined = np.flatnonzero(label != np.arange(len(ids)))
    first, second = ids[joined], ids[label[joined]]
    links = np.unique(np.stack([np.maximum(first, second), np.minimum(first, second)], 1), axis=0)
    return pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _close(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """The links of a whole partition, sorted by key and pair, from about ``COMPARED`` rows at a time.

    Only a group that may go on in the next batch is held back, so memory does not grow
    with the partition.
    """
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < COMPARED:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        key, pair = (table.column(c).to_numpy() for c in ("key", "pair"))
        done = int(np.argmax((key == key[-1]) & (pair == pair[-1])))  # where the last group begins
        if done:
            yield _linked(table.slice(0, done), distance)
        held, rows = table.slice(done).to_batches(), rows - done
    if rows:
        yield _linked(pa.Table.from_batches(held).combine_chunks(), distance)


def _confirmed(group: pd.DataFrame, like: Similarity) -> pd.DataFrame:
    """Links (a, b) that join all documents of the group whose full shingle sets are similar enough."""
    ids, sets = group["id"].to_numpy(), [shingles(t, like.words) for t in group["text"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(ids)), sizes)
    values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[code[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = min(columns, max(1024, 8_000_000 // len(ids)))
    for low in range(0, columns, width or 1):
        here = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(ids), width), np.float32)
        has[owner[here], column[here] - low] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    a, b = np.nonzero(np.triu(100 * common >= like.percent * (sizes[:, None] + sizes - common), 1))
    label = local_labels(len(ids), a, b)
    joined = np.flatnonzero(label != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[joined], "b": ids[label[joined]]})


def near_duplicates(docs: DataFrame, like: Similarity = Similarity(), key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key reachable over links of similar documents,
    the document's own included; ``kept`` marks the one document of each component
    that carries it. Keys are unique integers. Null, empty and all-blank texts have
    no shingles and link with nothing.

    1. Every document gets its shingle count, a digest of its shingle set and a
       signature of 64 16-bit minima. Documents with equal sets form one class,
       represented by its smallest key.
    2. Signatures are split into chunks, of which a pair within the distance must
       share one up to a single position. Representatives that share such a key are
       compared over their whole signatures.
    3. The groups these comparisons connect are compared on their full shingle
       sets, and only links that hold there count.
    """
    words = like.words
    signed = stored(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: tidied(_signed(batches, words)), "id long, n_shingles long, n_bytes long, digest binary, signature binary"), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.max("n_bytes").alias("n_bytes"), F.first("signature").alias("signature")), "shingle_sets")

    chunks, distance = like.chunks, like.distance
    keys = classes.select("id", "signature").mapInArrow(lambda batches: tidied(_keyed(batches, chunks)), "key long, id long")
    met = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(met, "key").join(classes.select("id", "signature"), "id")
    close = (in_blocks(members, "key", SIGNATURE_BLOCK).repartition("key", "pair").sortWithinPartitions("key", "pair")
             .mapInArrow(lambda batches: tidied(_close(batches, distance)), "a long, b long"))
    groups = connected_components(close)

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    compared = text_blocks(groups.withColumnRenamed("node", "id").join(classes.select("id", "n_bytes"), "id"))
    links = (texts.join(compared.hint("shuffle_hash"), "id").groupBy("component", "pair")
             .applyInPandas(lambda group: _confirmed(group, like), "a long, b long"))
    joined = connected_components(links).select(F.col("node").alias("class_id"), "component")

    class_of = classes.select("digest", F.col("id").alias("class_id"))
    return (signed.select("id", "n_shingles", "digest").join(class_of, "digest", "left")
            .withColumn("class_id", F.coalesce("class_id", "id")).join(joined, "class_id", "left")
            .withColumn("component_id", F.coalesce("component", "class_id"))
            .select(F.col("id").alias(key), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))
