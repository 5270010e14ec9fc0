"""Token sequences of a fixed size, filled by a best-fit plan over piece lengths."""

from __future__ import annotations

import bisect
import functools
import json
import os
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plant_metrics.llm.storage import stored
from plant_metrics.llm.workers import tidied

# How byte-level tokenizers cut a text into words before they merge.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Slots(NamedTuple):
    """Pieces ``first_rank ..`` of one length, ``per_sequence`` to a sequence, from ``offset`` on."""

    length: int
    first_rank: int
    end_rank: int
    sequence: int
    per_sequence: int
    offset: int


def best_fit_plan(counts: dict[int, int], size: int) -> list[Slots]:
    """Slots for all pieces, given how many there are of each length (1 .. size).

    Longest first, every piece goes where the least room is left that still holds
    it. Sequences with equal room are filled together, so the work and the plan
    depend on the number of lengths and not on the number of pieces.
    """
    room: list[tuple[int, int, int]] = []  # (room left, first sequence, sequences), sorted
    plan, next_sequence = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(room, (length,))
            if at < len(room):
                free, sequence, n = room.pop(at)
            else:
                free, sequence, n = size, next_sequence, -(-left // (size // length))
                next_sequence += n
            per = min(free // length, left)
            used = min(n, left // per)
            plan.append(Slots(length, rank, rank + used * per, sequence, per, size - free))
            rank, left = rank + used * per, left - used * per
            if used < n:
                bisect.insort(room, (free, sequence + used, n - used))
            if free > per * length:
                bisect.insort(room, (free - per * length, sequence, used))
    return plan


def ranked_encoding(definition: str) -> tiktoken.Encoding | None:
    """The vocabulary of a tokenizer file as ranks, if it is byte-level and its ids follow the order of its merges.

    Encoding by ranks gives the same ids several times faster.
    """
    settings = json.loads(definition)
    model, cut = settings["model"], settings["pre_tokenizer"] or {}
    vocabulary = model.get("vocab", {})
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
    ids = [vocabulary[m] for m in merged if m in vocabulary]
    special = {t["content"]: t["id"] for t in settings["added_tokens"] if not (t["lstrip"] or t["rstrip"] or t["normalized"] or t["single_word"])}
    by_rank = (model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut["add_prefix_space"]
               and not settings["normalizer"] and not model.get("dropout") and not model.get("ignore_merges")
               and ids == sorted(set(ids)) and len(ids) == len(merged) == len(vocabulary.keys() - special.keys()) - 256
               and len(special) == len(settings["added_tokens"]))
    if not by_rank:
        return None
    # Byte-level vocabularies write a printable byte as itself and the others as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("ranked", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)


def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Gives the token ids of a text, as the tokenizer file ``definition`` has them."""
    ranked = ranked_encoding(definition)
    whole = functools.cache(lambda: Tokenizer.from_str(definition))  # takes more memory, so only once it is needed

    def encode(text: str) -> np.ndarray:
        if ranked:
            try:
                return ranked.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # it cannot cut up very long runs of white space
                pass
        return np.array(whole().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _tokenized(batches: Iterator[pa.RecordBatch], definition: str, size: int, end_id: int,
               with_tokens: bool) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encode = encoder(definition)
    end, task, seen = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            part, rows = batch.slice(low, 256), []
            for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                text = text.as_py()
                tokens = (encode(text).astype("<u4").tobytes() if text else b"") + end
                total = len(tokens) // 4
                start = 0
                for piece in range(-(-total // size)):
                    length = size if piece else (total - 1) % size + 1
                    own = tokens[4 * start:4 * (start + length)]
                    rows.append((key, piece, start, length, zlib.crc32(own), own if with_tokens else None, task, seen[length]))
                    seen[length] += 1
                    start += length
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                  ["id", "piece", "start", "length", "ids_crc32", "tokens", "task", "nth"])


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2, key: str = "doc_id",
                   text: str = "text", with_tokens: bool = True) -> DataFrame:
    """All documents as pieces placed in sequences of at most ``size`` tokens.

    Per piece: ``key``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (its place there,
    gapless from 0) and, unless left out, ``tokens`` (ids as little-endian unsigned
    32-bit integers). A document's tokens end with ``end_id``, so null and empty
    texts have one token. Only documents over ``size`` tokens are cut; their first
    piece takes what full pieces leave.

    Lengths are counted first and the plan is made over the counts; pieces then take
    the slots of their rank among the pieces of their length.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    pieces = (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
              .mapInArrow(lambda batches: tidied(_tokenized(batches, definition, size, end_id, with_tokens)),
                          "id long, piece int, start long, length long, ids_crc32 long, tokens binary, task int, nth long"))
    pieces = stored(pieces if with_tokens else pieces.drop("tokens"), "pieces")

    # A piece's rank among its length: those of earlier tasks, then its turn in its own.
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = (pieces.join(by_task.select("length", "task", earlier.alias("before")), ["length", "task"])
              .withColumn("rank", F.col("before") + F.col("nth")))

    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # size rows at most
    plan = docs.sparkSession.createDataFrame(
        best_fit_plan(counts, size),
        "of_length long, first_rank long, end_rank long, sequence long, per_sequence long, from_offset long")
    taken = (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), taken)
            .select(F.col("id").alias(key), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.expr("(rank - first_rank) div per_sequence")).alias("sequence_id"),
                    (F.col("from_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
                    *(["tokens"] if with_tokens else [])))
