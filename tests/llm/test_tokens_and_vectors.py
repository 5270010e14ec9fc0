"""Packing, pieces, shards and nearest neighbours: round trips, laws and brute force."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plant_metrics.llm.nearest import nearest_neighbours
from plant_metrics.llm.packing import best_fit_plan, encoder, pack_documents, ranked_encoding
from plant_metrics.llm.pieces import decode_pieces, encode_pieces
from plant_metrics.llm.sharding import interleaved_shards

ODD = [None, "", " ", "  a", "a  b   c ", "x \n y", " \n", "a\n b", "it's 12 é 漢字 \U0001F600!", "<s> </s> <|endoftext|> a", "ab" * 3000]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()
    draw = random.Random(9)
    mixed = ["".join(draw.choice(["a", "b ", " ", "\n", "\t", "é", "don't", "3", "!"]) for _ in range(40)) for _ in range(300)]
    return [*ODD, *mixed, *(r[0] for r in rows)]


def test_packing(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string").repartition(3)
    rows = pack_documents(frame, path, size=64).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(r["tokens"]) and r["length"] == len(r["tokens"]) // 4
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r["piece"])
        ids = [*(tokenizer.encode(text, add_special_tokens=False).ids if text else []), 2]
        assert np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist() == ids
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own[:-1])]).tolist()
        assert all(r["length"] == 64 for r in own[1:])
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist() and sum(n for _, n in own) <= 64
    assert len(places) <= 1.25 * sum(r["length"] for r in rows) / 64 + 1


def test_plan_is_best_fit():
    draw = random.Random(1)
    for _ in range(50):
        counts = Counter(draw.randint(1, 30) for _ in range(draw.randint(0, 200)))
        room: list[int] = []
        for length in sorted(counts.elements(), reverse=True):
            fits = [r for r in room if r >= length]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else 30) - length)
        used = {s.sequence + i // s.per_sequence for s in best_fit_plan(counts, 30) for i in range(s.end_rank - s.first_rank)}
        assert len(used) == len(room)


def test_ids_are_those_of_the_tokenizer(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    assert ranked_encoding(definition)
    own, whole = encoder(definition), Tokenizer.from_str(definition)
    every = ["".join(f"a{c}b {c}1 {c} {c}{c}." for c in map(chr, range(low, low + 997)) if not "\ud800" <= c < "\ue000")
             for low in range(0, 0x110000 - 997, 997)]
    for text in [*filter(None, texts), *every, " " * 1_000_000 + "x"]:
        assert own(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_other_tokenizers_are_not_encoded_by_ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    assert ranked_encoding(definition) is None
    assert encoder(definition)("Two words").tolist() == Tokenizer.from_str(definition).encode("Two words", add_special_tokens=False).ids


def test_pieces_match_the_library(spark, texts, tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as definitions

    model = definitions.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    draw = random.Random(6)
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -draw.uniform(3, 16)
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    library = SentencePieceProcessor(model_file=path)
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = decode_pieces(encode_pieces(frame, path), path).collect()
    scores = np.array([piece.score for piece in model.pieces])
    for r in rows:
        assert r["decoded"] == (r["text"] or "")
        expected = library.encode(r["text"] or "")
        # The library sums a whole text in single precision, so in long ones rounding picks between near ties.
        assert r["piece_ids"] == expected or scores[r["piece_ids"]].sum() >= scores[expected].sum() - 1e-4, r["text"]


def test_shards_hold_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}" if i % 5 else None, "x") for i in range(2000)] + [(5, "big", "x"), (None, "big", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    found = interleaved_shards(frame, 7).collect()
    assert Counter((r["doc_id"], r["source"]) for r in found) == Counter((a, b) for a, b, _ in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r)
    sizes = [len(s) for s in shards.values()]
    assert len(shards) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    for source, n in Counter(b for _, b, _ in rows).items():
        assert all(abs(sum(r["source"] == source for r in s) - n / 7) <= 2 for s in shards.values())
    assert interleaved_shards(frame.limit(0), 7).count() == 0


def test_neighbours_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(40, 16))[draw.integers(0, 40, 3000)] + 0.6 * draw.normal(size=(3000, 16))).astype(np.float32)
    vectors[500:900] = vectors[500]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [float("inf")] * 16)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(frame, frame.where("vec_id % 100 = 0 or vec_id > 9000"), k=10).collect():
        found[r["query_id"]].append(r)
    exact, hits = vectors.astype(float), 0
    assert set(found) == set(range(0, 3000, 100))
    for query, own in found.items():
        own.sort(key=lambda r: r["rank"])
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != query][:10]
        hits += len(set(best) & {r["vec_id"] for r in own})
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in own)
    assert hits >= 0.95 * 10 * len(found)
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0
