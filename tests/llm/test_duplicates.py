"""Near duplicates, repeated passages and components against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from plant_metrics.llm import near_duplicates as near_duplicates_module
from plant_metrics.llm.components import connected_components
from plant_metrics.llm.near_duplicates import Similarity, near_duplicates, text_blocks
from plant_metrics.llm.repeats import LENGTH, anchored_runs, multikey_order, without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components(spark):
    draw = random.Random(3)
    links = [(draw.randint(0, 400), draw.randint(0, 400)) for _ in range(250)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(5000, 4000 + i) for i in range(200)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = reachable({n for link in links for n in link}, links)
    assert all(found.get(n, n) == c for n, c in expected.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def near_copies(seed, groups=12, base=150):
    """Texts with copies that differ in a few words, around and below the threshold."""
    draw = random.Random(seed)
    texts = []
    for _ in range(groups):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.randint(20, base))]
        for _ in range(draw.randint(1, 14)):
            copy = list(words)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = f"v{draw.randint(0, 10 ** 6)}"
            texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0].upper(), None, None, "", " \n", "one two", "ONE\ttwo", "one"]


def test_near_duplicates_match_all_pairs(spark):
    texts = near_copies(1)
    for like in (Similarity(3, 85), Similarity(5, 80)):
        sets = []
        for t in texts:
            words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
            n = min(like.words, len(words))
            sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
        links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and
                 100 * len(sets[i] & sets[j]) >= like.percent * len(sets[i] | sets[j])]
        expected = reachable(range(len(texts)), links)
        frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
        rows = near_duplicates(frame, like).collect()
        assert len(rows) == len(texts)
        assert {r["doc_id"]: r["component_id"] for r in rows} == expected
        assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_pairs_at_the_threshold_are_within_the_distance():
    for percent in (80, 85, 95):
        far = np.random.default_rng(percent).binomial(64, 1 - percent / 100, 4_000_000) > Similarity(3, percent).distance
        assert far.sum() <= 40


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("plant_metrics.llm.near_duplicates.BLOCK", 4)
    monkeypatch.setattr("plant_metrics.llm.near_duplicates.SIGNATURE_BLOCK", 4)
    frame = spark.createDataFrame(list(enumerate(near_copies(2))), "doc_id long, text string")
    in_blocks = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame).collect()}
    monkeypatch.undo()
    assert in_blocks == {r["doc_id"]: r["component_id"] for r in near_duplicates(frame).collect()}


def test_signatures_are_linked_before_the_partition_has_been_read(monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "COMPARED", 100)
    draw = np.random.default_rng(4)
    key = np.sort(draw.integers(0, 150, 3000))
    pair = np.zeros(3000, np.int32)
    kinds = draw.integers(0, 1 << 16, (40, 64), dtype=np.uint16)
    kind, ids = draw.integers(0, 40, 3000), draw.permutation(3000)
    read = []

    def batches():
        for at in range(0, 3000, 30):
            read.append(at)
            rows = slice(at, at + 30)
            yield pa.record_batch([pa.array(key[rows]), pa.array(pair[rows]), pa.array(ids[rows]),
                                   pa.array([kinds[k].tobytes() for k in kind[rows]])], ["key", "pair", "id", "signature"])

    links, ahead = [], []
    for found in near_duplicates_module._close(batches(), 10):
        ahead.append(len(read) * 30)
        links += zip(*(c.to_pylist() for c in found.columns))
    assert ahead[0] <= 200 and len(ahead) > 15
    first: dict = {}
    expected = [(int(i), first.setdefault(place, int(i))) for place, i in zip(zip(key.tolist(), kind.tolist()), ids)]
    assert reachable(range(3000), links) == reachable(range(3000), expected)


def test_long_texts_are_dealt_to_more_blocks(spark):
    rows = [(i, 7, 1_000_000) for i in range(40)] + [(100 + i, 8, 500) for i in range(40)] + [(200, 9, 10 ** 9), (201, 9, 10)]
    together: dict = {}
    for r in text_blocks(spark.createDataFrame(rows, "id long, component long, n_bytes long")).collect():
        together.setdefault((r["component"], r["pair"]), set()).add(r["id"])
    assert max(len(ids) for (component, _), ids in together.items() if component == 7) <= 20
    assert [ids for (component, _), ids in together.items() if component == 8] == [set(range(100, 140))]
    met = {(a, b) for ids in together.values() for a in ids for b in ids}
    assert {(a, b) for a in range(40) for b in range(40)} | {(200, 201)} <= met


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0 and without_repeats(empty).count() == 0


def test_multikey_order():
    draw = np.random.default_rng(1)
    keys = [draw.integers(0, n, 20000) for n in (5, 40, 10 ** 9)]
    assert (multikey_order(keys, small=16) == np.lexsort(keys[::-1])).all() or \
        all((k[multikey_order(keys, small=16)] == k[np.lexsort(keys[::-1])]).all() for k in keys)


def test_repeats_match_a_scan_of_all_passages(spark):
    draw = random.Random(5)
    passages = ["".join(draw.choice("abc dé") for _ in range(n)) for n in (90, 99, 100, 101, 130, 180, 400, 900)]
    texts = []
    for _ in range(80):
        parts = [draw.choice(passages) if draw.random() < 0.6 else "".join(draw.choice("xyzé ") for _ in range(draw.randint(0, 150)))
                 for _ in range(draw.randint(0, 5))]
        texts.append("".join(parts))
    texts += [texts[3], texts[3], None, "", "ab" * 300, "q" * 99, "q" * 250, "abcdefgh" * 14, "z" + passages[3][:100] + "y"]
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = without_repeats(frame).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept_bytes"]).hexdigest()) for r in rows}
    assert found == expected


def test_a_weak_first_hash_is_made_up_for_by_the_second():
    data = np.random.default_rng(3).integers(97, 101, 50_000, dtype=np.uint8).tobytes()
    for anchor in (32, LENGTH):
        first, second, _, start, number = anchored_runs([data], anchor)
        runs = {data[s:s + n - 1 + LENGTH] for s, n in zip(start.tolist(), number.tolist())}
        assert len(set(zip((first & np.uint64(15)).tolist(), second.tolist()))) == len(set(second.tolist())) == len(runs)
        assert len(set((first ^ second).tolist())) == len(runs)
