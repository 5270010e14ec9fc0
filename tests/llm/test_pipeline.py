"""The pipeline's stages on rows with repeated and missing ids."""

import os
import random

import pytest

import corpus_pipeline
from plant_metrics.llm.storage import stored, stored_alone

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prepared(spark, rows):
    """All stages before packing."""
    docs = spark.createDataFrame([(i, t, lang, "s", len(t)) for i, t, lang in rows], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), name)
    return docs.collect()


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_repeated_rows_and_missing_ids_keep_one_text(spark):
    long, short, twice = prose(1), "a few words only", prose(2)
    rows = [(1, long, "en"), (1, long, "en"), (2, short, "en"), (2, short, "en"), (None, twice, "en"), (None, twice, "en"),
            (None, prose(3), "en"), (3, prose(4), "en"), (3, prose(5), "en")]
    found = sorted((r["doc_id"] or 0, r["text"]) for r in prepared(spark, rows))
    assert found == sorted({(i or 0, t) for i, t, _ in rows})


def test_texts_stay_when_no_language_is_named(spark):
    rows = [(1, prose(1), None), (2, prose(2), None), (3, "12 + 34", None)]
    assert sorted((r["doc_id"], r["lang"]) for r in prepared(spark, rows)) == [(1, None), (2, None)]


def test_language_follows_the_text(spark):
    texts = {"en": "the house and the water of never again", "de": "das haus und das wasser von nie wieder"}
    named = ["en" if i % 2 else "de" for i in range(40)]
    rows = [(i, texts[lang], lang) for i, lang in enumerate(named)] + [(40, texts["de"], "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t)) for i, t, lang in rows], SCHEMA)
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert found == {i: "en" if i % 2 else "de" for i in range(41)}


def test_only_results_stay_in_storage(spark):
    places = []

    def place(df):
        places.append(os.path.dirname(df.inputFiles()[0].removeprefix("file:")))
        return df

    def build():
        inner = place(stored_alone(lambda: place(stored(spark.range(5), "part")).where("id > 1"), "inner"))
        return inner.where("id > 2")

    kept = place(stored_alone(build, "whole"))
    assert sorted(r["id"] for r in kept.collect()) == [3, 4]
    assert [os.path.exists(p) for p in places] == [False, False, True]

    def fails():
        place(stored(spark.range(5), "part"))
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        stored_alone(fails, "whole")
    assert os.path.exists(places[-1])
