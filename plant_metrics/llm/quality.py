"""Text quality: fixed rules on form, and how far wording leans to trusted text."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plant_metrics.llm.storage import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # words that count as a repeat together
BUCKETS = 1 << 16  # hashed places of words and word pairs
PARTS = 5  # of the trusted documents; the threshold judges each part by weights from the others
BITMAP = 1 << 15  # bits in one of Spark's bitmaps
MOST_BITMAPS = 1 << 12  # 16 MB


def _words(text: Column) -> Column:
    """Runs without white space; one empty word for a text without any."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)), r"[\x20\x09-\x0D]+")


def _joined(hashes: Column, other: Column) -> Column:
    return F.zip_with(hashes, other, lambda a, b: F.xxhash64(a, b))


def _from(values: Column, place: int) -> Column:
    return F.slice(values, place, 1 << 30)


def _pairs(words: Column) -> Column:
    """A hash for every word with the one after it; the last word stands alone."""
    return _joined(words, _from(words, 2))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs without white space. ``n_symbols`` counts ``#*$%&|<>``;
    ``n_dup_lines`` the lines with a word that equal an earlier line;
    ``n_repeat_words`` the words inside stretches of eight words that occur twice or
    more in the text, the first included. All are 0 for null and empty texts. Input
    columns with these names are replaced.
    """
    return _measured(docs, text, {})


def _measured(docs: DataFrame, text: str, more: dict[str, Column]) -> DataFrame:
    """The measures, and ``more`` columns computed from the hashed word pairs in ``_pairs``."""
    def repeats(hashes: Column) -> Column:
        return F.size(hashes) - F.size(F.array_distinct(hashes))

    # A stretch of eight that occurs again brings at least five repeated stretches of
    # four, so only texts with as many are looked at closer.
    fours = F.slice(_joined(F.col("_pairs"), _from(F.col("_pairs"), 3)), 1, F.greatest(F.size("_pairs") - 3, F.lit(0)))
    eights = F.slice(_joined(F.col("_fours"), _from(F.col("_fours"), 5)), 1, F.greatest(F.size("_fours") - 4, F.lit(0)))
    by_hash = F.array_sort(F.transform("_eights", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.transform("_sorted", lambda s, j: F.when(
        (s.h == F.get("_sorted", j - 1).h) | (s.h == F.get("_sorted", j + 1).h), s.i))
    covered = F.aggregate(
        F.array_sort(F.array_compact(again)),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc.n + F.least(i - acc["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda acc: acc.n)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    added = {
        "n_words": F.when(F.col("_word_chars") > 0, F.size("_pairs")).otherwise(0),
        "word_chars": F.col("_word_chars"),
        "n_symbols": F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)),
        "n_dup_lines": F.coalesce(repeats(F.col("_lines")), F.lit(0)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    measured = (docs.withColumn("_words", _words(F.col(text)))
                .withColumns({"_pairs": _pairs(F.col("_words")), "_lines": lines,
                              "_word_chars": F.length(F.array_join("_words", ""))})
                .withColumn("_fours", fours)
                .withColumn("_eights", F.when(repeats(F.col("_fours")) >= 5, eights))
                .withColumn("_sorted", F.when(repeats(F.col("_eights")) > 0, by_hash)))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added and c not in more]
    return measured.select(*kept, *[value.cast("long").alias(name) for name, value in added.items()],
                           *[value.alias(name) for name, value in more.items()])


def _terms(words: Column, pairs: Column) -> Column:
    """Hashes of all words and of all word pairs."""
    return F.concat(F.transform(words, lambda word: F.xxhash64(F.lit(1), word)), pairs)


def with_trusted_key(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``trusted``; texts stay where they are read.

    Bitmaps of the hashed trusted keys, about 16 bits a key, go to every task and leave out
    most other rows. Of the remaining rows only the keys are compared with ``trusted``; the
    few that are not in it are then taken out. Beyond some ten million trusted keys
    the bitmaps fill up, more rows remain, and Spark may shuffle these.
    """
    bitmaps = min(1 + trusted.count() * 16 // BITMAP, MOST_BITMAPS)
    # As strings, int and long keys have the same hash.
    place = F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(bitmaps * BITMAP)) + 1
    number, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = trusted.where("key IS NOT NULL").groupBy(number.alias("_number")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (docs.where("key IS NOT NULL").withColumn("_number", number).join(F.broadcast(marks), "_number")
              .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns))
    others = stored(likely.select("key").join(trusted, "key", "left_anti"), "untrusted_keys")
    return likely.join(others, "key", "left_anti")


def trusted_texts(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` of every document whose key is in ``trusted``, and the ``part`` (0 to 4) it belongs to.

    Stored, since several steps read it.
    """
    found = with_trusted_key(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), trusted.select(F.col(key).alias("key")))
    return stored(found.select("text", F.pmod(F.xxhash64(F.lit(5), "key"), F.lit(PARTS)).cast("int").alias("part")), "trusted_texts")


def _term_places(docs: DataFrame, text: str, *more: str) -> DataFrame:
    """The hashed ``place`` of every word and word pair, with ``more`` columns."""
    words = _words(F.col(text))
    # The same terms as _terms gives, hashed row by row: Spark compiles that, but not functions over arrays.
    pairs = docs.select(*more, F.inline(F.arrays_zip(words.alias("word"), _from(words, 2).alias("next"))).alias("word", "next"))
    terms = F.array(F.xxhash64(F.lit(1), "word"), F.xxhash64("word", "next"))
    return pairs.select(*more, F.explode(terms).alias("term")).select(*more, F.pmod("term", F.lit(BUCKETS)).alias("place"))


def wording_weights(docs: DataFrame, good: DataFrame, text: str = "text") -> np.ndarray:
    """Log ratio of each hashed place's share in trusted texts to its share in all of ``docs``.

    ``good`` comes from ``trusted_texts``. Row i leaves out the trusted texts of part i;
    the last row counts them all. The corpus counts cover every document. All
    multinomials are smoothed by one count a place.
    """
    everywhere, parts = np.ones(BUCKETS), np.zeros((PARTS, BUCKETS))
    for row in _term_places(docs, text).groupBy("place").agg(F.count("*").alias("n")).collect():  # one row a place at most
        everywhere[row["place"]] += row["n"]
    by_part = [F.count_if(F.col("part") == part) for part in range(PARTS)]
    for place, *n in _term_places(good, "text", "part").groupBy("place").agg(*by_part).collect():
        parts[:, place] = n
    trusted = 1 + parts.sum(0) - np.vstack([parts, np.zeros(BUCKETS)])
    # Six decimals: the weights stand in the query plan, whose text the driver keeps.
    return np.log(trusted / trusted.sum(1, keepdims=True) * everywhere.sum() / everywhere).round(6)


def _wording(weights: np.ndarray, row: Column | None = None) -> Column:
    """Mean weight of the words and word pairs, by the given ``row`` of several; null without words."""
    # One string, which the optimizer turns into an array once; an array literal is sent value by value.
    table = F.split(F.lit(",".join(map(repr, weights.ravel().tolist()))), ",").cast("array<double>")

    def place(term: Column) -> Column:
        at = F.pmod(term, F.lit(BUCKETS)).cast("int")
        return at if row is None else at + row * BUCKETS

    total = F.aggregate(_terms(F.col("_words"), F.col("_pairs")), F.lit(0.0), lambda acc, term: acc + F.get(table, place(term)))
    return F.when(F.col("_word_chars") > 0, total / (2 * F.size("_pairs")))


def _form_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def wording_threshold(good: DataFrame, weights: np.ndarray) -> float:
    """The least wording that still passes, from all trusted texts, each judged by weights that have not seen it.

    It lies as far below their lowest twentieth as that lies below their median, so
    that few trusted documents do not cut into ordinary ones. Only documents of good form
    count. Without any, nothing is known of trusted wording and all of it passes.
    """
    # A filter on the measures would be pushed below them and compute them many times over.
    judged = _measured(good, "text", {"wording": _wording(weights[:PARTS], F.col("part"))}).select(
        F.when(~_form_failed(), F.round("wording", 4)).alias("wording"))
    # Counted by value first: the task that finds the percentiles gets few rows, however many texts there are.
    low, middle = judged.groupBy("wording").agg(F.count("*").alias("n")).agg(
        F.percentile("wording", F.lit(0.05), F.col("n")), F.percentile("wording", F.lit(0.5), F.col("n"))).first()
    return -math.inf if low is None else 2 * low - middle


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float | None = None, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``docs`` with the measures of ``text_measures``, ``base_failed``, ``wording`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of them in repeated stretches.
    ``wording``: the mean log ratio of the text's hashed words and word pairs between
    trusted documents and the whole corpus. A document is kept when its form passes
    and its wording reaches ``threshold``; without one, ``wording_threshold`` sets it.
    """
    good = trusted_texts(docs, trusted, key, text)
    weights = wording_weights(docs, good, text)
    if threshold is None:
        threshold = wording_threshold(good, weights)
    return (_measured(docs, text, {"wording": _wording(weights[PARTS])})
            .withColumn("base_failed", _form_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("wording") >= threshold, F.lit(False))))
