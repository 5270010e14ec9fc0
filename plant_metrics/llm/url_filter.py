"""Admission of web pages by their URL: site rules first, then a weighted vocabulary."""

from __future__ import annotations

import string
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that reject a URL alone.
STRICT_TERMS = (
    "porn", "porno", "pornography", "xxx", "hentai", "camgirl", "milf", "sexcam", "blowjob", "bukkake", "gangbang", "creampie", "upskirt",
    "casino", "sportsbook", "viagra", "cialis", "levitra", "kamagra", "sildenafil", "tadalafil", "phentermine",
    "warez", "keygen", "popunder", "adserver", "linkfarm", "getrichquick")
# Terms that also have harmless uses: they reject together with a second one or with a lure.
SOFT_TERMS = (
    # adult
    "sex", "sexy", "adult", "nude", "naked", "erotic", "erotica", "fetish", "bdsm", "webcam", "escort", "stripper", "swinger", "hookup", "boob",
    "dating", "lingerie",
    # gambling
    "poker", "slot", "bet", "betting", "gambling", "roulette", "blackjack", "baccarat", "jackpot", "bookmaker", "bookie", "lottery", "lotto",
    "bingo", "wager",
    # pharmacy
    "pill", "pharmacy", "pharma", "med", "xanax", "valium", "tramadol", "ambien", "oxycontin", "steroid", "weightloss",
    # fraud, spam, advertising and tracking
    "spam", "phishing", "clickbait", "backlink", "payday", "loan", "replica", "torrent", "crack", "cracked", "ad", "adclick", "doubleclick")
# Words that sites of these trades add to their names and that mean nothing alone.
LURES = (
    "free", "cheap", "buy", "order", "discount", "bonus", "win", "winner", "cash", "money", "instant", "online", "hot", "live", "best", "top", "vip",
    "royal", "lucky", "star", "tube", "hub", "video", "movie", "pic", "cam", "chat", "girl", "x", "tip", "odds", "spin", "farm", "track", "tracker",
    "tracking", "banner", "click", "serial", "download", "prescription", "shop", "store", "date", "watch", "tool", "generic", "daily",
    "direct", "sport", "chip", "diet", "sale", "vegas")
# Words that only help to split joined names.
JOINERS = (
    "the", "my", "your", "all", "go", "get", "real", "big", "world", "land", "city", "club", "house", "site", "zone", "net", "web",
    "play", "game", "now", "express", "mega", "super", "way", "of", "on", "for", "bar", "celeb", "bulk", "software",
    "amateur", "mature", "teen", "lesbian", "gay")
# A soft term and a lure together weigh as much as a strict term.
STRICT, SOFT, LURE = 1.0, 0.75, 0.25
# Strict terms of at least so many letters also count at either end of a longer name.
LONG_TERM = 5
VOCABULARY = {term: weight for terms, weight in ((JOINERS, 0.0), (LURES, LURE), (SOFT_TERMS, SOFT), (STRICT_TERMS, STRICT)) for term in terms}

# Verdicts for whole sites or parts of them: (host and path prefix, verdict).
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block"))


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct (rule, verdict) of the longest rule for the host or a parent domain; null if none fits."""
    cases = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def term_automaton(vocabulary: dict[str, float]) -> ahocorasick.Automaton:
    """Finds terms and their plurals; each comes with its length, the term and its weight."""
    automaton = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        for form in (term, term + "s"):
            if form == term or form not in vocabulary:
                automaton.add_word(form, (len(form), term, weight))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def term_weight(url: str, automaton: ahocorasick.Automaton) -> tuple[float, list[str]]:
    """Summed weight of the distinct terms in ``url``, and those that weigh anything.

    A term counts where no letter touches it, or where only other terms do up to the next
    character that is no letter: ``onlinecasino24`` holds ``casino``, but ``essex`` does
    not hold ``sex``, as ``es`` is no term. Long strict terms need only one such side:
    ``grandcasino`` holds ``casino``, and ``specialist`` does not hold ``cialis``. A lure counts only next to a soft or strict
    term, with at most one character between them.
    """
    if not url or not len(automaton):
        return 0.0, []
    text = url.lower()
    found = [(end + 1 - length, end + 1, term, weight) for end, (length, term, weight) in automaton.iter(text)]

    def edge(at: int) -> bool:
        return at == 0 or at == len(text) or not (text[at - 1].isalpha() and text[at].isalpha())

    begun, ended = set(), set()  # places that terms reach without a gap from the edge before, and from the one behind
    for start, end, *_ in sorted(found):
        if start in begun or edge(start):
            begun.add(end)
    for start, end, *_ in sorted(found, key=lambda f: -f[1]):
        if end in ended or edge(end):
            ended.add(start)
    whole = []
    for start, end, term, weight in found:
        free = (start in begun or edge(start)) + (end in ended or edge(end))
        if free == 2 or (free and weight >= STRICT and len(term) >= LONG_TERM):
            whole.append((start, end, term, weight))
    near = {at + gap for start, end, _, weight in whole if weight >= SOFT for at, gap in ((start, 0), (start, -1), (end, 0), (end, 1))}
    hits = {term: weight for start, end, term, weight in whole if weight >= SOFT or weight and (start in near or end in near)}
    return sum(hits.values()), sorted(hits)


def url_terms(pages: DataFrame, url: str = "url", vocabulary: dict[str, float] = VOCABULARY) -> DataFrame:
    """``pages`` with ``term_weight`` (double) and ``terms`` (array of strings) of each URL.

    A null URL has no terms. Input columns of these two names are replaced.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = term_automaton(vocabulary)
        for urls in batches:
            found = [term_weight(u, automaton) for u in urls]
            yield pd.DataFrame({"weight": [w for w, _ in found], "terms": [t for _, t in found]})

    scored = F.pandas_udf(score, "weight double, terms array<string>")(F.col(url))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("term_weight", "terms")]
    return pages.select(*kept, F.inline(F.array(scored)).alias("term_weight", "terms"))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = SITE_RULES,
               vocabulary: dict[str, float] = VOCABULARY) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``term_weight`` and ``terms``.

    The longest fitting site rule decides; without one, a URL is blocked when one strict
    term stands in it, a soft one next to a lure, or two different soft ones, else allowed. A
    null URL or one without ``://`` has an empty host and path. Input columns named
    like the added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    scored = url_terms(pages, url, vocabulary)
    kept = [F.col(f"`{c}`") for c in scored.columns if c not in added]
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_terms = F.when(F.col("term_weight") >= STRICT, "block").otherwise("allow")
    return (scored.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
            .withColumn("site_rule", rule)
            .select(*kept, "host", "path", F.col("site_rule.rule").alias("rule"),
                    F.coalesce(F.col("site_rule.verdict"), by_terms).alias("verdict")))
