"""URL rules, personal data, language and quality against plain re-computations on small rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plant_metrics.llm import language_id
from plant_metrics.llm.language_id import fit_languages, identify
from plant_metrics.llm.personal_data import personal_spans, redact
from plant_metrics.llm.quality import BUCKETS, PARTS, judge_quality, text_measures, trusted_texts, with_trusted_key, wording_threshold, wording_weights
from plant_metrics.llm.url_filter import LONG_TERM, SOFT, STRICT, VOCABULARY, judge_urls, term_automaton, term_weight

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_urls(spark):
    # The addresses are made up for this test.
    expected = {
        "http://WWW.Example.org/es/a?x#y": ("www.example.org", "/es/a", "example.org/es/", "block"),
        "https://a.org/en/12": ("a.org", "/en/12", "org/", "allow"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
        "https://x.com?u=/de/": ("x.com", "", None, "allow"),
        "https://x.net/xxx/1": ("x.net", "/xxx/1", None, "block"),
        "https://essex.net/sex": ("essex.net", "/sex", None, "allow"),
        "https://casino.net/poker/casino": ("casino.net", "/poker/casino", None, "block"),
        "https://casino.net/casino": ("casino.net", "/casino", None, "block"),
        "https://a.net/poker/poker": ("a.net", "/poker/poker", None, "allow"),
        "https://a.net/bingo/poker": ("a.net", "/bingo/poker", None, "block"),
        "https://a.net/poker/tables/free": ("a.net", "/poker/tables/free", None, "allow"),
        "https://a.net/free-poker": ("a.net", "/free-poker", None, "block"),
        "https://pokerstars.net/": ("pokerstars.net", "/", None, "block"),
        "https://royal-roulette.net/1": ("royal-roulette.net", "/1", None, "block"),
        "http://m.buytramadol24.net/": ("m.buytramadol24.net", "/", None, "block"),
        "http://adserver3.a.net/": ("adserver3.a.net", "/", None, "block"),
        "https://alphabets.net/downloads": ("alphabets.net", "/downloads", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in expected], "url string, rule string")
    rows = judge_urls(pages).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == expected


# Addresses in the style of real ones, made up for this test. ``HARMLESS`` and ``UNWANTED``
# helped to choose the vocabulary and its rules; the unseen ones were written later and did not.
HARMLESS = """essex.ac.uk middlesexhospital.nhs.uk sussexwildlife.net scunthorpe-united.co.uk adultlearning.gov.au/courses therapistfinder.net
alphabetstreet.com/toys betterhomes.net betsyrossmuseum.com/visit cockermouth-school.co.uk analytics-weekly.com assessment-centre.edu classicfm.co.uk
grapevine-texas.gov/permits penistone-council.gov.uk expertsexchange.net/questions/12 speedofart.com whorepresents.net/agents slotmachinehistory-museum.net
news-daily.com/2024/05/lottery-winner-donates gaming-law.edu/papers/poker-regulation cancerhelp.org.uk/steroids-and-side-effects pharmacy.ucsf.edu
breastcancer-care.net sexualhealth.nhs.uk/contact sex-education-forum.net loans.studentaid.gov bank.co.uk/mortgages-and-loans adelaide.edu.au
adobe-tutorials.net downloadcentre.brother.net/drivers trackandfield.net cheapflights.net best-free-recipes.com videolectures.net livescience.com
freecycle.net/give winchester-cathedral.co.uk hotels-in-rome.it starwars-wiki.net moviereviews.com girlsday.net/tips chatham-house.net clicksafe.be
torrentfalls-park.ca crackers-and-cheese.com spamalot-musical.com medline-journal.edu replicating-science.net/crack-growth-in-steel naked-mole-rat.edu
nudibranch-guide.net bdsmuseum.nl eroticaphobia.net escortservice-police.gov.uk stripperwell-geology.edu dateline-news.com slotcar-racing.co.uk
bookmakersguild-bindery.com phishing-awareness.gov bingohall-heritage.co.uk cashewfarm.in orderofmalta.int bonusarmy-history.edu""".split()
UNWANTED = """freepornvideos.net hotsexcams.com xxxtubehub.com nudegirlslive.com best-escorts-paris.net eroticmovies24.net sexchatlive.com hentaiworld.net
milfclub.com adult-dating-now.com bdsmtube.net nakedcamgirls.com realsexdates.com pornstarsdaily.com fetishvideos.net lesbianporn.net webcamsex.nl
swingersclubonline.com sexshop24.de escortgirls.es luckycasino.com bestonlineslots.net bet-and-win.net royalpoker.com freespinscasino.net
bitcoin-casino.io livebetting.com bingobonus.co.uk jackpotcity-play.com sports-betting-tips.net winlotto.net pokeronline.es vegasslots.com
betway-bonus.net blackjackonline.net roulette-strategy-win.com megajackpots.net buyviagraonline.com cheapcialis.net onlinepharmacy-direct.com
no-prescription-pills.net buy-xanax-now.com steroids-shop.net genericviagra24.com tramadolonline.net weightlosspills.com cheapmeds.net
valium-order.net kamagra-express.co.uk instantpaydayloans.com replicawatches-shop.com buybacklinks.net freecracks-keygen.net torrentdownloads.net
adserver.trafficnet.io ads-click.net popunder-network.com spamtools.net clickbaitfarm.com warezworld.ru""".split()


HARMLESS += """gardeningclub.co.uk weather.gov/forecast milford-haven.gov.uk/harbour theatre-tickets.net nationalmuseum.fr/visite cooking-with-anna.com
chessbase.net/games/1204 university-of-bergen.no sextonsolicitors.co.uk dickinson.edu wordplay.net schoolmeals.gov.uk hancocks-jewellers.co.uk
childrensbooks.net/reviews swimming-pool-supplies.com.au cityofpasadena.net/permits adultsocialcare.kent.gov.uk animalrescue.ie/dogs/bella
opensource-tools.net/docs/install freedomhouse.net/report livemusic-berlin.de baptistchurch.net essexcountycricket.com woodworking-plans.com
medical-journal.net/articles/55 betterworld.com/blog pilatesstudio.net slottet.se/en betacarotene-research.edu cassinomuseum.it
kidshealth.net/topics/vaccines tipperary.ie/tourism wagerup-refinery.com.au lotterby-archaeology.net bingolocations.gov.au medieval-history.net/castles
loanwords-in-english.edu adverbs-explained.net nudge-theory.net crackedteapots.co.uk spammersfield-farm.co.uk cambridge-camera-club.net
escortvans.co.uk pillowsandmore.com startrek-fans.net girlguiding.co.uk videogamesmuseum.net harvard.edu/sex-differences-in-medicine
stripperglue.com sparkling-wines.fr""".split()
UNWANTED += """hotmilfvideos.com free-xxx-movies.net teenpornhub.net realsexcams.com nudecelebs.net adultvideostore.com erotic-chat.net amateurpornclub.com
bestsextube.com livenudegirls.net escortsdirect.net vipescorts-london.co.uk hentaistream.tv bdsmdates.com fetishcams.net gaypornworld.com
sexyhousewives.net swingerdating.com onlinedatinghookups.net hardcoresex.biz grandcasino-bonus.com casinoroyale24.net slotsofvegas.com freepokerchips.com
playbingoonline.co.uk bettingtips.net betonsports.com luckyslots.io jackpotwinners.net crypto-casinos.com roulettelive.net megalottowin.com
bookmakerbonus.com sportbets24.com cheapviagra.net cialisgeneric.com pillsonline.net discountpharmacy.biz xanaxbars-forsale.com dietpills-shop.net
canadianmeds-online.com buysteroids.net ambiendirect.net paydayloansnow.com fakerolex-replicas.com crackedsoftware.net torrenthub.cc
freekeygens.net bulkspamtools.com adtracker.net clickads-network.com""".split()
UNSEEN_HARMLESS = """riverside-bakery.co.uk lighthouse-keepers.net/history snowdonia-walks.co.uk violinmakers.net/varnish parliament.nz/bills brewing-science.edu
specialistcars.co.uk socialistworker.co.uk casinowaterfall-trail.com.au montecassino-abbey.it wessexarchaeology.co.uk unisexhairdressers.net
adultlearnersweek.ie swedishlottery-history.edu pokerwork-woodcraft.net blackjackoak-forestry.gov slotted-screws.com betterbusinessbureau.net
pharmaceutical-journal.com/careers loansharkawareness.gov.uk medicare.gov/plans pillarsofcreation.net crackerjack-kids.com torrentialrain-research.edu
nakedeyeastronomy.net dateplanter.co.uk/palms trackcycling.net bannermakers.co.uk spinningwheel-guild.net starsandplanets.edu winterlights.net
cashmere-knits.com hubblesite.net/images tubeworms-biology.edu clickandcollect.tesco.com/help liveaboardboats.net topiarygardens.co.uk
royalsociety.net/journals luckydogrescue.net freerangeeggs.com.au buyamericanart.museum onlinecourses.edu/statistics cheapeats-guide.net/lisbon
sexing-chicks.poultry.edu escortcarrier-veterans.net bingley-town.co.uk erotomania-clinic.edu/papers fetishism-in-anthropology.edu spamfilter-docs.net
phishing-report.gov.uk adsorption-science.edu""".split()
UNSEEN_UNWANTED = """pornovault.net xxxclips.biz girlsporn.tv hentaiplanet.com sexcamparadise.com milfdates.net nudeteens.net nakedwebcams.com
escortservice24.net adultfun.net eroticstories-free.com sextoysonline.com hotsexchat.net bdsmvideos.com swingersexclub.net camgirlsworld.com
dirtyhookups.com blowjobtube.net lingeriegirls.net platinumcasino.com casinoempire.net mobilecasinobonus.com pokerbonus.net bestpokersites.net
slotsking.com freeslots.net onlinebetting.co.uk horsebets.net bet-tips24.com lotterywinners-cash.com bingocash.co.uk jackpotparty.com
roulettewinner.net sportsbookking.net blackjacktips.net viagrawithoutdoctor.com orderkamagra.net cialispharmacy.net buyxanax.com
cheappillsnow.com steroidsdirect.net valiumshop.net tramadol-without-prescription.net onlinemeds.biz quickpaydayloan.com instantloansonline.net
replicashop.net crackdownloads.net warezportal.ru torrentmovies.net keygenstore.net popunderads.com spamfarm.net freebacklinks.net""".split()


def test_vocabulary_on_known_addresses():
    automaton = term_automaton(VOCABULARY)
    lost, missed = ([u for u in urls if (term_weight(f"https://{u}", automaton)[0] >= STRICT) == blocked]
                    for urls, blocked in ((HARMLESS, True), (UNWANTED, False)))
    assert len(lost) <= 0.05 * len(HARMLESS), lost
    assert len(missed) <= 0.2 * len(UNWANTED), missed


def test_vocabulary_on_unseen_addresses(spark):
    pages = spark.createDataFrame([(f"https://{u}", wanted) for wanted, urls in ((True, UNSEEN_HARMLESS), (False, UNSEEN_UNWANTED)) for u in urls],
                                  "url string, wanted boolean")
    wrong = judge_urls(pages, rules=()).where("wanted = (verdict = 'block')").collect()
    lost, missed = ([r["url"] for r in wrong if r["wanted"] == w] for w in (True, False))
    assert len(lost) <= 0.05 * len(UNSEEN_HARMLESS), lost
    assert len(missed) <= 0.3 * len(UNSEEN_UNWANTED), missed


def test_terms_match_every_way_to_split_a_name():
    automaton = term_automaton(VOCABULARY)
    forms = {t + s: t for t in VOCABULARY for s in ("s", "") if not s or t + s not in VOCABULARY}
    draw = random.Random(7)
    parts = [*draw.sample(sorted(forms), 60), "q", "es", "-", "-", "/", "7"]

    def splits(run):
        if not run:
            yield []
        for n in range(1, len(run) + 1):
            if run[:n] in forms:
                yield from ([run[:n], *rest] for rest in splits(run[n:]))

    for _ in range(2000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 6)))
        whole = {forms[w] for run in re.findall("[a-z]+", text) for split in splits(run) for w in split}
        # A long strict term may also begin a split that ends with the name, or end one that begins with it.
        one_sided = {forms[w] for run in re.findall("[a-z]+", text) for at in range(len(run) + 1)
                     for w in [split[0] for split in splits(run[at:]) if split] + [split[-1] for split in splits(run[:at]) if split]}
        whole |= {t for t in one_sided if VOCABULARY[t] == STRICT and len(t) >= LONG_TERM}
        found = term_weight(text, automaton)[1]
        assert {t for t in found if VOCABULARY[t] >= SOFT} == {t for t in whole if VOCABULARY[t] >= SOFT}, text
        assert set(found) <= whole


def test_term_weight_of_odd_addresses():
    automaton = term_automaton(VOCABULARY)
    assert [term_weight(u, automaton)[0] for u in (None, "", "sex" * 20000, "free-" * 20000 + "poker", "q" + "sex" * 9)] == [0, 0, SOFT, STRICT, 0]
    assert term_weight("free-porn", term_automaton({})) == (0.0, [])


def fixed_spans(text):
    """Spans of the four fixed kinds by plain patterns."""
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        total = 0
        for i, d in enumerate(reversed(s)):
            n = int(d) * (1 + i % 2)
            total += n - 9 * (n > 9)
        return total % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    return sorted((m.start(), i, m.end(), kind) for i, (kind, pattern, fine) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if fine(m[0]))


def test_personal_data_matches_plain_patterns(spark):
    # All numbers and addresses are made up for this test.
    draw = random.Random(4)
    parts = ["a@b.c", "@", "x.y+z@d-e.f.g", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+", "+49 (30) 1234-5678",
             "é", " ", ".", "-", "7", "00", "1.2", "378282246310005", "\n", "ab", "😀", "%", "_q@r.s"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(3000)] + ["", None, "7" * 20000]
    rows = personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        found = [(s.start, s.end, s.kind) for s in r["personal"] if s.kind in ("email", "ip", "card", "phone")]
        assert found == [(s, e, k) for s, _, e, k in fixed_spans(r["text"] or "")], r["text"]


def test_redaction_and_cues(spark):
    # Made-up credentials and accounts.
    texts = ['key token = "abcdef0123456789" end', "password=0123456789abcdef x", "IBAN DE89 3704 0044 0532 0130 00.",
             "see https://bob:hunter22@host.example/x", "my account is small", "token of thanks", None, ""]
    rows = redact(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r[0] for r in rows] == ['key token = "[SECRET]" end', "password=[SECRET] x", "IBAN [IBAN].",
                                    "see https://[EMAIL]/x", "my account is small", "token of thanks", None, ""] or \
        rows[3][0].startswith("see https://[LOGIN]")


def test_numbers_beside_other_digits_are_covered(spark):
    # All numbers are made up for this test.
    texts = {"a 4111 1111 1111 1111 4111-1111-1111-1111 b": "a [CARD] [CARD] b",
             "n 12 4111111111111111 x": "n 12 [CARD] x",
             "call +49 30 1234 5678 192.168.10.20 now": "call [PHONE] [IP] now",
             "call +49 30 1234 5678 4111 1111 1111 1111": "call [PHONE] [CARD]",
             "1234 5678 9012 3456 7890 1234": "1234 5678 9012 3456 7890 1234"}
    frame = spark.createDataFrame([(t, t) for t in texts], "text string, was string")
    assert {r["was"]: r["text"] for r in redact(frame).collect()} == texts


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 4 == 1
    model = fit_languages(docs.where(~held_out))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 + 34", None)], docs.schema)
    rows = identify(docs.where(held_out).union(odd), model).collect()
    assert {r["lang_pred"] for r in rows if r["doc_id"] < 0} == {"und"}
    assert all(0 <= r["lang_score"] <= 1 for r in rows)
    known = [r for r in rows if r["lang"]]
    assert sum(r["lang"] == r["lang_pred"] for r in known) >= 0.98 * len(known)


def test_no_labelled_documents(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify(docs, fit_languages(docs)).first()["lang_pred"] == "und"


def measures(text):
    words, lines, seen = WORD.findall(text or ""), (text or "").split("\n"), set()
    repeated = 0
    for line in lines:
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + j for p in places.values() if len(p) > 1 for i in p for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


@pytest.fixture(scope="module")
def wordy():
    draw = random.Random(8)
    made = [draw.choice([" ", "  ", "\n", "\t"]).join(draw.choice(["a", "b", "c#", "é|", "dd"][:draw.randint(1, 5)]) for _ in range(n))
            for n in [*range(40), 200, 3000] for _ in range(5)]
    return [*made, None, "", " \n ", "\n\nx\nx\n", " x y ", "a b c d e f g h " * 2]


def test_measures_match_a_plain_count(spark, wordy):
    rows = text_measures(spark.createDataFrame([(t, 1) for t in wordy], "text string, n_words int")).collect()
    assert len(rows) == len(wordy)
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measures(r["text"]), r["text"]


def test_quality_keeps_trusted_wording(spark):
    draw = random.Random(2)
    plain, junk = ["the", "cat", "sat", "on", "a", "mat", "and", "slept"], [f"zq{i}" for i in range(9)]
    docs = [(i, " ".join(draw.choice(junk if i % 5 == 0 else plain) + draw.choice(["", "s"]) for _ in range(60))) for i in range(300)]
    frame = spark.createDataFrame([*docs, (900, None), (901, "short one")], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(300) if i % 5], "doc_id long")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(frame, trusted).collect()}
    assert all(kept[i] == bool(i % 5) for i in range(300)) and not kept[900] and not kept[901]


def test_wording_of_good_form_is_rejected_when_trusted_texts_lack_it(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", "quality")
    unseen = F.col("doc_id") % 4 == 1
    judged = judge_quality(docs, labels.where((F.col("quality") == 1) & ~unseen).select("doc_id")).collect()
    quality = {r["doc_id"]: r["quality"] for r in labels.where((F.col("quality") == 0) | unseen).collect()}
    good, bad = ([r["kept"] for r in judged if quality.get(r["doc_id"]) == q and not r["base_failed"]] for q in (1, 0))
    assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.75 * len(bad)


def test_every_trusted_document_counts_in_weights_and_threshold(spark):
    docs = spark.range(7000).selectExpr("id AS doc_id", "concat('same words w', id) AS text")
    trusted = docs.where("doc_id < 6500").select("doc_id")
    good = trusted_texts(docs, trusted.union(trusted).union(spark.sql("SELECT CAST(NULL AS long)")))
    parts = {r["part"]: r["count"] for r in good.groupBy("part").count().collect()}
    assert sum(parts.values()) == 6500 and set(parts) == set(range(PARTS))
    weights = wording_weights(docs, good)
    same = spark.sql(f"SELECT pmod(xxhash64(1, 'same'), {BUCKETS})").first()[0]
    # Three words and three pairs a document; 'same' and 'words' and their pair stand in each.
    for row, n in enumerate([*(6500 - parts[p] for p in range(PARTS)), 6500]):
        expected = np.log((n + 1) / (6 * n + BUCKETS) * (6 * 7000 + BUCKETS) / 7001)
        assert abs(weights[row][same] - expected) < 0.01
    # Texts of good form in one part only: judged by the weights that leave this part out.
    level = np.arange(PARTS + 1.0)[:, None] * np.ones(BUCKETS)
    long = spark.range(30).selectExpr("concat_ws(' ', transform(sequence(1, 40), i -> concat('w', i * 100 + id))) AS text", "3 AS part")
    assert wording_threshold(long, level) == 3


def test_trusted_texts_are_found_without_a_shuffle_of_texts(spark):
    docs = spark.range(40_000).selectExpr("id % 39000 AS key", "concat('text ', id) AS text").union(spark.sql("SELECT NULL, 'no key'"))
    trusted = spark.range(0, 39_000, 3).selectExpr("CAST(id AS int) AS key").union(spark.sql("SELECT CAST(NULL AS int)"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")  # less than the trusted keys take
    try:
        found = with_trusted_key(docs, trusted)
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r["text"] for r in rows) == sorted(f"text {i}" for i in range(40_000) if i % 39_000 % 3 == 0)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and plan.count("BroadcastHashJoin") == 2


def test_quality_without_trusted_documents_goes_by_form(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(30))), (2, "short one")], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in judge_quality(docs, docs.where("false").select("doc_id")).collect()} == {1: True, 2: False}


def test_language_sample_is_bounded_in_bytes(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(language_id, "fit", lambda texts, langs: taken.append((texts, langs)))  # keeps the sample
    rows = [(i, "a" * (100_000 if i % 7 == 0 else 10), f"l{i % 30}") for i in range(600)] + [(None, "b", "l1"), (1, None, "l2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").where("doc_id IS NULL OR text IS NOT NULL")
    language_id.fit_languages(docs, sample_bytes=1_000_000)
    texts, langs = taken[0]
    assert 500_000 < sum(map(len, texts)) <= 1_000_000 and len(set(langs)) == 30
    language_id.fit_languages(docs)
    assert len(taken[1][0]) == 600
