"""Judging web addresses before their pages are read: site rules first, then a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and path. It learns from a
small table of labelled addresses, so that parts of names such as ``casino`` count wherever they stand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Lengths of the character n-grams.
GRAMS = (3, 4, 5)
FEATURES = 1 << 16
#: Probability of an unwanted page from which an address is blocked; above a half, as names that no word explains are kept.
THRESHOLD = 0.65

#: Verdict, and host with the start of a path; the host stands for its subdomains too.
SITE_RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))

#: Made-up addresses of pages that a text corpus does without: gambling, adult content, pills, adverts, link farms.
UNWANTED = """
royal-casino.example/slots/12 www.casino-bonus.example/en/7 live-casino24.example/ m.bestcasino.example/fr/88.html
poker-room.example/table/5 www.pokerstars-win.example/de/41 free-spins.example/en/9 jackpot-slots.example/play
sports-bets.example/odds/77 www.betting-tips.example/en/301 bet-online.example/fr/6 blog.sure-bets.example/de/18
win-money-fast.example/en/4 lotto-winners.example/es/52 adult-videos.example/watch/9 www.adult-clips.example/en/63
m.adultdating.example/fr/2 xxx-movies.example/de/8 free-porn.example/en/71 www.porn-tube.example/watch?v=2
sexcams.example/live/3 hot-sex-clips.example/en/15 nude-x.example/gallery/4 escorts-city.example/en/20
cheap-viagra.example/buy/1 www.diet-pills.example/en/33 buy-pills-online.example/de/17 cheap-meds.example/order
m.pharmacy-discount.example/fr/5 cialis-shop.example/en/46 weight-loss-pills.example/es/9 cheap-replica-watches.example/en/2
ads-server.example/click?id=5 www.ad-tracker.example/en/10 track-clicks.example/r/77 banner-ads.example/de/3
popup-ads.example/show/6 tracking-pixel.example/p.gif ads.popads.example/en/29 clicktrack.example/fr/81
spam-links.example/en/13 link-farm.example/page/900 www.seo-spam.example/de/64 buy-backlinks.example/en/11
free-traffic.example/es/7 content-farm.example/en/5000 payday-loans.example/apply www.quick-loans.example/en/21
porn.example/en/3 www.pornvideos.example/fr/19 m.bestporn.example/de/51 adult.example/en/27
spam.example/en/45 myspamsite.example/de/2 casinos.example/es/31 pills24.example/fr/70
bets24.example/fr/12 ads.example/en/44 superbets.example/en/3
free-iphone-win.example/claim crack-keygen.example/download/8 warez-downloads.example/en/35 get-rich-quick.example/fr/14
""".split()

#: Made-up addresses of pages that a text corpus wants.
WANTED = """
www.city-library.example/en/7 library.example/catalogue/12 news.example/2024/05/12/election www.daily-news.example/de/41
university.example/courses/history www.school-board.example/en/301 physics.example/fr/6 blog.gardening.example/en/18
m.weather.example/es/52 museum.example/collection/9 www.recipes.example/en/63 cooking-blog.example/fr/2
health.example/advice/sleep hospital.example/en/71 www.travel-notes.example/de/8 railway-history.example/en/15
open-source.example/docs/install docs.software.example/en/20 forum.bicycles.example/thread/33 www.science-today.example/de/17
astronomy.example/en/46 mathematics.example/wiki/group blog.teacher.example/es/9 government.example/law/4
www.parliament.example/en/10 court-rulings.example/de/3 theatre.example/programme/6 orchestra.example/fr/81
www.thistle.example/en/13 northern-lights.example/en/900 theorem.example/de/64 weatherstation.example/en/11
www.tinsmith.example/es/7 earthworks.example/en/5000 www.strand.example/en/21 heritage.example/fr/14
blog.anthonys.example/en/35 m.therese.example/de/29 nations.example/en/5 www.wholefood.example/en/88.html
translation.example/en/2 stations.example/de/77 rivers.example/fr/5 www.mountain-huts.example/en/1
m.bakery.example/en/4 architecture.example/en/8 www.football-club.example/en/2 birds.example/gallery/4
www.thatcher-trust.example/en/17 habitat.example/de/9 whatson.example/en/30 m.thatching.example/fr/12
instruments.example/en/71 www.methods.example/de/26 thinking.example/es/44 ethnography.example/en/6
economics.example/papers/17 poetry.example/en/29 www.local-history.example/de/81 farmers-market.example/en/3
""".split()


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of an address; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits an address, as a struct of ``verdict`` and ``rule``; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's. Of equally long rules the
    one with the longer host counts.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda item: (-len(item[1]), -item[1].find("/"), item[1])):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<verdict:string,rule:string>"))


def _with_grams(rows: DataFrame) -> DataFrame:
    """Add ``grams``: the n-grams of ``host`` and ``path``, each marked with the part that it comes from."""
    def grams(part: str, mark: str, n: int) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit("^"), F.col(part), F.lit("$")), F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1))
        return F.transform(found, lambda gram: F.concat(F.lit(mark), gram))

    return rows.withColumn("grams", F.concat(*(grams(part, mark, n) for part, mark in (("host", "h"), ("path", "p")) for n in GRAMS)))


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The small table that the classifier learns from by default: ``url`` and ``unwanted`` (0 or 1)."""
    return spark.createDataFrame([(f"https://{address}", label) for label, table in ((1, UNWANTED), (0, WANTED)) for address in table],
                                 "url string, unwanted int")


def fit(labelled: DataFrame) -> PipelineModel:
    """A classifier of ``host`` and ``path`` learned from ``url`` and ``unwanted``; rows with a null are left out."""
    host, path = address_parts(F.col("url"))
    labelled = labelled.coalesce(1)  # a small table: further tasks would only add waiting to each step of the fit
    rows = _with_grams(labelled.dropna(subset=["url", "unwanted"]).select(host.alias("host"), path.alias("path"), F.col("unwanted").cast("double").alias("label")))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(maxIter=50, regParam=0.002, standardization=False)
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES, labelled: DataFrame | None = None,
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Whether each page's address is worth reading.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null), ``verdict``
    (``allow`` or ``block``: the rule's, else the classifier's) and ``score``, the classifier's probability
    of an unwanted page. ``rules`` is a site policy of up to some hundred entries; ``labelled`` replaces the
    built-in addresses and must hold both labels.

    Every row is judged, repeated ones and those with a null id too. A null address, or one without ``://``,
    has an empty host and path; no rule fits it and the classifier scores it like any other.
    """
    host, path = address_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    scored = fit(labelled_addresses(pages.sparkSession) if labelled is None else labelled).transform(_with_grams(rows))
    scored = scored.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("found"),
                           vector_to_array("probability")[1].alias("score"))
    learned = F.when(F.col("score") >= THRESHOLD, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learned).alias("verdict"), "score")
