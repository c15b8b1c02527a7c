"""URL verdicts from host rules and a logistic regression on character n-grams.

Everything runs in DataFrame functions and Spark ML.  A rule names a host and
the beginning of a path; it holds for the host's subdomains, too.  A URL that no
rule covers is judged by a classifier that learnt from a small labelled table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 15
#: Blocked only above this probability, so that a host unlike any example stays allowed.
BLOCK_ABOVE = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts as given: ``example.net/en/``."""

    verdict: str
    place: str


RULES = [Rule(BLOCK, "net/"), Rule(ALLOW, "example.net/en/"), Rule(BLOCK, "example.com/de/"), Rule(ALLOW, "org/fr/")]

#: Made-up examples of unwanted and of ordinary sites, to learn from.
BLOCKED_EXAMPLES = """
http://casino-royal.test/play http://best-casino.test/en/1 http://online-casino-bonus.test/win http://poker-win.test/
http://free-poker.test/en/33 http://big-bets.test/odds http://sport-bets.test/de/4 http://betting-tips.test/fr/9
http://cheap-meds.test/order http://pills-online.test/en/7 http://discount-pills.test/buy http://pharmacy-cheap.test/es/2
http://adult-video.test/watch http://xxx-adult.test/en/5 http://adult-chat.test/live http://hot-adult.test/de/8
http://spam-mail.test/list http://seo-spam.test/links http://link-farm.test/en/6 http://content-farm.test/fr/3
http://ads-click.test/go http://pop-ads.test/banner http://ads-server.test/en/2 http://track-user.test/pixel
http://click-track.test/t http://free-money.test/win http://free-prizes.test/claim http://win-iphone.test/en/9
http://cheap-replica.test/shop http://cheap-loans.test/apply http://free-slots.test/spin http://adult-cams.test/en/1 http://spam-offers.test/en/3 http://bulk-spam.test/
http://spam-links.test/en/4 http://spam-bot.test/post http://web-spam.test/de/2 http://www.spam-blast.test/send http://comment-spam.test/fr/1
http://casino-vip.test/en/8 http://night-casino.test/ http://bets-today.test/live http://adult-tube.test/fr/2 http://pills-direct.test/en/6
http://spam-depot.test/en/42 http://m.spam-lists.test/en/57 http://www.casino-star.test/en/61 http://poker-club.test/de/24 http://lucky-bets.test/en/38
http://meds-express.test/fr/73 http://adult-photos.test/en/19 http://banner-ads.test/es/85 http://cheap-watches.test/en/90 http://free-spins.test/en/26
http://spam-world.test/en/11 http://spam-city.test/de/22 http://www.spam-host.test/en/33 http://spam-zone.test/fr/44 http://spam-forum.test/en/55
http://bets-king.test/en/66 http://www.casino-king.test/en/77 http://football-bets.test/es/88 http://live-casino.test/en/99 http://live-poker.test/en/10
http://adult-zone.test/en/21 http://adult-videos.test/de/32 http://pills-shop.test/en/43 http://cheap-pharmacy.test/en/54 http://free-ringtones.test/en/65
http://click-ads.test/en/76 http://free-gifts.test/fr/87 http://jackpot-slots.test/en/98 http://cheap-tablets.test/en/12 http://payday-loans.test/en/23
"""
ALLOWED_EXAMPLES = """
http://library.test/books http://www.museum.test/en/12 http://news.test/world http://blog.gardens.test/en/4
http://school.test/lessons http://m.weather.test/de/5 http://recipes.test/bread http://blog.travels.test/fr/7
http://university.test/physics http://www.thetrain.test/en/31 http://theatre.test/tickets http://health.test/es/8
http://history.test/rome http://www.birds.test/en/60 http://maps.test/city http://m.letters.test/en/71
http://science.test/papers http://blog.stones.test/de/82 http://music.test/notes http://www.rivers.test/fr/93
http://cooking.test/soup http://www.mountain.test/es/14 http://poetry.test/verse http://m.harbour.test/en/25
http://www.thinking.test/en/36 http://painting.test/oil http://blog.engines.test/en/47 http://farming.test/wheat
http://www.nations.test/en/58 http://parliament.test/acts http://m.thesis.test/de/69 http://courts.test/rulings
http://www.lighthouse.test/en/70 http://bakery.test/menu http://blog.runners.test/fr/81 http://chess.test/openings
http://www.teachers.test/es/92 http://bicycles.test/repair http://m.authors.test/en/13 http://forest.test/trees
http://www.tractor.test/en/24 http://tracks.test/hiking http://freedom.test/essays http://www.window.test/glass
http://better.test/writing http://m.gardeners.test/en/35 http://winter.test/snow http://alphabet.test/letters
http://concerts.test/en/16 http://www.choirs.test/en/27 http://archives.test/de/38 http://chestnuts.test/en/49 http://streets.test/en/50
http://www.kitchens.test/en/61 http://bridges.test/fr/72 http://strategy.test/en/83 http://blog.pottery.test/en/94 http://orchards.test/en/15
http://m.railways.test/en/26 http://sculpture.test/es/37 http://astronomy.test/en/48 http://volunteers.test/en/59 http://dancing.test/en/60
http://www.teaching.test/en/71 http://geography.test/en/82 http://blog.sailing.test/en/93 http://grammar.test/de/14 http://www.insects.test/en/25
"""


def labelled_urls(spark: SparkSession, blocked: str = BLOCKED_EXAMPLES, allowed: str = ALLOWED_EXAMPLES) -> DataFrame:
    """The examples as a table of ``url`` and ``blocked`` (0 or 1)."""
    urls = lambda text, label: spark.range(1).select(
        F.explode(F.split(F.lit(text.strip()), r"\s+")).alias("url"), F.lit(float(label)).alias("blocked")
    )
    return urls(blocked, 1).union(urls(allowed, 0))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), pattern, group)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _runs(text: Column, mark: str, size: int) -> Column:
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    found = F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(size))))
    return F.coalesce(found, F.array().cast("array<string>"))


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by a mark; a host's top-level domain is left out."""
    name = F.concat(F.lit("."), F.regexp_replace(host, r"\.[^.]*$", ""), F.lit("."))
    return F.flatten(F.array(*(_runs(text, mark, size) for mark, text in (("h", name), ("p", path)) for size in GRAM_SIZES)))


def _features(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    return hashing.transform(urls.withColumn("_grams", _grams(F.col("host"), F.col("path")))).drop("_grams")


def learn_urls(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on a table of ``url`` and ``blocked``; rows with a null are left out."""
    host, path = url_parts(F.col("url"))
    rows = labelled.dropna(subset=["url", "blocked"]).select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double"))
    model = LogisticRegression(featuresCol="_features", labelCol="blocked", probabilityCol="_probability", regParam=0.01)
    return model.fit(_features(rows))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that covers a host and path, as a struct of place and verdict, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.place), r.place))
    choice = F.lit(None).cast("struct<place: string, verdict: string>")
    for rule in reversed(ordered):
        name, slash, rest = rule.place.partition("/")
        covered = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)
        choice = F.when(covered, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def judge_urls(
    pages: DataFrame, model: LogisticRegressionModel, rules: list[Rule] = RULES,
    id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """Allow or block every URL.

    Returns the id, ``host``, ``path``, ``rule`` (null if none covers the URL),
    ``verdict`` and ``block_probability`` (the classifier's).  A null URL has
    an empty host and path and is judged like any other.  Repeated rows each
    get a row; other columns are ignored.
    """
    host, path = url_parts(F.col(url_column))
    rows = _features(pages.select(F.col(id_column).alias("_id"), host.alias("host"), path.alias("path")))
    scored = model.transform(rows).withColumn("block_probability", vector_to_array("_probability")[1])
    scored = scored.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    learnt = F.when(F.col("block_probability") > BLOCK_ABOVE, BLOCK).otherwise(ALLOW)
    return scored.select(
        F.col("_id").alias(id_column), "host", "path", F.col("_rule.place").alias("rule"),
        F.coalesce("_rule.verdict", learnt).alias("verdict"), "block_probability",
    )


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), learn_urls(labelled_urls(spark)))
