"""Allowing or blocking web pages by their address.

Rules name hosts and path prefixes. Addresses that no rule covers are judged by a logistic
regression on hashed character n-grams of host and path, fitted on a small table of labelled
addresses. Everything runs as built-in Spark expressions and Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.settings import new_job_dir
from anonlytics.sources.sinks import materialize

# Host and path prefix -> whether pages below are allowed.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
GRAM_LENGTHS = (3, 4)
HASH_BUCKETS = 1 << 14
# Labelled addresses used for fitting, at most about this many.
TRAINING_URLS = 10_000

# Labelled hosts, all made up: advertising, gambling, adult, drug, spam and piracy sites against others.
BLOCKED_HOSTS = """
ads.example ad-server.example adclick.example track-ads.example tracker.example pixel-track.example click-track.example
popup-ads.example casino.example casino-royal.example online-casino.example casino-bonus.example win-big.example
jackpot-win.example slots-win.example poker-bets.example bets.example sport-bets.example live-bets.example free-spins.example
free-money.example free-gifts.example adult.example adult-cams.example adult-dating.example x-videos.example xxx.example
porn.example sex-chat.example pills.example diet-pills.example cheap-meds.example cheap-viagra.example cheap-replicas.example
online-pills.example spam.example spam-mail.example seo-farm.example link-farm.example content-farm.example
warez.example crack-keys.example free-torrents.example payday-loans.example quick-cash.example
"""
ALLOWED_HOSTS = """
library.example city-library.example university.example physics-lab.example museum.example archive.example news.example
daily-news.example weather.example radio.example theatre.example school.example high-school.example college.example
hospital.example health-service.example town-hall.example parliament.example court.example police.example railway.example
airport.example harbour.example travel-notes.example mountain-club.example chess-club.example football.example gardening.example
recipes.example bakery.example farmers-market.example bookshop.example publisher.example poetry.example history.example
geography.example astronomy.example chemistry.example biology.example mathematics.example statistics.example linguistics.example
grammar.example dictionary.example encyclopedia.example open-source.example software.example compiler.example database.example
hardware.example electronics.example engineering.example architecture.example carpentry.example bicycle.example photography.example
painting.example orchestra.example music-school.example opera.example cinema.example film-reviews.example essays.example
letters.example forum.example questions.example tutorials.example standards.example patents.example economics.example
central-bank.example insurance.example post-office.example charity.example volunteers.example kindergarten.example parents.example
"""
_PLACES = ("https://{}/", "https://www.{}/en/1204", "http://m.{}/de/87.html", "https://blog.{}/fr/3310/")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that covers the address, or NULL. A rule also covers its host's subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        covers = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.when(covers, rule).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of labelled addresses (``url``, ``verdict``), several for each labelled host."""
    rows = [(place.format(host), verdict) for verdict, hosts in (("block", BLOCKED_HOSTS), ("allow", ALLOWED_HOSTS))
            for host in hosts.split() for place in _PLACES]
    return spark.createDataFrame(rows, "url string, verdict string")


def _grams(df: DataFrame) -> DataFrame:
    """Add ``characters``: host and path as an array of characters."""
    return df.withColumn("characters", F.split(F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$")), ""))


def fit_url_model(labelled: DataFrame):
    """A model of ``verdict`` (allow or block) from ``host`` and ``path``; None if only one verdict occurs.

    The model is written and read back: as fitted, it holds its training summary and with it the
    whole session, which some sessions cannot send to executors.
    """
    labelled = _grams(labelled.withColumn("label", (F.col("verdict") == "allow").cast("double")))
    if labelled.select("label").distinct().count() < 2:
        return None
    stages = []
    for n in GRAM_LENGTHS:
        stages += [NGram(n=n, inputCol="characters", outputCol=f"grams_{n}"),
                   HashingTF(numFeatures=HASH_BUCKETS, binary=True, inputCol=f"grams_{n}", outputCol=f"hashed_{n}")]
    stages += [VectorAssembler(inputCols=[f"hashed_{n}" for n in GRAM_LENGTHS], outputCol="features"),
               LogisticRegression(regParam=0.01, maxIter=30)]
    path = new_job_dir(labelled.sparkSession, "url_model")
    Pipeline(stages=stages).fit(labelled).save(path)
    return PipelineModel.load(path)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """A verdict for each row of ``pages`` (``page_id``, ``url``; other columns are ignored).

    ``labelled`` has ``url`` and ``verdict`` (default: ``labelled_urls``), of which distinct rows are
    used, at most about ``TRAINING_URLS``, picked by hash. Returns ``page_id``, ``host``, ``path``, ``rule`` (or NULL) and ``verdict``. A NULL
    address, or one without ``://``, has an empty host and path and is judged by the model, too.
    If labels of only one kind exist, what no rule covers is allowed. Repeated rows get the same
    verdict; an empty table gives no rows.
    """
    host, path = F.col("host"), F.col("path")
    parted = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    decisions = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    ruled = parted.withColumn("rule", rule_for(host, path, rules)).withColumn("verdict", decisions[F.col("rule")])
    labelled = labelled_urls(pages.sparkSession) if labelled is None else labelled
    labelled = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "verdict").distinct()
    share = min(1.0, TRAINING_URLS / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("host", "path"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Fitting passes over the sample many times; it is small, so each pass should be one task.
    model = fit_url_model(materialize(sample.repartition(1), new_job_dir(pages.sparkSession, "url_sample")))
    if model is None:
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    judged = model.transform(_grams(ruled))
    verdict = F.coalesce("verdict", F.when(F.col("prediction") == 1, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
