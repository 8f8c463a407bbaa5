"""Reading every person from an API that cuts long answers without saying so.

The persons API has no paging and returns at most a fixed number of persons per call. An
answer that is full may have been cut, so its window of birth dates is divided and asked for
again, until every answer has room left. Only a single day can't be divided: a full answer for
one day is kept and the day is reported.

Each round asks for all open windows at once, as one distributed fetch, and writes the answers
before the next round. A scan that stopped goes on in the same folder and repeats no answered call.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.operators.pages import passes
from anonlytics.operators.windows import DEFAULT_BASE_URL
from anonlytics.sources.sinks import is_written, write_table
from anonlytics.sources.tables import ENVELOPE

log = logging.getLogger(__name__)

# The most persons that the API returns per call.
PAGE_LIMIT = 1000
INTERVAL_DAYS = 365
# A full window is cut into this many. With two, about every second answer is full and fetched in vain; with four, every fourth.
PARTS = 4

# Adds the outcome columns of ``sources.rest.fetch_requests`` to a table of requests.
Fetch = Callable[[DataFrame], DataFrame]


class IncompleteScan(RuntimeError):
    """No open window could be fetched; the scan can be continued later in the same folder."""


class Scan(NamedTuple):
    """``persons``; ``calls`` (one row per call: its dates, outcome, persons and pauses); ``cut_days`` above the limit."""

    persons: DataFrame
    calls: DataFrame
    cut_days: DataFrame


def _requests(windows: DataFrame, page_limit: int, base_url: str) -> DataFrame:
    url = F.format_string(f"{base_url.rstrip('/').replace('%', '%%')}/persons?_quantity={page_limit}&_birthday_start=%s&_birthday_end=%s",
                          F.col("window_start").cast("string"), F.col("window_end").cast("string"))
    return windows.withColumn("url", url)


def _parts(windows: DataFrame) -> DataFrame:
    """Each window cut into ``PARTS`` of nearly equal length, or into single days if it has fewer."""
    days = F.datediff("window_end", "window_start") + 1
    parts = F.least(days, F.lit(PARTS))
    cut = lambda i: F.date_add("window_start", F.floor(days * i / parts).cast("int"))
    return windows.select(F.inline(F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(
        cut(i).alias("window_start"), F.date_sub(cut(i + 1), 1).alias("window_end")))))


def scan_completely(spark: SparkSession, fetch: Fetch, start: dt.date, end: dt.date, work_dir: str, page_limit: int = PAGE_LIMIT,
                    interval_days: int = INTERVAL_DAYS, base_url: str = DEFAULT_BASE_URL) -> Scan:
    """Fetch all persons born from ``start`` to ``end``, both included, each exactly once.

    ``fetch`` answers a table of requests (``url``, ``window_start``, ``window_end``) at the API's
    rate, for instance ``functools.partial(fetch_requests, parallelism=4)``. A call that failed is
    asked again in the next round; a round without any good answer raises ``IncompleteScan``.
    """
    first = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr(f"interval {int(interval_days)} days")))
    windows = spark.range(1).select(first.alias("window_start")).withColumn(
        "window_end", F.least(F.date_add("window_start", interval_days - 1), F.lit(end)))
    one_day = F.col("window_start") == F.col("window_end")
    number = 0
    while not windows.isEmpty():
        path, fetched = f"{work_dir}/answers/round={number}", False
        if not is_written(spark, path):
            envelope = F.from_json("body", ENVELOPE)
            answers = fetch(_requests(windows, page_limit, base_url)).withColumn("envelope", envelope)
            good = (F.col("outcome") == "ok") & passes(F.col("envelope"))
            data = F.when(good, F.coalesce("envelope.data", F.array()))
            full = F.size("data") >= page_limit
            write_table(answers.withColumn("data", data).select(
                "window_start", "window_end", "url", "attempts", "sleep_seconds",
                F.when(good, "ok").when(F.col("outcome") == "ok", "refused").otherwise("failed").alias("outcome"),
                F.when(good, F.size("data")).alias("persons"), F.coalesce(good & full, F.lit(False)).alias("full"),
                # Persons of a window that is divided come again with its parts.
                F.when(~full | one_day, F.col("data")).alias("data")), path)
            fetched = True
        answers = spark.read.parquet(path)
        failed = answers.where("outcome <> 'ok'").select("window_start", "window_end")
        if fetched and answers.where("outcome = 'ok'").isEmpty():
            raise IncompleteScan(f"none of {answers.count()} calls was answered in round {number}")
        windows = _parts(answers.where(F.col("full") & ~one_day)).union(failed)
        number += 1
    everything = spark.read.parquet(f"{work_dir}/answers")
    calls = everything.drop("data")
    cut_days = calls.where(F.col("full") & one_day).select(F.col("window_start").alias("birthday"), "persons")
    write_table(cut_days, f"{work_dir}/cut_days")
    cut = cut_days.count()
    log.log(logging.WARNING if cut else logging.INFO, "scan complete after %d rounds; %d days above the page limit", number, cut)
    return Scan(everything.select(F.inline("data")), calls, spark.read.schema(cut_days.schema).parquet(f"{work_dir}/cut_days"))
