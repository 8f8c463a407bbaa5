"""Noticing that a country's records stopped coming.

For each country the stream keeps its first and last load time per span of ``limit``, a few rows
however many records arrive. A silence longer than ``limit`` can only lie between two such spans, so
all silences follow from them, also when records arrive late or twice. A silence is reported as soon
as any later record shows that time has passed, and cleared when the country's records resume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anonlytics.operators.quality import code_key
from anonlytics.settings import DEFAULT_AS_OF, new_job_dir
from anonlytics.sources.sinks import materialize
from anonlytics.sources.tables import read_persons
from anonlytics.streaming.jobs import person_stream
from anonlytics.streaming.snapshots import latest_snapshot, snapshot_writer

LIMIT = dt.timedelta(days=7)


def _widen(before: DataFrame | None, seen: DataFrame) -> DataFrame:
    rows = seen if before is None else before.unionByName(seen)
    return rows.groupBy("country_code", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(seen: DataFrame, now: Column, limit: dt.timedelta = LIMIT) -> DataFrame:
    """One row per silence: ``country_code``, ``silent_since``, ``alert_ts`` and ``resumed_ts`` (NULL: not yet)."""
    following = F.lead("first").over(Window.partitionBy("country_code").orderBy("span"))
    alert = F.col("silent_since") + F.lit(limit)
    return (
        seen.select("country_code", F.col("last").alias("silent_since"), following.alias("resumed_ts"))
        .select("country_code", "silent_since", alert.alias("alert_ts"), "resumed_ts")
        .where(F.col("alert_ts") < F.coalesce("resumed_ts", now))
    )


def watch_countries(persons: DataFrame, root: str, checkpoint: str, limit: dt.timedelta = LIMIT) -> None:
    """Work off the stream of landed ``persons``; silences so far are under ``root/silences``.

    What each micro-batch changed is appended to ``root/events``: (``country_code``, ``silent_since``,
    ``event``: raised or cleared). The latest load time of any country serves as the clock.
    """
    span = F.floor(F.unix_micros("loaded_ts") / (limit // dt.timedelta(microseconds=1))).alias("span")
    keep = snapshot_writer(f"{root}/seen", _widen)
    put = snapshot_writer(f"{root}/silences", lambda before, found: found)

    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        coded = batch.select(code_key().alias("country_code"), span, F.col("loaded_ts").alias("first"), F.col("loaded_ts").alias("last"))
        keep(coded.where("country_code <> ''"), epoch_id)
        seen = latest_snapshot(spark, f"{root}/seen")
        before = latest_snapshot(spark, f"{root}/silences", before=epoch_id)
        put(silences(seen, F.lit(seen.agg(F.max("last")).first()[0]), limit), epoch_id)
        found = latest_snapshot(spark, f"{root}/silences")
        events = found.select("country_code", "silent_since", F.explode(F.array_compact(F.array(
            F.lit("raised"), F.when(F.col("resumed_ts").isNotNull(), "cleared")))).alias("event"))
        if before is not None:
            known = before.select("country_code", "silent_since", F.explode(F.array_compact(F.array(
                F.lit("raised"), F.when(F.col("resumed_ts").isNotNull(), "cleared")))).alias("event"))
            events = events.join(known, events.columns, "left_anti")
        events.write.mode("overwrite").parquet(f"{root}/events/v={epoch_id}")

    persons.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update).trigger(availableNow=True).start().awaitTermination()


def silent_countries(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, limit: dt.timedelta = LIMIT) -> DataFrame:
    """All silences of countries in the landed records up to the start of ``as_of`` (UTC)."""
    job = new_job_dir(spark, "silent_countries")
    watch_countries(person_stream(spark, f"{data_dir.rstrip('/')}/person_landing.parquet"), job, f"{job}/checkpoint", limit)
    seen = latest_snapshot(spark, f"{job}/seen")
    if seen is None:
        seen = _widen(None, read_persons(spark, data_dir).limit(0).select(
            code_key().alias("country_code"), F.lit(0).alias("span"), F.col("loaded_ts").alias("first"), F.col("loaded_ts").alias("last")))
    now = F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc))
    return materialize(silences(seen, now, limit), f"{job}/alerts")
