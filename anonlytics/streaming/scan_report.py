"""Following a scan of the persons API as a stream: anonymized persons and the demographic report, always current.

Each micro-batch of answered windows is anonymized and appended to one table, and its counts per
country are added to those before, from which the five answers are worked out anew. A micro-batch
that is replayed after a failure rewrites its own folders, so every window counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.operators.pages import passes, planned_pages
from anonlytics.operators.reports import country_summary, demographic_report
from anonlytics.operators.windows import request_plan
from anonlytics.plans.demographics import anonymized_flat
from anonlytics.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, new_job_dir
from anonlytics.sources.sinks import materialize
from anonlytics.sources.tables import ENVELOPE, PERSON, read_table
from anonlytics.streaming.snapshots import latest_snapshot, snapshot_writer


def _add_counts(before: DataFrame | None, counts: DataFrame) -> DataFrame:
    if before is None:
        return counts
    sums = [F.sum(c).alias(c) for c in counts.columns if c != "country"]
    return before.unionByName(counts).groupBy("country").agg(*sums)


def follow_scan(pages: DataFrame, root: str, checkpoint: str, as_of: dt.date = DEFAULT_AS_OF,
                run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Work off the stream ``pages``, whose column ``data`` holds each answered window's persons.

    Keeps the anonymized persons under ``root/persons`` and the newest report under ``root/report``
    (see ``current_report``). Returns once all windows that are there have been worked off; the next
    call with the same ``checkpoint`` goes on with the next window.
    """
    add_counts = snapshot_writer(f"{root}/counts", _add_counts)
    put_report = snapshot_writer(f"{root}/report", lambda before, report: report)

    def append(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        persons = materialize(anonymized_flat(batch.select(F.inline("data")), as_of, run_ts), f"{root}/persons/v={epoch_id}")
        add_counts(country_summary(persons), epoch_id)
        put_report(demographic_report(latest_snapshot(spark, f"{root}/counts")), epoch_id)

    query = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(availableNow=True).start()
    query.awaitTermination()


def current_report(spark: SparkSession, root: str) -> DataFrame | None:
    """The report over all windows worked off so far, or None before the first one."""
    return latest_snapshot(spark, f"{root}/report")


def answered_windows(responses: DataFrame) -> DataFrame:
    """The persons (``data``) of each good response of the ``persons_api`` source, read or streamed."""
    page = responses.select("window_start", "window_end", F.from_json("body", ENVELOPE).alias("envelope"))
    return page.where(passes(F.col("envelope"))).select("window_start", "window_end", "envelope.data")


def stream_scan_report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, files: int = 4) -> DataFrame:
    """The demographic report of a recorded scan (``scan_spans``, ``scan_fetches``), followed as a stream.

    The answered windows are written in order of the plan, as ``files`` files that arrive one by one. A live
    scan passes ``answered_windows(spark.readStream.format("persons_api") ...)`` to ``follow_scan`` instead.
    """
    job = new_job_dir(spark, "stream_scan_report")
    pages = planned_pages(request_plan(read_table(spark, data_dir, "scan_spans"), as_of=as_of), read_table(spark, data_dir, "scan_fetches"))
    answered = materialize(pages.where("fetch_id is not null").repartitionByRange(files, "span_id", "window_no"), f"{job}/answers")
    stream = spark.readStream.schema(answered.schema).option("maxFilesPerTrigger", 1).parquet(f"{job}/answers")
    follow_scan(stream, job, f"{job}/checkpoint", as_of)
    report = current_report(spark, job)
    return report if report is not None else demographic_report(country_summary(anonymized_flat(spark.createDataFrame([], PERSON), as_of)))
