"""Structured Streaming over landed person records.

Every query runs from a checkpoint with a run-once ``availableNow`` trigger: it
processes whatever input is there, records its progress, and a later run resumes
where the last stopped. Sinks are exactly-once: the file sink for appends, and
versioned snapshots (``streaming.snapshots``) for aggregates and upserts.
No job uses a watermark, so no late row is ever dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.functions.persons import country_key, email_domain, is_provider, with_birth_date
from anonlytics.operators.landing import merge_by_key
from anonlytics.operators.quality import ROW_RULES, row_failures, with_code_known
from anonlytics.plans.demographics import anonymized_flat
from anonlytics.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, new_job_dir
from anonlytics.sources.tables import read_table
from anonlytics.streaming.snapshots import committed_versions, latest_snapshot, replace_by_key, snapshot_writer


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream watches a folder or a glob; a single file is watched through a one-file glob."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.isFile(p):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def person_stream(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed person records as a stream of Parquet files under ``path``."""
    src = _stream_path(spark, path)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(src)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def anonymize_append(stream: DataFrame, sink: str, checkpoint: str, as_of: dt.date = DEFAULT_AS_OF,
                     run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Anonymize arriving records and append them to the Parquet table at ``sink``."""
    _run(
        anonymized_flat(stream, as_of, run_ts).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).outputMode("append").option("path", sink)
    )


def gmail_country_counts(stream: DataFrame, root: str, checkpoint: str, provider: str = "gmail") -> None:
    """Running provider users per lower-cased country, kept as versioned snapshots under ``root``."""
    counts = (
        stream.where(F.coalesce(is_provider(email_domain("email"), provider), F.lit(False)))
        .groupBy(country_key(F.col("address.country")).alias("country"))
        .agg(F.count(F.lit(1)).alias("gmail_users"))
    )
    _run(
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_writer(root, replace_by_key(["country"])))
    )


def append_new_rows(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each arriving row to the table at ``sink`` unless an equal row is there already.

    Rows may be late by any time. Each micro-batch is compared with the stored rows of its own
    extraction days only, by a SHA-256 of the row's JSON form. A batch has a folder of its own,
    which a replay after a failure writes anew.
    """
    as_json = F.to_json(F.struct(*stream.columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "ignoreNullFields": "false"})

    def append(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("row_key", F.sha2(as_json, 256)).withColumn(
            "extracted_day", F.coalesce(F.date_format("extracted_ts", "yyyy-MM-dd"), F.lit("none")))
        rows = rows.dropDuplicates(["row_key"])
        earlier = [v for v in committed_versions(spark, sink) if v < epoch_id]
        if earlier:
            days = [r["extracted_day"] for r in batch.select(
                F.coalesce(F.date_format("extracted_ts", "yyyy-MM-dd"), F.lit("none")).alias("extracted_day")).distinct().collect()]
            stored = spark.read.schema(rows.schema).option("basePath", sink).parquet(*(f"{sink}/v={v}" for v in earlier))
            stored = stored.where(F.col("extracted_day").isin(days))
            rows = rows.join(stored.select("row_key"), "row_key", "left_anti")
        rows.write.mode("overwrite").partitionBy("extracted_day").parquet(f"{sink}/v={epoch_id}")

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append))


def appended_rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The table that ``append_new_rows`` keeps at ``sink``."""
    versions = committed_versions(spark, sink)
    if not versions:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).option("basePath", sink).parquet(*(f"{sink}/v={v}" for v in versions))
    return table.select(*schema.names)


def merge_upsert(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Upsert each micro-batch into a newest-wins snapshot per id."""

    def merge(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if prev is None else prev.unionByName(batch)
        return merge_by_key(rows)

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(snapshot_writer(root, merge)))


def daily_window_counts(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Rows per UTC day of extraction and country, however late a row arrives.

    Each micro-batch is counted alone and its counts are added to the previous snapshot.
    """
    keys = ["window_start", "window_end", "country"]

    def add(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
        counts = (
            batch.groupBy(F.window("extracted_ts", "1 day"), country_key(F.col("address.country")).alias("country"))
            .agg(F.count(F.lit(1)).alias("persons"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "country", "persons")
        )
        return counts if prev is None else prev.unionByName(counts).groupBy(keys).agg(F.sum("persons").alias("persons"))

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(snapshot_writer(root, add)))


def quality_counters(stream: DataFrame, country_codes: DataFrame, root: str, checkpoint: str,
                     as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Running failed-row counts of the row-level quality rules (one small state row)."""
    conds = row_failures(as_of)
    conds["country_code_known"] = F.col("__code_unknown")
    tagged = with_code_known(with_birth_date(stream), country_codes)
    totals = tagged.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(F.coalesce(conds[r], F.lit(False))).alias(r) for r in ROW_RULES],
    )
    _run(
        totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_writer(root, lambda prev, batch: batch))
    )


def rule_rows(totals: DataFrame) -> DataFrame:
    """(rule_name, checked, failed) rows from the one-row counter table."""
    pairs = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in ROW_RULES)
    return totals.selectExpr(
        "CAST(checked AS BIGINT) AS checked", f"stack({len(ROW_RULES)}, {pairs}) AS (rule_name, failed)"
    ).select("rule_name", "checked", "failed")


# ---------------------------------------------------------------- jobs over a data folder

def _landing(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/person_landing.parquet"


def _final(spark: SparkSession, root: str) -> DataFrame:
    snap = latest_snapshot(spark, root)
    if snap is None:
        raise RuntimeError(f"no snapshot was written under {root}")
    return snap


def stream_anonymize_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymized records appended by a checkpointed stream; the appended table."""
    job = new_job_dir(spark, "stream_anonymize_append")
    anonymize_append(person_stream(spark, _landing(data_dir)), f"{job}/table", f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/table")


def stream_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running Gmail users per country after all input."""
    job = new_job_dir(spark, "stream_country_counts")
    gmail_country_counts(person_stream(spark, _landing(data_dir)), f"{job}/counts", f"{job}/checkpoint")
    return _final(spark, f"{job}/counts")


def stream_dedup_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows without repeats, late ones included."""
    job = new_job_dir(spark, "stream_dedup_watermark")
    stream = person_stream(spark, _landing(data_dir))
    append_new_rows(stream, f"{job}/table", f"{job}/checkpoint")
    return appended_rows(spark, f"{job}/table", stream.schema)


def stream_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest-wins staging snapshot maintained by a stream."""
    job = new_job_dir(spark, "stream_merge_upsert")
    merge_upsert(person_stream(spark, _landing(data_dir)), f"{job}/snapshot", f"{job}/checkpoint")
    return _final(spark, f"{job}/snapshot")


def stream_daily_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per one-day extraction window and country after all input."""
    job = new_job_dir(spark, "stream_daily_window_counts")
    daily_window_counts(person_stream(spark, _landing(data_dir)), f"{job}/counts", f"{job}/checkpoint")
    return _final(spark, f"{job}/counts")


def stream_quality_counters(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Failing rows per row-level quality rule after all input."""
    job = new_job_dir(spark, "stream_quality_counters")
    codes = read_table(spark, data_dir, "country_codes")
    quality_counters(person_stream(spark, _landing(data_dir)), codes, f"{job}/counters", f"{job}/checkpoint", as_of)
    return rule_rows(_final(spark, f"{job}/counters"))
