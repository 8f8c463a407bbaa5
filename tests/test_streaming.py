"""Streaming jobs: final state equals the batch answer, also across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from anonlytics.plans import demographics_sql as demo_sql
from anonlytics.plans import staging_sql as stg_sql
from anonlytics.streaming import jobs as S
from anonlytics.streaming import jobs_sql as sql
from anonlytics.streaming.snapshots import latest_snapshot
from tests.oracle import assert_same, duckdb_rows, spark_rows

CASES = [
    (S.stream_anonymize_append, demo_sql.ANONYMIZED_FLAT_SQL),
    (S.stream_country_counts, demo_sql.GMAIL_USERS_BY_COUNTRY_SQL),
    (S.stream_merge_upsert, stg_sql.NEWEST_PER_ID_SQL),
    (S.stream_daily_window_counts, sql.DAILY_WINDOW_COUNTS_SQL),
    (S.stream_quality_counters, sql.ROW_RULE_COUNTERS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_answer(spark, data_root, job, reference):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same(job(spark, data_dir), data_dir, reference)


def _split_landing(spark, data_dir, out, parts=4):
    """Write person_landing as ``parts`` Parquet files, one per slice of batch ids."""
    df = spark.read.parquet(os.path.join(data_dir, "person_landing.parquet"))
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64("batch_id", "source_file"), F.lit(parts)))
    paths = []
    for i in range(parts):
        p = f"{out}/slice={i}"
        sliced.where(F.col("__slice") == i).drop("__slice").coalesce(1).write.parquet(p)
        paths.append(p)
    return df.schema, paths


def _copy_files(spark, src, dst):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    fs = s.getFileSystem(conf)
    for st in fs.listStatus(s):
        name = st.getPath().getName()
        if name.endswith(".parquet"):
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, st.getPath(), fs, jvm.org.apache.hadoop.fs.Path(f"{dst}/{src.rsplit('=', 1)[-1]}-{name}"), False, conf)


@pytest.mark.parametrize("kind", ["append", "upsert", "counts", "daily", "quality"])
def test_restart_resumes_without_loss_or_repeats(spark, data_root, scratch_dir, kind):
    data_dir = os.path.join(data_root, "sf0.01")
    schema, slices = _split_landing(spark, data_dir, f"{scratch_dir}/slices")
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    ckpt, out = f"{scratch_dir}/ckpt", f"{scratch_dir}/out"

    def run():
        stream = S.person_stream(spark, inbox, schema, max_files_per_trigger=1)
        if kind == "append":
            S.anonymize_append(stream, out, ckpt)
        elif kind == "upsert":
            S.merge_upsert(stream, out, ckpt)
        elif kind == "daily":
            S.daily_window_counts(stream, out, ckpt)
        elif kind == "quality":
            codes = spark.read.parquet(os.path.join(data_dir, "country_codes.parquet"))
            S.quality_counters(stream, codes, out, ckpt)
        else:
            S.gmail_country_counts(stream, out, ckpt)

    for s in slices[:2]:
        _copy_files(spark, s, inbox)
    run()
    for s in slices[2:]:
        _copy_files(spark, s, inbox)
    run()
    run()
    result = spark.read.parquet(out) if kind == "append" else latest_snapshot(spark, out)
    if kind == "quality":
        result = S.rule_rows(result)
    reference = {
        "append": demo_sql.ANONYMIZED_FLAT_SQL,
        "upsert": stg_sql.NEWEST_PER_ID_SQL,
        "counts": demo_sql.GMAIL_USERS_BY_COUNTRY_SQL,
        "daily": sql.DAILY_WINDOW_COUNTS_SQL,
        "quality": sql.ROW_RULE_COUNTERS_SQL,
    }[kind]
    assert_same(result, data_dir, reference)


def test_new_rows_are_appended_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = S.stream_dedup_watermark(spark, data_dir)
    _, distinct_rows = duckdb_rows(data_dir, stg_sql.DISTINCT_ROWS_SQL)
    _, rows = spark_rows(got)
    assert sorted(map(repr, rows)) == sorted(map(repr, distinct_rows))


def test_late_rows_are_kept_when_batches_arrive_one_by_one(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    landing = spark.read.parquet(os.path.join(data_dir, "person_landing.parquet"))
    two_years_late = landing.limit(1).withColumn("extracted_ts", F.lit("2023-01-01 00:00:00").cast("timestamp"))
    inbox, table, counts = f"{scratch_dir}/inbox", f"{scratch_dir}/table", f"{scratch_dir}/counts"
    middle = landing.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for part in (landing.where(F.col("batch_id") > middle), landing.where(F.col("batch_id") <= middle), two_years_late):
        part.coalesce(1).write.mode("append").parquet(inbox)
        S.append_new_rows(S.person_stream(spark, inbox, landing.schema), table, f"{scratch_dir}/table-progress")
        S.daily_window_counts(S.person_stream(spark, inbox, landing.schema), counts, f"{scratch_dir}/counts-progress")
    assert S.appended_rows(spark, table, landing.schema).count() == landing.distinct().count() + 1
    assert latest_snapshot(spark, counts).agg(F.sum("persons")).first()[0] == landing.count() + 1
