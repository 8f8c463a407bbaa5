"""Silent countries, unusual batches and the clustered table."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from anonlytics.operators.batch_history import judge_batches
from anonlytics.operators.clustering import files_read
from anonlytics.plans import staging, staging_sql
from anonlytics.sources.tables import PERSON_LANDING
from anonlytics.streaming import jobs, jobs_sql, silence
from anonlytics.streaming.snapshots import latest_snapshot
from tests.oracle import assert_same, spark_rows

UTC = dt.timezone.utc


@pytest.mark.parametrize("job,reference", [(staging.unusual_batches, staging_sql.UNUSUAL_BATCHES_SQL),
                                           (silence.silent_countries, jobs_sql.SILENT_COUNTRIES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, reference):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, reference)


def test_one_alert_while_a_country_is_silent_and_one_when_it_resumes(spark, scratch_dir):
    # Made-up landing days of two countries; Italy is silent from the 2nd to the 20th, whose record arrives twice.
    arrivals = [[("IT", 1), ("FR", 1), ("IT", 2)], [("FR", 8)], [("FR", 14)], [("it ", 20), ("it ", 20)], [("FR", 20), (None, 20), ("", 21)]]
    inbox = f"{scratch_dir}/inbox"
    for step, rows in enumerate(arrivals):
        data = [{"id": 1, "address": {"country_code": c}, "loaded_ts": dt.datetime(2025, 1, day, tzinfo=UTC)} for c, day in rows]
        spark.createDataFrame(data, PERSON_LANDING).coalesce(1).write.mode("append").parquet(inbox)
        for _ in range(2):
            silence.watch_countries(jobs.person_stream(spark, inbox, PERSON_LANDING), f"{scratch_dir}/out", f"{scratch_dir}/progress")
        found = latest_snapshot(spark, f"{scratch_dir}/out/silences").collect()
        assert [(r["country_code"], r["resumed_ts"] is None) for r in found] == [[], [], [("IT", True)], [("IT", False)], [("IT", False)]][step]
    events = spark.read.parquet(f"{scratch_dir}/out/events").orderBy("v").collect()
    assert [(r["country_code"], r["event"]) for r in events] == [("IT", "raised"), ("IT", "cleared")]


def test_a_jump_is_unusual_and_noise_is_not(spark):
    # Made-up sizes of eight batches, the sixth of which is far too large.
    sizes = [100.0, 104.0, 97.0, 101.0, 103.0, 400.0, 99.0, 105.0]
    rows = [(i, dt.datetime(2025, 1, 1 + i, tzinfo=UTC), "rows", v) for i, v in enumerate(sizes)]
    judged = judge_batches(spark.createDataFrame(rows, "batch_id long, loaded timestamp, metric string, value double")).orderBy("batch_id").collect()
    assert [r["unusual"] for r in judged] == [None, None, None, False, False, True, False, False]
    assert (judged[0]["baseline"], judged[4]["baseline"], judged[4]["deviation"]) == (None, 100.5, 2.0)


def test_history_grows_by_new_batches_only(spark, data_root, scratch_dir):
    persons, rules, codes = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet"))
                             for t in ("person_landing", "quality_rules", "country_codes"))
    path = f"{scratch_dir}/history"
    middle = persons.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    early = staging.extend_batch_history(persons.where(F.col("batch_id") <= middle), rules, codes, path).collect()
    staging.extend_batch_history(persons, rules, codes, path)
    whole = staging.extend_batch_history(persons, rules, codes, path).collect()
    assert set(early) < set(whole) and len(whole) == len(set(whole)) == 12 * persons.select("batch_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_filters_read_a_part_of_the_clustered_files(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = staging.clustered_table(spark, data_dir)
    _, rows = spark_rows(table.drop("file_no"))
    _, landed = spark_rows(spark.read.parquet(f"{data_dir}/person_landing.parquet"))
    assert Counter(map(repr, rows)) == Counter(map(repr, landed))
    sizes = [r["count"] for r in table.groupBy("file_no").count().collect()]
    assert len(sizes) == 64 == len({os.path.dirname(f) for f in table.inputFiles()}) == len(table.inputFiles())
    assert max(sizes) <= 2 * len(landed) / 64
    columns = {"day": F.to_date("extracted_ts"), "country": F.col("address.country_code"), "id": F.col("id")}
    read = {r["column"]: r["mean_files_read"] for r in files_read(table, columns).collect()}
    assert set(read) == set(columns) and max(read.values()) <= 32, read
