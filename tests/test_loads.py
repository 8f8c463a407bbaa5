"""Loads: landing JSON round trip, upsert restarts, incremental cursors, idempotent backfills."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from anonlytics.operators.landing import merge_by_key
from anonlytics.plans import loads as L
from anonlytics.plans import staging_sql
from anonlytics.plans.demographics import anonymized_flat
from anonlytics.sources.landing import land_json, load_landing, read_landed_json
from anonlytics.sources.tables import PERSON_LANDING
from tests.oracle import assert_same, normalize

UTC = dt.timezone.utc


@pytest.fixture()
def persons(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "person_landing.parquet"))


def _multiset(df):
    return sorted(repr(normalize(r)) for r in df.collect())


def test_land_json_round_trip_and_batch_rerun(spark, persons, scratch_dir):
    root = f"{scratch_dir}/landing"
    flat = anonymized_flat(persons)
    land_json(flat, root)
    back = read_landed_json(spark, root, flat.schema)
    assert _multiset(back) == _multiset(flat)
    batches = sorted(r["batch_id"] for r in flat.select("batch_id").distinct().collect())
    before = {b: sorted(os.listdir(f"{root}/batch_id={b}")) for b in batches}
    land_json(flat.where(F.col("batch_id") == batches[0]), root)
    after = {b: sorted(os.listdir(f"{root}/batch_id={b}")) for b in batches}
    for b in batches[1:]:
        assert after[b] == before[b]
    assert _multiset(read_landed_json(spark, root, flat.schema)) == _multiset(flat)


def test_load_landing_keeps_rows_and_quarantines_junk(spark, persons, scratch_dir):
    root = f"{scratch_dir}/files"
    sample = persons.where(F.col("batch_id") == persons.agg(F.min("batch_id")).first()[0])
    (sample.drop("source_file").coalesce(2).write.option("compression", "gzip")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{root}/landing/b1"))
    # Lines that are not JSON, made up for the test.
    spark.createDataFrame([("garbage line",), ("{\"id\": 1,",)], "value string").coalesce(1).write.text(
        f"{root}/landing/junk")
    rows, quarantine = load_landing(spark, root, PERSON_LANDING, f"{scratch_dir}/parsed")
    assert _multiset(rows.drop("source_file")) == _multiset(sample.drop("source_file"))
    assert rows.where(~F.col("source_file").startswith("landing/b1/part-")).count() == 0
    q = quarantine.collect()
    assert sorted(r["raw_line"] for r in q) == sorted(["garbage line", "{\"id\": 1,"])
    assert all(r["source_file"].startswith("landing/junk/") for r in q)


def test_upsert_batches_equals_merge_and_resumes(spark, persons, scratch_dir, data_root):
    root = f"{scratch_dir}/staging"
    partial = L.upsert_batches_into(spark, persons, root, stop_after=2)
    assert len(L.applied_batches(spark, root)) == 2
    assert partial.count() > 0
    final = L.upsert_batches_into(spark, persons, root)
    again = L.upsert_batches_into(spark, persons, root)
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same(final, data_dir, staging_sql.NEWEST_PER_ID_SQL)
    assert _multiset(again) == _multiset(final)
    assert _multiset(final) == _multiset(merge_by_key(persons))


def test_upsert_layers_compact_and_resume_across_a_base(spark, persons, scratch_dir):
    root = f"{scratch_dir}/staging_layers"
    L.upsert_batches_into(spark, persons, root, stop_after=3, compact_every=2)
    assert [s for s, _ in L.applied_batches(spark, root)] == [1, 2, 3]
    after_three = L.snapshot_at(spark, root, 3)
    first_three = [b for _, b in L.applied_batches(spark, root)]
    assert _multiset(after_three) == _multiset(merge_by_key(persons.where(F.col("batch_id").isin(first_three))))
    final = L.upsert_batches_into(spark, persons, root, compact_every=2)
    assert _multiset(final) == _multiset(merge_by_key(persons))
    last = L.applied_batches(spark, root)[-1][0]
    layers = sorted(os.listdir(f"{root}/snapshot"))
    assert f"base={last}" in layers
    assert not [d for d in layers if d.startswith("delta=") and int(d[6:]) > 3]
    assert "deltas=4" not in layers


def test_incremental_append_uses_target_cursor(spark, persons, scratch_dir):
    cutoff = dt.datetime(2025, 3, 1, tzinfo=UTC)
    target = f"{scratch_dir}/target"
    persons.where(F.col("loaded_ts") < F.lit(cutoff)).write.parquet(target)
    cursor = persons.where(F.col("loaded_ts") < F.lit(cutoff)).agg(F.max("loaded_ts")).first()[0]
    got = L.incremental_append(spark, persons, target, "loaded_ts", f"{scratch_dir}/cursor")
    assert _multiset(got) == _multiset(persons.where(F.col("loaded_ts") > F.lit(cursor)))
    assert spark.read.parquet(target).count() == persons.count()
    empty_target = f"{scratch_dir}/empty"
    all_rows = L.incremental_append(spark, persons, empty_target, "extracted_ts", f"{scratch_dir}/cursor2")
    assert all_rows.count() == persons.count()


def test_backfill_is_idempotent_and_touches_only_the_range(spark, persons, scratch_dir):
    cutoff = dt.datetime(2025, 3, 1, tzinfo=UTC)
    target = f"{scratch_dir}/by_date"
    L.anonymized_by_date(persons.where(F.col("loaded_ts") < F.lit(cutoff))).write.partitionBy(
        "extract_date").parquet(target)
    outside = sorted(d for d in os.listdir(target) if d.startswith("extract_date=") and not d.startswith("extract_date=2025-02"))
    stamps = {d: sorted(os.listdir(f"{target}/{d}")) for d in outside}
    first = _multiset(L.backfill_range(spark, persons, target, dt.date(2025, 2, 1), dt.date(2025, 2, 28)))
    second = _multiset(L.backfill_range(spark, persons, target, dt.date(2025, 2, 1), dt.date(2025, 2, 28)))
    assert first == second
    for d in outside:
        assert sorted(os.listdir(f"{target}/{d}")) == stamps[d]


def test_upsert_resume_picks_up_batches_landed_later(spark, persons, scratch_dir):
    root = f"{scratch_dir}/staging_late"
    first_batches = sorted(r["batch_id"] for r in persons.select("batch_id").distinct().collect())[:2]
    early = persons.where(F.col("batch_id").isin(first_batches))
    L.upsert_batches_into(spark, early, root)
    final = L.upsert_batches_into(spark, persons, root)
    assert _multiset(final) == _multiset(merge_by_key(persons))


def test_many_batches_need_no_more_jobs_than_few(spark, scratch_dir):
    # Made up: 60 batches, each with a new person and a newer row of person 0.
    stamp = "timestamp'2025-01-01' + make_interval(0, 0, 0, 0, id)"
    batches = spark.range(60).selectExpr(
        "explode(array(0L, id + 1)) AS id", "id AS batch_id", f"{stamp} AS extracted_ts", f"{stamp} AS loaded_ts",
        "'f' AS source_file", "concat(id, '@x.test') AS email")
    jobs = {}
    for n in (3, 60):
        spark.sparkContext.setJobGroup(f"upsert {n}", "")
        got = L.upsert_batches_into(spark, batches.where(F.col("batch_id") < n), f"{scratch_dir}/{n}", compact_every=100)
        assert {(r["id"], r["email"]) for r in got.collect()} == {(0, f"{n - 1}@x.test"), *((i + 1, f"{i}@x.test") for i in range(n))}
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"upsert {n}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[60] <= jobs[3] + 5
    seventh = L.snapshot_at(spark, f"{scratch_dir}/60", 7)
    assert seventh.count() == 8 and seventh.where("id = 0").first()["email"] == "6@x.test"


def test_many_batches_are_written_as_one_table(spark, persons, scratch_dir):
    root = f"{scratch_dir}/staging"
    # Deltas that a stopped call left without logging their batches count for nothing.
    L._write_deltas(persons, {b: i for i, b in enumerate(reversed(L.batch_order(persons)), 1)}, f"{root}/snapshot/deltas=1")
    L.upsert_batches_into(spark, persons, root, stop_after=2, compact_every=100)
    L._write_deltas(persons, {b: i for i, b in enumerate(L.batch_order(persons)[3:], 3)}, f"{root}/snapshot/deltas=3")
    final = L.upsert_batches_into(spark, persons, root, compact_every=100)
    assert sorted(os.listdir(f"{root}/snapshot")) == ["deltas=1", "deltas=3"]
    assert _multiset(final) == _multiset(merge_by_key(persons))
    for n in (1, 3):
        assert _multiset(L.snapshot_at(spark, root, n)) == _multiset(merge_by_key(persons.where(F.col("batch_id").isin(L.batch_order(persons)[:n]))))
    compacted = L.upsert_batches_into(spark, persons, root, compact_every=1)
    assert f"base={len(L.batch_order(persons))}" in os.listdir(f"{root}/snapshot")
    assert _multiset(compacted) == _multiset(final)
    L.upsert_batches_into(spark, persons, f"{root}/at_once", compact_every=1)
    assert os.listdir(f"{root}/at_once/snapshot") == [f"base={len(L.batch_order(persons))}"]
