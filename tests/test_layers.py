"""Loads in several runs give what one run gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from anonlytics.operators.changes import staging_changes
from anonlytics.plans.layers import layered_load, load_layers
from anonlytics.plans.loads import batch_order
from anonlytics.plans.staging import add_staging_changes
from anonlytics.plans.staging_sql import LAYERED_MART_SQL
from tests.oracle import assert_same, normalize


def _rows(df):
    return sorted(repr(normalize(r)) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mart_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    assert_same(layered_load(spark, data_dir), data_dir, LAYERED_MART_SQL)


def test_mart_is_the_same_in_any_order_and_survives_a_failed_run(spark, data_root, scratch_dir):
    landing, codes, rules = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet"))
                             for t in ("person_landing", "country_codes", "quality_rules"))
    late, root = F.col("batch_id").isin(batch_order(landing)[-2:]), f"{scratch_dir}/late_first"
    first = load_layers(landing.where(late), codes, rules, root)
    before = _rows(first)
    with pytest.raises(Exception):
        load_layers(landing, codes.drop("country_name"), rules, root)
    assert _rows(first) == before and os.listdir(f"{root}/mart") == ["v=1"]
    whole = _rows(load_layers(landing, codes, rules, root))
    assert whole == _rows(load_layers(landing, codes, rules, f"{scratch_dir}/at_once"))
    assert whole == _rows(load_layers(landing, codes, rules, root))


def test_later_runs_add_only_the_changes_of_new_batches(spark, data_root, scratch_dir):
    landing = spark.read.parquet(os.path.join(data_root, "sf0.001", "person_landing.parquet"))
    early = F.col("batch_id").isin(batch_order(landing)[:-2])
    path = f"{scratch_dir}/changes"
    add_staging_changes(landing.where(early), path)
    assert _rows(add_staging_changes(landing, path)) == _rows(staging_changes(landing))
    assert _rows(add_staging_changes(landing, path)) == _rows(staging_changes(landing))


def test_many_batches_load_with_as_many_jobs_as_one(spark, data_root, scratch_dir):
    landing, codes, rules = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet"))
                             for t in ("person_landing", "country_codes", "quality_rules"))
    jobs, marts = {}, {}
    for n in (1, 40):
        spark.sparkContext.setJobGroup(f"layers {n}", "")
        # All rows of a person stay in one batch, so the mart is the same.
        marts[n] = _rows(load_layers(landing.withColumn("batch_id", F.col("id") % n), codes, rules, f"{scratch_dir}/{n}"))
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"layers {n}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert marts[1] == marts[40] and jobs[40] <= jobs[1] + 10


def test_staging_is_written_once_and_kept_without_new_batches(spark, data_root, scratch_dir):
    landing, codes, rules = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet"))
                             for t in ("person_landing", "country_codes", "quality_rules"))
    for _ in range(2):
        load_layers(landing, codes, rules, scratch_dir)
        assert os.listdir(f"{scratch_dir}/staging/snapshot") == [f"base={len(batch_order(landing))}"]
    assert sorted(os.listdir(scratch_dir)) == ["mart", "persons", "quality", "quarantine", "staging"]
