"""Ties of newest-wins merges and histories, on made-up rows: NULL comes last at every depth, then the batch decides."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from anonlytics.operators.landing import merge_by_key, person_history
from anonlytics.plans.loads import upsert_batches_into
from anonlytics.sources.tables import PERSON_LANDING

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def row(city="Rome", latitude=1.0, address=True, batch=1, coordinates=True):
    place = {"id": 1, "city": city, "coordinates": {"latitude": latitude, "longitude": 2.0} if coordinates else None}
    return {"id": 7, "email": "a@b.test", "address": place if address else None, "batch_id": batch,
            "extracted_ts": TS, "loaded_ts": TS, "source_file": "f"}


# In each pair the first row wins.
PAIRS = {
    "city": (row(), row(city=None)),
    "latitude": (row(latitude=9.0), row(latitude=None)),
    "coordinates": (row(latitude=None), row(coordinates=False)),
    "address": (row(city=None), row(address=False)),
    "smaller city": (row(city="Aix"), row()),
    "batch": (row(batch=1), row(batch=2)),
}


@pytest.mark.parametrize("name", PAIRS)
@pytest.mark.parametrize("backwards", [False, True])
def test_ties(spark, scratch_dir, name, backwards):
    winner, loser = PAIRS[name]
    rows = spark.createDataFrame([loser, winner] if backwards else [winner, loser], PERSON_LANDING).coalesce(1)
    expected = spark.createDataFrame([winner], PERSON_LANDING).first()
    assert merge_by_key(rows).collect() == [expected]
    apart = rows.withColumn("batch_id", F.when(F.col("batch_id") == 2, 2).otherwise(1 if name == "batch" else F.monotonically_increasing_id() + 1))
    assert upsert_batches_into(spark, apart, f"{scratch_dir}/upserts").drop("batch_id").collect() == [
        spark.createDataFrame([winner], PERSON_LANDING).drop("batch_id").first()]
    versions = person_history(rows, f"{scratch_dir}/history").orderBy("version").collect()
    assert [v["address"] for v in versions] == [expected["address"]] + ([] if name == "batch" else [
        spark.createDataFrame([loser], PERSON_LANDING).first()["address"]])
