"""Landed JSON files as a stream: each file once, bad lines in quarantine, in any order and across restarts."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest

from anonlytics.sources.landing import LISTING_TASKS_KEY, few_listing_tasks
from anonlytics.sources.tables import PERSON_LANDING
from anonlytics.streaming import json_files

# Lines and files are made up for this test.
FILES = {
    "persons/batch=1/part-0.json.gz": ['{"id": 1, "email": "a@b.test", "address": {"city": "Rome"}}', '{"id": 7, "firstn'],
    "persons/batch=1/part-1.json.gz": ['{"id": 2, "unknown": true}', '{"id": 2, "unknown": true}', "not json", "[1, 2]"],
    "persons/batch=2/part 0.json": ['{"id": "seven", "email": "c@d.test"}', "", '{"id": 3, "loaded_ts": "2025-01-02T03:04:05.000006Z"}'],
}
ROWS = {("persons/batch=1/part-0.json.gz", 1): 1, ("persons/batch=1/part-1.json.gz", 2): 2, ("persons/batch=2/part 0.json", 3): 1}
BAD = [("persons/batch=1/part-0.json.gz", '{"id": 7, "firstn'), ("persons/batch=1/part-1.json.gz", "[1, 2]"),
       ("persons/batch=1/part-1.json.gz", "not json"), ("persons/batch=2/part 0.json", '{"id": "seven", "email": "c@d.test"}')]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_files_load_once_in_any_order(spark, scratch_dir, order):
    root, table = f"{scratch_dir}/inbox", f"{scratch_dir}/table"
    os.makedirs(root)
    load = lambda: json_files.load_json_files(
        json_files.json_file_stream(spark, root, PERSON_LANDING, max_files_per_trigger=1), table, f"{scratch_dir}/progress")
    load()
    assert json_files.landed_rows(spark, table, PERSON_LANDING).isEmpty()
    for i in order:
        name = list(FILES)[i]
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with (gzip.open if name.endswith("gz") else open)(f"{root}/{name}", "wt") as f:
            f.write("\n".join(FILES[name]))
        load()
        load()
    rows = json_files.landed_rows(spark, table, PERSON_LANDING).collect()
    assert Counter((r["source_file"], r["id"]) for r in rows) == ROWS
    by_id = {r["id"]: r for r in rows}
    assert by_id[1]["address"]["city"] == "Rome" and by_id[2]["email"] is None and by_id[3]["loaded_ts"].microsecond == 6
    assert sorted(tuple(r) for r in json_files.quarantined_lines(spark, table, PERSON_LANDING).collect()) == BAD


def test_many_files_are_listed_in_few_tasks(spark, scratch_dir):
    root, files = f"{scratch_dir}/inbox", 250
    for i in range(files):
        os.makedirs(f"{root}/batch={i}")
        with open(f"{root}/batch={i}/part-0.json", "w") as f:
            f.write(f'{{"id": {i}}}')
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("before listing", "")
    spark.range(1).count()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job = max(tracker.getJobIdsForGroup("before listing")) + 1
    json_files.load_json_files(json_files.json_file_stream(spark, root, PERSON_LANDING), f"{scratch_dir}/table", f"{scratch_dir}/progress")
    tasks = []
    while info := tracker.getJobInfo(job):
        tasks += [stage.numTasks for stage in map(tracker.getStageInfo, info.stageIds) if stage]
        job += 1
    assert len(tasks) >= 4 and max(tasks) <= 200
    assert json_files.landed_rows(spark, f"{scratch_dir}/table", PERSON_LANDING).count() == files


def test_a_listing_setting_of_the_session_stays(spark):
    with few_listing_tasks(spark):
        assert spark.conf.get(LISTING_TASKS_KEY) == "200"
    assert spark.conf.get(LISTING_TASKS_KEY, None) is None
    spark.conf.set(LISTING_TASKS_KEY, "7")
    try:
        with few_listing_tasks(spark):
            assert spark.conf.get(LISTING_TASKS_KEY) == "7"
        assert spark.conf.get(LISTING_TASKS_KEY) == "7"
    finally:
        spark.conf.unset(LISTING_TASKS_KEY)
