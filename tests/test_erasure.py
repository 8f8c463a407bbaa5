"""Erasing persons from all layers, on landing files made up for these tests."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

from pyspark.sql import types as T

from anonlytics.plans.erasure import erase_persons, remaining_rows

SCHEMA = T.StructType().add("id", "long").add("email", "string").add("source_file", "string")


def land(root: Path, name: str, *lines) -> Path:
    file = root / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(gzip.compress("".join((x if isinstance(x, str) else json.dumps(x)) + "\n" for x in lines).encode()))
    return file


def found(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_erased_persons_leave_every_layer_and_stay_away(spark, tmp_path):
    root, out = tmp_path / "files", str(tmp_path / "out")
    one, two, none = {"id": 1, "email": "a@b.test"}, {"id": 2, "email": "c@d.test"}, {"id": None, "email": "e@f.test"}
    mixed = land(root, "day 1/mixed.json.gz", one, two, two, none, "not json", "")
    land(root, "only.json.gz", one, one)
    clean = land(root, "clean.json.gz", two)
    before = clean.read_bytes(), clean.stat().st_mtime_ns
    table = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "id long, email string")
    requests = spark.createDataFrame([(1,), (1,), (99,), (None,)], "id long")
    erase = lambda: erase_persons(str(root), table, table.union(table), requests, out)
    done = erase()
    expected = sorted([(2, "c@d.test", "day 1/mixed.json.gz")] * 2 + [(None, "e@f.test", "day 1/mixed.json.gz"),
                                                                     (2, "c@d.test", "clean.json.gz")], key=str)
    remaining = lambda: found(remaining_rows(spark, str(root), done, SCHEMA))
    assert remaining() == expected
    assert found(done.staging) == sorted([(2, "y"), (None, "z")], key=str) and done.history.count() == 4
    assert found(done.log) == [("history", 2), ("landing", 3), ("staging", 1)]
    assert found(done.superseded) == [("day 1/mixed.json.gz", 1), ("only.json.gz", 2)]
    kept = [gzip.decompress(f.read_bytes()).decode() for f in Path(done.rewritten.removeprefix("file:")).rglob("part-*")]
    assert len(kept) == 1 and "not json\n" in kept[0] and "a@b.test" not in kept[0]
    assert (clean.read_bytes(), clean.stat().st_mtime_ns) == before

    mixed.unlink()  # as the owner of the replaced file does
    assert remaining() == expected
    land(root, "day 1/mixed.json.gz", one, two, two, none)
    land(root, "again.json.gz", one)
    assert remaining() == expected
    # As if the run had stopped after the landing files: the later steps are done again, the earlier ones kept.
    for marker in [*Path(out, "history").rglob("_SUCCESS"), *Path(out, "log").rglob("_SUCCESS")]:
        marker.unlink()
    again = erase()
    assert again.rewritten == done.rewritten and found(again.history) == found(done.history) and found(again.log) == found(done.log)


def test_requests_of_unknown_persons_change_nothing(spark, tmp_path):
    land(tmp_path / "files", "a.json.gz", {"id": 5, "email": "a@b.test"})
    table = spark.createDataFrame([], "id long, email string")
    done = erase_persons(str(tmp_path / "files"), table, table, spark.createDataFrame([(7,)], "id long"), str(tmp_path / "out"))
    assert found(remaining_rows(spark, str(tmp_path / "files"), done, SCHEMA)) == [(5, "a@b.test", "a.json.gz")]
    assert {r["rows_removed"] for r in done.log.collect()} == {0} and done.superseded.count() == 0


def test_each_remaining_line_is_parsed_once(spark, tmp_path):
    land(tmp_path / "files", "a.json.gz", {"id": 5, "email": "a@b.test"}, {"id": 7, "email": "c@d.test"})
    table = spark.createDataFrame([], "id long, email string")
    done = erase_persons(str(tmp_path / "files"), table, table, spark.createDataFrame([(7,)], "id long"), str(tmp_path / "out"))
    rows = remaining_rows(spark, str(tmp_path / "files"), done, SCHEMA)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert found(rows) == [(5, "a@b.test", "a.json.gz")]
