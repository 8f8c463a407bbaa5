"""Complete scans and streams of the persons API, with made-up transports."""

from __future__ import annotations

import datetime as dt
import functools
import os

import pytest
from pyspark.sql import functions as F

from anonlytics.operators.reports import country_summary, demographic_report
from anonlytics.sources.complete_scan import IncompleteScan, scan_completely
from anonlytics.sources.rest import PersonsApiDataSource, RetryPolicy, fetch_requests
from anonlytics.streaming import scan_report
from tests import fake_api

START, END = dt.date(1989, 11, 1), dt.date(1990, 4, 30)


def fetcher(transport):
    policy = RetryPolicy(max_attempts=1, throttle_s=0.5, retry_sleep_s=0)
    return functools.partial(fetch_requests, transport=transport, policy=policy, parallelism=2, sleep=lambda s: None)


def expected():
    days = [START + dt.timedelta(days=i) for i in range((END - START).days + 1)]
    return sorted(d.toordinal() * 100 + i for d in days for i in range(min(10, fake_api.persons_born(d))))


@pytest.mark.parametrize("interval", [365, 61, 1])
def test_every_person_comes_once_whatever_the_windows(spark, scratch_dir, interval):
    scan = scan_completely(spark, fetcher(fake_api.capped_pages), START, END, scratch_dir, page_limit=10, interval_days=interval)
    assert sorted(r["id"] for r in scan.persons.collect()) == expected()
    assert [tuple(r) for r in scan.cut_days.collect()] == [(dt.date(1990, 3, 5), 10)]
    calls = scan.calls.collect()
    assert all(c["sleep_seconds"] == 1.0 for c in calls)  # two tasks at half the rate each
    assert sum(c["persons"] for c in calls if not c["full"] or c["window_start"] == c["window_end"]) == len(expected())


def test_few_answers_are_fetched_in_vain(spark, scratch_dir):
    scan = scan_completely(spark, fetcher(fake_api.capped_pages), START, END, scratch_dir, page_limit=10, interval_days=64)
    calls = scan.calls.collect()
    in_vain = [c for c in calls if c["full"] and c["window_start"] < c["window_end"]]
    assert in_vain and 3 * len(in_vain) < len(calls)
    days = sorted(d for c in calls if c not in in_vain for d in range(c["window_start"].toordinal(), c["window_end"].toordinal() + 1))
    assert days == list(range(START.toordinal(), END.toordinal() + 1))


def test_a_scan_goes_on_after_the_api_was_down(spark, scratch_dir):
    run = functools.partial(scan_completely, spark, start=START, end=END, work_dir=scratch_dir, page_limit=10, interval_days=61)
    with pytest.raises(IncompleteScan):
        run(fetcher(fake_api.down_after_1989))
    answered = {r["url"] for r in spark.read.parquet(f"{scratch_dir}/answers").where("outcome = 'ok'").collect()}
    scan = run(fetcher(fake_api.capped_pages))
    assert sorted(r["id"] for r in scan.persons.collect()) == expected()
    good = [r["url"] for r in scan.calls.where("outcome = 'ok'").collect()]
    assert answered and answered < set(good) and len(good) == len(set(good))


def test_the_api_stream_goes_on_at_the_next_window(spark, scratch_dir):
    spark.dataSource.register(PersonsApiDataSource)
    for end in ("1990-01-31", "1990-01-31", "1990-04-30"):
        responses = (
            spark.readStream.format("persons_api").option("start_date", "1989-11-01").option("end_date", end)
            .option("as_of", "2025-04-15").option("interval_days", "5").option("quantity", "1000")
            .option("throttle_s", "0").option("transport", "tests.fake_api:capped_pages").load()
        )
        scan_report.follow_scan(scan_report.answered_windows(responses), f"{scratch_dir}/out", f"{scratch_dir}/progress")
        persons = spark.read.parquet(f"{scratch_dir}/out/persons")
        last = dt.date.fromisoformat(end)
        ids = sorted(r["id"] for r in persons.collect())
        assert len(ids) == len(set(ids)) and set(ids) <= set(expected()) and max(ids) // 100 in range(last.toordinal() - 3, last.toordinal() + 1)
        assert scan_report.current_report(spark, f"{scratch_dir}/out").where("metric = 'rows'").first()["value"] == len(ids)
