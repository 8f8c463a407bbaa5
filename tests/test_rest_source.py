"""The persons API as a Spark data source and as a distributed fetch, with a made-up transport."""

from __future__ import annotations

import io
import urllib.request

from pyspark.sql import functions as F
from anonlytics.sources.rest import PersonsApiDataSource, resolve_transport
from anonlytics.sources.tables import ENVELOPE
from tests import fake_api


def test_data_source_reads_every_window(spark):
    spark.dataSource.register(PersonsApiDataSource)
    df = (
        spark.read.format("persons_api")
        .option("start_date", "2023-01-30").option("end_date", "2025-03-31").option("as_of", "2025-04-15")
        .option("interval_days", "365").option("target_rows", "30").option("parallelism", "2")
        .option("throttle_s", "0").option("retry_sleep_s", "0")
        .option("transport", "tests.fake_api:pages")
        .load()
    )
    rows = df.orderBy("window_start").collect()
    assert [(r["window_start"], r["window_end"]) for r in rows] == [
        ("2023-01-30", "2024-01-29"), ("2024-01-30", "2025-01-28"), ("2025-01-29", "2025-03-31")]
    assert all(r["outcome"] == "ok" and r["attempts"] == 1 for r in rows)
    persons = df.select(F.inline(F.from_json("body", ENVELOPE).getField("data")))
    assert persons.count() == 3 * 15


def test_requests_carry_headers_method_and_body(monkeypatch):
    sent = []

    class Answer(io.BytesIO):
        status = 200

    def urlopen(request, timeout):
        sent.append((request.get_method(), request.get_header("Authorization"), request.data, timeout))
        return Answer(b"{}")

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    # The token is made up for this test.
    options = {"header.authorization": "Bearer made-up", "method": "POST", "body": "q=1"}
    assert resolve_transport(options)("http://persons.test/x", 5.0) == (200, "{}")
    assert resolve_transport({})("http://persons.test/x", 5.0) == (200, "{}")
    assert sent == [("POST", "Bearer made-up", b"q=1", 5.0), ("GET", None, None, 5.0)]
