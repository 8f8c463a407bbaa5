"""Hand-made inputs with known answers: ages and bands, anonymizer rules, windows, envelopes, retries."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.functions.persons import age_band, age_years, band_of_age, birthday_verdict, email_domain
from anonlytics.operators import pages as P
from anonlytics.operators.anonymize import Policy, SchemaConflictError, anonymize_nested, mask_fields
from anonlytics.operators.reshape import flatten_structs
from anonlytics.sources.rest import RetryPolicy, TransportError, fetch_one

AS_OF = dt.date(2025, 4, 15)

BIRTHDAYS = [
    ("2024-10-11", 0, "[01-10]", "ok"),
    ("2000-10-11", 24, "[21-30]", "ok"),
    ("1900-11-21", 124, "[121-130]", "ok"),
    ("1900-02-07", 125, "[121-130]", "ok"),
    ("25-03-31", None, None, "malformed"),
    ("2027-03-31", None, None, "future"),
    ("2025-04-15", 0, "[01-10]", "ok"),
    ("2025-04-16", None, None, "future"),
    ("2015-04-15", 10, "[01-10]", "ok"),
    ("2014-04-15", 11, "[11-20]", "ok"),
    ("1964-04-16", 60, "[51-60]", "ok"),
    ("1964-04-15", 61, "[61-70]", "ok"),
    ("1925-04-15", 100, "[91-100]", "ok"),
    ("1924-04-15", 101, "[101-110]", "ok"),
    ("2000-1-5", 25, "[21-30]", "ok"),
    ("2001-02-29", None, None, "malformed"),
    ("", None, None, "malformed"),
    ("1990-01-01T00:00:00", None, None, "malformed"),
    (" 1990-01-01", None, None, "malformed"),
    (None, None, None, "null"),
]


def test_birthday_vectors(spark):
    df = spark.createDataFrame([(b,) for b, *_ in BIRTHDAYS], "birthday string")
    got = df.select(
        age_years("birthday", AS_OF).alias("age"), age_band("birthday", AS_OF).alias("band"),
        birthday_verdict("birthday", AS_OF).alias("verdict"),
    ).collect()
    for (b, age, band, verdict), row in zip(BIRTHDAYS, got):
        assert (row["age"], row["band"], row["verdict"]) == (age, band, verdict), b


def test_leap_day_birthday_ages_on_first_of_march(spark):
    df = spark.createDataFrame([("2000-02-29",)], "birthday string")
    assert df.select(age_band("birthday", dt.date(2021, 2, 28))).first()[0] == "[11-20]"
    assert df.select(age_band("birthday", dt.date(2021, 3, 1))).first()[0] == "[21-30]"


def test_every_age_lies_inside_its_band(spark):
    df = spark.range(0, 131).select(F.col("id").cast("int").alias("age"))
    for row in df.select("age", band_of_age(F.col("age")).alias("band")).collect():
        lo, hi = (int(x) for x in row["band"].strip("[]").split("-"))
        assert lo <= max(row["age"], 1) <= hi


def test_email_domain_vectors(spark):
    cases = [("a@b@Example.ORG", "Example.ORG"), ("plain", "plain"), ("a@", ""), (None, None),
             ("  x@Gmail.COM ", "Gmail.COM ")]
    df = spark.createDataFrame(cases, "email string, expected string")
    for row in df.select(email_domain("email").alias("d"), "expected").collect():
        assert row["d"] == row["expected"]


NESTED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("Phone", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("work", T.StructType([T.StructField("email", T.StringType()),
                                        T.StructField("phone", T.StructType([T.StructField("home", T.StringType())]))])),
    T.StructField("kin", T.ArrayType(T.StructType([T.StructField("firstname", T.StringType())]))),
    T.StructField("address", T.StructType([T.StructField("street", T.StringType()),
                                           T.StructField("city", T.StringType())])),
])


@pytest.fixture()
def case_sensitive(spark):
    spark.conf.set("spark.sql.caseSensitive", "true")
    yield
    spark.conf.set("spark.sql.caseSensitive", "false")


def test_anonymizer_rules_at_every_depth(spark, case_sensitive):
    rows = [(1, "keep", None, "a@b@Example.ORG", ("w@example.org", ("1",)), [("A",)], None),
            (2, None, "555", None, None, None, ("1 Road", "Town"))]
    out = anonymize_nested(spark.createDataFrame(rows, NESTED)).collect()
    first, second = out
    assert first["Phone"] == "keep" and first["phone"] == "****"
    assert first["email_domain"] == "Example.ORG"
    assert first["work"]["email_domain"] == "example.org" and first["work"]["phone"]["home"] == "1"
    assert first["kin"][0]["firstname"] == "****"
    assert first["address"] is None
    assert second["phone"] == "****" and second["email_domain"] is None
    assert second["address"]["street"] == "****" and second["address"]["city"] == "Town"
    parity = anonymize_nested(spark.createDataFrame(rows, NESTED), Policy(descend_collections=False)).collect()
    assert parity[0]["kin"][0]["firstname"] == "A"


def test_masking_keeps_email_and_birthday(spark):
    df = spark.createDataFrame([(1, "x", "a@b.c", "2000-01-01")], "id long, firstname string, email string, birthday string")
    row = mask_fields(df).first()
    assert (row["firstname"], row["email"], row["birthday"]) == ("****", "a@b.c", "2000-01-01")


def test_name_collisions_fail_before_reading(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(SchemaConflictError):
        flatten_structs(df)
    both = spark.createDataFrame([("x@y.z", "y.z")], "email string, email_domain string")
    with pytest.raises(SchemaConflictError):
        anonymize_nested(both)


WINDOW_CASES = [
    ("2024-12-30", "2025-01-31", 20, [("2024-12-30", "2025-01-18"), ("2025-01-19", "2025-01-31")]),
    ("2023-01-30", "2025-03-31", 365,
     [("2023-01-30", "2024-01-29"), ("2024-01-30", "2025-01-28"), ("2025-01-29", "2025-03-31")]),
    ("2025-01-31", None, 365, [("2025-01-31", "2025-04-15")]),
    ("2025-03-31", "2023-01-30", 365, []),
    ("25-03-31", None, 365, []),
    ("2025-01-01", "2025-01-01", 365, [("2025-01-01", "2025-01-01")]),
    ("2025-04-15", None, 365, []),
    ("2025-04-05", "2025-04-30", 10, [("2025-04-05", "2025-04-14"), ("2025-04-25", "2025-04-30")]),
]


def _page(status, code, data):
    env = {"code": code, "data": data}
    if status is not None:
        env["status"] = status
    return json.dumps(env)


def test_envelope_vectors(spark):
    person = {"id": 1, "email": "a@b.c"}
    rows = [
        (1, 1, 1, "u", "2000-01-01", "2000-12-31", 200, None, _page("OK", 200, [person, person])),
        (2, 2, 1, "u", "2000-01-01", "2000-12-31", 200, None, _page("OK", 200, [])),
        (3, 3, 1, "u", "2000-01-01", "2000-12-31", 200, None, _page("ok", 200, [person])),
        (4, 4, 1, "u", "2000-01-01", "2000-12-31", 200, None, _page("OK", 500, [person])),
        (5, 5, 1, "u", "2000-01-01", "2000-12-31", 200, None, _page(None, 200, [person])),
        (6, 6, 1, "u", "2000-01-01", "2000-12-31", None, "connection_error", None),
    ]
    log = spark.createDataFrame(
        rows, "fetch_id long, request_id long, attempt int, url string, window_start string, window_end string, "
              "http_status int, error string, body string")
    passed = {r["request_id"]: r["persons"] for r in P.envelope_filter(log).collect()}
    assert passed == {1: 2, 2: 0}
    dropped = {r["reason"]: r["requests"] for r in P.dropped_pages(log).collect()}
    assert dropped == {"status": 1, "code": 1, "no_status": 1, "no_page": 1}


class Scripted:
    """A transport answering from a fixed list of responses (made up for the test)."""

    def __init__(self, responses):
        self.responses = list(responses)

    def __call__(self, url, timeout):
        r = self.responses.pop(0)
        if isinstance(r, Exception):
            raise r
        return r


OK = (200, '{"status": "OK", "code": 200, "data": []}')


@pytest.mark.parametrize("responses,attempts,sleeps,outcome", [
    ([OK], 1, [0.5], "ok"),
    ([(500, '{"code": 500}'), OK], 2, [0.5, 60, 0.5], "ok"),
    ([TransportError("connection_error"), (200, "<html>"), OK], 3, [60, 60, 0.5], "ok"),
    ([(404, '{"code": 404}')] * 4, 4, [0.5, 60, 0.5, 60, 0.5, 60, 0.5], "failed"),
    ([TransportError("read_timeout")], 1, [], "failed"),
])
def test_retry_policy_vectors(responses, attempts, sleeps, outcome):
    slept = []
    r = fetch_one("http://persons.test/x", Scripted(responses), RetryPolicy(), slept.append)
    assert (r["attempts"], r["outcome"]) == (attempts, outcome)
    assert slept == sleeps
    assert r["sleep_seconds"] == sum(sleeps)
