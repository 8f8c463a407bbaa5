"""Person JSON files, the SQL-text answers and the fail-fast birthday option."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from anonlytics.operators.anonymize import Policy, anonymize_nested
from anonlytics.operators.pages import is_json, is_json_object
from anonlytics.operators.reshape import blank_to_null
from anonlytics.plans import demographics as demo
from anonlytics.plans.demographics import anonymized_flat
from anonlytics.plans.report_sql import sql_answers
from anonlytics.sources.tables import read_person_json, read_persons
from tests.oracle import normalize

# A person record made up for the test, in the persons API's shape.
PERSON = {
    "id": 7, "firstname": "Robin", "lastname": "Sample", "email": "robin@example.org", "phone": "+15555550100",
    "birthday": "1900-02-07", "gender": "female",
    "address": {"id": 3, "street": "12 Test Road", "streetName": "Test Road", "buildingNumber": "12",
                "city": "Testheim", "zipcode": "01234", "country": "Germany", "country_code": "DE",
                "coordinates": {"latitude": 51.5, "longitude": 10.25}},
    "website": "http://example.org", "image": "http://example.org/7.png",
}


def test_pretty_printed_person_json(spark, scratch_dir):
    path = os.path.join(scratch_dir, "person.json")
    with open(path, "w") as f:
        json.dump(PERSON, f, indent=2)
    row = anonymized_flat(read_person_json(spark, path, multi_line=True)).first()
    assert row["age_range"] == "[121-130]"
    assert row["email_domain"] == "example.org"
    assert row["address_zipcode"] == "****" and row["address_coordinates_latitude"] == "****"
    assert row["address_city"] == "Testheim" and row["extracted_ts_utc"] == "2025-04-15 00:00:00.000"
    assert len(row) == 20


def test_sql_text_answers_equal_dataframe_answers(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    answers = sql_answers(anonymized_flat(read_persons(spark, data_dir)))
    jobs = {
        "country_provider_share": demo.country_provider_share,
        "top_countries_ranked": demo.top_countries_ranked,
        "top_countries_limit": demo.top_countries_limit,
        "count_over_age": demo.count_over_age,
    }
    for name, df in answers.items():
        got = sorted(repr(normalize(r)) for r in df.collect())
        want = sorted(repr(normalize(r)) for r in jobs[name](spark, data_dir).collect())
        assert got == want, name


def test_fail_fast_birthdays_do_not_quote_the_value(spark):
    df = spark.createDataFrame([(1, "25-03-31")], "id long, birthday string")
    with pytest.raises((PySparkException, CapturedException)) as err:
        anonymize_nested(df, Policy(birthday_errors="fail")).collect()
    assert "25-03-31" not in str(err.value)
    assert anonymize_nested(df).first()["age_range"] is None


def test_sql_over_the_anonymized_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = lambda df: sorted(repr(normalize(r)) for r in df.collect())
    assert rows(demo.sql_over_frame(spark, data_dir, provider="GMail")) == rows(
        demo.landing_report(spark, data_dir).where("metric <> 'rows'"))
    assert demo.sql_over_frame(spark, data_dir, provider="' OR '%").where("metric = 'top_limit'").isEmpty()
    assert demo.sql_over_frame(spark, data_dir, "SELECT count(*) AS n FROM df_anonymized_persons").first()["n"] > 0


@pytest.mark.parametrize("body,whole,is_object", [
    ('{"a":1}', True, True), ('{"a":1} junk', False, False), ("{'a':1}", False, False), ("null", True, False),
    ("123", True, False), ('"x"', True, False), ("[1]", True, False), ("", False, False), (None, False, False), ("1,2", False, False)])
def test_json_bodies(spark, body, whole, is_object):
    df = spark.createDataFrame([(body,)], "body string")
    assert tuple(df.select(is_json(df["body"]), is_json_object(df["body"])).first()) == (whole, is_object)


def test_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\t Bonn\n",), ("\n\t ",)], "city string")
    assert [r[0] for r in df.select(blank_to_null(df["city"])).collect()] == ["Bonn", None]
