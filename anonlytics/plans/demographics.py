"""Jobs over the landed person records: anonymized views, counts, ranks and reports.

Each job takes ``(spark, data_dir)``, reads ``person_landing`` (and lookups) from
``data_dir`` and returns a DataFrame. Jobs whose result is a table of record
(anonymized table, mart, report, quarantine) write it under the shared work folder
and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.functions.persons import (
    band_of_age,
    birthday_verdict,
    country_key,
    domain_key,
    email_domain as email_domain_col,
    is_provider,
    utc_day,
    with_age,
    with_birth_date,
)
from anonlytics.operators import analytics as A
from anonlytics.operators import reports as R
from anonlytics.operators.anonymize import anonymize_nested as anonymize_nested_op
from anonlytics.operators.anonymize import mask_fields as mask_fields_op
from anonlytics.operators.privacy_checks import (
    assert_no_masked_leak,
    k_anonymity_summary,
    leak_counts,
    masked_output_columns,
)
from anonlytics.operators.reshape import flatten_structs as flatten_op
from anonlytics.operators.reshape import stamp_extracted_ts as stamp_op
from anonlytics.operators.reshape import standardize as standardize_op
from anonlytics.plans.report_sql import DEMOGRAPHIC_ANSWERS, select_from
from anonlytics.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, new_job_dir
from anonlytics.sources.sinks import materialize
from anonlytics.sources.tables import read_persons, read_table

MASKED_FLAT = [
    "firstname", "lastname", "phone", "address_street", "address_streetName", "address_buildingNumber",
    "address_zipcode", "address_coordinates_latitude", "address_coordinates_longitude",
]


def anonymized_flat(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Mask, reduce e-mail and birthday, stamp the run and flatten: the analysis table."""
    return flatten_op(stamp_op(anonymize_nested_op(raw, as_of=as_of), run_ts))


def _gmail(provider: str = "gmail"):
    return F.coalesce(is_provider(email_domain_col("email"), provider), F.lit(False))


def _country():
    return country_key(F.col("address.country"))


def _aged(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """Landed records with ``__age`` computed once per row."""
    return with_age(read_persons(spark, data_dir), "birthday", as_of, "__age")


def _verdict(as_of: dt.date = DEFAULT_AS_OF):
    """The birthday verdict from the date parsed by ``with_birth_date``."""
    return birthday_verdict("birthday", as_of, F.col("__birth"))


# ---------------------------------------------------------------- anonymized views

def anonymize_table(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the flat anonymized table and return it."""
    flat = anonymized_flat(read_persons(spark, data_dir), as_of, run_ts)
    return materialize(flat, new_job_dir(spark, "anonymize_table"))


def filter_country(spark: SparkSession, data_dir: str, country: str = "germany") -> DataFrame:
    """Anonymized persons living in ``country`` (case-insensitive, untrimmed)."""
    return A.filter_country(anonymized_flat(read_persons(spark, data_dir)), country)


def filter_provider(spark: SparkSession, data_dir: str, provider: str = "gmail") -> DataFrame:
    """Anonymized persons whose e-mail domain belongs to ``provider``."""
    return A.filter_provider(anonymized_flat(read_persons(spark, data_dir)), provider)


def filter_band_above(spark: SparkSession, data_dir: str, threshold: int = 60) -> DataFrame:
    """Anonymized persons whose age band lies wholly above ``threshold``."""
    A.check_band_threshold(threshold)
    return A.filter_band_above(anonymized_flat(read_persons(spark, data_dir)), threshold)


def mask_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records with the nine identifying fields overwritten, nesting kept."""
    return mask_fields_op(read_persons(spark, data_dir))


def anonymize_nested(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Landed records anonymized at every depth, not flattened."""
    return anonymize_nested_op(read_persons(spark, data_dir), as_of=as_of)


def stamp_extracted_ts(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Landed records with the run stamp added."""
    return stamp_op(read_persons(spark, data_dir), run_ts)


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records flattened to '_'-joined leaf columns."""
    return flatten_op(read_persons(spark, data_dir))


def email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, email and its domain."""
    return read_persons(spark, data_dir).select("id", "email", email_domain_col("email").alias("email_domain"))


def age_years(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """id, birthday and completed years on ``as_of``."""
    return _aged(spark, data_dir, as_of).select("id", "birthday", F.col("__age").alias("age"))


def validate_birthday(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """id and a verdict: 'null', 'malformed', 'future' or 'ok'."""
    return with_birth_date(read_persons(spark, data_dir)).select("id", _verdict(as_of=as_of).alias("verdict"))


def age_band(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """id and its ten-year age band."""
    return _aged(spark, data_dir, as_of).select("id", band_of_age(F.col("__age")).alias("age_range"))


def birthday_rejects(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine rows with a malformed or future birthday; the birthday itself is not kept.

    The accepted rows go on to the anonymized table; both are written from one
    scan of the tagged records.
    """
    job = new_job_dir(spark, "birthday_rejects")
    raw = read_persons(spark, data_dir)
    tagged = with_birth_date(raw).withColumn("__verdict", _verdict(as_of=as_of)).drop("__birth")
    rejects = tagged.where(F.col("__verdict").isin("malformed", "future")).select(
        "id", "batch_id", "source_file", F.col("__verdict").alias("reason")
    )
    quarantine = materialize(rejects, f"{job}/quarantine")
    accepted = tagged.where(~F.col("__verdict").isin("malformed", "future")).drop("__verdict")
    materialize(anonymized_flat(accepted, as_of), f"{job}/accepted")
    return quarantine


def pii_leak_check(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per string output column, rows still carrying one of the row's raw values; fails on a masked leak."""
    leaks = materialize(leak_counts(read_persons(spark, data_dir), as_of), new_job_dir(spark, "pii_leak_check"))
    assert_no_masked_leak(leaks, masked_output_columns(MASKED_FLAT))
    return leaks


def k_anonymity_report(spark: SparkSession, data_dir: str, k: int = 5, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many anonymized rows share their country, city, age band and gender with fewer than k-1 others."""
    return k_anonymity_summary(anonymized_flat(read_persons(spark, data_dir), as_of), k)


def standardize(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Trimmed, case-normalized, lookup-named rows of the anonymized table, written."""
    flat = anonymized_flat(read_persons(spark, data_dir), as_of)
    codes = read_table(spark, data_dir, "country_codes")
    out = standardize_op(flat, codes, drop=tuple(MASKED_FLAT) + ("source_file",))
    return materialize(out, new_job_dir(spark, "standardize"))


# ---------------------------------------------------------------- counts and shares

def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of landed rows."""
    return A.count_rows(read_persons(spark, data_dir))


def count_where(spark: SparkSession, data_dir: str, provider: str = "gmail") -> DataFrame:
    """Number of rows whose e-mail belongs to ``provider``."""
    return A.count_where(read_persons(spark, data_dir), _gmail(provider))


def share_of_total(spark: SparkSession, data_dir: str, provider: str = "gmail") -> DataFrame:
    """Provider users per 100 rows, all rows in the total."""
    return A.share_of_total(read_persons(spark, data_dir), _gmail(provider))


def count_by_group(spark: SparkSession, data_dir: str, provider: str = "gmail") -> DataFrame:
    """Provider users per lower-cased country."""
    return A.count_by_group(read_persons(spark, data_dir), _country(), _gmail(provider))


def rank_groups(spark: SparkSession, data_dir: str, provider: str = "gmail") -> DataFrame:
    """Countries ranked by provider users, ties sharing a rank."""
    counts = A.count_by_group(read_persons(spark, data_dir), _country(), _gmail(provider))
    return A.rank_groups(counts, "gmail_users")


def _domain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_persons(spark, data_dir).where(F.col("email").isNotNull())
    return A.count_by_group(raw, domain_key("email"), None, "domain", "rows")


def top_k_with_ties(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """E-mail domains ranked within the top ``k`` by rows, ties kept."""
    return A.top_k_with_ties(_domain_rows(spark, data_dir), "rows", k)


def top_k_limit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """At most ``k`` e-mail domains by rows, ties broken by domain."""
    return A.top_k_limit(_domain_rows(spark, data_dir), "rows", "domain", k)


def domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per lower-cased e-mail domain."""
    return R.domain_counts(read_persons(spark, data_dir))


def top_domains_per_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per country, the ``k`` e-mail domains with the most rows, ties kept."""
    raw = read_persons(spark, data_dir).where(F.col("email").isNotNull())
    counts = raw.groupBy(_country().alias("country"), domain_key("email").alias("domain")).agg(
        F.count(F.lit(1)).alias("persons")
    )
    return A.rank_within(counts, "country", "persons", k)


def age_band_share_by_country(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per country and age band: persons and their share of the country's rows."""
    from pyspark.sql import Window

    counts = _aged(spark, data_dir, as_of).groupBy(
        _country().alias("country"), band_of_age(F.col("__age")).alias("age_range")
    ).agg(F.count(F.lit(1)).alias("persons"))
    total = F.sum("persons").over(Window.partitionBy("country"))
    return counts.withColumn("pct", F.col("persons").cast("double") * 100.0 / total.cast("double"))


def distinct_domains_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: exact distinct domains, distinct ids and rows."""
    return read_persons(spark, data_dir).groupBy(_country().alias("country")).agg(
        F.count_distinct(domain_key("email")).alias("domains"),
        F.count_distinct("id").alias("persons"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_country_counts(spark: SparkSession, data_dir: str, provider: str = "gmail") -> DataFrame:
    """Rows and provider users per UTC extraction day and country."""
    return read_persons(spark, data_dir).groupBy(
        utc_day("extracted_ts").alias("day"), _country().alias("country")
    ).agg(F.count(F.lit(1)).alias("persons"), F.count_if(_gmail(provider)).alias("gmail_users"))


def provider_share_by_country(spark: SparkSession, data_dir: str, provider: str = "gmail") -> DataFrame:
    """Per country: rows, provider users and their share."""
    counts = read_persons(spark, data_dir).groupBy(_country().alias("country")).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(_gmail(provider)).alias("gmail_users")
    )
    return counts.withColumn(
        "gmail_pct", F.col("gmail_users").cast("double") * 100.0 / F.col("persons").cast("double")
    )


def age_band_histogram(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows per age band, NULL band included."""
    return _aged(spark, data_dir, as_of).groupBy(band_of_age(F.col("__age")).alias("age_range")).agg(
        F.count(F.lit(1)).alias("persons")
    )


def gender_by_band(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows per (age band, lower-cased trimmed gender)."""
    return _aged(spark, data_dir, as_of).groupBy(
        band_of_age(F.col("__age")).alias("age_range"), F.lower(F.trim("gender")).alias("gender")
    ).agg(F.count(F.lit(1)).alias("persons"))


# ---------------------------------------------------------------- the four demographic questions

def country_provider_share(spark: SparkSession, data_dir: str, country: str = "germany",
                           provider: str = "gmail") -> DataFrame:
    """Percentage of all rows living in ``country`` and using ``provider``."""
    pred = _gmail(provider) & F.coalesce(_country() == country.lower(), F.lit(False))
    return A.share_of_total(read_persons(spark, data_dir), pred, "german_gmail_users_percentage")


def top_countries_ranked(spark: SparkSession, data_dir: str, k: int = 3, provider: str = "gmail") -> DataFrame:
    """Countries ranked 1..k by provider users, ties kept."""
    counts = A.count_by_group(read_persons(spark, data_dir), _country(), _gmail(provider), "country", "cnt")
    return A.top_k_with_ties(counts, "cnt", k).select("country", "rank")


def top_countries_limit(spark: SparkSession, data_dir: str, k: int = 3, provider: str = "gmail") -> DataFrame:
    """The first ``k`` countries by provider users, ties by country, NULL last."""
    counts = A.count_by_group(read_persons(spark, data_dir), _country(), _gmail(provider), "country",
                              "gmail_users_count")
    return A.top_k_limit(counts, "gmail_users_count", "country", k, position_name=None)


def count_over_age(spark: SparkSession, data_dir: str, threshold: int = 60, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose age is above ``threshold``, any provider."""
    A.check_band_threshold(threshold)
    pred = F.coalesce(F.col("__age") > threshold, F.lit(False))
    return A.count_where(_aged(spark, data_dir, as_of), pred, f"count_people_over_{threshold}")


def count_over_age_provider(spark: SparkSession, data_dir: str, threshold: int = 60, provider: str = "gmail",
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Provider users whose age is above ``threshold``."""
    A.check_band_threshold(threshold)
    pred = _gmail(provider) & F.coalesce(F.col("__age") > threshold, F.lit(False))
    return A.count_where(_aged(spark, data_dir, as_of), pred, f"{provider}_users_over_{threshold}")


# ---------------------------------------------------------------- reports and marts

def landing_report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The five demographic answers over the landed records.

    The anonymized table is written once and every answer is read from it; the
    report is written too.
    """
    job = new_job_dir(spark, "landing_report")
    flat = materialize(anonymized_flat(read_persons(spark, data_dir), as_of), f"{job}/anonymized")
    return materialize(R.demographic_report(R.country_summary(flat)), f"{job}/report")


def report_by_batch(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows, German Gmail share and persons over 60 per landing batch."""
    return R.report_by_batch(anonymized_flat(read_persons(spark, data_dir), as_of))


def reporting_mart(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Person counts by country, e-mail domain and age band, written as a mart."""
    mart = R.reporting_mart(anonymized_flat(read_persons(spark, data_dir), as_of))
    return materialize(mart, new_job_dir(spark, "reporting_mart"))


def demographic_cube(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Persons and Gmail users by country and band, with subtotals and a total."""
    return R.demographic_cube(anonymized_flat(read_persons(spark, data_dir), as_of))


def sql_over_frame(spark: SparkSession, data_dir: str, statement: str = DEMOGRAPHIC_ANSWERS, country: str = "germany",
                   provider: str = "gmail", k: int = 3) -> DataFrame:
    """A SELECT over the anonymized table, by default the four demographic answers."""
    flat = anonymized_flat(read_persons(spark, data_dir))
    return select_from(flat, statement, country=country, provider=provider, k=k)
