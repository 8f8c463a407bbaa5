"""Every person-table job agrees with its reference SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from anonlytics.plans import demographics as demo
from anonlytics.plans import demographics_sql as sql
from tests.oracle import assert_same

CASES = [
    (demo.filter_country, sql.PERSONS_IN_GERMANY_SQL),
    (demo.filter_provider, sql.GMAIL_PERSONS_SQL),
    (demo.filter_band_above, sql.PERSONS_BANDED_OVER_60_SQL),
    (demo.count_rows, sql.COUNT_ROWS_SQL),
    (demo.count_where, sql.GMAIL_ROW_COUNT_SQL),
    (demo.count_by_group, sql.GMAIL_USERS_BY_COUNTRY_SQL),
    (demo.share_of_total, sql.GMAIL_SHARE_SQL),
    (demo.rank_groups, sql.COUNTRIES_RANKED_BY_GMAIL_SQL),
    (demo.top_k_with_ties, sql.TOP_DOMAINS_WITH_TIES_SQL),
    (demo.top_k_limit, sql.TOP_DOMAINS_LIMIT_SQL),
    (demo.email_domain, sql.EMAIL_DOMAIN_SQL),
    (demo.age_years, sql.AGE_YEARS_SQL),
    (demo.validate_birthday, sql.BIRTHDAY_VERDICT_SQL),
    (demo.age_band, sql.AGE_BAND_SQL),
    (demo.stamp_extracted_ts, sql.STAMPED_PERSONS_SQL),
    (demo.flatten_structs, sql.FLATTENED_PERSONS_SQL),
    (demo.birthday_rejects, sql.BIRTHDAY_REJECTS_SQL),
    (demo.top_domains_per_country, sql.TOP_DOMAINS_PER_COUNTRY_SQL),
    (demo.age_band_share_by_country, sql.AGE_BAND_SHARE_BY_COUNTRY_SQL),
    (demo.distinct_domains_per_country, sql.DISTINCT_DOMAINS_PER_COUNTRY_SQL),
    (demo.daily_country_counts, sql.DAILY_COUNTRY_COUNTS_SQL),
    (demo.report_by_batch, sql.REPORT_BY_BATCH_SQL),
    (demo.standardize, sql.STANDARDIZED_PERSONS_SQL),
    (demo.reporting_mart, sql.REPORTING_MART_SQL),
    (demo.country_provider_share, sql.GERMAN_GMAIL_SHARE_SQL),
    (demo.top_countries_ranked, sql.TOP_GMAIL_COUNTRIES_RANKED_SQL),
    (demo.top_countries_limit, sql.TOP_GMAIL_COUNTRIES_LIMIT_SQL),
    (demo.count_over_age, sql.PERSONS_OVER_60_SQL),
    (demo.count_over_age_provider, sql.GMAIL_USERS_OVER_60_SQL),
    (demo.age_band_histogram, sql.AGE_BAND_HISTOGRAM_SQL),
    (demo.domain_counts, sql.DOMAIN_COUNTS_SQL),
    (demo.provider_share_by_country, sql.GMAIL_SHARE_BY_COUNTRY_SQL),
    (demo.gender_by_band, sql.GENDER_BY_BAND_SQL),
    (demo.demographic_cube, sql.DEMOGRAPHIC_CUBE_SQL),
    (demo.landing_report, sql.LANDING_REPORT_SQL),
    (demo.anonymize_table, sql.ANONYMIZED_FLAT_SQL),
    (demo.k_anonymity_report, sql.K_ANONYMITY_SQL),
    (demo.pii_leak_check, sql.PII_LEAKS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, reference):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    assert_same(job(spark, data_dir), data_dir, reference)
