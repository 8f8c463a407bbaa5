"""Landing-hygiene and quality jobs agree with their reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from anonlytics.plans import staging as st
from anonlytics.plans import staging_sql as sql
from tests.oracle import assert_same

CASES = [
    (st.dedup_exact, sql.DISTINCT_ROWS_SQL),
    (st.batch_summary, sql.BATCH_SUMMARY_SQL),
    (st.late_rows, sql.LATE_ROWS_SQL),
    (st.id_conflicts, sql.ID_CONFLICTS_SQL),
    (st.merge_by_key, sql.NEWEST_PER_ID_SQL),
    (st.deduped_report, sql.DEDUPED_REPORT_SQL),
    (st.person_history, sql.PERSON_HISTORY_SQL),
    (st.staging_changes, sql.STAGING_CHANGES_SQL),
    (st.batch_drift, sql.BATCH_DRIFT_SQL),
    (st.k_anonymous_release, sql.K_ANONYMOUS_RELEASE_SQL),
    (st.country_consistency, sql.COUNTRY_CODES_WITH_MANY_NAMES_SQL),
    (st.unknown_country_codes, sql.UNKNOWN_COUNTRY_CODES_SQL),
    (st.completeness_profile, sql.COMPLETENESS_PROFILE_SQL),
    (st.quality_metrics, sql.QUALITY_METRICS_SQL),
    (st.quality_gate, sql.QUALITY_BREACHES_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, reference):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    assert_same(job(spark, data_dir), data_dir, reference)
