"""Reference SQL (DuckDB) for what the streaming jobs hold after all input has been processed.

Most streaming answers equal a batch answer and reuse its SQL; these are the ones
of their own.
"""

from anonlytics.plans.demographics_sql import _PERSONS

DAILY_WINDOW_COUNTS_SQL = _PERSONS + """
SELECT timezone('UTC', date_trunc('day', timezone('UTC', extracted_ts))) AS window_start,
       timezone('UTC', date_trunc('day', timezone('UTC', extracted_ts)) + INTERVAL 1 DAY) AS window_end,
       country_lc AS country, CAST(count(*) AS BIGINT) AS persons
FROM p GROUP BY 1, 2, 3
"""

ROW_RULE_COUNTERS_SQL = """
WITH p AS (
    SELECT *,
           CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(birthday, '%Y-%m-%d')::DATE END AS bdate,
           upper(trim(address.country_code)) AS code
    FROM person_landing
), m AS (
    SELECT count(*) AS checked,
           count_if(id IS NULL) AS id_present,
           count_if(birthday IS NULL OR trim(birthday) = '') AS birthday_present,
           count_if(email IS NULL OR trim(email) = '') AS email_present,
           count_if(address IS NULL OR address.country IS NULL OR trim(address.country) = '') AS country_present,
           count_if(birthday IS NOT NULL AND trim(birthday) <> '' AND (bdate IS NULL OR year(bdate) < 1)) AS birthday_valid,
           count_if(bdate > DATE '2025-04-15' AND year(bdate) >= 1) AS birthday_not_future,
           count_if(email IS NOT NULL AND NOT contains(email, '@')) AS email_has_at,
           count_if(code IS NOT NULL AND code NOT IN (SELECT country_code FROM country_codes)) AS country_code_known,
           count_if(extracted_ts < TIMESTAMPTZ '2025-03-16 00:00:00+00') AS extracted_timely
    FROM p
)
SELECT rule_name, CAST(checked AS BIGINT) AS checked, CAST(failed AS BIGINT) AS failed
FROM (UNPIVOT m ON id_present, birthday_present, email_present, country_present, birthday_valid,
                   birthday_not_future, email_has_at, country_code_known, extracted_timely
      INTO NAME rule_name VALUE failed)
"""

# Gaps of over seven days between a country's records, up to 2025-04-15.
SILENT_COUNTRIES_SQL = """
WITH t AS (
    SELECT DISTINCT upper(trim(address.country_code)) AS country_code, loaded_ts FROM person_landing
    WHERE trim(address.country_code) <> ''
), g AS (SELECT *, lead(loaded_ts) OVER (PARTITION BY country_code ORDER BY loaded_ts) AS resumed_ts FROM t)
SELECT country_code, loaded_ts AS silent_since, loaded_ts + INTERVAL 7 DAY AS alert_ts, resumed_ts
FROM g WHERE loaded_ts + INTERVAL 7 DAY < coalesce(resumed_ts, TIMESTAMPTZ '2025-04-15 00:00:00+00')
"""
