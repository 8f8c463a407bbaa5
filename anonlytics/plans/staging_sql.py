"""Reference SQL (DuckDB dialect) for the jobs in ``staging`` at their defaults (as_of 2025-04-15)."""

from anonlytics.plans.demographics_sql import _PERSONS, _REPORT_BODY, STANDARDIZED_PERSONS_SQL

PERSON_COLUMNS = (
    "id, firstname, lastname, email, phone, birthday, gender, address, website, image, "
    "batch_id, extracted_ts, loaded_ts, source_file"
)

# Leaf fields of a landed person record, in schema order.
LEAF_FIELDS = (
    ("id", False), ("firstname", True), ("lastname", True), ("email", True), ("phone", True),
    ("birthday", True), ("gender", True), ("address.id", False), ("address.street", True),
    ("address.streetName", True), ("address.buildingNumber", True), ("address.city", True),
    ("address.zipcode", True), ("address.country", True), ("address.country_code", True),
    ("address.coordinates.latitude", False), ("address.coordinates.longitude", False),
    ("website", True), ("image", True), ("batch_id", False), ("extracted_ts", False),
    ("loaded_ts", False), ("source_file", True),
)

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM person_landing"

BATCH_SUMMARY_SQL = """
WITH runs AS (SELECT batch_id, max(extracted_ts) AS run_ts FROM person_landing GROUP BY 1),
d AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM person_landing) GROUP BY 1)
SELECT p.batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT p.id) AS BIGINT) AS persons,
       CAST(count(DISTINCT p.source_file) AS BIGINT) AS files,
       CAST(count(*) - any_value(d.distinct_rows) AS BIGINT) AS repeated_rows,
       any_value(r.run_ts) AS run_ts,
       CAST(count_if(p.extracted_ts < r.run_ts) AS BIGINT) AS late_rows,
       min(p.loaded_ts) AS first_loaded_ts, max(p.loaded_ts) AS last_loaded_ts
FROM person_landing p JOIN runs r USING (batch_id) JOIN d USING (batch_id)
GROUP BY 1
"""

LATE_ROWS_SQL = """
WITH runs AS (SELECT batch_id, max(extracted_ts) AS run_ts FROM person_landing GROUP BY 1)
SELECT p.id, p.batch_id, p.source_file, p.extracted_ts, r.run_ts, p.loaded_ts,
       CAST((epoch_us(r.run_ts) - epoch_us(p.extracted_ts)) // 1000000 AS BIGINT) AS lag_seconds
FROM person_landing p JOIN runs r USING (batch_id)
WHERE p.extracted_ts < r.run_ts
"""

ID_CONFLICTS_SQL = """
SELECT id, extracted_ts, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM (
    SELECT id, firstname, lastname, email, phone, birthday, gender, address, website, image, extracted_ts,
           count(*) AS n
    FROM person_landing GROUP BY ALL
) GROUP BY 1, 2 HAVING count(*) >= 2
"""

NEWEST_PER_ID_SQL = """
SELECT """ + PERSON_COLUMNS + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_ts DESC, loaded_ts DESC,
                                 source_file DESC, email ASC NULLS LAST, phone ASC NULLS LAST,
                                 firstname ASC NULLS LAST, lastname ASC NULLS LAST, birthday ASC NULLS LAST,
                                 gender ASC NULLS LAST, website ASC NULLS LAST, image ASC NULLS LAST,
                                 address ASC NULLS LAST, batch_id) AS rn
    FROM person_landing
) WHERE rn = 1
"""

PERSON_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM person_landing),
o AS (
    SELECT *, lag({'e': email, 'p': phone, 'a': address}) OVER w AS prev,
           row_number() OVER w AS pos
    FROM r
    WINDOW w AS (PARTITION BY id ORDER BY extracted_ts, loaded_ts, source_file, email NULLS LAST,
                 phone NULLS LAST, address NULLS LAST)
),
s AS (
    SELECT *, pos = 1 OR {'e': email, 'p': phone, 'a': address} IS DISTINCT FROM prev AS is_new FROM o
),
v AS (SELECT *, sum(CAST(is_new AS INTEGER)) OVER (PARTITION BY id ORDER BY pos) AS version FROM s)
SELECT id, CAST(version AS INTEGER) AS version, email, phone, address, extracted_ts AS valid_from,
       lead(extracted_ts) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(extracted_ts) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current
FROM v WHERE is_new
"""

COUNTRY_CODES_WITH_MANY_NAMES_SQL = """
SELECT code, list_sort(list(name)) AS names, CAST(sum(n) AS BIGINT) AS rows
FROM (
    SELECT upper(trim(address.country_code)) AS code, lower(trim(address.country)) AS name, count(*) AS n
    FROM person_landing
    WHERE coalesce(upper(trim(address.country_code)), '') <> '' AND coalesce(lower(trim(address.country)), '') <> ''
    GROUP BY 1, 2
) GROUP BY 1 HAVING count(*) > 1
"""

UNKNOWN_COUNTRY_CODES_SQL = """
SELECT upper(trim(address.country_code)) AS code, CAST(count(*) AS BIGINT) AS rows
FROM person_landing
WHERE address.country_code IS NOT NULL
  AND upper(trim(address.country_code)) NOT IN (SELECT country_code FROM country_codes)
GROUP BY 1
"""

COMPLETENESS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, CAST(count(*) AS BIGINT) AS rows, CAST(count_if({f} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count_if(trim({f}) = '') AS BIGINT)" if is_text else "CAST(0 AS BIGINT)")
    + " AS blanks FROM person_landing"
    for f, is_text in LEAF_FIELDS
)

QUALITY_METRICS_SQL = """
WITH p AS (
    SELECT *,
           CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(birthday, '%Y-%m-%d')::DATE END AS bdate,
           upper(trim(address.country_code)) AS code
    FROM person_landing
), codes AS (
    SELECT code, count(*) AS n, count(DISTINCT nullif(lower(trim(address.country)), '')) AS names
    FROM p WHERE code IS NOT NULL GROUP BY 1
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
           count_if(extracted_ts < TIMESTAMPTZ '2025-03-16 00:00:00+00') AS extracted_timely,
           count(*) - count(DISTINCT id) AS id_unique,
           (SELECT coalesce(sum(n), 0) FROM codes WHERE names > 1) AS country_code_consistent
    FROM p
), l AS (
    UNPIVOT m ON id_present, birthday_present, email_present, country_present, birthday_valid,
                 birthday_not_future, email_has_at, country_code_known, extracted_timely, id_unique,
                 country_code_consistent
    INTO NAME rule_name VALUE failed
)
SELECT q.rule_name, q.dimension, CAST(l.checked AS BIGINT) AS checked, CAST(l.failed AS BIGINT) AS failed,
       CAST(l.failed AS DOUBLE) * 100.0 / CAST(NULLIF(l.checked, 0) AS DOUBLE) AS fail_pct
FROM quality_rules q LEFT JOIN l USING (rule_name)
"""

QUALITY_BREACHES_SQL = "WITH metrics AS (" + QUALITY_METRICS_SQL + """)
SELECT m.rule_name, q.dimension, q.severity, m.failed, m.fail_pct, q.max_fail_pct
FROM metrics m JOIN quality_rules q USING (rule_name)
WHERE m.fail_pct > q.max_fail_pct
"""

DEDUPED_REPORT_SQL = _PERSONS.replace("FROM person_landing", "FROM (" + NEWEST_PER_ID_SQL + ")") + _REPORT_BODY

# Each batch's mix of values against that of the batch before it.
BATCH_DRIFT_SQL = _PERSONS + """
, b AS (
    SELECT batch_id, count(*) AS n, lag(batch_id) OVER (ORDER BY min(loaded_ts), batch_id) AS prev
    FROM p GROUP BY 1
),
v AS (
    SELECT batch_id, 'country' AS attribute, country_lc AS value FROM p
    UNION ALL SELECT batch_id, 'email_domain', lower(dom) FROM p
    UNION ALL SELECT batch_id, 'age_range', band FROM p
),
s AS (
    SELECT v.batch_id, attribute, value, count(*) / any_value(b.n) AS share
    FROM v JOIN b USING (batch_id) GROUP BY 1, 2, 3
),
both_batches AS (
    SELECT b.batch_id, prev, attribute, value, share AS now, 0 AS before FROM b JOIN s ON s.batch_id = b.batch_id
    UNION ALL
    SELECT b.batch_id, prev, attribute, value, 0, share FROM b JOIN s ON s.batch_id = b.prev
)
SELECT batch_id, attribute, prev AS previous_batch_id, sum(abs(moved)) / 2 AS distance
FROM (SELECT batch_id, prev, attribute, value, sum(now) - sum(before) AS moved FROM both_batches GROUP BY ALL)
WHERE prev IS NOT NULL GROUP BY 1, 2, 3
"""

# The newest-wins table is built anew after every batch and compared with the one before.
STAGING_CHANGES_SQL = """
WITH b AS (SELECT batch_id, row_number() OVER (ORDER BY min(loaded_ts), batch_id) AS pos FROM person_landing GROUP BY 1),
steps AS (
    SELECT applied.pos, applied.batch_id AS applied_batch, p.*
    FROM b AS applied JOIN b AS landed ON landed.pos <= applied.pos JOIN person_landing p ON p.batch_id = landed.batch_id
),
snapshots AS (""" + NEWEST_PER_ID_SQL.replace("PARTITION BY id", "PARTITION BY pos, id").replace(
    "FROM person_landing", "FROM steps").replace("SELECT id,", "SELECT pos, applied_batch, id,") + """),
pairs AS (
    SELECT n.*, o.id IS NULL AS is_new, list_filter([
        """ + ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in PERSON_COLUMNS.split(", ")[1:10]) + """
    ], lambda x: x IS NOT NULL) AS differing
    FROM snapshots n LEFT JOIN snapshots o ON o.id = n.id AND o.pos = n.pos - 1
)
SELECT applied_batch AS batch_id, id, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN NOT is_new THEN differing END AS changed,
       firstname, lastname, email, phone, birthday, gender, address, website, image
FROM pairs WHERE is_new OR len(differing) > 0
"""

# Groups of at least 5 persons; the rest is grouped again with one more column masked.
K_ANONYMOUS_RELEASE_SQL = STANDARDIZED_PERSONS_SQL.replace(
    "FROM person_landing", "FROM (" + NEWEST_PER_ID_SQL + ")").replace("SELECT t.id,", ", std AS (SELECT t.id,") + """),
g0 AS (SELECT address_country AS country, address_city AS city, age_range, gender, count(*) AS n FROM std GROUP BY ALL),
g1 AS (SELECT country, '****' AS city, age_range, gender, sum(n) AS n FROM g0 WHERE n < 5 GROUP BY ALL),
g2 AS (SELECT country, city, age_range, '****' AS gender, sum(n) AS n FROM g1 WHERE n < 5 GROUP BY ALL),
g3 AS (SELECT country, city, '****' AS age_range, gender, sum(n) AS n FROM g2 WHERE n < 5 GROUP BY ALL),
g4 AS (SELECT '****' AS country, city, age_range, gender, sum(n) AS n FROM g3 WHERE n < 5 GROUP BY ALL)
SELECT masked, country, city, age_range, gender, CAST(n AS BIGINT) AS persons FROM (
    SELECT 0 AS masked, * FROM g0 UNION ALL SELECT 1, * FROM g1 UNION ALL SELECT 2, * FROM g2
    UNION ALL SELECT 3, * FROM g3 UNION ALL SELECT 4, * FROM g4
) WHERE n >= 5
"""

# Newest row per person without unusable birthdays, standardized and counted.
LAYERED_MART_SQL = STANDARDIZED_PERSONS_SQL.replace("FROM person_landing", "FROM (" + NEWEST_PER_ID_SQL + ")").replace(
    "    FROM p\n", """    FROM p WHERE birthday IS NULL OR (year(bdate) >= 1 AND bdate <= DATE '2025-04-15')
""").replace("SELECT t.id,", ", std AS (SELECT t.id,") + """)
SELECT address_country AS country, email_domain, age_range, CAST(count(*) AS BIGINT) AS persons FROM std GROUP BY 1, 2, 3
"""

# Each batch's rows and failing shares against the medians of all earlier batches.
UNUSUAL_BATCHES_SQL = """
WITH b AS (SELECT batch_id, min(loaded_ts) AS loaded, CAST(timezone('UTC', min(loaded_ts)) AS DATE) AS today FROM person_landing GROUP BY 1),
p AS (
    SELECT *,
           CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(birthday, '%Y-%m-%d')::DATE END AS bdate,
           upper(trim(address.country_code)) AS code
    FROM person_landing JOIN b USING (batch_id)
), codes AS (
    SELECT batch_id, code, count(*) AS n, count(DISTINCT nullif(lower(trim(address.country)), '')) AS names
    FROM p WHERE code IS NOT NULL GROUP BY 1, 2
), mixed AS (SELECT batch_id, sum(n) AS n FROM codes WHERE names > 1 GROUP BY 1),
m AS (
    SELECT batch_id, any_value(loaded) AS loaded, count(*) AS checked,
           count_if(id IS NULL) AS id_present,
           count_if(birthday IS NULL OR trim(birthday) = '') AS birthday_present,
           count_if(email IS NULL OR trim(email) = '') AS email_present,
           count_if(address IS NULL OR address.country IS NULL OR trim(address.country) = '') AS country_present,
           count_if(birthday IS NOT NULL AND trim(birthday) <> '' AND (bdate IS NULL OR year(bdate) < 1)) AS birthday_valid,
           count_if(bdate > today AND year(bdate) >= 1) AS birthday_not_future,
           count_if(email IS NOT NULL AND NOT contains(email, '@')) AS email_has_at,
           count_if(code IS NOT NULL AND code NOT IN (SELECT country_code FROM country_codes)) AS country_code_known,
           count_if(timezone('UTC', extracted_ts) < today - INTERVAL 30 DAY) AS extracted_timely,
           count(*) - count(DISTINCT id) AS id_unique,
           CAST(coalesce(any_value(mixed.n), 0) AS BIGINT) AS country_code_consistent
    FROM p LEFT JOIN mixed USING (batch_id) GROUP BY 1
), l AS (
    UNPIVOT m ON id_present, birthday_present, email_present, country_present, birthday_valid,
                 birthday_not_future, email_has_at, country_code_known, extracted_timely, id_unique,
                 country_code_consistent
    INTO NAME metric VALUE failed
), v AS (
    SELECT batch_id, loaded, metric, failed * 100.0::DOUBLE / checked AS value FROM l
    WHERE metric IN (SELECT rule_name FROM quality_rules)
    UNION ALL SELECT batch_id, loaded, 'rows', checked FROM m
), o AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY loaded, batch_id) AS pos FROM v),
based AS (
    SELECT o.*, (SELECT median(e.value) FROM o e WHERE e.metric = o.metric AND e.pos < o.pos) AS baseline FROM o
), spread AS (
    SELECT a.*, (SELECT median(abs(e.value - a.baseline)) FROM o e WHERE e.metric = a.metric AND e.pos < a.pos) AS deviation FROM based a
)
SELECT batch_id, metric, value, baseline, deviation,
       CASE WHEN pos > 3 THEN abs(value - baseline) > 5 * deviation END AS unusual
FROM spread
"""
