"""Reference SQL (DuckDB dialect) for the person-table jobs in ``demographics``.

Each constant states, as plain SQL over the table ``person_landing`` (and
``country_codes``), what the job of the same name returns at the default
parameters (as_of 2025-04-15, provider gmail, country germany, threshold 60). The
tests run these in DuckDB and compare them with the Spark jobs.
"""

# Shared row-level definitions: e-mail domain, Gmail flag, country key, strict
# birth date, age and age band.
_PERSONS = """
WITH p0 AS (
    SELECT *,
           string_split(email, '@')[-1] AS dom,
           CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(birthday, '%Y-%m-%d')::DATE END AS bdate
    FROM person_landing
), p1 AS (
    SELECT *,
           coalesce(starts_with(lower(dom), 'gmail.'), false) AS gmail,
           lower(address.country) AS country_lc,
           CASE WHEN bdate <= DATE '2025-04-15' AND year(bdate) >= 1
                THEN 2025 - year(bdate) - CASE WHEN month(bdate) * 100 + day(bdate) > 415 THEN 1 ELSE 0 END
           END AS age
    FROM p0
), p AS (
    SELECT *,
           CASE WHEN age IS NULL THEN NULL
                WHEN age <= 10 THEN '[01-10]'
                ELSE '[' || CAST((age - 1) // 10 * 10 + 1 AS VARCHAR) || '-'
                         || CAST((age - 1) // 10 * 10 + 10 AS VARCHAR) || ']' END AS band
    FROM p1
)
"""

# The flat anonymized table, as anonymize_table defines it.
_FLAT = _PERSONS + """
, flat AS (
    SELECT id,
           '****' AS firstname, '****' AS lastname, dom AS email_domain, '****' AS phone,
           band AS age_range, gender,
           address.id AS address_id,
           CASE WHEN address IS NOT NULL THEN '****' END AS address_street,
           CASE WHEN address IS NOT NULL THEN '****' END AS address_streetName,
           CASE WHEN address IS NOT NULL THEN '****' END AS address_buildingNumber,
           address.city AS address_city,
           CASE WHEN address IS NOT NULL THEN '****' END AS address_zipcode,
           address.country AS address_country,
           address.country_code AS address_country_code,
           CASE WHEN address.coordinates IS NOT NULL THEN '****' END AS address_coordinates_latitude,
           CASE WHEN address.coordinates IS NOT NULL THEN '****' END AS address_coordinates_longitude,
           website, image, batch_id, extracted_ts, loaded_ts, source_file,
           '2025-04-15 00:00:00.000' AS extracted_ts_utc
    FROM p
)
"""

COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM person_landing"

GMAIL_ROW_COUNT_SQL = _PERSONS + "SELECT CAST(count_if(gmail) AS BIGINT) AS matching FROM p"

GMAIL_USERS_BY_COUNTRY_SQL = _PERSONS + """
SELECT country_lc AS country, CAST(count(*) AS BIGINT) AS gmail_users FROM p WHERE gmail GROUP BY 1
"""

GMAIL_SHARE_SQL = _PERSONS + """
SELECT CAST(count_if(gmail) AS DOUBLE) * 100.0 / CAST(NULLIF(count(*), 0) AS DOUBLE) AS pct FROM p
"""

COUNTRIES_RANKED_BY_GMAIL_SQL = _PERSONS + """
SELECT country, gmail_users, CAST(rank() OVER (ORDER BY gmail_users DESC) AS INTEGER) AS rank
FROM (SELECT country_lc AS country, CAST(count(*) AS BIGINT) AS gmail_users FROM p WHERE gmail GROUP BY 1)
"""

_DOMAIN_ROWS = _PERSONS + """
, d AS (SELECT lower(dom) AS domain, CAST(count(*) AS BIGINT) AS rows FROM p WHERE email IS NOT NULL GROUP BY 1)
"""

TOP_DOMAINS_WITH_TIES_SQL = _DOMAIN_ROWS + """
SELECT * FROM (SELECT domain, rows, CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank FROM d)
WHERE rank <= 5
"""

TOP_DOMAINS_LIMIT_SQL = _DOMAIN_ROWS + """
SELECT * FROM (
    SELECT domain, rows, CAST(row_number() OVER (ORDER BY rows DESC, domain ASC) AS INTEGER) AS position FROM d
) WHERE position <= 5
"""

EMAIL_DOMAIN_SQL = _PERSONS + "SELECT id, email, dom AS email_domain FROM p"

AGE_YEARS_SQL = _PERSONS + "SELECT id, birthday, CAST(age AS INTEGER) AS age FROM p"

BIRTHDAY_VERDICT_SQL = _PERSONS + """
SELECT id, CASE WHEN birthday IS NULL THEN 'null'
                WHEN bdate IS NULL OR year(bdate) < 1 THEN 'malformed'
                WHEN bdate > DATE '2025-04-15' THEN 'future'
                ELSE 'ok' END AS verdict
FROM p
"""

AGE_BAND_SQL = _PERSONS + "SELECT id, band AS age_range FROM p"

BIRTHDAY_REJECTS_SQL = _PERSONS + """
SELECT id, batch_id, source_file,
       CASE WHEN bdate IS NULL OR year(bdate) < 1 THEN 'malformed' ELSE 'future' END AS reason
FROM p
WHERE birthday IS NOT NULL AND (bdate IS NULL OR year(bdate) < 1 OR bdate > DATE '2025-04-15')
"""

ANONYMIZED_FLAT_SQL = _FLAT + "SELECT * FROM flat"

PERSONS_IN_GERMANY_SQL = _FLAT + "SELECT * FROM flat WHERE lower(address_country) = 'germany'"

GMAIL_PERSONS_SQL = _FLAT + "SELECT * FROM flat WHERE starts_with(lower(email_domain), 'gmail.')"

PERSONS_BANDED_OVER_60_SQL = _FLAT + """
SELECT * FROM flat WHERE TRY_CAST(regexp_extract(age_range, '^\\[([0-9]+)-', 1) AS INTEGER) > 60
"""

FLATTENED_PERSONS_SQL = """
SELECT id, firstname, lastname, email, phone, birthday, gender,
       address.id AS address_id, address.street AS address_street, address.streetName AS address_streetName,
       address.buildingNumber AS address_buildingNumber, address.city AS address_city,
       address.zipcode AS address_zipcode, address.country AS address_country,
       address.country_code AS address_country_code,
       address.coordinates.latitude AS address_coordinates_latitude,
       address.coordinates.longitude AS address_coordinates_longitude,
       website, image, batch_id, extracted_ts, loaded_ts, source_file
FROM person_landing
"""

STAMPED_PERSONS_SQL = "SELECT *, '2025-04-15 00:00:00.000' AS extracted_ts_utc FROM person_landing"

GERMAN_GMAIL_SHARE_SQL = _PERSONS + """
SELECT CAST(count_if(gmail AND coalesce(country_lc = 'germany', false)) AS DOUBLE) * 100.0
       / CAST(NULLIF(count(*), 0) AS DOUBLE) AS german_gmail_users_percentage
FROM p
"""

TOP_GMAIL_COUNTRIES_RANKED_SQL = _PERSONS + """
SELECT country, rank FROM (
    SELECT country_lc AS country, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
    FROM p WHERE gmail GROUP BY 1
) WHERE rank <= 3
"""

TOP_GMAIL_COUNTRIES_LIMIT_SQL = _PERSONS + """
SELECT country_lc AS country, CAST(count(*) AS BIGINT) AS gmail_users_count
FROM p WHERE gmail GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 3
"""

PERSONS_OVER_60_SQL = _PERSONS + "SELECT CAST(count_if(age > 60) AS BIGINT) AS count_people_over_60 FROM p"

GMAIL_USERS_OVER_60_SQL = _PERSONS + """
SELECT CAST(count_if(gmail AND age > 60) AS BIGINT) AS gmail_users_over_60 FROM p
"""

AGE_BAND_HISTOGRAM_SQL = _PERSONS + "SELECT band AS age_range, CAST(count(*) AS BIGINT) AS persons FROM p GROUP BY 1"

DOMAIN_COUNTS_SQL = _PERSONS + "SELECT lower(dom) AS domain, CAST(count(*) AS BIGINT) AS persons FROM p GROUP BY 1"

GMAIL_SHARE_BY_COUNTRY_SQL = _PERSONS + """
SELECT country_lc AS country, CAST(count(*) AS BIGINT) AS persons, CAST(count_if(gmail) AS BIGINT) AS gmail_users,
       CAST(count_if(gmail) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS gmail_pct
FROM p GROUP BY 1
"""

GENDER_BY_BAND_SQL = _PERSONS + """
SELECT band AS age_range, lower(trim(gender)) AS gender, CAST(count(*) AS BIGINT) AS persons FROM p GROUP BY 1, 2
"""

AGE_BAND_SHARE_BY_COUNTRY_SQL = _PERSONS + """
SELECT country, age_range, persons,
       CAST(persons AS DOUBLE) * 100.0 / CAST(sum(persons) OVER (PARTITION BY country) AS DOUBLE) AS pct
FROM (SELECT country_lc AS country, band AS age_range, CAST(count(*) AS BIGINT) AS persons FROM p GROUP BY 1, 2)
"""

DISTINCT_DOMAINS_PER_COUNTRY_SQL = _PERSONS + """
SELECT country_lc AS country, CAST(count(DISTINCT lower(dom)) AS BIGINT) AS domains,
       CAST(count(DISTINCT id) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS rows
FROM p GROUP BY 1
"""

TOP_DOMAINS_PER_COUNTRY_SQL = _PERSONS + """
SELECT * FROM (
    SELECT country, domain, persons,
           CAST(rank() OVER (PARTITION BY country ORDER BY persons DESC) AS INTEGER) AS rank
    FROM (SELECT country_lc AS country, lower(dom) AS domain, CAST(count(*) AS BIGINT) AS persons
          FROM p WHERE email IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 3
"""

DAILY_COUNTRY_COUNTS_SQL = _PERSONS + """
SELECT CAST(timezone('UTC', extracted_ts) AS DATE) AS day, country_lc AS country,
       CAST(count(*) AS BIGINT) AS persons, CAST(count_if(gmail) AS BIGINT) AS gmail_users
FROM p GROUP BY 1, 2
"""

REPORT_BY_BATCH_SQL = _PERSONS + """
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(gmail AND coalesce(country_lc = 'germany', false)) AS DOUBLE) * 100.0
           / CAST(count(*) AS DOUBLE) AS german_gmail_pct,
       CAST(count_if(age > 60) AS BIGINT) AS over_60
FROM p GROUP BY 1
"""

REPORTING_MART_SQL = _PERSONS + """
SELECT country_lc AS country, lower(dom) AS email_domain, band AS age_range, CAST(count(*) AS BIGINT) AS persons
FROM p GROUP BY 1, 2, 3
"""

DEMOGRAPHIC_CUBE_SQL = _PERSONS + """
SELECT CASE WHEN grouping(country_lc) = 1 THEN 'all'
            WHEN grouping(band) = 1 THEN 'country' ELSE 'country_band' END AS level,
       country_lc AS country, band AS age_range,
       CAST(count(*) AS BIGINT) AS persons, CAST(count_if(gmail) AS BIGINT) AS gmail_users
FROM p GROUP BY ROLLUP (country_lc, band)
"""

# The five answers as (metric, position, label, value) rows.
_REPORT_BODY = """
, c AS (SELECT country_lc AS country, count(*) AS n FROM p WHERE gmail GROUP BY 1)
SELECT 'rows' AS metric, 1 AS position, CAST(NULL AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS value FROM p
UNION ALL
SELECT 'german_gmail_pct', 1, NULL,
       CAST(count_if(gmail AND coalesce(country_lc = 'germany', false)) AS DOUBLE) * 100.0
           / CAST(NULLIF(count(*), 0) AS DOUBLE) FROM p
UNION ALL
SELECT 'over_60', 1, NULL, CAST(count_if(age > 60) AS DOUBLE) FROM p
UNION ALL
SELECT 'top_ranked', r, country, CAST(n AS DOUBLE)
FROM (SELECT country, n, rank() OVER (ORDER BY n DESC) AS r FROM c) WHERE r <= 3
UNION ALL
SELECT 'top_limit', i, country, CAST(n AS DOUBLE)
FROM (SELECT country, n, row_number() OVER (ORDER BY n DESC, country ASC NULLS LAST) AS i FROM c) WHERE i <= 3
"""

LANDING_REPORT_SQL = _PERSONS + _REPORT_BODY

STANDARDIZED_PERSONS_SQL = _FLAT + """
, t AS (
    SELECT id,
           lower(NULLIF(trim(email_domain), '')) AS email_domain,
           NULLIF(trim(age_range), '') AS age_range,
           lower(NULLIF(trim(gender), '')) AS gender,
           address_id,
           NULLIF(trim(address_city), '') AS address_city,
           NULLIF(trim(address_country), '') AS address_country,
           upper(NULLIF(trim(address_country_code), '')) AS address_country_code,
           NULLIF(trim(website), '') AS website,
           NULLIF(trim(image), '') AS image,
           batch_id, extracted_ts, loaded_ts,
           NULLIF(trim(extracted_ts_utc), '') AS extracted_ts_utc
    FROM flat
)
SELECT t.id, t.email_domain, t.age_range, t.gender, t.address_id, t.address_city,
       coalesce(cc.country_name, t.address_country) AS address_country,
       t.address_country_code, t.website, t.image, t.batch_id, t.extracted_ts, t.loaded_ts, t.extracted_ts_utc
FROM t LEFT JOIN country_codes cc ON t.address_country_code = cc.country_code
"""

K_ANONYMITY_SQL = _FLAT + """
, classes AS (SELECT address_country, address_city, age_range, gender, count(*) AS n FROM flat GROUP BY ALL)
SELECT 'address_country,address_city,age_range,gender' AS quasi_identifiers, 5 AS k,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS classes,
       CAST(min(n) AS BIGINT) AS smallest_class,
       CAST(coalesce(sum(n) FILTER (WHERE n < 5), 0) AS BIGINT) AS rows_below_k,
       CAST(coalesce(sum(n) FILTER (WHERE n < 5), 0) AS DOUBLE) * 100.0 / CAST(NULLIF(sum(n), 0) AS DOUBLE) AS pct_below_k
FROM classes
"""

# Flat string columns of the anonymized table, in order, and the raw values they must not carry.
_FLAT_STRING_COLUMNS = (
    "firstname", "lastname", "email_domain", "phone", "age_range", "gender", "address_street",
    "address_streetName", "address_buildingNumber", "address_city", "address_zipcode", "address_country",
    "address_country_code", "address_coordinates_latitude", "address_coordinates_longitude", "website", "image",
    "source_file", "extracted_ts_utc",
)

PII_LEAKS_SQL = _PERSONS + """
, flat AS (
    SELECT '****' AS firstname, '****' AS lastname, dom AS email_domain, '****' AS phone, band AS age_range, gender,
           CASE WHEN address IS NOT NULL THEN '****' END AS address_street,
           CASE WHEN address IS NOT NULL THEN '****' END AS address_streetName,
           CASE WHEN address IS NOT NULL THEN '****' END AS address_buildingNumber,
           address.city AS address_city,
           CASE WHEN address IS NOT NULL THEN '****' END AS address_zipcode,
           address.country AS address_country, address.country_code AS address_country_code,
           CASE WHEN address.coordinates IS NOT NULL THEN '****' END AS address_coordinates_latitude,
           CASE WHEN address.coordinates IS NOT NULL THEN '****' END AS address_coordinates_longitude,
           website, image, source_file, '2025-04-15 00:00:00.000' AS extracted_ts_utc,
           list_filter([firstname, lastname, email, phone, birthday, address.street, address.streetName,
                        address.buildingNumber, address.zipcode], lambda x: x IS NOT NULL AND x <> '') AS raw
    FROM p
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count_if(coalesce(list_contains(raw, {c}), false)) AS BIGINT) AS leaked_rows FROM flat"
    for c in _FLAT_STRING_COLUMNS
)
