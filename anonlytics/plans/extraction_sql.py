"""Reference SQL (DuckDB dialect) for the jobs in ``extraction`` at their defaults.

Spans are read from ``extract_spans`` with as_of 2025-04-15; captured responses
from ``page_fetches``.
"""

from anonlytics.plans.demographics_sql import _REPORT_BODY

_SPANS = """
WITH s0 AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
           CASE WHEN end_date IS NULL THEN DATE '2025-04-15'
                WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS e
    FROM extract_spans
), s1 AS (
    SELECT *,
           s IS NULL OR e IS NULL AS bad_date,
           interval_days IS NULL OR interval_days < 1 AS bad_interval
    FROM s0
), s2 AS (
    SELECT *,
           NOT bad_date AND NOT bad_interval AND s > e AS reversed,
           CASE WHEN NOT bad_date AND NOT bad_interval AND s <= e
                THEN (e - s) // interval_days + 1 ELSE 0 END AS slots,
           CASE WHEN NOT bad_date AND NOT bad_interval AND s <= e
                     AND DATE '2025-04-15' BETWEEN s AND e
                     AND (DATE '2025-04-15' - s) % interval_days = 0 THEN 1 ELSE 0 END AS skip
    FROM s1
), spans AS (SELECT *, slots - skip AS n FROM s2)
, wins AS (
    SELECT span_id, target_rows, n, CAST(k + 1 AS INTEGER) AS window_no,
           s + CAST(k * interval_days AS INTEGER) AS window_start,
           least(s + CAST(k * interval_days + interval_days - 1 AS INTEGER), e) AS window_end
    FROM (SELECT *, unnest(range(slots)) AS k FROM spans WHERE n > 0)
    WHERE s + CAST(k * interval_days AS INTEGER) <> DATE '2025-04-15'
)
"""

DATE_WINDOWS_SQL = _SPANS + "SELECT span_id, window_no, window_start, window_end FROM wins"

SPAN_REJECTS_SQL = _SPANS + """
SELECT span_id, CASE WHEN bad_date THEN 'bad_date' WHEN bad_interval THEN 'bad_interval'
                     WHEN reversed THEN 'reversed' ELSE 'starts_on_as_of' END AS reason
FROM spans WHERE n = 0
"""

WINDOW_QUOTA_SQL = _SPANS + """
SELECT span_id, CAST(n AS INTEGER) AS windows,
       CAST(target_rows // greatest(n - 1, 1) AS BIGINT) AS quota,
       CAST(target_rows // greatest(n - 1, 1) * n AS BIGINT) AS requested_rows
FROM spans WHERE n > 0
"""

REQUEST_URLS_SQL = _SPANS + """
SELECT span_id, window_no,
       'https://persons-api.example.test/v2/persons?_quantity=' || CAST(target_rows // greatest(n - 1, 1) AS VARCHAR)
       || '&_birthday_start=' || strftime(window_start, '%Y-%m-%d')
       || '&_birthday_end=' || strftime(window_end, '%Y-%m-%d') AS url
FROM wins WHERE target_rows IS NOT NULL
"""

_PAGES = """
WITH a AS (SELECT DISTINCT ON (fetch_id) * FROM page_fetches),
cand AS (
    SELECT * FROM a
    WHERE attempt <= 4 AND http_status = 200 AND error IS NULL
      AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
),
sel AS (SELECT DISTINCT ON (request_id) * FROM cand ORDER BY request_id, attempt),
pg AS (
    SELECT *, body->>'status' AS status,
           CASE WHEN json_type(body->'code') IN ('UBIGINT', 'BIGINT') THEN CAST(body->>'code' AS BIGINT) END AS code,
           CASE WHEN json_type(body->'data') = 'ARRAY' THEN json_array_length(body->'data') ELSE 0 END AS n_data
    FROM sel
),
ok AS (SELECT * FROM pg WHERE status = 'OK' AND code = 200)
"""

PASSING_PAGES_SQL = _PAGES + """
SELECT request_id, fetch_id, CAST(n_data AS INTEGER) AS persons FROM ok
"""

DROPPED_PAGES_SQL = _PAGES + """
, r AS (SELECT DISTINCT request_id FROM a)
SELECT reason, CAST(count(*) AS BIGINT) AS requests FROM (
    SELECT CASE WHEN pg.request_id IS NULL THEN 'no_page'
                WHEN pg.status IS NULL THEN 'no_status'
                WHEN pg.status <> 'OK' THEN 'status'
                WHEN pg.code IS NULL OR pg.code <> 200 THEN 'code' END AS reason
    FROM r LEFT JOIN pg USING (request_id)
) WHERE reason IS NOT NULL GROUP BY 1
"""

WINDOW_FILL_SQL = _PAGES + """
, persons AS (
    SELECT request_id, window_start, window_end,
           CASE WHEN regexp_full_match(p->>'birthday', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(p->>'birthday', '%Y-%m-%d')::DATE END AS b
    FROM (SELECT request_id, window_start, window_end, unnest(from_json(body->'data', '["json"]')) AS p FROM ok)
)
SELECT ok.request_id,
       CAST(regexp_extract(url, '[?&]_quantity=([0-9]+)', 1) AS BIGINT) AS requested,
       CAST(n_data AS BIGINT) AS received,
       CAST(coalesce(x.outside, 0) AS BIGINT) AS outside_window,
       CAST(coalesce(x.invalid, 0) AS BIGINT) AS invalid_birthday
FROM ok LEFT JOIN (
    SELECT request_id,
           count_if(b < CAST(window_start AS DATE) OR b > CAST(window_end AS DATE)) AS outside,
           count_if(b IS NULL) AS invalid
    FROM persons GROUP BY 1
) x USING (request_id)
"""

FETCH_OUTCOMES_SQL = """
WITH a AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) IN ('OBJECT', 'ARRAY') END, false) AS decoded
    FROM (SELECT DISTINCT ON (fetch_id) * FROM page_fetches) WHERE attempt <= 4
), b AS (
    SELECT *, http_status IS NOT DISTINCT FROM 200 AND error IS NULL AND decoded AS success,
           (http_status IS NOT DISTINCT FROM 200 AND error IS NULL AND decoded)
             OR error IS NOT DISTINCT FROM 'read_timeout' AS stop
    FROM a
), s AS (SELECT request_id, min(attempt) FILTER (WHERE stop) AS stop_at FROM b GROUP BY 1),
u AS (SELECT b.* FROM b JOIN s USING (request_id) WHERE s.stop_at IS NULL OR b.attempt <= s.stop_at),
agg AS (
    SELECT request_id, count(*) AS n, count_if(decoded) AS decoded_n, max(attempt) AS last_attempt,
           arg_min(url, attempt) AS url
    FROM u GROUP BY 1
)
SELECT agg.request_id, agg.url, CAST(agg.n AS INTEGER) AS attempts,
       CASE WHEN u.success THEN 'ok' ELSE 'failed' END AS outcome,
       u.http_status, u.error, CASE WHEN u.success THEN u.body END AS body,
       CAST(agg.decoded_n AS DOUBLE) * 0.5 + CAST(agg.n - 1 AS DOUBLE) * 60.0 AS sleep_seconds
FROM agg JOIN u ON u.request_id = agg.request_id AND u.attempt = agg.last_attempt
"""

CAPTURED_RESPONSES_REPORT_SQL = _PAGES + """
, raw AS (SELECT unnest(from_json(body->'data', '["json"]')) AS j FROM ok),
persons_in AS (
    SELECT j->>'email' AS email, j->>'birthday' AS birthday,
           {'country': j->'address'->>'country'} AS address
    FROM raw
)
, p0 AS (
    SELECT *, string_split(email, '@')[-1] AS dom,
           CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(birthday, '%Y-%m-%d')::DATE END AS bdate
    FROM persons_in
), p AS (
    SELECT *, coalesce(starts_with(lower(dom), 'gmail.'), false) AS gmail,
           lower(address.country) AS country_lc,
           CASE WHEN bdate <= DATE '2025-04-15' AND year(bdate) >= 1
                THEN 2025 - year(bdate) - CASE WHEN month(bdate) * 100 + day(bdate) > 415 THEN 1 ELSE 0 END
           END AS age
    FROM p0
)
""" + _REPORT_BODY

# Per span of a recorded scan: windows, windows without a passing page, persons asked for and received.
EXTRACTION_YIELD_SQL = _SPANS.replace("extract_spans", "scan_spans") + """
, cand AS (
    SELECT * FROM scan_fetches
    WHERE attempt <= 4 AND http_status = 200 AND error IS NULL
      AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
),
sel AS (SELECT DISTINCT ON (span_id, window_no) * FROM cand ORDER BY span_id, window_no, attempt),
ok AS (
    SELECT span_id, window_no,
           CASE WHEN json_type(body->'data') = 'ARRAY' THEN json_array_length(body->'data') ELSE 0 END AS n_data
    FROM sel WHERE body->>'status' = 'OK' AND body->>'code' = '200'
),
planned AS (SELECT *, target_rows // greatest(n - 1, 1) AS quota FROM wins WHERE target_rows IS NOT NULL)
SELECT span_id, CAST(count(*) AS INTEGER) AS windows, CAST(count_if(n_data IS NULL) AS INTEGER) AS missing_windows,
       CAST(sum(quota) AS BIGINT) AS requested, CAST(coalesce(sum(n_data), 0) AS BIGINT) AS received,
       coalesce(sum(n_data), 0) * 100.0::DOUBLE / nullif(sum(quota), 0)::DOUBLE AS yield_pct
FROM planned LEFT JOIN ok USING (span_id, window_no) GROUP BY 1
"""
