"""Sketch answers stay within their stated error bounds; clusters match a brute-force union-find."""

from __future__ import annotations

import bisect
import collections
import math
import os
import random
import re

import duckdb
import pytest

from anonlytics.plans import estimates as est

PERSONS_CTE = """
WITH p AS (
    SELECT *, lower(string_split(email, '@')[-1]) AS domain, lower(address.country) AS country,
           CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(birthday, '%Y-%m-%d')::DATE END AS bdate
    FROM read_parquet('{path}')
)
"""


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"{d} missing")
    return d


def _duck(data_dir, sql):
    cte = PERSONS_CTE.replace("{path}", os.path.join(data_dir, "person_landing.parquet"))
    return duckdb.sql(cte + sql).fetchall()


def test_distinct_persons_within_five_percent(spark, data_dir):
    exact = dict(_duck(data_dir, "SELECT country, count(DISTINCT id) FROM p GROUP BY 1"))
    got = {r["country"]: r["persons_est"] for r in est.approx_distinct_persons_by_country(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


def test_distinct_domains_within_five_percent(spark, data_dir):
    exact = _duck(data_dir, "SELECT count(DISTINCT domain) FROM p")[0][0]
    got = est.approx_distinct_domains(spark, data_dir).collect()[0]["domains_est"]
    assert abs(got - exact) <= 0.05 * exact


def test_age_quantiles_within_rank_error(spark, data_dir):
    rows = _duck(
        data_dir,
        "SELECT country, 2025 - year(bdate) - CASE WHEN month(bdate) * 100 + day(bdate) > 415 THEN 1 ELSE 0 END "
        "FROM p WHERE bdate <= DATE '2025-04-15'",
    )
    ages = collections.defaultdict(list)
    for c, a in rows:
        ages[c].append(a)
    got = {r["country"]: r for r in est.approx_age_quantiles(spark, data_dir).collect()}
    assert set(got) == set(ages)
    for c, xs in ages.items():
        xs.sort()
        n = len(xs)
        assert got[c]["aged"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            v = got[c][name]
            assert v in xs
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (c, name, v)


def test_top_domains_bounds(spark, data_dir):
    n = _duck(data_dir, "SELECT count(*) FROM p")[0][0]
    exact = dict(_duck(data_dir, "SELECT domain, count(*) FROM p WHERE domain IS NOT NULL GROUP BY 1"))
    got = {r["domain"]: r["rows_est"] for r in est.approx_top_domains(spark, data_dir).collect()}
    for d, c in exact.items():
        if c > 0.01 * n:
            assert d in got
        if c < 0.005 * n:
            assert d not in got
    for d, c in got.items():
        assert abs(c - exact[d]) <= 0.005 * n


def test_sample_is_reproducible_sub_multiset(spark, data_dir):
    first = est.sample_persons(spark, data_dir).collect()
    again = est.sample_persons(spark, data_dir).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    n = _duck(data_dir, "SELECT count(*) FROM p")[0][0]
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    whole = collections.Counter(map(repr, spark.read.parquet(os.path.join(data_dir, "person_landing.parquet")).collect()))
    for r, k in collections.Counter(map(repr, first)).items():
        assert whole[r] >= k


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for pid, email, phone in rows:
        parent.setdefault(pid, pid)
        keys = []
        if email is not None and "@" in email.strip().lower():
            keys.append("e:" + email.strip().lower())
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 7:
                keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                union(pid, owner[k])
            else:
                owner[k] = pid
    members = collections.defaultdict(set)
    for pid in parent:
        members[find(pid)].add(pid)
    return {pid: (min(members[find(pid)]), len(members[find(pid)])) for pid in parent}


def test_identity_clusters_match_union_find(spark, data_dir):
    rows = duckdb.sql(
        f"SELECT id, email, phone FROM read_parquet('{os.path.join(data_dir, 'person_landing.parquet')}')"
    ).fetchall()
    expected = _union_find_clusters(rows)
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in est.identity_clusters(spark, data_dir).collect()}
    assert got == expected


def test_load_latency_within_rank_error(spark, data_dir):
    from anonlytics.plans import staging

    rows = _duck(data_dir, "SELECT batch_id, (epoch_us(loaded_ts) - epoch_us(extracted_ts)) / 1e6 FROM p")
    lags = collections.defaultdict(list)
    for b, x in rows:
        lags[b].append(x)
    got = {r["batch_id"]: r for r in staging.load_latency(spark, data_dir).collect()}
    assert set(got) == set(lags)
    for b, xs in lags.items():
        xs.sort()
        n = len(xs)
        assert got[b]["rows"] == n and got[b]["max_seconds"] == xs[-1]
        for q, name in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            v = got[b][name]
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (b, name)


def test_long_shuffled_chain_ends_in_few_rounds(spark, scratch_dir):
    from anonlytics.operators.components import connected_components

    ids = list(range(5000))
    random.Random(7).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])) + [(9001, 9002), (9002, 9002), (None, 9002)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(chain, scratch_dir).collect()}
    assert got == {**{i: 0 for i in range(5000)}, 9001: 9001, 9002: 9001}
    last_round = max(int(name.split("=")[1]) for name in os.listdir(scratch_dir))
    assert last_round < 20
    none = connected_components(chain.where("a = -1"), f"{scratch_dir}/empty")
    assert none.count() == 0


def test_identity_clusters_follow_a_chain(spark, scratch_dir):
    from anonlytics.operators.identity import identity_clusters

    # Made-up persons: id i shares an e-mail with id i + 1, a chain of 300 ids.
    rows = [(i, f"c{i}@chain.test", None) for i in range(1, 301)] + [(i + 1, f"c{i}@chain.test", None) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "id long, email string, phone string")
    got = identity_clusters(df, work_dir=f"{scratch_dir}/rounds").collect()
    assert len(got) == 300
    assert {(r["cluster_id"], r["cluster_size"]) for r in got} == {(1, 300)}


def test_identity_clusters_skip_keys_of_one_id(spark, scratch_dir):
    from anonlytics.operators.identity import identity_clusters

    # Made-up persons: ids 1-40 share one phone (a hot key), id 50 repeats its own
    # e-mail, id 60 has no usable key, 70 and 71 share an e-mail in different case,
    # and a row without an id carries the hot phone too.
    rows = [(i, f"p{i}@x.test", "+1 555-0100-00") for i in range(1, 41)]
    rows += [(50, "solo@x.test", None), (50, " SOLO@x.test ", "12"), (60, "no-at-sign", "123")]
    rows += [(70, "Pair@x.test", None), (71, "pair@X.TEST", None), (None, "p1@x.test", "15550100000")]
    df = spark.createDataFrame(rows, "id long, email string, phone string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity_clusters(df, work_dir=f"{scratch_dir}/one-id-keys").collect()}
    expected = _union_find_clusters([r for r in rows if r[0] is not None])
    assert got == expected
    assert got[1] == (1, 40) and got[50] == (50, 1) and got[60] == (60, 1) and got[71] == (70, 2)


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    samples = []
    for size in ("128m", "1m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(repr, est.sample_persons(spark, data_dir).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1]
