"""Record linkage without ids: counts of agreeing pairs, learned weights and the persons found."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import pytest

from anonlytics.operators import linkage
from anonlytics.plans.staging import link_persons

SCHEMA = "id long, firstname string, lastname string, birthday string, email string, phone string"


def values_of(row):
    return tuple((row[f] or "").strip().lower() for f in linkage.FIELDS)


def agreeing(a, b):
    return sum(1 << i for i, (x, y) in enumerate(zip(a, b)) if x == y != "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_persons_match_the_true_ids(spark, data_root, folder):
    found = link_persons(spark, os.path.join(data_root, folder)).collect()
    assert all(r["person_key"] is not None for r in found)

    def pairs(key):
        groups = defaultdict(list)
        for r in found:
            groups[r[key]].append(r)
        for group in groups.values():
            yield from ((a, b, agreeing(values_of(a), values_of(b)).bit_count()) for a, b in combinations(group, 2))

    same_id = [a["person_key"] == b["person_key"] for a, b, n in pairs("id") if n >= 3]
    same_key = [(a["id"] == b["id"] or n >= 3, n) for a, b, n in pairs("person_key")]
    assert sum(same_id) >= 0.95 * len(same_id) > 0 and sum(ok for ok, _ in same_key) >= 0.95 * len(same_key)
    everywhere = defaultdict(set)
    for r in found:
        if all(values_of(r)):
            everywhere[values_of(r)].add(r["person_key"])
    assert all(len(keys) == 1 for keys in everywhere.values())


def test_pair_counts_match_all_pairs(spark):
    rows = [(i, "aab"[i % 3], " Xy " if i % 2 else "xY", f"{i % 5}" if i % 7 else None, "" if i % 4 == 0 else f"m{i % 6}", "1") for i in range(40)]
    expected = [0] * 32
    for a, b in combinations([values_of(dict(zip(("id", *linkage.FIELDS), r))) for r in rows], 2):
        expected[agreeing(a, b)] += 1
    seen = []
    count = linkage.agreement_counts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(linkage, "agreement_counts", lambda *args: seen.append(count(*args)) or seen[0])
        linkage.link_records(spark.createDataFrame(rows, SCHEMA), f"{spark.conf.get('spark.checkpoint.dir')}/pair-counts")
    assert seen == [expected]


def test_rows_without_evidence_stay_apart(spark, scratch_dir):
    # All persons are made up for this test: 300 different ones, one of them moved, and rows that say little.
    rows = [(i, f"first{i % 20}", f"last{i % 31}", f"19{i % 90 + 10}-01-{i % 28 + 1}", f"{i}@x.test", f"555-{i}") for i in range(300)]
    rows += [(7, *rows[7][1:4], "new@x.test", "555-new"), (8, *rows[8][1:4], None, None), rows[9]]
    rows += [(1000 + i, None, " ", None, None, "") for i in range(5)] + [(2000 + i, "first1", None, None, None, None) for i in range(5)]
    persons, learned = linkage.link_records(spark.createDataFrame(rows, SCHEMA), scratch_dir)
    assert persons.columns[:-1] == SCHEMA.replace(" string", "").replace(" long", "").split(", ")
    keys = defaultdict(set)
    for r in persons.collect():
        keys[r["person_key"]].add(r["id"])
    assert persons.count() == len(rows) and len(keys) == 310 and all(len(ids) == 1 for ids in keys.values())
    weights = {r["field"]: r for r in learned.collect()}
    assert weights["email"]["weight_agree"] > weights["firstname"]["weight_agree"] > 0 > weights["birthday"]["weight_differ"]
    assert weights[None]["compared_share"] == 1 and 0.9 < weights[None]["linked_share"] <= 1
    assert linkage.link_records(persons.limit(0).drop("person_key"), f"{scratch_dir}/none")[0].isEmpty()


def test_most_records_are_not_grouped_by_values_of_their_own(spark, scratch_dir):
    # All persons are made up for this test: each has an own e-mail address and phone number, and two of them moved.
    rows = [(i, f"first{i % 9}", f"last{i % 13}", f"19{i % 50 + 10}-01-01", f"{i}@x.test", f"555-{i}") for i in range(200)]
    rows += [(i, rows[i][1], "married", *rows[i][3:]) for i in (5, 6)]
    made, group = [], linkage._value_groups
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(linkage, "_value_groups", lambda *args: made.append(group(*args)) or made[-1])
        linkage.link_records(spark.createDataFrame(rows, SCHEMA), scratch_dir)
    telling = "fields & 24 <> 0 AND bit_count(fields) > 1"  # e-mail or phone, and more
    assert 0 < sum(groups.where(telling).count() for groups in made) < len(rows)
