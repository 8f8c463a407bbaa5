"""Discovered rules against checking all of them, and repaired names against comparing with every name."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from anonlytics.operators.landing import merge_by_key
from anonlytics.operators.name_repair import repair_names
from anonlytics.plans.staging import consistency_rules


def all_rules(rows, columns):
    """{(determinant, dependent): (rows, groups, exceptions)} of the rules that hold, by checking every one."""
    held = {}
    for size in (1, 2):
        for x in combinations(columns, size):
            for a in columns:
                if a in x or any(((c,), a) in held for c in x):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    if r[a] is not None and all(r[c] is not None for c in x):
                        groups[tuple(r[c] for c in x)][r[a]] += 1
                n, g = sum(c.total() for c in groups.values()), len(groups)
                exceptions = n - sum(max(c.values()) for c in groups.values())
                if n and n >= 2 * g and exceptions <= 0.05 * (n - g):
                    held[x, a] = n, g, exceptions
    return held


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_names_match_comparing_with_every_name(spark):
    rng = random.Random(8)
    trusted = ["Germany", "Iceland", "Ireland", "Iran", "Iraq", "Côte d'Ivoire", "Österreich", "Oman", "Mali", "Malta", "Niger", "Nigeria"]
    names = ["", "x", "ieland", "GRMANY", "much too long for any of these names", None]
    for _ in range(200):
        name = list(rng.choice(trusted).lower())
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(name) + 1)
            name[i:i + rng.randrange(2)] = rng.choice(["", "a", "é", "n"])
        names.append("".join(name))
    expected = {}
    for name, rows in Counter(n for n in names if n is not None).items():
        near = {t: edits(name.lower(), t.lower()) for t in trusted}
        least = min(near.values())
        best = [t for t in trusted if near[t] == least]
        expected[name] = (name, rows, least if least <= 2 else None, best[0] if least <= 2 and len(best) == 1 else None)
    lookup = spark.createDataFrame([(t,) for t in [*trusted, trusted[0], None]], "country_name string")
    found = repair_names(spark.createDataFrame([(n,) for n in names], "name string"), lookup).collect()
    assert len(found) == len(expected) and {r["name"]: tuple(r) for r in found} == expected
