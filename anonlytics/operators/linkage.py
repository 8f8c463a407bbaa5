"""Recognizing the same person in records without a usable id.

Five fields speak for or against a link. How much each counts is learned from the table itself
(Fellegi and Sunter's model, fitted by expectation-maximisation): a name that many share says little,
an e-mail address says much, and a field that often changes says little against a link.

No pair of records is ever built. How many pairs agree in exactly which fields follows from the
sizes of the groups that share the values of each set of fields, for all pairs of the table. Learned
weights then say which sets of fields suffice for a link, and all records of such a group are tied to
one of them. Groups may be of any size.

Most records have an e-mail address and a phone number of their own. Sets with such a field are only
looked up for the few records that share its value; for all others they can hold no pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anonlytics.functions.persons import trim_white_space
from anonlytics.operators.components import connected_components
from anonlytics.sources.sinks import materialize

FIELDS = ("firstname", "lastname", "birthday", "email", "phone")
# Two records are linked if they belong to one person with at least this probability.
MIN_PROBABILITY = 0.9


@dataclass(frozen=True)
class Weights:
    """What was learned: bits for a link by agreeing and by differing field, and ``prior`` for any two records."""

    fields: tuple[str, ...]
    prior: float
    agree: tuple[float, ...]
    differ: tuple[float, ...]

    def probability(self, agreeing: int, present: int) -> float:
        """Of a link, if the fields in the set ``agreeing`` agree and the other ``present`` ones differ.

        Sets are bits by field; fields outside ``present`` are missing and no evidence.
        """
        bits = self.prior + sum(
            self.agree[i] if agreeing >> i & 1 else self.differ[i] for i in range(len(self.fields)) if present >> i & 1)
        return 1 / (1 + 2.0 ** min(-bits, 1000))


def _combined(value: list[Column], fields: int) -> Column:
    return F.xxhash64(F.lit(fields), *(v for i, v in enumerate(value) if fields >> i & 1))


def _value_groups(profiles: DataFrame, names: list[str], sets: list[int]) -> DataFrame:
    """Each profile once per set of fields of which it has all, with the hash of its values there."""
    values = [F.col(n) for n in names]
    keys = [F.when(F.col("present").bitwiseAND(s) == s, F.struct(F.lit(s).alias("fields"), _combined(values, s).alias("values"))) for s in sets]
    return profiles.select("profile", "rows", "present", F.inline(F.array_compact(F.array(*keys))))


def _candidates(profiles: DataFrame, names: list[str], total: int, work_dir: str) -> list[tuple[DataFrame, list[int]]]:
    """Sets of fields, each once, with the profiles that may share their values there with another profile."""
    values = [F.col(n) for n in names]
    shared = materialize(_value_groups(profiles, names, [1 << i for i in range(len(names))]).groupBy("fields", "values")
                         .agg(F.count("*").alias("n")).where("n > 1"), f"{work_dir}/shared")
    sharing = {r["fields"]: r["n"] for r in shared.groupBy("fields").agg(F.sum("n").alias("n")).collect()}
    left, found = list(range(1, 1 << len(names))), []
    for field in sorted((1 << i for i in range(len(names))), key=lambda f: sharing.get(f, 0)):
        if 2 * sharing.get(field, 0) > total:
            break
        common = shared.where(F.col("fields") == field).select("values")
        some = profiles.join(common, _combined(values, field) == common["values"], "left_semi")
        found.append((materialize(some, f"{work_dir}/sharing={field}"), [s for s in left if s & field]))
        left = [s for s in left if not s & field]
    return [*found, (profiles, left)]


def _candidate_groups(candidates: list[tuple[DataFrame, list[int]]], names: list[str], wanted: list[int]) -> DataFrame:
    chosen = [(some, [s for s in sets if s in wanted]) for some, sets in candidates]
    return reduce(DataFrame.union, (_value_groups(some, names, sets) for some, sets in chosen if sets))


def _repeats(profiles: DataFrame) -> dict[int, int]:
    """Pairs of rows with one profile, by the fields that it has."""
    n = F.col("rows").cast("decimal(38,0)")
    return {r["present"]: int(r["n"]) // 2 for r in profiles.groupBy("present").agg(F.sum(n * (n - 1)).alias("n")).collect()}


def agreement_counts(profiles: DataFrame, candidates: list[tuple[DataFrame, list[int]]], names: list[str], rows: int) -> list[int]:
    """For each set of fields, the pairs of rows that agree in exactly these fields."""
    fields = len(names)
    pairs = [0] * (1 << fields)
    repeats = _repeats(profiles)
    for some, sets in candidates:
        counted = repeats if some is profiles else _repeats(some)
        for s in sets:
            pairs[s] = sum(n - counted.get(present, 0) for present, n in repeats.items() if present & s == s)
    same = _candidate_groups(candidates, names, list(range(1, 1 << fields))).groupBy("fields", "values").agg(
        F.sum("rows").cast("decimal(38,0)").alias("n"))
    for r in same.groupBy("fields").agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("n")).collect():
        pairs[r["fields"]] += int(r["n"]) // 2
    pairs[0] = rows * (rows - 1) // 2
    # Pairs that agree in at least a set include those that agree in more fields; take these off, field by field.
    for i in range(fields):
        for s in range(1 << fields):
            if not s >> i & 1:
                pairs[s] -= pairs[s | 1 << i]
    return pairs


def learn_weights(counts: list[int], present: list[float], names: tuple[str, ...], rounds: int = 200) -> Weights:
    """Fit the model to ``agreement_counts``; ``present`` is the share of rows that have each field."""
    fields, total = range(len(names)), max(1, sum(counts))
    both = [max(p * p, 1e-9) for p in present]
    clip = lambda p: min(max(p, 1e-12), 1 - 1e-6)
    # Two random records are hardly ever one person, so their agreement is that of all pairs.
    chance = [clip(sum(n for s, n in enumerate(counts) if s >> i & 1) / total / both[i]) for i in fields]
    matched, share = [0.9] * len(names), 1e-6
    for _ in range(rounds):
        weight = []
        for s, n in enumerate(counts):
            yes, no = share, 1 - share
            for i in fields:
                m, u = matched[i] * both[i], chance[i] * both[i]
                yes, no = yes * (m if s >> i & 1 else 1 - m), no * (u if s >> i & 1 else 1 - u)
            weight.append(n * yes / (yes + no))
        found = sum(weight)
        if not found:
            break
        matched = [clip(sum(w for s, w in enumerate(weight) if s >> i & 1) / found / both[i]) for i in fields]
        share = min(max(found / total, 1e-15), 0.5)
    return Weights(names, math.log2(share / (1 - share)), tuple(math.log2(m / u) for m, u in zip(matched, chance)),
                   tuple(math.log2((1 - m) / (1 - u)) for m, u in zip(matched, chance)))


def _sufficient(weights: Weights, present: int, min_probability: float) -> list[int]:
    """The smallest sets of a record's fields that link it to any record that agrees in them."""
    enough = [s for s in range(1, present + 1) if s & present == s and weights.probability(s, present) >= min_probability]
    return [s for s in enough if not any(t != s and t & s == t for t in enough)]


def link_records(df: DataFrame, work_dir: str, names: tuple[str, ...] = FIELDS,
                 min_probability: float = MIN_PROBABILITY) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``person_key``, equal for rows taken as one person, and a report of what was learned.

    Values count as equal without outer white space and case; NULL and empty ones are no evidence. Rows
    with the same values in all of ``names`` share their key, unless too few are present to tell. The
    report has one row per field (``weight_agree``, ``weight_differ``, in bits) and one for all
    (``field`` NULL) with ``compared_share`` and ``linked_share``: of the pairs estimated to be one
    person, the shares that were compared at all and that can be linked. Tables are written to ``work_dir``.
    """
    spark, every = df.sparkSession, (1 << len(names)) - 1
    plain = [F.lower(trim_white_space(F.col(f"`{n}`").cast("string"))) for n in names]
    plain = [F.when(v != "", v) for v in plain]
    columns = [f"value_{i}" for i in range(len(names))]
    has = sum((v.isNotNull().cast("int") * (1 << i) for i, v in enumerate(plain)), F.lit(0))
    profile = F.xxhash64(has, *plain)
    # Hashes stand for the values, which are longer.
    profiles = materialize(
        df.groupBy(profile.alias("profile"), has.alias("present"), *(F.when(v.isNotNull(), F.xxhash64(v)).alias(c) for v, c in zip(plain, columns)))
        .agg(F.count("*").alias("rows")), f"{work_dir}/profiles")
    totals = profiles.agg(F.sum("rows").alias("rows"), F.count("*").alias("profiles"),
                          *(F.sum(F.when(F.col(c).isNotNull(), F.col("rows"))).alias(c) for c in columns)).first()
    n = totals["rows"] or 0
    candidates = _candidates(profiles, columns, totals["profiles"], work_dir)
    counts = agreement_counts(profiles, candidates, columns, n)
    weights = learn_weights(counts, [(totals[c] or 0) / max(1, n) for c in columns], names)

    enough = {p: _sufficient(weights, p, min_probability) for p in range(every + 1)}
    used = sorted({s for sets in enough.values() for s in sets})
    linking = F.lit(False)
    for p, sets in enough.items():
        if sets:
            linking = F.when(F.col("present") == p, F.col("fields").isin(sets)).otherwise(linking)
    if used:
        groups = _candidate_groups(candidates, columns, used)
        first = materialize(groups.groupBy("fields", "values").agg(F.min("profile").alias("first"), F.count("*").alias("profiles"))
                            .where("profiles > 1").drop("profiles"), f"{work_dir}/groups")
        links = groups.where(linking).join(first, ["fields", "values"]).select("profile", "first")
    else:
        links = profiles.select("profile", F.col("profile").alias("first")).limit(0)
    persons = connected_components(links, f"{work_dir}/persons").select(F.col("id").alias("profile"), "component")

    telling = F.col("present").isin([p for p, sets in enough.items() if sets])
    keyed = df.select("*", F.monotonically_increasing_id().alias("row_no"), has.alias("present"), profile.alias("profile")).join(
        persons, "profile", "left")
    key = F.coalesce("component", F.when(telling, F.col("profile")).otherwise(F.xxhash64(F.lit("row"), "row_no")))
    matches = [c * weights.probability(s, every) for s, c in enumerate(counts)]
    linked = sum(m for s, m in enumerate(matches) if any(t & s == t for t in enough[every]))
    report = [(f, a, d, None, None) for f, a, d in zip(names, weights.agree, weights.differ)]
    report.append((None, None, None, 1.0, linked / sum(matches) if sum(matches) else None))
    return keyed.select(*df.columns, key.alias("person_key")), spark.createDataFrame(
        report, "field string, weight_agree double, weight_differ double, compared_share double, linked_share double")
