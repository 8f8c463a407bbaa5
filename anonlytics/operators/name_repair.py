"""Correcting misspelled names to the one nearest name of a trusted lookup.

Two names that are at most two edits apart become equal when at most two characters are deleted from
each. So both sides are expanded to what is left after such deletions and joined on it; only the
pairs found there are compared exactly. No name is compared with the whole lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def _without_one(text: Column) -> Column:
    """All texts that ``text`` becomes without one of its characters."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def _remainders(text: Column, deletions: int) -> Column:
    """``text`` and what is left of it after up to so many deletions."""
    found = latest = F.array(text)
    for _ in range(deletions):
        latest = F.array_distinct(F.flatten(F.transform(latest, _without_one)))
        found = F.array_union(found, latest)
    return found


def repair_names(names: DataFrame, lookup: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per distinct ``name`` of ``names`` with its ``rows``, ``distance`` and ``repaired``.

    ``lookup`` has the trusted spellings in its one column; case doesn't count. ``distance`` is the
    fewest characters to insert, delete or replace up to any of them, NULL above ``max_distance``;
    ``repaired`` is the spelling at that distance, NULL if there are several. NULL names are left out.
    """
    column = F.col(f"`{lookup.columns[0]}`")
    trusted = lookup.where(column.isNotNull()).select(column.alias("spelling"), F.lower(column).alias("trusted")).distinct()
    longest = trusted.agg(F.max(F.char_length("trusted"))).first()[0] or 0
    counted = names.where("name is not null").groupBy("name").agg(F.count("*").alias("rows"))
    # Longer names are too far from all trusted ones.
    near = counted.where(F.char_length("name") <= longest + max_distance).select(
        "name", F.explode(_remainders(F.lower("name"), max_distance)).alias("remainder"))
    known = trusted.select("spelling", "trusted", F.explode(_remainders(F.col("trusted"), max_distance)).alias("remainder"))
    distance = F.levenshtein(F.lower("name"), F.col("trusted"))
    pairs = near.join(known, "remainder").select("name", "spelling", distance.alias("distance")).where(F.col("distance") <= max_distance)
    best = pairs.groupBy("name", "distance").agg(F.collect_set("spelling").alias("spellings")).groupBy("name").agg(
        F.min(F.struct("distance", "spellings")).alias("best"))
    return counted.join(best, "name", "left").select(
        "name", "rows", F.col("best.distance").cast("int").alias("distance"),
        F.when(F.size("best.spellings") == 1, F.col("best.spellings")[0]).alias("repaired"))
