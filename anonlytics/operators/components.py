"""Connected components of a graph given as a table of links.

Each round rewrites the links so that they point at ever smaller ids, in two steps:
every link's lower end is replaced by the smallest neighbour of that end, then all lower
ends of one id are tied to the smallest of them. The links end as stars: one row per
linked id, naming the smallest id of its component. The number of rounds grows with the
logarithm of the longest chain (11 for a shuffled chain of 5,000 ids, 16 for 200,000),
so there is no cap on rounds.

Each round's links are written to the shared work folder, so lineage stays one round
long and a lost executor costs at most one round. Minima are aggregated before their
shuffle, and the joins are plain equi-joins, which adaptive execution splits when one id
holds a large share of the links.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anonlytics.sources.sinks import materialize, remove_written

log = logging.getLogger(__name__)


def _point_lower(links: DataFrame) -> DataFrame:
    """Replace every link's lower end by that end's smallest neighbour (or itself)."""
    smallest = (
        links.select(F.col("lo").alias("id"), F.col("lo").alias("near"))
        .union(links.select("hi", "lo"))
        .groupBy("id").agg(F.min("near").alias("near"))
    )
    return links.join(smallest, links["lo"] == smallest["id"]).select("hi", F.col("near").alias("lo"))


def _tie_lower_ends(links: DataFrame) -> DataFrame:
    """Link all lower ends of one id to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("near"))
    others = links.join(smallest, "hi").where(F.col("lo") > F.col("near"))
    return smallest.select("hi", F.col("near").alias("lo")).union(
        others.select(F.col("lo").alias("hi"), F.col("near").alias("lo"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")),
                           F.sum(F.col("lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """(id, component) for every id that is linked to another one.

    ``links`` has two columns of orderable ids; direction, repeats, self-links and rows with
    a NULL end do not matter. ``component`` is the smallest id reachable, the id itself
    included. An empty input gives an empty result. Rounds are written under ``work_dir``.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
        f"{work_dir}/round=0")
    seen, round_no = _fingerprint(stars), 0
    while seen[0]:
        round_no += 1
        stars = materialize(_tie_lower_ends(_point_lower(stars)), f"{work_dir}/round={round_no}")
        remove_written(spark, f"{work_dir}/round={round_no - 1}")
        now = _fingerprint(stars)
        log.info("components round %d: %d links", round_no, now[0])
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(roots)
