"""Identity clusters: person ids linked by a shared normalized e-mail or phone number.

A key held by one id links nothing and is dropped first. Each remaining key ties its ids
to the smallest of them, one link per (id, key) pair rather than one per pair of ids, and
the clusters are the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anonlytics.operators.components import connected_components
from anonlytics.settings import new_job_dir

MIN_PHONE_DIGITS = 7


def email_link_key(email: Column) -> Column:
    """Lower-cased, trimmed e-mail when it holds an '@', else NULL."""
    e = F.lower(F.trim(email))
    return F.when(e.contains("@"), F.concat(F.lit("e:"), e))


def phone_link_key(phone: Column, min_digits: int = MIN_PHONE_DIGITS) -> Column:
    """The phone's digits when there are at least ``min_digits``, else NULL."""
    d = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(d) >= min_digits, F.concat(F.lit("p:"), d))


def link_edges(df: DataFrame) -> DataFrame:
    """Distinct (id, key) pairs."""
    keys = F.array(email_link_key(F.col("email")), phone_link_key(F.col("phone")))
    return (
        df.select("id", F.explode(keys).alias("key"))
        .where(F.col("key").isNotNull() & F.col("id").isNotNull())
        .distinct()
    )


def key_links(edges: DataFrame) -> DataFrame:
    """(id, smallest) for every id that shares a key with a smaller id.

    ``edges`` must be distinct pairs. The per-key minima are partially aggregated before
    their shuffle, and the join is an equi-join on the key, so a key held by a large share
    of all rows is split by adaptive skew-join handling rather than gathered into one task.
    """
    shared = edges.groupBy("key").agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("ids"))
    return (edges.join(shared.where(F.col("ids") > 1), "key")
            .where(F.col("id") > F.col("smallest")).select("id", "smallest"))


def identity_clusters(df: DataFrame, work_dir: str | None = None) -> DataFrame:
    """One row per distinct id: its cluster (smallest linked id) and the cluster's size."""
    spark = df.sparkSession
    work = work_dir or new_job_dir(spark, "identity_rounds")
    linked = connected_components(key_links(link_edges(df)), f"{work}/rounds")
    sizes = linked.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    clustered = linked.join(sizes, "component")
    ids = df.select("id").where(F.col("id").isNotNull()).distinct()
    return ids.join(clustered, "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).cast("bigint").alias("cluster_size"),
    )
