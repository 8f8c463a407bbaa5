"""How the landed persons change from batch to batch.

Batches follow each other by their first load time, ties by batch_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anonlytics.functions.persons import country_key
from anonlytics.operators.joins import lookup_join
from anonlytics.operators.landing import merge_by_key, newest_first

CONTENT = ("firstname", "lastname", "email", "phone", "birthday", "gender", "address", "website", "image")


def staging_changes(landing: DataFrame) -> DataFrame:
    """What each batch inserts into the newest-wins table of persons or alters there.

    One row per batch and id with the content after the batch; ``changed`` names the
    columns that an update altered. Each batch is first cut to its best row per id, so
    an id's history is never longer than the number of batches.
    """
    loads = landing.groupBy("batch_id").agg(F.min("loaded_ts").alias("batch_loaded"))
    best = lookup_join(merge_by_key(landing, ("batch_id", "id")), loads, "batch_id", how="inner")
    best = best.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(*newest_first(landing.schema))))
    applied = Window.partitionBy("id").orderBy("batch_loaded", "batch_id")
    so_far = applied.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now, before = F.col("now"), F.col("before")
    differs = [F.when(~now[c].eqNullSafe(before[c]), F.lit(c)) for c in CONTENT]
    return (
        best.select("batch_id", "id", "batch_loaded", F.min_by(F.struct(*CONTENT), "place").over(so_far).alias("now"))
        .withColumn("before", F.lag("now").over(applied))
        .withColumn("changed", F.when(before.isNotNull(), F.array_compact(F.array(*differs))))
        .where(before.isNull() | (F.size("changed") > 0))
        .select("batch_id", "id", F.when(before.isNull(), "insert").otherwise("update").alias("change"), "changed", "now.*")
    )


def value_counts(flat: DataFrame) -> DataFrame:
    """Rows per batch and value of country, e-mail domain and age band; NULL is a value."""
    values = {"country": country_key("address_country"), "email_domain": F.lower("email_domain"), "age_range": F.col("age_range")}
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), v.alias("value")) for a, v in values.items()])
    return flat.select("batch_id", "loaded_ts", F.inline(pairs)).groupBy("batch_id", "attribute", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_ts").alias("loaded"))


def batch_drift(counts: DataFrame) -> DataFrame:
    """Per batch and attribute of ``value_counts``: half the summed change of all values' shares since the batch before."""
    in_order = Window.orderBy("loaded", "batch_id")  # one row per batch
    batches = (
        counts.where("attribute = 'country'").groupBy("batch_id")
        .agg(F.sum("rows").alias("batch_rows"), F.min("loaded").alias("loaded"))
        .select("batch_id", "batch_rows", F.lag("batch_id").over(in_order).alias("previous_batch_id"),
                F.lead("batch_id").over(in_order).alias("next_batch_id"))
    )
    share = F.col("rows") / F.col("batch_rows")
    # Each share counts for its own batch and against the next one.
    moves = F.array(F.struct(F.col("batch_id"), share.alias("share")),
                    F.struct(F.col("next_batch_id").alias("batch_id"), (-share).alias("share")))
    return (
        counts.join(batches, "batch_id").select("attribute", "value", F.inline(moves))
        .groupBy("batch_id", "attribute", "value").agg(F.abs(F.sum("share")).alias("moved"))
        .groupBy("batch_id", "attribute").agg((F.sum("moved") / 2).alias("distance"))
        .join(batches.where("previous_batch_id is not null"), "batch_id")
        .select("batch_id", "attribute", "previous_batch_id", "distance")
    )
