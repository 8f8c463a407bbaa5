"""Running totals and gapless numbers over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group are spread over this many parts; only the parts' totals meet in one place.
PARTS = 4096


def add_running_total(df: DataFrame, group: str, id_col: str, size: Column, name: str) -> DataFrame:
    """Add ``name``: the summed ``size`` of the rows of the same group that come before this one.

    Rows of a group are ordered by a hash of ``id_col``, which mixes them, then by the id. With a
    size of one the result numbers each group from 0 without gaps. Rows equal in id follow each
    other in any order. ``group`` must not be NULL; a NULL id sorts first within its part. The
    columns ``_part``, ``_size`` and ``_before`` are used inside and must not be in ``df``.
    """
    sized = df.withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(PARTS)).cast("int")).withColumn("_size", size)
    totals = sized.groupBy(group, "_part").agg(F.sum("_size").alias("_before"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_part", F.coalesce(F.sum("_before").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_part").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.join(starts, [group, "_part"])
        .withColumn(name, (F.col("_before") + F.coalesce(F.sum("_size").over(inside), F.lit(0))).cast("long"))
        .drop("_part", "_size", "_before")
    )
