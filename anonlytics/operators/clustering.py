"""Laying a table out so that filters on any of several columns read only a part of its files.

Rows are sorted along a space-filling curve (Z-order): each column is cut into ranges of equally many
rows, and the bits of the range numbers are interleaved. Rows near each other on the curve are near in
every column, so each file covers a narrow range of all of them, and its Parquet statistics let
readers skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anonlytics.operators.joins import lookup_join

# Quantiles are exact to one part in so many rows.
_ACCURACY = 10_000


def _ranges(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """Each value of ``column`` with the number of its range, by how many rows have smaller values."""
    # One row per distinct value; values are first counted, so a frequent one costs no more than others.
    part = F.floor(F.col("_before") * ranges / F.greatest(F.col("_all"), F.lit(1)))
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_rows"))
    in_order = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(column, F.coalesce(F.sum("_rows").over(in_order), F.lit(0)).alias("_before"),
                         F.sum("_rows").over(Window.partitionBy()).alias("_all")).select(
        F.col(column).alias(f"{column}_value"), part.cast("long").alias(f"{column}_range"))


def _place(value: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``; 0 for NULL."""
    return F.coalesce(sum(((value > b).cast("long") for b in bounds), F.lit(0)), F.lit(0))


def add_file_numbers(df: DataFrame, few: dict[str, Column], many: dict[str, Column], files: int) -> DataFrame:
    """``df`` with ``file_no`` from 1 to ``files``: the file that each row belongs to, all of nearly equal size.

    ``few`` names columns with few distinct values of any type, such as dates or codes, ``many``
    numeric ones with any number of values. NULL counts as the smallest value.
    """
    names = [*few, *many]
    bits = max(2, (files - 1).bit_length() // len(names) + 2)
    keyed = df.select("*", *(c.alias(f"_{n}") for n, c in {**few, **many}.items()))
    for name in few:
        ranges = _ranges(keyed.select(f"_{name}"), f"_{name}", 1 << bits)
        keyed = lookup_join(keyed, ranges, F.col(f"_{name}") == F.col(f"_{name}_value"))
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    if many:
        found = keyed.select(*(F.percentile_approx(f"_{n}", steps, _ACCURACY).alias(n) for n in many)).first()
        keyed = keyed.select("*", *(_place(F.col(f"_{n}"), sorted(set(found[n] or []))).alias(f"_{n}_range") for n in many))
    curve = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for name in names:
            curve = curve * 2 + F.coalesce(F.shiftright(f"_{name}_range", bit), F.lit(0)).bitwiseAND(F.lit(1))
    # Rows of one cell are told apart by a hash, so that a large cell can be cut anywhere.
    place = curve * (1 << 24) + F.pmod(F.xxhash64(*(f"_{n}" for n in names), F.monotonically_increasing_id()), F.lit(1 << 24))
    placed = keyed.select(*df.columns, place.alias("_place"))
    cuts = placed.select(F.percentile_approx("_place", [i / files for i in range(1, files)] or [0.5], _ACCURACY * 10)).first()[0] or []
    return placed.withColumn("file_no", (_place(F.col("_place"), cuts if files > 1 else []) + 1).cast("int")).drop("_place")


def write_clustered(df: DataFrame, path: str) -> DataFrame:
    """Write the rows of ``add_file_numbers`` as one file per ``file_no`` and return the table."""
    df.repartition("file_no").write.mode("overwrite").partitionBy("file_no").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_read(table: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(column, files, mean_files_read): how many files a filter on one value of each column has to read.

    The mean is over all rows with a value; a file is read if the value lies within its range.
    """
    values = table.select("file_no", *(c.alias(n) for n, c in columns.items()))
    spans = values.groupBy("file_no").agg(*(F.struct(F.min(n).alias("low"), F.max(n).alias("high")).alias(n) for n in columns))
    found = spans.agg(*(F.collect_list(n).alias(n) for n in columns)).select(F.struct("*").alias("spans"), F.lit(0).alias("_one"))

    def mean(name: str) -> Column:
        read = F.filter(F.col(f"spans.{name}"), lambda s: F.col(name).between(s["low"], s["high"]))
        return F.avg(F.when(F.col(name).isNotNull(), F.size(read)))

    means = values.withColumn("_one", F.lit(0)).join(F.broadcast(found), "_one").agg(*(mean(n).alias(n) for n in columns))
    rows = F.array(*(F.struct(F.lit(n).alias("column"), F.col(n).alias("mean_files_read")) for n in columns))
    return means.select(F.inline(rows)).select("column", F.lit(spans.count()).alias("files"), "mean_files_read")
