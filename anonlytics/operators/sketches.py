"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters, samples.

* distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): a few
  kilobytes per group whatever the group's size, mergeable across partitions, and
  exact while a group holds few distinct values (the sketch starts as a list);
* quantiles use Spark's Greenwald-Khanna ``percentile_approx`` with a relative
  rank error of 1 / accuracy;
* heavy hitters come from a frequent-items sketch (``approx_top_k``) with a fixed number of counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^14 registers, about 0.8 % standard error.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch; a count is off by at most about 3 rows in this many.
TRACKED_ITEMS = 10_000


def approx_distinct(value: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, as DOUBLE."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_distinct_by(df: DataFrame, key: Column, value: Column, key_name: str, out_name: str,
                       lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per group of ``key``."""
    return df.groupBy(key.alias(key_name)).agg(approx_distinct(value, lg_k).alias(out_name))


def approx_quantiles_by(df: DataFrame, key: Column, value: Column, key_name: str,
                        probabilities: tuple[float, ...] = (0.5, 0.9),
                        names: tuple[str, ...] = ("p50", "p90"),
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: rows with a value, and approximate quantiles that occur in the group."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    agg = df.where(value.isNotNull()).groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("aged"), q.alias("__q")
    )
    return agg.select(
        key_name, "aged", *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, item: Column, share: float = 0.01, item_name: str = "domain",
                  count_name: str = "rows_est") -> DataFrame:
    """Items holding about ``share`` of all rows or more (NULL items count in the total only).

    One pass with a sketch of ``TRACKED_ITEMS`` counters, however many items there are.
    """
    sketch = F.call_function("approx_top_k", item, F.lit(int(2 / share)), F.lit(TRACKED_ITEMS))
    found = df.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= F.col("total") * share)).select(
        F.col("item").alias(item_name), F.col("count").alias(count_name))


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows of a table read from files, each kept independently with probability ``fraction``.

    A row is drawn by its file's name and its number there, so the same seed and input give the
    same sample however the files are split among tasks.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(draw, F.lit(1_000_000_000)) < int(fraction * 1_000_000_000))
