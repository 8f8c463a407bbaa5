"""Judging each landing batch by all batches before it, without fixed thresholds.

A batch is unusual in a metric if it lies further from the median of the earlier batches than some
multiple of their median deviation. Medians are not moved by a few unusual batches, which stay in the
history. Batches follow each other by their first load time, ties by batch_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anonlytics.functions.persons import utc_day, with_birth_date
from anonlytics.operators.joins import lookup_join
from anonlytics.operators.quality import ROW_RULES, code_key, name_key, row_failures, with_code_known

FACTOR = 5.0
# With fewer earlier batches, none is called unusual.
MIN_EARLIER = 3


def batch_metrics(landing: DataFrame, rules: DataFrame, country_codes: DataFrame) -> DataFrame:
    """(batch_id, loaded, metric, value): each batch's rows, and its failing share under each of ``rules``.

    A batch is judged on the day of its first load time (``loaded``).
    """
    first = landing.groupBy("batch_id").agg(F.min("loaded_ts").alias("loaded"))
    dated = lookup_join(landing, first, "batch_id", how="inner").withColumn("__today", utc_day("loaded"))
    failures = row_failures(F.col("__today")) | {"country_code_known": F.col("__code_unknown")}
    counted = with_code_known(with_birth_date(dated), country_codes).groupBy("batch_id", "loaded").agg(
        F.count("*").alias("rows"), (F.count("*") - F.count_distinct("id")).alias("id_unique"),
        *(F.count_if(F.coalesce(failures[r], F.lit(False))).alias(r) for r in ROW_RULES))
    name = name_key()
    codes = landing.where(code_key().isNotNull()).groupBy("batch_id", code_key().alias("code")).agg(
        F.count("*").alias("rows"), F.count_distinct(F.when(name != "", name)).alias("names"))
    mixed = codes.groupBy("batch_id").agg(F.sum(F.when(F.col("names") > 1, F.col("rows"))).alias("country_code_consistent"))
    shares = [F.struct(F.lit(r).alias("metric"), (F.coalesce(r, F.lit(0)) * F.lit(100.0) / F.col("rows")).alias("value"))
              for r in (*ROW_RULES, "id_unique", "country_code_consistent")]
    size = F.struct(F.lit("rows").alias("metric"), F.col("rows").cast("double").alias("value"))
    known = rules.select(F.col("rule_name").alias("metric")).union(rules.sparkSession.createDataFrame([("rows",)], "metric string"))
    return counted.join(mixed, "batch_id", "left").select("batch_id", "loaded", F.inline(F.array(size, *shares))).join(
        F.broadcast(known), "metric", "left_semi").select("batch_id", "loaded", "metric", "value")


def _median(values: Column) -> Column:
    """Of an array; the mean of the middle two if their number is even, NULL if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def judge_batches(metrics: DataFrame, factor: float = FACTOR, min_earlier: int = MIN_EARLIER) -> DataFrame:
    """Each row of ``batch_metrics`` with the ``baseline`` and ``deviation`` of earlier batches, and whether it is ``unusual``."""
    before = Window.partitionBy("metric").orderBy("loaded", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    judged = (
        metrics.withColumn("earlier", F.collect_list("value").over(before)).withColumn("baseline", _median(F.col("earlier")))
        .withColumn("deviation", _median(F.transform("earlier", lambda v: F.abs(v - F.col("baseline")))))
    )
    unusual = F.abs(F.col("value") - F.col("baseline")) > F.col("deviation") * factor
    return judged.select("batch_id", "metric", "value", "baseline", "deviation",
                         F.when(F.size("earlier") >= min_earlier, unusual).alias("unusual"))
