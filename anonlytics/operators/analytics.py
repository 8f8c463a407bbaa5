"""Filters, counts, shares, ranks and top-k over person tables.

Every aggregate is a hash aggregate with a map-side partial step, so a country or
domain that holds a third of all rows is collapsed before the shuffle. Ranking runs
on the aggregated groups only, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anonlytics.functions.persons import band_lower_bound, country_key, is_provider


def check_band_threshold(threshold: int) -> int:
    """Ages above a threshold can be read off ten-year bands only for multiples of ten."""
    if threshold % 10 != 0:
        raise ValueError(f"threshold {threshold} is not a multiple of 10 and cannot be answered from age bands")
    return threshold


def filter_country(flat: DataFrame, country: str = "germany", column: str = "address_country") -> DataFrame:
    """Rows whose country equals ``country`` ignoring case, without trimming."""
    return flat.where(country_key(column) == country.lower())


def filter_provider(flat: DataFrame, provider: str = "gmail", column: str = "email_domain") -> DataFrame:
    """Rows whose e-mail domain belongs to ``provider`` ('gmail.' prefix, any case)."""
    return flat.where(is_provider(column, provider))


def filter_band_above(flat: DataFrame, threshold: int = 60, column: str = "age_range") -> DataFrame:
    """Rows whose age band lies wholly above ``threshold`` (ages threshold + 1 and up)."""
    check_band_threshold(threshold)
    return flat.where(band_lower_bound(column) > threshold)


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the row count; 0 for an empty table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, predicate: Column, name: str = "matching") -> DataFrame:
    """One row with the number of rows meeting ``predicate``; 0 when none does."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint").alias(name))


def share_of_total(df: DataFrame, predicate: Column, name: str = "pct") -> DataFrame:
    """100 * matching rows / all rows in one pass, as DOUBLE; NULL for an empty table."""
    matching = F.count_if(F.coalesce(predicate, F.lit(False))).cast("double")
    return df.agg(F.try_divide(matching * 100.0, F.count(F.lit(1)).cast("double")).alias(name))


def count_by_group(df: DataFrame, key: Column, predicate: Column | None = None,
                   key_name: str = "country", count_name: str = "gmail_users") -> DataFrame:
    """Rows per group key, optionally only rows meeting ``predicate``; NULL is a group."""
    if predicate is not None:
        df = df.where(predicate)
    return df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))


def rank_groups(counts: DataFrame, count_col: str, rank_name: str = "rank") -> DataFrame:
    """Rank groups by descending count: ties share a rank, the next rank leaves a gap.

    The input is already aggregated (one row per group), so the global ordering
    touches only the groups, not the raw rows.
    """
    return counts.withColumn(rank_name, F.rank().over(Window.orderBy(F.col(count_col).desc())))


def top_k_with_ties(counts: DataFrame, count_col: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Groups whose rank is at most ``k``; every group tied at the cut is kept."""
    return rank_groups(counts, count_col, rank_name).where(F.col(rank_name) <= k)


def top_k_limit(counts: DataFrame, count_col: str, key_col: str, k: int,
                position_name: str | None = "position") -> DataFrame:
    """At most ``k`` groups by descending count, ties broken by key ascending, NULL last.

    Planned as a take-ordered top-k: each partition keeps its own k best before the
    single final merge.
    """
    order = [F.col(count_col).desc(), F.col(key_col).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    if position_name is None:
        return top
    return top.withColumn(position_name, F.row_number().over(Window.orderBy(*order)))


def rank_within(counts: DataFrame, partition_col: str, count_col: str, k: int,
                rank_name: str = "rank") -> DataFrame:
    """Per ``partition_col``, groups ranked by descending count with ties; rank <= k kept."""
    w = Window.partitionBy(partition_col).orderBy(F.col(count_col).desc())
    return counts.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)
