"""The demographic report and the marts and cubes it can be derived from.

All answers come from one aggregate per country, computed in a single scan with
map-side partial aggregation. Totals, shares, ranks and the top-k are then taken
over the per-country rows only, so the raw table is never ranked or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anonlytics.functions.persons import band_lower_bound, country_key, domain_key, is_provider
from anonlytics.operators.analytics import check_band_threshold

REPORT_SCHEMA = "metric string, position int, label string, value double"


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def report_rows(
    metric: str, position: Column | int, label: Column | str | None, value: Column
) -> Column:
    """One (metric, position, label, value) struct."""
    pos = position if isinstance(position, Column) else F.lit(position)
    lab = label if isinstance(label, Column) else F.lit(label)
    return F.struct(
        F.lit(metric).alias("metric"),
        pos.cast("int").alias("position"),
        lab.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def country_summary(
    flat: DataFrame,
    country: str = "germany",
    provider: str = "gmail",
    threshold: int = 60,
    country_col: str = "address_country",
    domain_col: str = "email_domain",
    band_col: str = "age_range",
) -> DataFrame:
    """Per lower-cased country: persons, provider users, provider users in ``country``, persons over threshold."""
    check_band_threshold(threshold)
    key = country_key(country_col)
    provider_user = _flag(is_provider(domain_col, provider))
    return flat.groupBy(key.alias("country")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(provider_user).alias("provider_users"),
        F.count_if(provider_user & _flag(key == country.lower())).alias("country_provider_users"),
        F.count_if(_flag(band_lower_bound(band_col) > threshold)).alias("over_threshold"),
    )


def demographic_report(summary: DataFrame, k: int = 3) -> DataFrame:
    """The five answers as (metric, position, label, value) rows from a country summary.

    * ``rows``: all rows;
    * ``german_gmail_pct``: provider users in the chosen country per 100 rows;
    * ``top_ranked``: countries ranked 1..k by provider users, ties kept;
    * ``top_limit``: the first k countries by provider users, then country, NULL last;
    * ``over_60``: persons above the age threshold, any provider.
    """
    totals = summary.agg(
        F.coalesce(F.sum("persons"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("country_provider_users"), F.lit(0)).alias("cp"),
        F.coalesce(F.sum("over_threshold"), F.lit(0)).alias("over"),
    )
    scalars = totals.select(
        F.inline(
            F.array(
                report_rows("rows", 1, None, F.col("rows")),
                report_rows("german_gmail_pct", 1, None,
                            F.try_divide(F.col("cp").cast("double") * 100.0, F.col("rows").cast("double"))),
                report_rows("over_60", 1, None, F.col("over")),
            )
        )
    )
    users = summary.where(F.col("provider_users") > 0)
    ranked = (
        users.withColumn("r", F.rank().over(Window.orderBy(F.col("provider_users").desc())))
        .where(F.col("r") <= k)
        .select(F.inline(F.array(report_rows("top_ranked", F.col("r"), F.col("country"), F.col("provider_users")))))
    )
    order = [F.col("provider_users").desc(), F.col("country").asc_nulls_last()]
    limited = (
        users.orderBy(*order).limit(k)
        .withColumn("i", F.row_number().over(Window.orderBy(*order)))
        .select(F.inline(F.array(report_rows("top_limit", F.col("i"), F.col("country"), F.col("provider_users")))))
    )
    return scalars.unionByName(ranked).unionByName(limited)


def report_by_batch(
    flat: DataFrame, country: str = "germany", provider: str = "gmail", threshold: int = 60
) -> DataFrame:
    """Per landing batch: rows, provider share in the country, persons over the threshold."""
    check_band_threshold(threshold)
    gm = _flag(is_provider("email_domain", provider))
    in_country = _flag(country_key("address_country") == country.lower())
    return flat.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(gm & in_country).cast("double") * 100.0 / F.count(F.lit(1)).cast("double")).alias("german_gmail_pct"),
        F.count_if(_flag(band_lower_bound("age_range") > threshold)).alias("over_60"),
    )


def reporting_mart(flat: DataFrame) -> DataFrame:
    """Person counts by (lower country, lower e-mail domain, age band); NULL is a group value."""
    return flat.groupBy(
        country_key("address_country").alias("country"),
        F.lower("email_domain").alias("email_domain"),
        F.col("age_range"),
    ).agg(F.count(F.lit(1)).alias("persons"))


def demographic_cube(flat: DataFrame, provider: str = "gmail") -> DataFrame:
    """Persons and provider users by (country, band), per country, and overall.

    The raw rows are aggregated once at the finest grain; the subtotals are a
    rollup over those few aggregated rows. ``grouping`` separates a subtotal from
    a genuine NULL country or band.
    """
    fine = flat.groupBy(
        country_key("address_country").alias("country"), F.col("age_range")
    ).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(_flag(is_provider("email_domain", provider))).alias("gmail_users"),
    )
    rolled = fine.rollup("country", "age_range").agg(
        F.sum("persons").cast("bigint").alias("persons"),
        F.sum("gmail_users").cast("bigint").alias("gmail_users"),
        F.grouping("country").alias("gc"),
        F.grouping("age_range").alias("gb"),
    )
    level = F.when(F.col("gc") == 1, "all").when(F.col("gb") == 1, "country").otherwise("country_band")
    return rolled.select(level.alias("level"), "country", "age_range", "persons", "gmail_users")


def domain_counts(df: DataFrame, email_col: str = "email") -> DataFrame:
    """Rows per lower-cased e-mail domain; a NULL e-mail is a NULL group."""
    return df.groupBy(domain_key(email_col).alias("domain")).agg(F.count(F.lit(1)).alias("persons"))
