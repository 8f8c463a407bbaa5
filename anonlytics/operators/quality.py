"""Data-quality rules over landed person records.

Six dimensions, each a measurable rule:

* completeness -- a required field is NULL or blank;
* validity     -- a birthday is malformed or in the future, an e-mail has no '@';
* accuracy     -- a country code is missing from the trusted lookup;
* consistency  -- a country code appears with more than one country name;
* uniqueness   -- an id repeats;
* timeliness   -- an extraction is older than ``as_of`` minus a limit.

Row-level rules are one ``count_if`` each inside a single aggregation. The
table-level rules aggregate by code first, so their work is proportional to the
number of distinct codes, not rows, once the partial aggregates are merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.functions.persons import trim_white_space, with_birth_date
from anonlytics.operators.joins import lookup_join
from anonlytics.operators.reshape import leaf_paths, path_column
from anonlytics.settings import DEFAULT_AS_OF

ROW_RULES = [
    "id_present",
    "birthday_present",
    "email_present",
    "country_present",
    "birthday_valid",
    "birthday_not_future",
    "email_has_at",
    "country_code_known",
    "extracted_timely",
]


def _blank(c: Column) -> Column:
    return c.isNull() | (trim_white_space(c) == "")


def code_key(df_code: Column | None = None) -> Column:
    """Normalized country code: upper-cased and trimmed."""
    return F.upper(trim_white_space(df_code if df_code is not None else F.col("address.country_code")))


def name_key() -> Column:
    """Normalized country name: lower-cased and trimmed."""
    return F.lower(trim_white_space(F.col("address.country")))


def row_failures(as_of: dt.date | Column = DEFAULT_AS_OF, timely_days: int = 30, birth: str = "__birth") -> dict[str, Column]:
    """Boolean failure condition per row-level rule, except the lookup rule.

    ``as_of`` may be a date column; ``birth`` names the parsed birth-date column (see ``with_birth_date``).
    """
    birthday = F.col("birthday")
    valid = F.col(birth)
    today = as_of if isinstance(as_of, Column) else F.lit(as_of)
    cutoff = F.timestamp_seconds(F.unix_date(F.date_sub(today, timely_days)).cast("long") * 86_400)
    return {
        "id_present": F.col("id").isNull(),
        "birthday_present": _blank(birthday),
        "email_present": _blank(F.col("email")),
        "country_present": F.col("address").isNull() | _blank(F.col("address.country")),
        "birthday_valid": ~_blank(birthday) & valid.isNull(),
        "birthday_not_future": valid > today,
        "email_has_at": F.col("email").isNotNull() & ~F.col("email").contains("@"),
        "extracted_timely": F.col("extracted_ts") < cutoff,
    }


def with_code_known(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Adds ``__code_unknown``: a non-NULL code missing from the lookup.

    The lookup is joined with a size-checked broadcast.
    """
    known = country_codes.select(F.col("country_code").alias("__known")).distinct()
    joined = lookup_join(df.withColumn("__code", code_key()), known, F.col("__code") == F.col("__known"))
    return joined.withColumn("__code_unknown", F.col("__code").isNotNull() & F.col("__known").isNull()).drop(
        "__known", "__code"
    )


def row_rule_counts(df: DataFrame, country_codes: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row: ``checked`` and one failed-count column per row-level rule."""
    conds = row_failures(as_of)
    conds["country_code_known"] = F.col("__code_unknown")
    tagged = with_code_known(with_birth_date(df), country_codes)
    return tagged.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(F.coalesce(conds[r], F.lit(False))).alias(r) for r in ROW_RULES],
    )


def inconsistent_code_rows(df: DataFrame) -> DataFrame:
    """One row: rows whose normalized code maps to more than one non-empty country name."""
    name = name_key()
    per_code = df.where(code_key().isNotNull()).groupBy(code_key().alias("code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(name != "", name)).alias("names"),
    )
    return per_code.agg(F.coalesce(F.sum(F.when(F.col("names") > 1, F.col("rows"))), F.lit(0)).alias("failed"))


def quality_metrics(df: DataFrame, rules: DataFrame, country_codes: DataFrame,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per rule of ``rules``: dimension, rows checked, rows failed and the failing share."""
    uniq = df.agg(F.count(F.lit(1)) - F.count_distinct("id")).scalar()
    consistent = inconsistent_code_rows(df).scalar()
    wide = row_rule_counts(df, country_codes, as_of).select(
        "*", uniq.alias("id_unique"), consistent.alias("country_code_consistent")
    )
    names = ROW_RULES + ["id_unique", "country_code_consistent"]
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    long = wide.selectExpr("checked", f"stack({len(names)}, {pairs}) as (rule_name, failed)")
    joined = rules.select("rule_name", "dimension").join(F.broadcast(long), "rule_name", "left")
    return joined.select(
        "rule_name",
        "dimension",
        F.col("checked").cast("bigint").alias("checked"),
        F.col("failed").cast("bigint").alias("failed"),
        F.try_divide(F.col("failed").cast("double") * 100.0, F.col("checked").cast("double")).alias("fail_pct"),
    )


def quality_gate(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules whose failing share is strictly above their threshold; NULL shares never breach."""
    return metrics.select("rule_name", "failed", "fail_pct").join(
        rules.select("rule_name", "dimension", "severity", "max_fail_pct"), "rule_name"
    ).where(F.col("fail_pct") > F.col("max_fail_pct")).select(
        "rule_name", "dimension", "severity", "failed", "fail_pct", "max_fail_pct"
    )


def completeness_profile(df: DataFrame) -> DataFrame:
    """Per leaf field ('.'-joined path): rows, NULLs (also under a NULL parent), blank strings."""
    leaves = leaf_paths(df.schema)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (path, dtype) in enumerate(leaves):
        c = path_column(path)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        blank = F.count_if(trim_white_space(c) == "") if isinstance(dtype, T.StringType) else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"b{i}"))
    wide = df.agg(*aggs)
    entries = ", ".join(f"'{'.'.join(p)}', `n{i}`, CAST(`b{i}` AS BIGINT)" for i, (p, _) in enumerate(leaves))
    return wide.selectExpr(
        "__rows AS rows", f"stack({len(leaves)}, {entries}) AS (field, nulls, blanks)"
    ).select("field", "rows", F.col("nulls").cast("bigint"), F.col("blanks").cast("bigint"))


def country_consistency(df: DataFrame) -> DataFrame:
    """Codes that appear with more than one country name: sorted names and rows."""
    code, name = code_key(), name_key()
    pairs = (
        df.where(code.isNotNull() & (code != "") & name.isNotNull() & (name != ""))
        .groupBy(code.alias("code"), name.alias("name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("code")
        .agg(F.array_sort(F.collect_list("name")).alias("names"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.size("names") > 1)
    )


def unknown_country_codes(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Rows per normalized code missing from the lookup; NULL codes are not listed."""
    per_code = df.where(code_key().isNotNull()).groupBy(code_key().alias("code")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = country_codes.select(F.col("country_code").alias("code"))
    return per_code.join(known, "code", "left_anti")
