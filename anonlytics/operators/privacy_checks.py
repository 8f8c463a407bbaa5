"""Checks that anonymized output identifies nobody, and person counts in groups of a safe size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.operators.anonymize import MASK, MASKED_FIELDS, Policy, anonymize_nested
from anonlytics.operators.reshape import flatten_structs, stamp_extracted_ts
from anonlytics.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS
from anonlytics.sources.sinks import materialize

# Raw fields whose values must not survive anonymization.
RAW_IDENTIFYING = [
    "firstname",
    "lastname",
    "email",
    "phone",
    "birthday",
    "address.street",
    "address.streetName",
    "address.buildingNumber",
    "address.zipcode",
]

_RAW = "__raw_identifying_values"


class PiiLeakError(RuntimeError):
    """A masked column still carries a raw identifying value."""


def leak_counts(
    raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS,
    raw_fields: list[str] = RAW_IDENTIFYING,
) -> DataFrame:
    """Per string column of the flat anonymized output, rows equal to one of the row's raw values.

    Raw and anonymized values are paired inside the same row of one scan (the raw
    values ride along as a string array), so no join or row id is needed.
    """
    values = F.array(*[F.col(p).cast("string") for p in raw_fields])
    values = F.filter(values, lambda v: v.isNotNull() & (v != ""))
    with_raw = raw.withColumn(_RAW, values)
    flat = flatten_structs(stamp_extracted_ts(anonymize_nested(with_raw, Policy(), as_of), run_ts))
    string_cols = [f.name for f in flat.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = flat.agg(
        *[F.count_if(F.coalesce(F.array_contains(F.col(_RAW), F.col(f"`{c}`")), F.lit(False))).alias(c)
          for c in string_cols]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in string_cols)
    return counts.selectExpr(f"stack({len(string_cols)}, {pairs}) as (column, leaked_rows)").select(
        "column", F.col("leaked_rows").cast("bigint")
    )


def masked_output_columns(flat_columns: list[str], masked: frozenset[str] = MASKED_FIELDS) -> list[str]:
    """Flat columns whose last path part is a masked field name."""
    return [c for c in flat_columns if c.split("_")[-1] in masked or c in masked]


def assert_no_masked_leak(leaks: DataFrame, masked_columns: list[str]) -> None:
    """Fail the run when a masked column leaked. Reads only the small per-column result."""
    bad = [r["column"] for r in leaks.where(F.col("leaked_rows") > 0).select("column").collect()
           if r["column"] in masked_columns]
    if bad:
        raise PiiLeakError(f"masked columns still carry raw values: {sorted(bad)}")


# Columns of the flat anonymized table that together could single a person out.
QUASI_IDENTIFIERS = ("address_country", "address_city", "age_range", "gender")


def k_anonymity_summary(flat: DataFrame, k: int = 5, quasi: tuple[str, ...] = QUASI_IDENTIFIERS) -> DataFrame:
    """How far the anonymized rows are from k-anonymity over the quasi-identifiers.

    Rows are grouped into equivalence classes by the exact quasi-identifier values
    (NULL is a value). One row: rows, classes, the smallest class, rows in classes
    smaller than ``k`` and their share. The classes are counted with a partially
    aggregated group-by; only per-class counts move.
    """
    classes = flat.groupBy(*quasi).agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < k
    return classes.agg(
        F.lit(",".join(quasi)).alias("quasi_identifiers"),
        F.lit(k).alias("k"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("classes"),
        F.min("n").cast("bigint").alias("smallest_class"),
        F.coalesce(F.sum(F.when(small, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_below_k"),
        F.try_divide(
            F.coalesce(F.sum(F.when(small, F.col("n"))), F.lit(0)).cast("double") * 100.0, F.sum("n").cast("double")
        ).alias("pct_below_k"),
    )


def k_anonymous_groups(persons: DataFrame, k: int, work_dir: str) -> tuple[DataFrame, int]:
    """Groups of at least ``k`` persons alike in country, city, age band and gender, and the number left over.

    Persons in smaller groups are grouped again with the city masked, then also gender, age band
    and country. Persons are counted once; each step reads only the small groups of the last.
    """
    spark = persons.sparkSession
    columns = ["country", "city", "age_range", "gender"]
    groups = persons.groupBy(
        F.col("address_country").alias("country"), F.col("address_city").alias("city"), "age_range", "gender"
    ).agg(F.count(F.lit(1)).alias("persons"))
    for masked, column in enumerate(["city", "gender", "age_range", "country", None]):
        groups = materialize(groups.select(F.lit(masked).alias("masked"), *columns, "persons"), f"{work_dir}/step_{masked}")
        small = groups.where(F.col("persons") < k)
        if column:
            groups = small.withColumn(column, F.lit(MASK)).groupBy(*columns).agg(F.sum("persons").alias("persons"))
    release = spark.read.schema(groups.schema).parquet(*[f"{work_dir}/step_{i}" for i in range(len(columns) + 1)])
    return release.where(F.col("persons") >= k), small.agg(F.coalesce(F.sum("persons"), F.lit(0))).first()[0]
