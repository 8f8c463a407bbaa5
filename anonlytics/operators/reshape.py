"""Reshaping: flattening nested records, stamping the run, standardizing text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.functions.persons import trim_white_space
from anonlytics.operators.anonymize import SchemaConflictError
from anonlytics.operators.joins import lookup_join
from anonlytics.settings import DEFAULT_RUN_TS, format_run_ts


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Every non-struct field of a schema as (path, type), depth-first in schema order."""
    out: list[tuple[tuple[str, ...], T.DataType]] = []
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, path))
        else:
            out.append((path, f.dataType))
    return out


def path_column(path: tuple[str, ...]) -> Column:
    """The value at a nested path; NULL when any parent struct is NULL."""
    c = F.col(f"`{path[0]}`")
    for name in path[1:]:
        c = c.getField(name)
    return c


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """One column per leaf field, named by its path joined with ``sep``.

    Raises ``SchemaConflictError`` before any row is read when two paths give the
    same name (such as ``a.b`` and ``a_b``).
    """
    cols = []
    seen: dict[str, tuple[str, ...]] = {}
    for path, _ in leaf_paths(df.schema):
        name = sep.join(path)
        if name in seen:
            raise SchemaConflictError(f"flattened name {name!r} comes from both {seen[name]} and {path}")
        seen[name] = path
        cols.append(path_column(path).alias(name))
    return df.select(*cols)


def stamp_extracted_ts(
    df: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, column: str = "extracted_ts_utc"
) -> DataFrame:
    """Add the run stamp as text; one literal, so every read of the result agrees."""
    return df.withColumn(column, F.lit(format_run_ts(run_ts)))


def blank_to_null(c: Column) -> Column:
    """Trim white space at both ends; an empty result becomes NULL."""
    t = trim_white_space(c)
    return F.when(t != "", t)


def standardize(
    flat: DataFrame,
    country_codes: DataFrame,
    drop: tuple[str, ...] = (),
    lower_cols: tuple[str, ...] = ("email_domain", "gender"),
    upper_cols: tuple[str, ...] = ("address_country_code",),
    code_col: str = "address_country_code",
    country_col: str = "address_country",
) -> DataFrame:
    """Analysis-ready rows from flat anonymized records.

    String columns are trimmed with empty values turned to NULL, the listed columns
    are case-normalized, and the country name comes from the trusted lookup when the
    code is known. The lookup is a fixed reference table; it is broadcast only after
    its row count is checked, else joined by shuffle.
    """
    keep = [f for f in flat.schema.fields if f.name not in drop]
    cols: list[Column] = []
    for f in keep:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = blank_to_null(c)
            if f.name in lower_cols:
                c = F.lower(c)
            elif f.name in upper_cols:
                c = F.upper(c)
        cols.append(c.alias(f.name))
    trimmed = flat.select(*cols)
    lookup = country_codes.select(
        F.col("country_code").alias("_code"), F.col("country_name").alias("_name")
    ).dropDuplicates(["_code"])
    joined = lookup_join(trimmed, lookup, F.col(code_col) == F.col("_code"))
    out = [
        (F.coalesce(F.col("_name"), F.col(country_col)) if f.name == country_col else F.col(f"`{f.name}`")).alias(f.name)
        for f in keep
    ]
    return joined.select(*out)
