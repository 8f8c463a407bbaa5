"""Records whose fields nobody declared and that change from batch to batch.

Fields and types are found by aggregating over the records themselves, as VARIANT values. Each batch
is anonymized with the fields it has and stored nested, in a folder of its own. Reading the table
merges all fields found so far: columns are added, and a field that was found with
different types is widened to text. So the table is the same whatever order batches come in, and a
personal field that appears in a later batch is masked like any other.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.operators.anonymize import Policy, anonymize_nested
from anonlytics.operators.reshape import flatten_structs, leaf_paths, stamp_extracted_ts
from anonlytics.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS
from anonlytics.sources.sinks import folder_names

# Stands for the fields of an object that has none; Parquet can't store such an object otherwise.
_NO_FIELDS = "_no_fields"

CHANGES = "batch string, field string, change string, type string"


def found_schema(records: DataFrame, column: str = "value") -> T.StructType:
    """The fields of all JSON objects in ``column``, by name; one with different types is a string."""
    merged = records.select(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0]
    merged = merged if (merged or "").startswith("OBJECT<") else "OBJECT<>"
    # Numbers with a fraction are found as decimals of just the digits seen; other batches may need more.
    merged = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", merged.replace("OBJECT<>", f"STRUCT<{_NO_FIELDS}: BOOLEAN>").replace("OBJECT<", "STRUCT<"))
    return T.DataType.fromDDL(re.sub(r"(?<=[ <])(?:VARIANT|VOID)(?=[,>])", "STRING", merged))


def widened(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds values of both: fields of structs are merged, other types that differ become text."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        others = {f.name: f.dataType for f in b.fields}
        both = [T.StructField(f.name, widened(f.dataType, others.pop(f.name, f.dataType))) for f in a.fields]
        return T.StructType(both + [T.StructField(n, t) for n, t in others.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(widened(a.elementType, b.elementType))
    if {a, b} == {T.LongType(), T.DoubleType()}:
        return T.DoubleType()
    return a if a == b else T.StringType()


def conform(value: Column | None, have: T.DataType | None, want: T.DataType, name: str, policy: Policy) -> Column:
    """``value`` with the fields and types of ``want``; None stands for a field that its record lacks."""
    if value is None:
        return F.lit(policy.mask if name in policy.masked and not isinstance(want, T.StructType) else None).cast(want)
    if isinstance(want, T.StructType):
        own = {f.name: f.dataType for f in have.fields}
        fields = [conform(value.getField(f.name) if f.name in own else None, own.get(f.name), f.dataType, f.name, policy).alias(f.name)
                  for f in want.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(want, T.ArrayType):
        return F.transform(value, lambda v: conform(v, have.elementType, want.elementType, name, policy))
    return F.to_json(value) if isinstance(have, (T.StructType, T.ArrayType)) and have != want else value.cast(want)


def _parts(spark: SparkSession, table: str) -> dict[T.StructType, list[str]]:
    """The folders of the table's batches by the fields that their records have."""
    parts: dict[T.StructType, list[str]] = {}
    for folder in sorted(f"{table}/{name}" for name in folder_names(spark, table) if name.startswith("batch=")):
        parts.setdefault(spark.read.parquet(folder).schema, []).append(folder)
    return parts


def _real_fields(dtype: T.DataType) -> T.DataType:
    """``dtype`` without objects that have no fields."""
    if not isinstance(dtype, T.StructType):
        return dtype
    fields = [T.StructField(f.name, _real_fields(f.dataType)) for f in dtype.fields if f.name != _NO_FIELDS]
    return T.StructType([f for f in fields if f.dataType != T.StructType()])


def _merged(schemas: list[T.StructType]) -> T.StructType:
    schema = T.StructType()
    for s in schemas:
        schema = widened(schema, s)
    return _real_fields(schema)


def add_records(records: DataFrame, table: str, batch: str, policy: Policy = Policy(), as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Anonymize a batch of JSON objects (text column ``value``) and add it to the table of open records at ``table``.

    Adding a batch again replaces it. Returns the fields that the batch added to the table or widened there, as
    (batch, field, change, type); they are also appended to ``<table>/changes``.
    """
    spark = records.sparkSession
    before = _merged(list(_parts(spark, table)))
    schema = found_schema(records)
    nested = anonymize_nested(records.select(F.from_json("value", schema).alias("record")).select("record.*"), policy, as_of)
    nested.write.mode("overwrite").parquet(f"{table}/batch={batch}")
    known = dict((".".join(path), t) for path, t in leaf_paths(before))
    changes = [(batch, name, "widened" if name in known else "new", t.simpleString())
               for path, t in leaf_paths(_merged([before, nested.schema])) if known.get(name := ".".join(path)) != t]
    report = spark.createDataFrame(changes, CHANGES)
    report.write.mode("append").parquet(f"{table}/changes")
    return report


def read_records(spark: SparkSession, table: str, policy: Policy = Policy(), run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """All records of the table as flat, anonymized rows with the fields of all batches.

    A masked field is masked also where a record lacks it, and NULL where the object that holds it is missing.
    """
    parts = _parts(spark, table)
    schema, rows = _merged(list(parts)), None
    for have, folders in parts.items():
        own = {f.name: f.dataType for f in have.fields}
        part = spark.read.parquet(*folders).select(*(
            conform(F.col(f"`{f.name}`") if f.name in own else None, own.get(f.name), f.dataType, f.name, policy).alias(f.name)
            for f in schema.fields))
        rows = part if rows is None else rows.union(part)
    return stamp_extracted_ts(flatten_structs(spark.createDataFrame([], schema) if rows is None else rows), run_ts)
