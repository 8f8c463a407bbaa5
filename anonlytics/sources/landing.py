"""Landing zone: compressed JSON-lines files, one folder per landing batch.

Writing uses Spark's JSON writer with gzip and dynamic partition overwrite, so
rewriting a batch replaces that batch's folder and leaves the others alone.
Reading uses a declared schema (no inference pass over the files), keeps each
line's source file, and sends lines that are not JSON to a quarantine instead of
losing or failing on them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are written with microseconds so a round trip is exact.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = "200"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While this holds, Spark lists files in at most ``LISTING_TASKS`` tasks, unless the session sets a number itself.

    By default up to 10,000 tasks list one file or folder each, and starting them takes far longer than listing.
    """
    if spark.conf.get(LISTING_TASKS_KEY, None) is not None:
        yield
        return
    spark.conf.set(LISTING_TASKS_KEY, LISTING_TASKS)
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_KEY)


def land_json(df: DataFrame, root: str, batch_col: str = "batch_id") -> None:
    """Write ``df`` as gzip JSON lines under ``root/<batch_col>=<value>/``.

    Only the batches present in ``df`` are replaced; re-landing a batch is
    idempotent and leaves every other batch's folder untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .partitionBy(batch_col)
        .json(root)
    )


def read_landed_json(spark: SparkSession, root: str, schema: T.StructType, batch_col: str = "batch_id") -> DataFrame:
    """Read what ``land_json`` wrote, with the declared schema of the records."""
    data_schema = T.StructType([f for f in schema.fields if f.name != batch_col])
    read = (
        spark.read.schema(data_schema.add(T.StructField(batch_col, T.LongType())))
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(root)
    )
    return read.select(*[f.name for f in schema.fields])


def relative_path(file_path: F.Column, root: str) -> F.Column:
    """The part of a file URI after ``root``, as the file is named (a URI writes a space as %20)."""
    anchor = re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/"))
    plain = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(plain, rf"{anchor}/(.*)$", 1)


def load_landing(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    staging_dir: str,
    source_col: str = "source_file",
) -> tuple[DataFrame, DataFrame]:
    """Read every JSON-lines file under ``root`` (recursively) with a declared schema.

    Returns ``(rows, quarantine)``: ``rows`` has the schema's columns, with
    ``source_col`` set to the file's path relative to ``root``; ``quarantine``
    has (source_file, raw_line) for each line that is not a JSON object. Field
    names match case-sensitively, unknown keys are ignored and missing keys give
    NULL. The files are parsed once, into Parquet under ``staging_dir``; both
    outputs are read from there.
    """
    data_fields = [f for f in schema.fields if f.name != source_col]
    read_schema = T.StructType(data_fields + [T.StructField(CORRUPT, T.StringType())])
    reader = (
        spark.read.schema(read_schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", "true")
    )
    with few_listing_tasks(spark):
        raw = reader.json(root).withColumn(source_col, relative_path(F.col("_metadata.file_path"), root))
    raw.write.mode("overwrite").parquet(staging_dir)
    parsed = spark.read.parquet(staging_dir)
    rows = parsed.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    quarantine = parsed.where(F.col(CORRUPT).isNotNull()).select(
        F.col(source_col).alias("source_file"), F.col(CORRUPT).alias("raw_line")
    )
    return rows, quarantine
