"""Loading landed JSON files as they arrive.

A checkpoint remembers which files were loaded, so each file counts once, in whatever order files
arrive and wherever a run stops. Lines that are not a record of the declared schema go to a
quarantine with their exact text. Each micro-batch is parsed once and written to one folder that
holds both its rows and its unreadable lines; a replayed micro-batch rewrites that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.sources.landing import CORRUPT, JSON_TIMESTAMP_FORMAT, few_listing_tasks, relative_path
from anonlytics.streaming.snapshots import committed_versions


def json_file_stream(spark: SparkSession, root: str, schema: T.StructType, source_col: str = "source_file",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON lines of all files below ``root``, new ones as they arrive, read with ``schema``.

    ``source_col`` is the file's path relative to ``root``. A line that does not fit the schema has
    its text in ``bad_line`` and NULL in all other columns; for the others ``bad_line`` is NULL.
    """
    fields = [f for f in schema.fields if f.name != source_col]
    reader = (
        spark.readStream.schema(T.StructType([*fields, T.StructField(CORRUPT, T.StringType())]))
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = relative_path(F.col("_metadata.file_path"), root)
    readable = F.col(CORRUPT).isNull()
    with few_listing_tasks(spark):
        lines = reader.json(root)
    return lines.select(
        *(path.alias(f.name) if f.name == source_col else F.when(readable, F.col(f"`{f.name}`")).alias(f.name) for f in schema.fields),
        F.col(CORRUPT).alias("bad_line"))


def load_json_files(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Add what has arrived on the stream ``lines`` (see ``json_file_stream``) to the landing table at ``table``."""

    def add(batch: DataFrame, epoch_id: int) -> None:
        readable = F.col("bad_line").isNull().alias("readable")
        batch.select("*", readable).write.mode("overwrite").partitionBy("readable").parquet(f"{table}/v={epoch_id}")

    with few_listing_tasks(lines.sparkSession):
        lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(availableNow=True).start().awaitTermination()


def _loaded(spark: SparkSession, table: str, schema: T.StructType, readable: bool) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField("bad_line", T.StringType()), T.StructField("readable", T.BooleanType())])
    folders = [f"{table}/v={v}" for v in committed_versions(spark, table)]
    found = spark.read.schema(stored).option("basePath", table).parquet(*folders) if folders else spark.createDataFrame([], stored)
    return found.where(F.col("readable") == readable)


def landed_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The landing table: one row per readable line."""
    return _loaded(spark, table, schema, True).select(*schema.names)


def quarantined_lines(spark: SparkSession, table: str, schema: T.StructType, source_col: str = "source_file") -> DataFrame:
    """The quarantine: (``source_col``, ``bad_line``) for each unreadable line."""
    return _loaded(spark, table, schema, False).select(source_col, "bad_line")
