"""Erasing persons on request from landing files, the staging table and the history.

Nothing that is given is changed or deleted. Landing files that hold an erased person are written
anew without their lines, byte for byte otherwise; other files stay as they are. ``superseded`` lists
the files that were replaced: whoever owns them must delete them, and the old staging and history
tables, to complete the erasure. The register of erased ids stays, so that later loads leave them out.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.operators.joins import fits_broadcast
from anonlytics.sources.landing import CORRUPT, JSON_TIMESTAMP_FORMAT, few_listing_tasks, relative_path
from anonlytics.sources.sinks import folder_names, is_written

# Up to so many ids, or files, are sent to every task, so that the layers need not be shuffled.
SMALL = 2_000_000


@dataclass
class Erasure:
    """What an erasure wrote."""

    staging: DataFrame
    history: DataFrame
    superseded: DataFrame  # source_file, rows_removed
    log: DataFrame  # layer, rows_removed
    erased: DataFrame  # id
    rewritten: str  # folder of the landing files written anew


def _once(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """The folder of a finished write under ``path``; if there is none, ``write`` fills a new one."""
    for name in sorted(folder_names(spark, path)):
        if is_written(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    folder = f"{path}/{uuid.uuid4().hex}"
    write(folder)
    return folder


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """(value, source_file) of every line in the landing files under ``root``."""
    with few_listing_tasks(spark):
        lines = spark.read.option("recursiveFileLookup", "true").text(root)
    return lines.select("value", relative_path(F.col("_metadata.file_path"), root).alias("source_file"))


def _parsed(lines: DataFrame, schema: T.StructType | str, options: dict[str, str] | None = None) -> DataFrame:
    """``lines`` with the fields of ``schema`` as further columns.

    As a generator's output the record is parsed once, however many filters and columns use it.
    """
    return lines.select("*", F.inline(F.array(F.from_json("value", schema, options))))


def _sent_if_small(side: DataFrame) -> DataFrame:
    return F.broadcast(side) if fits_broadcast(side, SMALL) else side


def leave_out_erased(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` without those of erased persons; rows without an ``id`` stay."""
    return rows.join(erased, "id", "left_anti").select(*rows.columns)


def erase_persons(landing_root: str, staging: DataFrame, history: DataFrame, requests: DataFrame, out_dir: str) -> Erasure:
    """Write all three layers without the persons whose ``id`` is in ``requests``.

    Unknown, repeated and NULL ids in ``requests`` change nothing. The log counts the rows removed from
    each layer and holds no personal data. A stopped run goes on after its last finished step when
    called again with the same ``out_dir``; a finished one returns what it wrote. New requests
    need a new ``out_dir``.
    """
    spark = staging.sparkSession

    def table(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        return spark.read.parquet(_once(spark, f"{out_dir}/{name}", lambda folder: rows().write.parquet(folder)))

    erased = table("erased", lambda: requests.where("id is not null").select(F.col("id").cast("long").alias("id")).distinct())
    few_persons = fits_broadcast(erased, SMALL)
    erased_ids = F.broadcast(erased) if few_persons else erased
    lines = _parsed(_lines(spark, landing_root), "id long")
    superseded = table("superseded", lambda: lines.join(erased_ids, "id", "left_semi").groupBy("source_file")
                       .agg(F.count("*").alias("rows_removed")))

    def write_landing(folder: str) -> None:
        few_files = fits_broadcast(superseded, SMALL)
        kept = lines.join(F.broadcast(superseded) if few_files else superseded, "source_file", "left_semi")
        kept = kept.join(erased_ids, "id", "left_anti").select("value", "source_file")
        # Without a shuffle the lines of a file are still in the task that read them.
        if not (few_persons and few_files):
            kept = kept.repartition("source_file")
        kept.write.partitionBy("source_file").option("compression", "gzip").text(folder)

    rewritten = _once(spark, f"{out_dir}/landing", write_landing)
    clean = {name: table(name, lambda: leave_out_erased(layer, erased_ids)) for name, layer in (("staging", staging), ("history", history))}

    def removed() -> DataFrame:
        counts = superseded.select(F.lit("landing").alias("layer"), F.coalesce(F.sum("rows_removed"), F.lit(0)).alias("rows_removed"))
        for name, layer in (("staging", staging), ("history", history)):
            counts = counts.union(layer.join(erased_ids, "id", "left_semi").agg(F.count("*").alias("n")).select(F.lit(name), "n"))
        return counts

    return Erasure(clean["staging"], clean["history"], superseded, table("log", removed), erased, rewritten)


def remaining_rows(spark: SparkSession, landing_root: str, erasure: Erasure, schema: T.StructType) -> DataFrame:
    """All rows of the landing files after an erasure, with ``schema``'s columns; ``source_file`` names the original file.

    The result is the same before and after the superseded files are deleted, and when one of
    them, or another file with erased persons, is landed again. Lines that are not JSON are left out.
    """
    lines = _lines(spark, landing_root).join(_sent_if_small(erasure.superseded), "source_file", "left_anti").select("value", "source_file")
    if any(name.startswith("source_file=") for name in folder_names(spark, erasure.rewritten)):
        lines = lines.union(spark.read.schema("value string, source_file string").text(erasure.rewritten))
    fields = [f for f in schema.fields if f.name != "source_file"]
    record = T.StructType([*fields, T.StructField(CORRUPT, T.StringType())])
    rows = _parsed(lines.where(F.trim("value") != ""), record, {"columnNameOfCorruptRecord": CORRUPT, "timestampFormat": JSON_TIMESTAMP_FORMAT})
    return leave_out_erased(rows.where(F.col(CORRUPT).isNull()).select(*schema.names), _sent_if_small(erasure.erased))
