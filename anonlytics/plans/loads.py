"""Table loads: landing JSON, batch-by-batch upserts, incremental loads and backfills.

Every load writes new folders rather than rewriting what it reads: snapshots are
versioned, incremental loads append, backfills overwrite whole date partitions
dynamically. A rerun therefore either changes nothing or replaces exactly what it
wrote before.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.functions.persons import utc_day
from anonlytics.operators.landing import merge_by_key
from anonlytics.plans.demographics import anonymized_flat
from anonlytics.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, new_job_dir
from anonlytics.sources.landing import land_json as land_json_files
from anonlytics.sources.landing import read_landed_json
from anonlytics.sources.sinks import folder_names, is_written, path_exists, remove_written, write_table
from anonlytics.sources.tables import read_persons

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- landing JSON

def land_json(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Land the anonymized records as gzip JSON, one folder per batch; rows written per batch."""
    root = new_job_dir(spark, "land_json") + "/landing"
    flat = anonymized_flat(read_persons(spark, data_dir), as_of)
    land_json_files(flat, root)
    written = read_landed_json(spark, root, flat.schema)
    return written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- batch-by-batch upserts

def batch_order(landing: DataFrame) -> list[int]:
    """Batches in the order they are applied: smallest loaded_ts first, ties by batch_id.

    Only one small row per batch reaches the driver.
    """
    rows = landing.groupBy("batch_id").agg(F.min("loaded_ts").alias("first")).orderBy("first", "batch_id").collect()
    return [r["batch_id"] for r in rows]


def applied_batches(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """(sequence, batch_id) of the batches already applied under ``root``, in order.

    The log has one small table per call that applied batches, ``from=<first sequence>``,
    written only after their snapshots are complete.
    """
    if not path_exists(spark, f"{root}/applied"):
        return []
    rows = spark.read.schema("seq long, batch_id long").parquet(f"{root}/applied").select("seq", "batch_id").collect()
    return sorted((r["seq"], r["batch_id"]) for r in rows)


def _written_layers(spark: SparkSession, root: str, kind: str, seq: int) -> list[int]:
    """Numbers up to ``seq`` of the complete folders ``root/snapshot/<kind>=<number>``, ascending."""
    names = [n for n in folder_names(spark, f"{root}/snapshot") if n.startswith(f"{kind}=")]
    numbers = sorted(int(n.split("=")[1]) for n in names)
    return [n for n in numbers if n <= seq and is_written(spark, f"{root}/snapshot/{kind}={n}")]


def snapshot_at(spark: SparkSession, root: str, seq: int) -> DataFrame:
    """The staging snapshot after the batch applied as number ``seq``.

    A snapshot is a compacted base (all batches up to some ``b``) plus one delta
    per later batch holding that batch's own winners. The winner order is a total
    order, so newest-wins over base and deltas gives the same rows as applying the
    batches one after another.
    """
    base = max(_written_layers(spark, root, "base", seq), default=0)
    layers = [spark.read.parquet(f"{root}/snapshot/base={base}")] if base else []
    # A call that was stopped before it logged its batches may have left deltas that a later call wrote anew.
    starts = _written_layers(spark, root, "deltas", seq)
    for first, following in zip(starts, [*starts[1:], seq + 1]):
        if following > base + 1:
            deltas = spark.read.parquet(f"{root}/snapshot/deltas={first}")
            layers.append(deltas.where(F.col("delta").between(base + 1, following - 1)).drop("delta"))
    return layers[0] if base and len(layers) == 1 else merge_by_key(reduce(DataFrame.unionByName, layers))


def _write_deltas(landing: DataFrame, numbers: dict[int, int], folder: str) -> None:
    """Write each batch's winners, one row per id, with the batch's number as ``delta``; one pass over ``landing``."""
    numbered = landing.sparkSession.createDataFrame(list(numbers.items()), "batch_id long, delta long")
    rows = landing.where(F.col("batch_id").between(min(numbers), max(numbers))).join(F.broadcast(numbered), "batch_id")
    write_table(merge_by_key(rows.select(*landing.columns, "delta"), ("delta", "id")), folder)


def upsert_batches_into(spark: SparkSession, landing: DataFrame, root: str, stop_after: int | None = None,
                        compact_every: int = 8) -> DataFrame:
    """Apply landing batches in order as newest-wins upserts into a layered snapshot.

    Batch number k adds only its own winners, one row per id, as delta k. The deltas of all batches that a
    call applies are written in one pass over ``landing`` to one table, ``root/snapshot/deltas=<first number>``, so
    neither its work nor its files grow with the number of batches. Then the batches are appended to the
    ``root/applied`` log; the snapshot after each of them is the base and the deltas up to its number. Once a
    multiple of ``compact_every`` has passed since the last base, a call merges all into a new base
    ``root/snapshot/base=k`` at its end; readers pick only bases whose write committed. A restart reads the log and
    resumes at the first unapplied batch; an applied batch is never applied again, and no folder that a
    snapshot is read from is ever rewritten. ``stop_after`` applies at most that
    many batches in this call (to stop between batches). Deltas this call
    wrote are removed once a newer base covers them.
    """
    done = applied_batches(spark, root)
    done_ids = {b for _, b in done}
    before = done[-1][0] if done else 0
    new = [b for b in batch_order(landing) if b not in done_ids][:stop_after]
    numbers = {batch_id: before + i for i, batch_id in enumerate(new, 1)}
    seq, deltas = before + len(new), f"{root}/snapshot/deltas={before + 1}"
    if seq == 0:
        return spark.createDataFrame([], landing.schema)
    if new:
        _write_deltas(landing, numbers, deltas)
        record = spark.createDataFrame([(n, b) for b, n in numbers.items()], "seq long, batch_id long")
        write_table(record.coalesce(1), f"{root}/applied/from={before + 1}")
        log.info("applied %d batches as numbers %d to %d", len(new), before + 1, seq)
    every = max(compact_every, 1)
    if seq // every > max(_written_layers(spark, root, "base", seq), default=0) // every:
        write_table(snapshot_at(spark, root, seq), f"{root}/snapshot/base={seq}")
        if new:
            remove_written(spark, deltas)
        log.info("compacted the staging snapshot at batch number %d", seq)
    return snapshot_at(spark, root, seq)


def upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging snapshot after applying every landing batch in order."""
    return upsert_batches_into(spark, read_persons(spark, data_dir), new_job_dir(spark, "upsert_batches"))


# ---------------------------------------------------------------- incremental loads

def incremental_append(spark: SparkSession, source: DataFrame, target_path: str, cursor_col: str,
                       cursor_log: str) -> DataFrame:
    """Append to the target the source rows whose ``cursor_col`` exceeds the target's highest value.

    An empty or missing target admits every row. The new cursor is appended to
    ``cursor_log``. Returns the rows selected in this run.
    """
    cursor = None
    if path_exists(spark, target_path):
        cursor = spark.read.parquet(target_path).agg(F.max(cursor_col).alias("c")).collect()[0]["c"]
    selected = source if cursor is None else source.where(F.col(cursor_col) > F.lit(cursor))
    selected.write.mode("append").parquet(target_path)
    new_cursor = spark.read.parquet(target_path).agg(F.max(cursor_col).alias("cursor"))
    new_cursor.withColumn("recorded_by", F.lit(cursor_col)).write.mode("append").parquet(cursor_log)
    log.info("incremental load on %s: previous cursor %s", cursor_col, cursor)
    return selected


# ---------------------------------------------------------------- backfills

def anonymized_by_date(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The anonymized table with its partition column: the UTC date of extraction."""
    return anonymized_flat(raw, as_of, run_ts).withColumn("extract_date", utc_day("extracted_ts"))


def backfill_range(spark: SparkSession, source: DataFrame, target_path: str, from_date: dt.date, to_date: dt.date,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the extract_date partitions from ``from_date`` to ``to_date`` of the target.

    Only dates that occur in the source are written; dynamic partition overwrite
    replaces exactly those partitions, so a rerun gives the same target. The
    filter is on the UTC date, so Parquet sources prune by extracted_ts bounds.
    """
    lo = dt.datetime.combine(from_date, dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(to_date + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    rows = source.where((F.col("extracted_ts") >= F.lit(lo)) & (F.col("extracted_ts") < F.lit(hi)))
    (
        anonymized_by_date(rows, as_of).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_date")
        .parquet(target_path)
    )
    return spark.read.parquet(target_path)

