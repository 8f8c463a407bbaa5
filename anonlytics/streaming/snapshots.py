"""Versioned snapshot tables maintained from ``foreachBatch``.

Micro-batch ``e`` reads the newest snapshot older than ``e``, applies its rows and
writes ``<root>/v=<e>``. Replaying an epoch after a failure rewrites the same
version from the same inputs, so the result is exactly-once even though the
sink is plain files; a snapshot being read is never the one being written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.sources.sinks import remove_written


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Epochs with a complete snapshot under ``root``, ascending."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (older than epoch ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{root}/v={versions[-1]}")


def replace_by_key(keys: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: rows of the batch replace snapshot rows with the same keys (NULL equals NULL)."""

    def merge(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
        if prev is None:
            return batch
        incoming = batch.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()
        cond: Column | None = None
        for k in keys:
            c = prev[k].eqNullSafe(incoming[f"__k_{k}"])
            cond = c if cond is None else cond & c
        return prev.join(incoming, cond, "left_anti").unionByName(batch)

    return merge


def snapshot_writer(root: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], keep_versions: int = 2):
    """A ``foreachBatch`` function that folds each micro-batch into versioned snapshots.

    Versions this writer wrote itself are pruned to the newest ``keep_versions``.
    """
    written: list[int] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        prev = latest_snapshot(spark, root, before=epoch_id)
        merge(prev, batch).write.mode("overwrite").parquet(f"{root}/v={epoch_id}")
        if epoch_id not in written:
            written.append(epoch_id)
        while len(written) > max(keep_versions, 1):
            remove_written(spark, f"{root}/v={written.pop(0)}")

    return write
