"""Writing tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once and return the written table.

    Everything read afterwards comes from storage, so the lineage is cut, later
    actions never recompute (or re-fetch) the input, and a lost executor costs
    only a re-read.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def path_exists(spark, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def is_written(spark, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its job commit leaves ``_SUCCESS``)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def folder_names(spark, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def remove_written(spark, path: str) -> None:
    """Delete a folder this run wrote itself (an obsolete version or round), recursively."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
