"""Near-duplicate embeddings by random hyperplanes.

A vector's signature tells on which side of some random hyperplanes it lies; near vectors often
agree. Vectors are compared exactly, by cosine, where they share a signature in one of several
tables. The signature grows by one bit for each doubling of the input, and the number of tables
grows with it so that a pair at the threshold is still met with the same probability.

A signature may be shared by very many vectors. Such a bucket is cut into blocks, and each pair
of blocks is compared in a task of its own, so no comparison is left out and no task is large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anonlytics.llm.simhash import smallest_reachable
from anonlytics.operators.components import connected_components
from anonlytics.settings import new_job_dir
from anonlytics.sources.sinks import materialize

MIN_COSINE = 0.93
# Probability with which a pair exactly at the threshold shares a signature.
RECALL = 0.998
# Vectors per signature that the number of bits aims at, and that one block may hold.
BUCKET_ROWS = 256
BLOCK_ROWS = 1024
SEED = 7


def plan_tables(rows: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(bits per signature, number of tables) for so many vectors."""
    bits = max(6, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)))
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def unit_vectors(vectors: list) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.array(list(vectors), dtype=np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # very large or small values would overflow when squared
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def signatures(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One signature per vector and table."""
    planes = np.random.default_rng(SEED).standard_normal((tables * bits, units.shape[1]))
    sides = (units @ planes.T > 0).reshape(len(units), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def _compare(rows: pd.DataFrame, table: int, between_blocks: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near pairs in one bucket (or between two of its blocks) that no earlier table holds."""
    units, signed = unit_vectors(rows["embedding"]), np.stack(rows["signatures"])
    first = rows["own_block"].to_numpy() == rows["block_a"].to_numpy()
    a = np.flatnonzero(first)
    b = np.flatnonzero(~first) if between_blocks else a
    near = units[a] @ units[b].T >= min_cosine
    ids = rows["vec_id"].to_numpy()
    near &= ids[a][:, None] != ids[b]
    if not between_blocks:
        near = np.triu(near, 1)
    i, j = np.nonzero(near)
    fresh = ~(signed[a[i], :table] == signed[b[j], :table]).any(axis=1)
    return a[i[fresh]], b[j[fresh]]


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``embeddings`` with the number of its near vectors and its group.

    ``embeddings`` needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns
    are ignored. Two vectors are linked if they have the same label and length and a cosine of
    at least ``min_cosine``. Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest ``vec_id``
    reachable over links) and ``kept``, true where both are the same. Vectors with a NULL id or
    label, NULL or zero ones, and those that hold NULL or non-finite numbers are linked to nothing.
    Rows that share a ``vec_id`` share their links, which are counted once for each linked row and
    not between themselves. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = embeddings.where("vec_id is not null and label is not null").where(
        finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    bits, tables = plan_tables(valid.count(), min_cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for _, same in rows.groupby(rows["embedding"].map(len)):
                found = list(signatures(unit_vectors(same["embedding"]), bits, tables))
                yield pa.RecordBatch.from_pandas(same.assign(signatures=found), preserve_index=False)

    kinds = {c: valid.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    signed = materialize(valid.mapInArrow(sign, (
        f"vec_id {kinds['vec_id']}, label {kinds['label']}, embedding array<double>, signatures array<bigint>")),
        new_job_dir(spark, "vector_signatures"))
    bucket = ["label", "dimensions", "table", "signature"]
    placed = signed.select("vec_id", "label", F.size("embedding").alias("dimensions"), F.posexplode("signatures").alias("table", "signature"))
    sizes = materialize(placed.groupBy(bucket).count().where("count > 1"), new_job_dir(spark, "vector_buckets"))
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    work = (
        signed.select("*", F.size("embedding").alias("dimensions"), F.posexplode("signatures").alias("table", "signature"))
        .join(sizes, bucket).withColumn("own_block", own)
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumn("block_a", F.least("own_block", "other_block"))
        .withColumn("block_b", F.greatest("own_block", "other_block"))
    )
    comparison = [*bucket, "block_a", "block_b"]
    tasks = max(1, valid.count() * tables // (4 * BLOCK_ROWS))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        starts, ends = [], []
        for key, same in rows.groupby(comparison, sort=False):
            a, b = _compare(same, key[2], key[-2] != key[-1], min_cosine)
            starts.append(same.index.to_numpy()[a])
            ends.append(same.index.to_numpy()[b])
        a, b = np.concatenate(starts), np.concatenate(ends)
        ids, number = np.unique(rows["vec_id"], return_inverse=True)
        nearest = smallest_reachable(len(ids), number[a], number[b])
        links = np.bincount(number[np.append(a, b)], minlength=len(ids))
        return pd.DataFrame({"vec_id": ids, "near_id": ids[nearest], "n_links": links})[links > 0]

    found = materialize(
        work.groupBy(F.pmod(F.xxhash64(*comparison), F.lit(tasks)).alias("task"))
        .applyInPandas(link, f"vec_id {kinds['vec_id']}, near_id {kinds['vec_id']}, n_links bigint"),
        new_job_dir(spark, "vector_links"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select("vec_id", "near_id"), new_job_dir(spark, "vector_groups"))
    return (
        embeddings.select("vec_id")
        .join(counts.join(groups.withColumnRenamed("id", "vec_id"), "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
