"""Cutting a corpus into shards of nearly equal size that keep equal texts together.

Texts are dealt by hash to a fixed number of ordered groups, so all copies of a text share a
group. The shards are contiguous runs of groups: the smallest feasible shard capacity is found by
binary search, checking each capacity by filling shards greedily, and the groups are cut there.
Only the groups' sizes reach the driver, so the plan's cost does not grow with the corpus.
A group larger than an equal share (a text with very many copies) gets a shard to itself, and
the remaining groups are cut for the remaining shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anonlytics.llm.numbering import add_running_total
from anonlytics.settings import new_job_dir
from anonlytics.sources.sinks import materialize

GROUPS = 65_536


def fill_greedily(sizes: list[int], capacity: int) -> list[int]:
    """Shard number of each group when every shard takes groups in order up to ``capacity``."""
    shard, filled, shards = 0, 0, []
    for size in sizes:
        if filled and filled + size > capacity:
            shard, filled = shard + 1, 0
        filled += size
        shards.append(shard)
    return shards


def cut_minimax(sizes: list[int], shards: int) -> list[int]:
    """Shard number of each group, in order, so that the largest shard is as small as possible."""
    if not sizes:
        return []
    low, high = max(max(sizes), -(-sum(sizes) // shards)), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if fill_greedily(sizes, middle)[-1] < shards:
            high = middle
        else:
            low = middle + 1
    return fill_greedily(sizes, low)


def plan_shards(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each group: groups above an equal share alone, the others in minimax runs."""
    left, alone = dict(sorted(sizes.items())), []
    while len(alone) < shards - 1 and left:
        largest = max(left, key=left.get)
        if left[largest] * (shards - len(alone)) <= sum(left.values()):
            break
        alone.append(largest)
        del left[largest]
    runs = cut_minimax(list(left.values()), shards - len(alone))
    return {g: s for s, g in enumerate(alone)} | {g: len(alone) + s for g, s in zip(left, runs)}


def shard_column(group: Column, plan: dict[int, int]) -> Column:
    """The planned shard of ``group``, from the first group of each run of groups in one shard."""
    starts, before = [], None
    for g, shard in sorted(plan.items()):
        if shard != before:
            starts.append((g, shard))
            before = shard
    found = F.lit(0)
    for g, shard in starts:
        found = F.when(group >= g, shard).otherwise(found)
    return found


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Deal all documents to ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's size is its
    text's UTF-8 bytes plus one; a NULL text has no bytes and goes with empty texts. Repeated
    rows stay in the same shard and each get a slot; an empty table gives no rows. Returns
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, a gapless number from 0 within
    the shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = materialize(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("text_group"),
        ),
        new_job_dir(docs.sparkSession, "shard_sizes"))
    sizes = {r["text_group"]: r["size"]
             for r in sized.groupBy("text_group").agg(F.sum("size").alias("size")).collect()}
    dealt = sized.withColumn("shard", shard_column(F.col("text_group"), plan_shards(sizes, shards)))
    return add_running_total(dealt, "shard", "doc_id", F.lit(1), "slot").drop("text_group")
