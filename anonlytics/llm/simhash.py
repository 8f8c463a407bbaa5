"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the majority vote of its word shingles' hashes. Fingerprints
that differ in few bits are found by joining a binary trie with itself: pairs of trie nodes are
walked down together, differing bits add up, and a pair is dropped once they exceed the budget.

The trie is dealt out by the pigeonhole principle: if at most d bits differ, one of d + 1 blocks
of bits is equal in both fingerprints, so each fingerprint goes into d + 1 small tries, one for
each block's value. A trie that is still too large for one task is dealt out again in the same
way by its remaining bits, until every trie fits. No pair is lost, whatever the data look like.
Distinct fingerprints take part once, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anonlytics.llm.words import word_blocks
from anonlytics.operators.components import connected_components
from anonlytics.settings import new_job_dir
from anonlytics.sources.sinks import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints that one trie may hold; larger tries are dealt out by further bits.
TRIE_SIZE = 8192

# Row b: the eight bits of the byte b, highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed number; a text without words has 0.

    A bit is set if it is set in over half of the hashes of the word shingles, repeats included.
    A text of fewer words than a shingle is one shingle.
    """
    ones, shingles, words = np.zeros((8, 8), dtype=np.int64), 0, []
    for words in word_blocks((text or b"").lower(), carry=shingle_words - 1):
        if new := max(0, len(words) - shingle_words + 1):
            runs = zip(*(words[i:] for i in range(shingle_words)))
            hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), HASH_SEED) for r in runs), ">u8", new)
            ones += [np.bincount(column, minlength=256) @ _BYTE_BITS
                     for column in hashes.view(np.uint8).reshape(-1, 8).T]
            shingles += new
    if not words:
        return 0
    if not shingles:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)).astype(np.int64))
    return int(np.packbits(2 * ones.ravel() > shingles).view(">u8").astype(np.int64)[0])


def close_pairs(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within one trie whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` holds the unsigned fingerprints of one trie after the other, each trie's distinct
    and ascending; ``starts`` says where each begins. A trie node is a range of positions.
    """
    ends = np.append(starts[1:], len(prints))
    pairs = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    found = [np.empty((2, 0), dtype=np.int64)]
    for bit in range(BITS - 1, -1, -1):
        a0, a1, b0, b1, _ = pairs
        pairs = pairs[:, (a0 < a1) & (b0 < b1) & ((a0 != b0) | (a1 - a0 > 1))]
        leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, leaves], pairs[2, leaves]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        found.append(np.stack([a[close], b[close]]))
        a0, a1, b0, b1, differing = pairs = pairs[:, ~leaves]
        if not pairs.size:
            break
        ones = np.append(0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1))).astype(np.int64)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other, budget = a0 != b0, differing < max_bits
        pairs = np.concatenate([
            np.stack([a0, am, b0, bm, differing]),
            np.stack([am, a1, bm, b1, differing]),
            np.stack([a0, am, bm, b1, differing + 1])[:, budget],
            np.stack([am, a1, b0, bm, differing + 1])[:, budget & other],
        ], axis=1)
    last = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[0] != pairs[2])]
    return tuple(np.concatenate([*found, last[::2][:2]], axis=1))


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest one reachable over the links a-b."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _blocks(free: int, count: int) -> list[int]:
    """The set bits of ``free`` dealt to ``count`` blocks of neighbouring bits."""
    bits = [i for i in range(BITS) if free >> i & 1]
    return [sum(1 << int(i) for i in part) for part in np.array_split(bits, count)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _tries(rows: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Each fingerprint in the tries that add one block of unused bits to ``mask``."""
    finer = F.create_map(*(F.lit(x) for m in masks for x in (
        _signed(m), [_signed(m | b) for b in _blocks(~m & ((1 << BITS) - 1), max_bits + 1)])))
    return rows.select("print", F.explode(finer[F.col("mask")]).alias("mask"))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits, directly or by a chain.

    ``prints`` has one column ``print`` of distinct signed 64-bit numbers.
    """
    spark = prints.sparkSession
    key = F.col("print").bitwiseAND(F.col("mask"))
    waiting, masks, ready = prints.withColumn("mask", F.lit(0).cast("long")), [0], None
    while masks:
        dealt = materialize(_tries(waiting, masks, max_bits).withColumn("key", key),
                            new_job_dir(spark, "fingerprint_tries"))
        large = materialize(dealt.groupBy("mask", "key").count().where(F.col("count") > TRIE_SIZE).drop("count"),
                            new_job_dir(spark, "large_tries"))
        small = dealt.join(large, ["mask", "key"], "left_anti")
        ready = small if ready is None else ready.union(small)
        waiting = dealt.join(large, ["mask", "key"], "left_semi")
        masks = [r["mask"] % (1 << BITS) for r in large.select("mask").distinct().collect()]

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(print=rows["print"].to_numpy().view(np.uint64)).sort_values(["mask", "key", "print"])
        values = rows["print"].to_numpy()
        mask, trie = rows["mask"].to_numpy(), rows["key"].to_numpy()
        starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (trie[1:] != trie[:-1])))
        a, b = close_pairs(values, starts, max_bits)
        root = smallest_reachable(len(values), a, b)
        linked = root != np.arange(len(values))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    tasks = max(1, ready.count() // TRIE_SIZE)
    task = F.pmod(F.xxhash64("mask", "key"), F.lit(tasks)).alias("task")
    return ready.groupBy(task).applyInPandas(walk, "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` with its fingerprint and its group of near copies.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``fingerprint`` (16 hex digits), ``component_id`` (the smallest ``doc_id`` reachable over links),
    ``text_hash`` (64 bits, NULL text: a constant) and ``kept``, true for the one document that
    stands for its group. Texts without words, NULL ones included, all have
    fingerprint zero and so are copies of each other. A NULL ``doc_id`` takes part in a group, and
    stands for it only if all its ids are NULL. Repeated rows share one verdict. An empty table
    gives no rows.
    """
    spark = docs.sparkSession

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(found, pa.int64())], ["doc_id", "text_hash", "print"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(prints, f"doc_id {id_type}, text_hash long, print long"),
        new_job_dir(spark, "fingerprints"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    distinct = materialize(rows.groupBy("print").agg(first), new_job_dir(spark, "distinct_fingerprints"))
    groups = connected_components(link_fingerprints(distinct.select("print"), max_bits),
                                  new_job_dir(spark, "fingerprint_groups")).withColumnRenamed("id", "print")
    grouped = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("stands"))
    return (
        rows.join(grouped.join(firsts, "component").select("print", "stands"), "print")
        .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                F.col("stands.doc_id").alias("component_id"), "text_hash",
                (F.col("doc_id").eqNullSafe(F.col("stands.doc_id"))
                 & (F.col("text_hash") == F.col("stands.text_hash"))).alias("kept"))
    )


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row for each group of near copies (see ``near_copies``)."""
    kept = near_copies(docs, **options).where("kept").groupBy("doc_id", "text_hash").agg(F.count("*").alias("times"))
    kept = materialize(kept.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"), "times"),
                       new_job_dir(docs.sparkSession, "kept_documents"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"])
    once = docs.join(kept.where("times = 1"), same, "left_semi")
    repeated = docs.join(kept.where("times > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(repeated)
