"""Mixing sources to target weights with proportionate-fair (Pfair) scheduling.

Each source's documents are cut into blocks of equal size. A source with weight w may place its
block i no earlier than slot floor(i / w) and must place it by slot ceil((i + 1) / w); taking the
released block with the earliest deadline for each slot meets every deadline, so at any point the
share a source has had is less than one block from its target. When a source runs out, a new phase
begins: the others go on with their weights scaled up, so every document is placed exactly once.

A phase is cut into frames that are planned independently on the executors. At a frame's ends each
source has had its exact share, rounded down or up, so all windows can still be met in between and
no rounding adds up, however long the stream is. Documents find their slots by source and block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anonlytics.llm.numbering import add_running_total

BLOCK_BYTES = 65_536
# Slots that are planned together, at least.
FRAME_SLOTS = 4096
# Without given weights, a source's weight is its size to this power: small sources count for more.
SIZE_POWER = 0.5
# Weights are whole multiples of 2 to the power of -_BITS, so that all arithmetic is exact.
_BITS = 50


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """The weights scaled to whole numbers above 0 that add up to 2 ** _BITS."""
    total = sum(weights.values())
    whole = {k: max(1, round(w / total * (1 << _BITS))) for k, w in weights.items()}
    largest = max(whole, key=whole.get)
    whole[largest] += (1 << _BITS) - sum(whole.values())
    return whole


def shares_at(slot: int, weights: dict[str, int], blocks: dict[str, int]) -> dict[str, int] | None:
    """Blocks that each source has had before ``slot``: its share, rounded so that all add up to ``slot``.

    ``blocks`` are those that each source has. None if too few sources can round up.
    """
    shares = {k: divmod(w * slot, 1 << _BITS) for k, w in weights.items()}
    missing = slot - sum(n for n, _ in shares.values())
    unfinished = sorted((k for k, (n, part) in shares.items() if part and n < blocks[k]), key=lambda k: (-shares[k][1], k))
    if missing > len(unfinished):
        return None
    up = set(unfinished[:missing])
    return {k: n + (k in up) for k, (n, _) in shares.items()}


class Phase:
    """A part of the stream in which the same sources have blocks left."""

    def __init__(self, first_slot: int, taken: dict[str, int], left: dict[str, int], weights: dict[str, float]):
        self.first_slot, self.taken, self.left = first_slot, taken, left
        self.weights = whole_weights({k: weights[k] for k in left})
        # The first source to run out ends the phase.
        self.length = min(sum(left.values()), *(-(-(n << _BITS) // self.weights[k]) for k, n in left.items()))
        if shares_at(self.length, self.weights, left) is None:
            self.length -= 1
        # A frame gives each source a block at least, but for a phase that is shorter.
        self.frame = max(FRAME_SLOTS, -(-(1 << _BITS) // min(self.weights.values())))
        self.frames = max(1, self.length // self.frame)

    def slots(self, number: int) -> Iterator[tuple[str, int, int]]:
        """(source, block, slot) of one frame, by earliest deadline among released blocks."""
        start = number * self.frame
        end = self.length if number + 1 == self.frames else start + self.frame
        until = shares_at(end, self.weights, self.left)
        release = lambda k, i: max(start, (i << _BITS) // self.weights[k])
        waiting = [(release(k, i), k, i) for k, i in shares_at(start, self.weights, self.left).items() if i < until[k]]
        heapq.heapify(waiting)
        ready: list[tuple[int, str, int]] = []
        for slot in range(start, end):
            while waiting and waiting[0][0] <= slot:
                _, k, i = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-((i + 1) << _BITS) // self.weights[k]), k, i))
            _, k, i = heapq.heappop(ready)
            yield k, self.taken[k] + i, self.first_slot + slot
            if i + 1 < until[k]:
                heapq.heappush(waiting, (release(k, i + 1), k, i + 1))


def plan_phases(blocks: dict[str, int], weights: dict[str, float]) -> list[Phase]:
    """The phases of the stream that holds all ``blocks`` of each source."""
    taken, left, phases, slot = dict.fromkeys(blocks, 0), dict(blocks), [], 0
    while left:
        phases.append(phase := Phase(slot, dict(taken), dict(left), weights))
        slot += phase.length
        for k, n in shares_at(phase.length, phase.weights, phase.left).items():
            taken[k] += n
            left[k] -= n
        left = {k: n for k, n in left.items() if n}
    return phases


def mix_sources(docs: DataFrame, size: Column, weights: dict[str, float] | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Place every row of ``docs`` in a stream that holds the sources in the target weights.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is a row's size in bytes, at least 1.
    ``weights`` maps sources to weights above 0; a source that it leaves out gets the smallest
    one given. Returns ``document`` (a struct of all of the row's columns), ``slot`` (which block
    of the stream) and ``place`` (the order within one slot). Rows with a NULL source form a source
    of their own; a NULL ``doc_id`` and repeated rows are placed like any other; an empty table
    stays empty. A row larger than a block takes the place of as many blocks as it fills.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        F.col("doc_id").alias("mixed_id"), size.cast("long").alias("bytes"),
    )
    sizes = {r["source_key"]: r["bytes"] for r in rows.groupBy("source_key").agg(F.sum("bytes").alias("bytes")).collect()}
    smallest = min(weights.values()) if weights else 0
    weight = {k: weights.get(k[1:], smallest) if weights else n ** SIZE_POWER for k, n in sizes.items()}
    phases = plan_phases({k: -(-n // block_bytes) for k, n in sizes.items()}, weight)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, frame in zip(batch["phase"].to_pylist(), batch["frame"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*phases[number].slots(frame))], ["source_key", "block", "slot"])

    frames = docs.sparkSession.createDataFrame([(i, p.frames) for i, p in enumerate(phases)], "phase int, frames long").select(
        "phase", F.explode(F.sequence(F.lit(0), F.col("frames") - 1)).alias("frame"))
    slots = frames.repartition("phase", "frame").mapInArrow(plan, "source_key string, block long, slot long")
    placed = add_running_total(rows, "source_key", "mixed_id", F.col("bytes"), "place").withColumn(
        "block", F.floor(F.col("place") / block_bytes))
    return placed.join(slots, ["source_key", "block"]).select("document", "slot", "place")


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with its own columns, its rows sorted into the mixed stream (see ``mix_sources``)."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return mix_sources(docs, size, **options).orderBy("slot", "place").select("document.*")
