"""Grouping spelling variants of words under their most frequent neighbour.

Words one edit apart are found by making edits and looking them up. Each word tries only edits
that lead to a shorter word, or to one of the same length with an earlier letter, so each pair
comes up once. Most edits give no word: Bloom filters, one for each word length, tell so without a
shuffle. What they let through is joined to the vocabulary, which removes their false positives.

A filter's 64-bit blocks are filled by an aggregation and then broadcast. The filters of one pass
never exceed ``FILTER_BYTES``; a larger vocabulary is looked up in several passes, each over another
part of it, so the broadcast stays bounded and no pair is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anonlytics.settings import new_job_dir
from anonlytics.sources.sinks import materialize

MIN_CHARS = 5
MIN_COUNT = 3
# A word is a variant of a neighbour that occurs at least so many times as often.
DOMINANCE = 2
FILTER_BYTES = 64 << 20

# Lower-case a to z and all of U+00C0 to U+00FF (which keep their case).
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint64)
_LETTER = "[a-zÀ-ÿ]"
_NO_LETTER = re.compile("[^a-zÀ-ÿ]")
# Characters of text that are split at once, distinct words counted per task before they are passed
# on, edits tried at once, and characters of words for which a filter has one block of 64 bits.
_BLOCK_CHARS = 1 << 20
_COUNTED_WORDS = 200_000
_EDITS = 1 << 20
_CHARS_PER_BLOCK = 16
# Words of at least this length share one filter.
_LONGEST = 64


def words_of(text: bytes | None, min_chars: int = MIN_CHARS) -> Iterator[list[str]]:
    """Lists of the words of a UTF-8 text, A-Z in lower case; shorter ones are left out."""
    found = re.compile(f"{_LETTER}{{{min_chars},}}")
    text, at = (text or b"").lower().decode(), 0
    while at < len(text):
        gap = _NO_LETTER.search(text, at + _BLOCK_CHARS)
        end = gap.start() if gap else len(text)
        yield found.findall(text, at, end)
        at = end


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for each word that the column ``text`` of ``docs`` holds at least ``min_count`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        take = lambda: pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch["text"]:
                for words in words_of(text.as_py(), min_chars):
                    counts.update(words)
                    if len(counts) > _COUNTED_WORDS:
                        yield take()
                        counts.clear()
        yield take()

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _factors(n: int) -> np.ndarray:
    """One odd 64-bit number for each of ``n`` places of a word."""
    z = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(27)) | np.uint64(1)


def _places(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter and the five bits in it that stand for words with these sums."""
    h = (sums ^ (sums >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    bits = np.zeros_like(h)
    for shift in range(0, 30, 6):
        bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and letter codes (one row per word) of words of one length, in groups of bounded size."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for some in np.array_split(same, len(same) * int(length) * len(LETTERS) // _EDITS + 1):
            if len(some):
                codes = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), "<u4")
                yield some, codes.reshape(len(some), length).astype(np.uint64)


def _edits(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, place, letter or 0 for none, sum) of the edits that this word, not its neighbour, has to try."""
    length = codes.shape[1]
    factors = _factors(length)
    own = codes * factors
    sums = own.sum(axis=1, dtype=np.uint64)
    # Without the letter at one place, all later letters move up by one; of equal letters in a row the first stands for all.
    moved = codes[:, 1:] * factors[:-1]
    after = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    before = np.cumsum(own, axis=1, dtype=np.uint64) - own
    shorter = before + np.pad(after, ((0, 0), (0, 1)))
    row, place = np.nonzero(np.pad(codes[:, 1:] != codes[:, :-1], ((0, 0), (1, 0)), constant_values=True))
    yield row, place, np.zeros(len(row), dtype=np.uint64), shorter[row, place]
    step = max(1, _EDITS // (len(codes) * len(LETTERS)))
    for start in range(0, length, step):
        part = codes[:, start:start + step]
        row, place, letter = np.nonzero(LETTERS < part[:, :, None])
        change = LETTERS[letter] - part[row, place]
        yield row, place + start, LETTERS[letter], sums[row] + change * factors[place + start]


def _edited(word: str, place: int, letter: int) -> str:
    return word[:place] + (chr(letter) if letter else "") + word[place + 1:]


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced character apart: (word, n, near, near_n), each both ways.

    ``vocabulary`` has distinct words (``word``) of ``LETTERS`` and their counts ``n``; it is read several times.
    """
    spark = vocabulary.sparkSession
    length = F.least(F.char_length("word"), F.lit(_LONGEST))
    sizes = {r["length"]: r["chars"] // _CHARS_PER_BLOCK + 1 for r in vocabulary.groupBy(length.alias("length")).agg(
        F.sum(F.char_length("word")).alias("chars")).collect()}
    passes = -(-8 * sum(sizes.values()) // filter_bytes)
    blocks = {k: n // passes + 1 for k, n in sizes.items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch["word"].to_pylist()):
                shard = min(codes.shape[1], _LONGEST)
                block, bits = _places((codes * _factors(codes.shape[1])).sum(axis=1, dtype=np.uint64), blocks[shard])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), shard, np.int32)), pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))],
                    ["length", "block", "bits"])

    def tried(filters):
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, counts = batch["word"].to_pylist(), batch["n"]
                for some, codes in _by_length(words):
                    for row, place, letter, sums in _edits(codes):
                        shard = min(codes.shape[1] - (len(letter) and not letter[0]), _LONGEST)
                        if shard not in filters.value:
                            continue
                        block, bits = _places(sums, blocks[shard])
                        hit = np.flatnonzero(filters.value[shard][block] & bits == bits)
                        source = some[row[hit]]
                        edited = [_edited(words[i], p, c) for i, p, c in zip(source, place[hit].tolist(), letter[hit].tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([words[i] for i in source], pa.string()), counts.take(pa.array(source)), pa.array(edited, pa.string())],
                            ["word", "n", "near"])
        return look_up

    found = None
    for part in range(passes):
        own = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == part)
        filled = own.select("word").mapInArrow(fill, "length int, block long, bits long").groupBy("length", "block").agg(
            F.bit_or("bits").alias("bits")).toPandas()
        filters = {}
        for shard, rows in filled.groupby("length"):
            filters[shard] = np.zeros(blocks[shard], dtype=np.uint64)
            filters[shard][rows["block"]] = rows["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(filters)
        hits = vocabulary.mapInArrow(tried(shared), "word string, n long, near string")
        pairs = materialize(hits.join(own.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
                            .select("word", "n", "near", "near_n"), new_job_dir(spark, "near_words"))
        shared.destroy()
        found = pairs if found is None else found.union(pairs)
    if found is None:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    return found.union(found.select("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each ``word`` ends. Each round doubles the steps taken."""
    spark = forms.sparkSession
    roots = materialize(forms.select("word", F.col("form").alias("root")), new_job_dir(spark, "word_roots"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), new_job_dir(spark, "word_roots"))
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        roots = longer.drop("moved")


def group_spellings(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE,
                    filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """One row per word of the column ``text`` of ``docs``, with the word that it is a variant of.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF of at least ``min_chars`` characters,
    A-Z in lower case, that occurs at least ``min_count`` times. Returns ``word``, ``form`` (its most
    frequent neighbour one edit away, if that occurs ``dominance`` times as often; ties go to the
    smallest in code-point order), ``root`` (the last form reached from the word, or the word
    itself), ``n``, ``n_near`` (its neighbours) and ``form_n``. Other columns of ``docs`` are ignored.
    NULL and empty texts hold no words; repeated rows count each time; an empty table gives no rows.
    """
    spark = docs.sparkSession
    vocabulary = materialize(count_words(docs, min_chars, min_count), new_job_dir(spark, "words"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(vocabulary, filter_bytes).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.order") >= dominance * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(dominant, F.col("best.near")).alias("form"),
                                   F.when(dominant, -F.col("best.order")).alias("form_n")), new_job_dir(spark, "word_forms"))
    roots = _last_forms(near.where("form is not null"))
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
