"""Dropping lines that many documents share, such as licence texts, menus and footers.

Every line gets a key that ignores its case and outer white space. Lines are exploded once, as
128-bit hashes with their places; only hashes found in enough distinct documents are joined back,
and each document is put together again without the places found there. Texts themselves are
shuffled at most once, and no task ever holds all documents of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anonlytics.functions.persons import trim_white_space
from anonlytics.settings import new_job_dir
from anonlytics.sources.sinks import materialize

# Shorter keys, such as headings or single words, repeat by chance and are never dropped.
MIN_CHARS = 20
MIN_DOCUMENTS = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text; a missing or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """``line`` without outer white space, A-Z in lower case."""
    bare = trim_white_space(line)
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _kept_places(dropped: Column) -> Column:
    """An array that is false at each of the ascending places ``dropped`` and true before and between them."""
    return F.flatten(F.transform(dropped, lambda place, i: F.concat(
        F.array_repeat(F.lit(True), place - F.coalesce(F.get(dropped, i - 1), F.lit(-1)) - 1), F.array(F.lit(False)))))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Each row of ``docs`` without the lines that at least ``min_documents`` documents share.

    Such lines stay only in the document with the largest ``doc_id`` that holds them, there each
    time. Lines whose key has fewer than ``min_chars`` characters always stay. Returns ``document``
    (a struct of all of the row's columns, with the new ``text``), ``n_lines`` (before dropping) and
    ``n_dropped``. A NULL text stays NULL and counts as one empty line, like an empty text. Rows
    that share a ``doc_id`` count as one document; a NULL ``doc_id`` is the smallest of all. An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64("text")
    key = F.col("line_key")
    lines = materialize(
        docs.select("doc_id", text_hash.alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
        .select("doc_id", "text_hash", "place", line_key(F.col("line")).alias("line_key"))
        .where(F.char_length(key) >= min_chars)
        .select("doc_id", "text_hash", "place", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("other_hash")),
        new_job_dir(spark, "line_hashes"))
    # Written, so that the join below reads two plain shuffles, of which Spark can split a very common line.
    shared = materialize(
        lines.groupBy("hash", "other_hash")
        .agg(F.count_distinct(F.struct("doc_id")).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents).drop("documents"),
        new_job_dir(spark, "shared_lines"))
    dropped = (
        lines.join(shared, ["hash", "other_hash"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .select("dropped_id", "dropped_hash", F.size("places").alias("n_dropped"), _kept_places(F.col("places")).alias("kept"))
    )
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), text_hash.alias("text_hash"))
    same = rows["document.doc_id"].eqNullSafe(dropped["dropped_id"]) & (rows["text_hash"] == dropped["dropped_hash"])
    text = F.col("document.text")
    rest = F.array_join(F.filter(lines_of(text), lambda _, i: F.coalesce(F.get("kept", i), F.lit(True))), "\n")
    return rows.join(dropped, same, "left").select(
        F.struct(*(F.when(F.col("kept").isNull(), text).otherwise(rest).alias(c) if c == "text" else F.col(f"document.`{c}`").alias(c)
                   for c in docs.columns)).alias("document"),
        F.size(lines_of(text)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
