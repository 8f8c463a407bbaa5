"""Jobs that prepare a text corpus for training; each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``,
``pages.parquet`` and ``embeddings.parquet``. Jobs that count tokens use the vocabulary file
``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names, unless they
are given another path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.llm import (
    infilling, language, mixing, packing, quality, repeated_lines, rollups, sharding, simhash, surrogates, urls, vectors)
from anonlytics.llm.tokenizing import read_vocabulary
from anonlytics.settings import new_job_dir

SHARDS = 16
TOTALS_BATCHES = 4
END_OF_DOCUMENT = 2
VOCABULARY = "word_bpe_49k"


def vocabulary_file(path: str | None) -> str:
    """``path``, or else the vocabulary in the tokenizer folder."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.json")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash.near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether its quality is good enough to keep it."""
    return quality.judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 spark.read.parquet(f"{data_dir}/labels.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    models = language.fit_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       language.language_of(F.col("text"), models).alias("found")).select("doc_id", "held_out", "found.*")


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used, by rule or by a model of its address."""
    return urls.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one stream that holds the sources in their target weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"))
    return mixing.mix_sources(sized, F.col("size")).select("document.*", "slot", "place")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near vectors and its group."""
    return vectors.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents as pieces of fixed-size training sequences; the ids themselves as a checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = packing.pack_documents(docs, read_vocabulary(vocabulary_file(vocabulary_path)), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "step_group")


def token_totals(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, kept up to date by batches of changes.

    The first batch brings only the beginnings of its documents, which a later batch revises to whole
    texts, and the last batch of documents arrives twice. The totals are those of all documents.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    totals = rollups.TokenTotals(spark, new_job_dir(spark, "token_totals"))
    vocabulary = vocabulary_file(vocabulary_path)
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(TOTALS_BATCHES))
    first, *others = [docs.where(number == i) for i in range(TOTALS_BATCHES)]
    drafts = first.withColumn("text", F.substring("text", 1, 1000))
    changes = [("drafts", rollups.inserted(drafts, VOCABULARY)),
               ("revision", rollups.revised(drafts, first, VOCABULARY)),
               *((f"documents {i}", rollups.inserted(batch, VOCABULARY)) for i, batch in enumerate(others, start=1))]
    for name, batch in [*changes, changes[-1]]:
        totals.commit(name, batch, vocabulary)
    return totals.totals()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in shards of nearly equal bytes that keep equal texts together."""
    dealt = sharding.shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                        "slot", F.lit(None).cast("int").alias("grown_shard"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, as a checksum beside that of the text restored from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    made = docs.select("doc_id", infilling.infill(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    restored = infilling.restore(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it shares with later ones; the text itself as a checksum."""
    left = repeated_lines.drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    text = F.coalesce("document.text", F.lit(""))
    return left.select("document.doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
