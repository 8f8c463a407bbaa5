"""Preparing the documents table for language-model training, from raw texts to packed sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the
columns of ``docs``. ``run`` writes every stage's result before the next one reads it, so a lost
executor never costs more than one stage, and removes it once it is no longer needed.

Any column may be NULL. Texts that are NULL, empty or without a letter have no language and go in
the first stage; repeated rows and copies go in the second. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.llm import jobs, language, mixing, packing, simhash, surrogates
from anonlytics.llm.tokenizing import read_vocabulary
from anonlytics.settings import new_job_dir
from anonlytics.sources.sinks import materialize, remove_written


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text fits no language that the labelled documents show, or has no letter."""
    models = language.fit_languages(docs)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                       language.language_of(F.col("text"), models).alias("found"))
    return rows.where("not found.rejected").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; of repeated rows, one."""
    return simhash.drop_near_copies(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; ``n_chars`` follows the new text (NULL for a NULL text)."""
    private = surrogates.replace_personal_data(docs)
    return private.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else private


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that every stretch of them holds the sources in their target weights.

    Documents with a NULL source form a source of their own.
    """
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' token ids into training sequences, in the order in which ``docs`` was written.

    A NULL text packs like an empty one, as only the end of its document.
    Spark reads large files first, so the order comes from the files' numbers and the rows' places.
    """
    vocabulary = read_vocabulary(jobs.vocabulary_file(None))
    name = F.col("_metadata.file_name")
    written = docs.select("doc_id", "text", F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long").alias("file_no"),
                          name.alias("file_name"), F.col("_metadata.row_index").alias("row_no"))
    order = ["file_no", "file_name", "row_no"]
    return packing.pack_documents(written.repartitionByRange(*order).sortWithinPartitions(*order), vocabulary, jobs.END_OF_DOCUMENT)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``.

    Only the last stage's result stays: the others hold texts, the first ones with personal data.
    After an error nothing stays.
    """
    docs, written = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    try:
        for _, stage in STAGES:
            written.append(new_job_dir(spark, stage.__name__))
            docs = materialize(stage(spark, docs, data_dir), written[-1])
        written.pop()
        return docs
    finally:
        for folder in written:
            remove_written(spark, folder)
