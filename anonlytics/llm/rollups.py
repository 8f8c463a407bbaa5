"""Token totals that are kept up to date by small signed changes.

An inserted document adds its tokens to the totals of its source, language and tokenizer version;
a deleted one subtracts them; a revised one does both. Totals are sums, so each batch of changes
is counted alone and stored as a few rows, and no earlier document is ever read again.

A batch is committed under its name. Committing it again, after a crash or by mistake, changes
nothing: of several attempts, only one whole one counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from anonlytics.llm.tokenizing import count_tokens, read_vocabulary

GROUP = ["source", "lang", "tokenizer_version"]
_SCHEMA = ("source string, lang string, tokenizer_version string, documents long, tokens long, "
           "batch string, attempt string, attempt_rows long")


def inserted(docs: DataFrame, version: str) -> DataFrame:
    """Changes that add ``docs`` to the totals of a tokenizer version."""
    return docs.select("text", "source", "lang", F.lit(version).alias("tokenizer_version"), F.lit(1).alias("sign"))


def deleted(docs: DataFrame, version: str) -> DataFrame:
    """Changes that take ``docs``, as they were counted, out of the totals of a tokenizer version."""
    return inserted(docs, version).withColumn("sign", F.lit(-1))


def revised(old: DataFrame, new: DataFrame, version: str) -> DataFrame:
    """Changes that replace the counts of ``old`` documents by those of their ``new`` form."""
    return deleted(old, version).union(inserted(new, version))


class TokenTotals:
    """Token totals stored as committed batches of signed counts in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _stored(self) -> DataFrame:
        try:
            return self._spark.read.schema(_SCHEMA).parquet(self._path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._spark.createDataFrame([], _SCHEMA)

    def _whole_attempts(self) -> DataFrame:
        """One attempt per batch: the first by name of those that stored all of their rows."""
        attempts = self._stored().groupBy("batch", "attempt", "attempt_rows").count()
        return attempts.where("count = attempt_rows").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame, vocabulary_path: str) -> bool:
        """Count ``changes`` and store them as ``batch``; False if it was committed before.

        ``changes`` has ``text``, ``source``, ``lang``, ``tokenizer_version`` and ``sign`` (see
        ``inserted``). A NULL or empty text counts as a document without tokens; NULL sources and
        languages have totals of their own. Repeated rows count as often as they occur. An empty
        batch is not stored.
        """
        if not self._whole_attempts().where(F.col("batch") == batch).isEmpty():
            return False
        tokens = count_tokens(F.col("text"), read_vocabulary(vocabulary_path))
        counted = (
            changes.select(*GROUP, "sign", tokens.alias("tokens"))
            .groupBy(GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
            .collect()  # one row per source, language and version
        )
        if counted:
            attempt = uuid.uuid4().hex
            rows = [(*r, batch, attempt, len(counted)) for r in counted]
            self._spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("append").parquet(self._path)
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer version; groups at zero are left out."""
        return (
            self._stored().join(self._whole_attempts(), ["batch", "attempt"])
            .groupBy(GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0")
        )
