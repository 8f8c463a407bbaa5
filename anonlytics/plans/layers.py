"""The whole load as one job: landing, staging, quarantine, standardized persons, quality and mart.

Every run that finds new batches writes a new staging snapshot, and every run its other tables as a
new version ``v=<n>``; the mart comes last, so a run that fails leaves the last mart as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.functions.persons import birthday_verdict
from anonlytics.operators import quality as Q
from anonlytics.operators.reshape import standardize
from anonlytics.plans.demographics import MASKED_FLAT, anonymized_flat
from anonlytics.plans.loads import upsert_batches_into
from anonlytics.plans.staging import run_quality_gate
from anonlytics.settings import DEFAULT_AS_OF, new_job_dir
from anonlytics.sources.sinks import materialize, write_table
from anonlytics.sources.tables import read_persons, read_table
from anonlytics.streaming.snapshots import committed_versions


def load_layers(landing: DataFrame, codes: DataFrame, rules: DataFrame, root: str,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Load the landing batches not loaded yet and return the new mart: persons by country, domain and age band.

    Persons with a malformed or future birthday go to ``root/quarantine``. Breached quality rules
    are written under ``root/quality`` and hold nothing back.
    """
    spark = landing.sparkSession
    version = f"v={max(committed_versions(spark, f'{root}/mart'), default=0) + 1}"
    # Compacted in every run, so that the snapshot is a table and needs no copy.
    staged = upsert_batches_into(spark, landing, f"{root}/staging", compact_every=1)

    tagged = staged.withColumn("reason", birthday_verdict("birthday", as_of))
    rejected = F.col("reason").isin("malformed", "future")
    write_table(tagged.where(rejected).select("id", "batch_id", "source_file", "reason"), f"{root}/quarantine/{version}")
    flat = anonymized_flat(tagged.where(~rejected).drop("reason"), as_of)
    persons = materialize(standardize(flat, codes, drop=(*MASKED_FLAT, "source_file")), f"{root}/persons/{version}")

    metrics = materialize(Q.quality_metrics(staged, rules, codes, as_of), f"{root}/quality/{version}/metrics")
    run_quality_gate(metrics, rules, f"{root}/quality/{version}")

    mart = persons.groupBy(F.col("address_country").alias("country"), "email_domain", "age_range")
    return materialize(mart.agg(F.count(F.lit(1)).alias("persons")), f"{root}/mart/{version}")


def layered_load(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The mart after loading every landing batch through all layers."""
    codes, rules = read_table(spark, data_dir, "country_codes"), read_table(spark, data_dir, "quality_rules")
    return load_layers(read_persons(spark, data_dir), codes, rules, new_job_dir(spark, "layered_load"), as_of)
