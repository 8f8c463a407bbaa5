"""Jobs that describe, clean and merge the landing table, and measure its quality."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.functions.persons import utc_day
from anonlytics.operators import changes as C
from anonlytics.operators import landing as L
from anonlytics.operators import privacy_checks
from anonlytics.operators import quality as Q
from anonlytics.operators import reports as R
from anonlytics.operators.batch_history import FACTOR, batch_metrics, judge_batches
from anonlytics.operators.clustering import add_file_numbers, files_read, write_clustered
from anonlytics.operators.dependencies import find_rules, plain_values
from anonlytics.operators.linkage import FIELDS, link_records
from anonlytics.operators.reshape import standardize
from anonlytics.plans.demographics import anonymized_flat
from anonlytics.settings import DEFAULT_AS_OF, new_job_dir
from anonlytics.sources.sinks import materialize, path_exists, write_table
from anonlytics.sources.tables import LANDING_COLUMNS, read_persons, read_table

log = logging.getLogger(__name__)


class QualityGateFailed(RuntimeError):
    """An error-level quality rule was breached."""


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with exact copies removed."""
    return L.dedup_exact(read_persons(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: rows, persons, files, repeats, run stamp, late rows, load range."""
    return L.batch_summary(read_persons(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed in a later batch than the run that extracted them."""
    return L.late_rows(read_persons(spark, data_dir))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: how long rows took from extraction to landing (median, 95th percentile, max)."""
    return L.load_latency(read_persons(spark, data_dir))


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with different contents under one extraction time."""
    return L.id_conflicts(read_persons(spark, data_dir))


def merge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging snapshot: one row per id, newest extraction winning, written as a new snapshot."""
    staged = L.merge_by_key(read_persons(spark, data_dir))
    return materialize(staged, new_job_dir(spark, "merge_by_key") + "/snapshot")


def deduped_report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The five demographic answers over the staging snapshot (one row per person).

    The snapshot is written first, then anonymized and reported from storage.
    """
    job = new_job_dir(spark, "deduped_report")
    staged = materialize(L.merge_by_key(read_persons(spark, data_dir)), f"{job}/snapshot")
    return materialize(R.demographic_report(R.country_summary(anonymized_flat(staged, as_of))), f"{job}/report")


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each person's e-mail, phone and address, written as a history table."""
    job = new_job_dir(spark, "person_history")
    history = L.person_history(read_persons(spark, data_dir), f"{job}/work")
    return materialize(history, f"{job}/history")


def add_staging_changes(landing: DataFrame, path: str) -> DataFrame:
    """Append the changes of batches that the table at ``path`` does not hold yet; returns the table."""
    spark = landing.sparkSession
    changes = C.staging_changes(landing)
    changes.limit(0).write.mode("append").parquet(path)  # the first run starts with an empty table
    known = spark.read.schema(changes.schema).parquet(path).select("batch_id").distinct()
    changes.join(known, "batch_id", "left_anti").select(*changes.columns).write.mode("append").parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


def staging_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persons that each landing batch adds to the staging snapshot or alters there, written as a feed."""
    return add_staging_changes(read_persons(spark, data_dir), new_job_dir(spark, "staging_changes") + "/changes")


def batch_drift(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, alert_above: float = 0.2) -> DataFrame:
    """How far each batch's mix of countries, domains and age bands moved; larger moves go to an alert table."""
    job = new_job_dir(spark, "batch_drift")
    counts = materialize(C.value_counts(anonymized_flat(read_persons(spark, data_dir), as_of)), f"{job}/counts")
    drift = materialize(C.batch_drift(counts), f"{job}/drift")
    write_table(drift.where(F.col("distance") > alert_above), f"{job}/alerts")
    return drift


def k_anonymous_release(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Person counts in groups of at least ``k``, masked as far as that needs; reports how many persons are withheld."""
    job = new_job_dir(spark, "k_anonymous_release")
    staged = anonymized_flat(L.merge_by_key(read_persons(spark, data_dir)), as_of)
    persons = standardize(staged, read_table(spark, data_dir, "country_codes"))
    release, withheld = privacy_checks.k_anonymous_groups(persons, k, f"{job}/work")
    log.info("k-anonymous release: %d persons withheld", withheld)
    spark.createDataFrame([(k, withheld)], "k int, withheld_persons long").write.parquet(f"{job}/withheld")
    return materialize(release, f"{job}/release")


def link_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with a key that is equal for the same person, found without using ids.

    The learned weight of each field, and the shares of true pairs compared and linked, are written next to it.
    """
    job = new_job_dir(spark, "link_persons")
    persons, learned = link_records(read_persons(spark, data_dir).select("id", *FIELDS), f"{job}/work")
    write_table(learned, f"{job}/learned")
    return materialize(persons.select("id", "firstname", "lastname", "birthday", "email", "phone", "person_key"), f"{job}/persons")


def clustered_table(spark: SparkSession, data_dir: str, files: int = 64) -> DataFrame:
    """Landed rows written anew, so that filters on extraction date, country code or id read only some of the ``files``.

    How many files such filters read is written next to the table.
    """
    job = new_job_dir(spark, "clustered_table")
    persons = read_persons(spark, data_dir)
    day, country = utc_day("extracted_ts"), F.col("address.country_code")
    numbered = add_file_numbers(persons, {"day": day, "country": country}, {"id": F.col("id")}, files)
    table = write_clustered(numbered, f"{job}/table")
    write_table(files_read(table, {"day": day, "country": country, "id": F.col("id")}), f"{job}/files_read")
    return table


def extend_batch_history(landing: DataFrame, rules: DataFrame, country_codes: DataFrame, path: str) -> DataFrame:
    """Add the metrics of batches that the history at ``path`` doesn't hold yet; returns the history."""
    spark, schema = landing.sparkSession, "batch_id long, loaded timestamp, metric string, value double"
    known = spark.read.schema(schema).parquet(path).select("batch_id").distinct() if path_exists(spark, path) else None
    new = landing if known is None else landing.join(F.broadcast(known), "batch_id", "left_anti")
    batch_metrics(new, rules, country_codes).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def unusual_batches(spark: SparkSession, data_dir: str, factor: float = FACTOR) -> DataFrame:
    """Each batch's size and quality metrics, judged by those of all earlier batches; unusual ones go to an alert table."""
    job = new_job_dir(spark, "unusual_batches")
    history = extend_batch_history(read_persons(spark, data_dir), read_table(spark, data_dir, "quality_rules"),
                                   read_table(spark, data_dir, "country_codes"), f"{job}/history")
    judged = materialize(judge_batches(history, factor), f"{job}/judged")
    write_table(judged.where("unusual"), f"{job}/alerts")
    return judged


def consistency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields of the merged persons determine others, with the number of exceptions."""
    job = new_job_dir(spark, "consistency_rules")
    persons = L.merge_by_key(read_persons(spark, data_dir)).drop(*[f.name for f in LANDING_COLUMNS])
    values = plain_values(persons, ("address.coordinates.latitude", "address.coordinates.longitude"))
    # Each row is counted under hundreds of rules, so even a small table is worth many tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return find_rules(materialize(values.repartition(tasks), f"{job}/values"))


def country_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes seen with more than one country name."""
    return Q.country_consistency(read_persons(spark, data_dir))


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country code missing from the trusted lookup."""
    return Q.unknown_country_codes(read_persons(spark, data_dir), read_table(spark, data_dir, "country_codes"))


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and blank counts of every leaf field."""
    return Q.completeness_profile(read_persons(spark, data_dir))


def quality_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per quality rule for this run, written to the metrics table."""
    metrics = Q.quality_metrics(
        read_persons(spark, data_dir),
        read_table(spark, data_dir, "quality_rules"),
        read_table(spark, data_dir, "country_codes"),
        as_of,
    )
    return materialize(metrics, new_job_dir(spark, "quality_metrics") + "/metrics")


def run_quality_gate(metrics: DataFrame, rules: DataFrame, out_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Write the breaches to an alert table and the run's verdict next to it.

    The verdict is 'failed' when any breach has severity 'error'. With
    ``fail_on_error`` the run also raises ``QualityGateFailed``.
    """
    spark = metrics.sparkSession
    breaches = materialize(Q.quality_gate(metrics, rules), f"{out_dir}/alerts")
    errors = breaches.where(F.col("severity") == "error").select("rule_name").collect()
    status = "failed" if errors else "passed"
    spark.createDataFrame([(status, len(errors))], "status string, error_breaches int").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/run_status")
    if errors:
        names = sorted(r["rule_name"] for r in errors)
        log.error("quality gate failed: error-level breaches %s", names)
        if fail_on_error:
            raise QualityGateFailed(f"error-level quality breaches: {names}")
    return breaches


def quality_gate(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Breached rules of this run, written to an alert table with the run's verdict."""
    job = new_job_dir(spark, "quality_gate")
    rules = read_table(spark, data_dir, "quality_rules")
    metrics = materialize(
        Q.quality_metrics(read_persons(spark, data_dir), rules, read_table(spark, data_dir, "country_codes"), as_of),
        f"{job}/metrics",
    )
    return run_quality_gate(metrics, rules, job)
