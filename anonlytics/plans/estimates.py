"""Jobs answering in bounded memory (sketches, samples) and the identity-cluster job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anonlytics.functions.persons import country_key, domain_key, with_age
from anonlytics.operators import sketches as S
from anonlytics.operators.identity import identity_clusters as identity_clusters_op
from anonlytics.settings import DEFAULT_AS_OF, new_job_dir
from anonlytics.sources.sinks import materialize
from anonlytics.sources.tables import read_persons


def approx_distinct_persons_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ids per lower-cased country."""
    return S.approx_distinct_by(
        read_persons(spark, data_dir), country_key(F.col("address.country")), F.col("id"), "country", "persons_est"
    )


def approx_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct lower-cased e-mail domains."""
    return read_persons(spark, data_dir).agg(S.approx_distinct(domain_key("email")).alias("domains_est"))


def approx_age_quantiles(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per country: rows with an age, approximate median and 90th-percentile age."""
    aged = with_age(read_persons(spark, data_dir), "birthday", as_of, "__age")
    return S.approx_quantiles_by(aged, country_key(F.col("address.country")), F.col("__age"), "country")


def approx_top_domains(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """E-mail domains holding at least ``share`` of all rows, with their counts."""
    return S.heavy_hitters(read_persons(spark, data_dir), domain_key("email"), share)


def sample_persons(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of landed rows."""
    return S.bernoulli_sample(read_persons(spark, data_dir), fraction, seed)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person ids grouped by shared e-mail or phone, chains included; the cluster table is written."""
    clusters = identity_clusters_op(read_persons(spark, data_dir))
    return materialize(clusters, new_job_dir(spark, "identity_clusters") + "/clusters")
