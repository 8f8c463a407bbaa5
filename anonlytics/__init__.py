"""Spark-native ingestion, masking and demographic analysis of nested person records.

The package is organised by role:

* ``functions``  -- Column -> Column building blocks (e-mail domain, strict birth
  dates, ages, age bands, provider and country keys).
* ``operators``  -- DataFrame -> DataFrame transformations (anonymizer, flattener,
  analytics, extraction windows, response pages, landing-table hygiene, quality
  rules, sketches, identity clustering).
* ``sources``    -- readers and writers (person tables, landed JSON, the rate-limited
  persons REST API as a Python data source, retrying fetches on executors).
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``: reports, loads,
  merges, backfills, quality gates.
* ``streaming``  -- Structured Streaming versions of the anonymizer, counters,
  deduplication and upserts.
"""

from anonlytics.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS

__all__ = ["DEFAULT_AS_OF", "DEFAULT_RUN_TS"]
