"""Run-wide settings: the reference date, the run stamp and the shared work folder.

Results that depend on "today" take an explicit ``as_of`` date and ``run_ts`` so a
run is reproducible and every row of one run carries the same values.
"""

from __future__ import annotations

import datetime as dt
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Reference date for ages and freshness, and the stamp of one extraction run.
DEFAULT_AS_OF = dt.date(2025, 4, 15)
DEFAULT_RUN_TS = dt.datetime(2025, 4, 15, 0, 0, 0, tzinfo=dt.timezone.utc)

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def format_run_ts(run_ts: dt.datetime) -> str:
    """Render a run stamp as 'yyyy-MM-dd HH:mm:ss.SSS' in UTC, cut to milliseconds."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a fresh temporary folder, which is
    then also registered as the checkpoint folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
            "before running jobs that write tables"
        )
    root = tempfile.mkdtemp(prefix="anonlytics-")
    log.warning("spark.checkpoint.dir unset in local mode; using %s", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/anonlytics/{job}/{uuid.uuid4().hex}"
