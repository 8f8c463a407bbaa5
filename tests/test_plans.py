"""Physical-plan properties the design relies on."""

from __future__ import annotations

import os

from anonlytics.operators.landing import merge_by_key
from anonlytics.plans import demographics as demo
from anonlytics.plans.demographics import anonymized_flat
from anonlytics.sources.tables import read_persons


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_anonymizer_is_one_stage_without_python(spark, data_root):
    plan = _plan(anonymized_flat(read_persons(spark, os.path.join(data_root, "sf0.01"))))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("gettimestamp") == 1


def test_share_scans_once_with_pruned_columns(spark, data_root):
    plan = _plan(demo.country_provider_share(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("FileScan") == 1
    assert "firstname" not in plan and "birthday" not in plan


def test_merge_limits_rows_before_the_shuffle(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(merge_by_key(read_persons(spark, os.path.join(data_root, "sf0.01"))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:]
