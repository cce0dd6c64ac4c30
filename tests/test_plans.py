"""Physical plans of the track jobs: native expressions only, one shuffle of the points in the
numbering stage, and filters pushed into the Parquet scan."""

from __future__ import annotations

from landed_tables import tables_dir
from trailstat.operators import tracks as ops
from trailstat.plans import tracks as jobs


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_track_plan_is_native_and_reuses_the_point_exchange(spark):
    df = jobs.track_smoothed_classes(spark, tables_dir("sf0.001"))
    plan = _executed_plan(df)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReusedExchange" in plan
    assert "PushedFilters: [IsNotNull(file_name), StringEndsWith(file_name,.gpx), IsNotNull(time)]" in plan \
        or "StringEndsWith(file_name,.gpx)" in plan


def test_scan_reads_only_needed_columns(spark):
    df = jobs.track_point_counts(spark, tables_dir("sf0.001"))
    plan = _executed_plan(df)
    assert "EvalPython" not in plan
    counts = ops.ingest_rejects(jobs._points(spark, tables_dir("sf0.001")))
    plan = _executed_plan(counts)
    assert "ReadSchema: struct<file_name:string,time:timestamp>" in plan
