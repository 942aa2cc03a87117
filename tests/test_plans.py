"""Physical plans stay in the JVM and avoid single-partition work over posts."""

from __future__ import annotations

import pytest

from postlytics.plans import post_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sort_has_no_global_window(spark, odd_dir):
    plan = _plan(post_reports.sort_posts(spark, odd_dir))
    assert "Window" not in plan and "SinglePartition" not in plan


def test_per_month_top_list_limits_before_shuffle(spark, odd_dir):
    plan = _plan(post_reports.hashtags_by_month(spark, odd_dir))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, odd_dir):
    df = post_reports.count_by_month(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<month:string>" in plan
