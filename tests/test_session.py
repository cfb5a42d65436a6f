"""Tests for concurrent job execution."""

import time
from functools import partial

import pytest

from panelcast.session import run_concurrently
from panelcast.sources.storage import materialize


def test_results_preserve_task_order(spark):
    tasks = [
        partial(lambda size: spark.range(size).count(), size) for size in (3, 1, 2)
    ]
    assert run_concurrently(spark, tasks, at_once=2) == [3, 1, 2]


def test_failure_cancels_other_jobs(spark):
    def run_until_cancelled():
        return spark.range(0, 10**15, 1, 1).selectExpr("max(xxhash64(id))").first()

    def fail_after_delay():
        time.sleep(0.5)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_concurrently(spark, [run_until_cancelled, fail_after_delay])


def test_tasks_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("panelcast.test", "inherited")
    assert run_concurrently(spark, [lambda: sc.getLocalProperty("panelcast.test")]) == [
        "inherited"
    ]


def test_materialize_skips_whole_stage_codegen_for_wide_rows_and_restores_settings(
    spark, written_plans
):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.maxFields"
    session.conf.unset(conf_key)
    materialize(
        session.range(3).selectExpr(*(f"id + {n} AS value_{n}" for n in range(66))),
        "wide",
    )
    (plan,) = (plan for path, plan in written_plans.items() if "/wide-" in path)
    assert plan.startswith("Project") and session.conf.get(conf_key, None) is None
