"""Physical-plan checks: pruning, pushdown, per-group limits, no Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagpulse.plans import ingest, messages, report
from tagpulse.sources.tables import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    plan = plan_of(messages.top_tags_from_messages(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<payload:binary>" in plan
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("from_json") == 1
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [
        messages.window_tag_counts,
        messages.backfill_window_counts,
        report.ordered_report,
        ingest.ingest_poll_rounds,
        ingest.assign_photos_to_areas,
        ingest.bloom_unseen_items,
        ingest.pages_to_top_tags,
    ],
)
def test_no_python_in_plans(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark):
    counts = read_table(spark, data_dir("sf0.01"), "window_counts")
    plan = plan_of(counts.where(F.col("lat") == "37.7793").select("tag", "tag_count"))
    assert "PushedFilters: [IsNotNull(lat), EqualTo(lat,37.7793)]" in plan
    assert "ReadSchema: struct<lat:string,tag:string,tag_count:bigint>" in plan


def test_report_view_keeps_the_group_limit(spark):
    counts = read_table(spark, data_dir("sf0.01"), "window_counts")
    plan = plan_of(report.report_sql(spark, counts))
    assert plan.count("WindowGroupLimit") == 2


def test_area_matching_joins_without_shuffling_points(spark):
    plan = plan_of(ingest.assign_photos_to_areas(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
