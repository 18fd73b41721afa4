"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import pytest

from cloudspend.plans import analysis, dashboard, models, report
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.01")


def test_anomaly_scoring_uses_one_window_and_no_python(spark, d):
    plan = executed_plan(models.mart_cost_anomalies(spark, d))
    assert plan.count("Window [") == 1
    assert not any(n in plan for n in PYTHON_NODES)
    assert "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, d):
    plan = executed_plan(models.daily_service_spend(spark, d))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan parquet" in line][0]
    for unused in ("resource_id", "tag_owner", "usage_quantity", "team", "region"):
        assert unused not in read


@pytest.mark.parametrize("job", [report.top_projects, report.top_anomalies, report.top_services])
def test_global_top_k_is_take_ordered(spark, d, job):
    assert "TakeOrderedAndProject" in executed_plan(job(spark, d))


@pytest.mark.parametrize("job", [dashboard.recent_records, dashboard.filtered_top_anomalies, analysis.top_resources_by_project])
def test_per_group_top_k_limits_before_shuffle(spark, d, job):
    plan = executed_plan(job(spark, d))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [dashboard.filter_dimensions, dashboard.recent_records, dashboard.filtered_kpis])
def test_view_matching_is_a_hash_join(spark, d, job):
    plan = executed_plan(job(spark, d))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def _indent(line: str) -> int:
    return len(line) - len(line.lstrip(" :|+-"))


def first_operator_above_scan(plan: str, table: str) -> list[str]:
    """For every scan of ``table``: the nearest enclosing Exchange or aggregate above it."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "FileScan parquet" in line and f"{table}.parquet" in line:
            depth = _indent(line)
            for j in range(i - 1, -1, -1):
                if _indent(lines[j]) < depth:
                    depth = _indent(lines[j])
                    if "Exchange" in lines[j] or "Aggregate" in lines[j]:
                        found.append("Aggregate" if "Aggregate" in lines[j] else "Exchange")
                        break
    return found


@pytest.mark.parametrize(
    "job",
    [models.fact_daily_cloud_cost, models.stg_projects, models.mart_budget_tracking, report.executive_summary, analysis.approx_top_resources],
)
def test_no_python_in_plans(spark, d, job):
    plan = executed_plan(job(spark, d))
    assert not any(n in plan for n in PYTHON_NODES)
