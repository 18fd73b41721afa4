"""Hand-worked anomaly and budget cases, including exact threshold boundaries."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from cloudspend.operators.anomalies import score_daily_costs
from cloudspend.operators.budgets import budget_status, budget_tracking_by_table, mart_budget_tracking
from pyspark.sql import functions as F

CASES = [
    # name, earlier costs, current, mean, stddev, amount, pct, severity
    ("first row", [], 10, None, None, None, None, "NORMAL"),
    ("second row", [10], 1000, 10, None, 990, 9900, "NORMAL"),
    ("exactly 2 sigma", [90, 100, 110], 120, 100, 10, 20, 20, "NORMAL"),
    ("above 2 sigma", [90, 100, 110], 120.01, 100, 10, 20.01, 20.01, "LOW"),
    ("exactly 2.5 sigma", [90, 100, 110], 125, 100, 10, 25, 25, "LOW"),
    ("above 2.5 sigma", [90, 100, 110], 125.01, 100, 10, 25.01, 25.01, "MEDIUM"),
    ("exactly 3 sigma", [90, 100, 110], 130, 100, 10, 30, 30, "MEDIUM"),
    ("above 3 sigma", [90, 100, 110], 130.01, 100, 10, 30.01, 30.01, "HIGH"),
    ("drop", [90, 100, 110], 10, 100, 10, -90, -90, "NORMAL"),
    ("zero baseline", [0, 0], 5, 0, 0, 5, None, "HIGH"),
    ("frame is 13 rows", [1000] + [10] * 13, 11, 10, 0, 1, 10, "HIGH"),
    ("flat rate", [0.10] * 6, 0.10, 0.10, 0, 0, 0, "NORMAL"),
    ("half-cent mean", [1.00, 1.01], 1.00, 1.01, 0.01, -0.01, -0.5, "NORMAL"),
    ("too large for bigint", [9000000, 10000000, 11000000], 14000000, 10000000, 1000000, 4000000, 40, "HIGH"),
]


def _series(spark, costs, spacing_days):
    start = date(2026, 1, 1)
    rows = [(start + timedelta(days=i * spacing_days), "EC2", "web-app", float(c)) for i, c in enumerate(costs)]
    return spark.createDataFrame(rows, "billing_date date, service string, project string, daily_cost double")


@pytest.mark.parametrize("spacing", [1, 60])
@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_anomaly_case(spark, case, spacing):
    _, earlier, current, mean, std, amount, pct, severity = case
    scored = score_daily_costs(_series(spark, [*earlier, current], spacing))
    last = scored.orderBy(F.col("billing_date").desc()).first()
    assert last["avg_previous_14_days"] == mean
    assert last["stddev_previous_14_days"] == std
    assert last["anomaly_amount"] == amount
    assert last["anomaly_pct"] == pct
    assert last["anomaly_severity"] == severity
    assert last["is_anomaly"] == (severity != "NORMAL")


def test_flat_series_never_flag(spark):
    # 1,000 constant series from $0.01 to $10.00 a day, 20 days each.
    rows = [
        (date(2026, 1, 1) + timedelta(days=d), "svc", f"p{k}", k / 100.0) for k in range(1, 1001) for d in range(20)
    ]
    df = spark.createDataFrame(rows, "billing_date date, service string, project string, daily_cost double")
    assert score_daily_costs(df).where("is_anomaly").count() == 0


def test_null_cost_and_null_date_rows(spark):
    rows = [
        (date(2026, 1, 1), "S3", None, 5.0),
        (date(2026, 1, 2), "S3", None, None),
        (date(2026, 1, 3), "S3", None, 5.0),
        (None, "S3", None, 500.0),
    ]
    df = spark.createDataFrame(rows, "billing_date date, service string, project string, daily_cost double")
    out = {r["billing_date"]: r for r in score_daily_costs(df).collect()}
    assert out[date(2026, 1, 2)]["anomaly_severity"] == "NORMAL"
    assert out[date(2026, 1, 2)]["anomaly_amount"] is None
    # The NULL-cost row holds a frame slot but adds no value: n = 1 on Jan 3.
    assert out[date(2026, 1, 3)]["stddev_previous_14_days"] is None
    # The NULL date sorts last, so it is scored against the three dated rows.
    assert out[None]["avg_previous_14_days"] == 5.0
    assert out[None]["anomaly_severity"] == "HIGH"


BUDGET_CASES = [
    ("any-project", 79999.99, 100000, 80.0, "OK"),
    ("any-project", 80000.00, 100000, 80.0, "AT_RISK"),
    ("any-project", 100000.00, 100000, 100.0, "AT_RISK"),
    ("any-project", 100000.01, 100000, 100.0, "OVER_BUDGET"),
    ("internal-tools", 60000.00, 75000, 80.0, "AT_RISK"),
    (None, 500000.00, None, None, "OK"),
]


@pytest.mark.parametrize("case", BUDGET_CASES)
def test_budget_case(spark, case):
    project, spend, budget, pct, status = case
    usage = spark.createDataFrame([(project, "team-a", spend)], "project string, team string, total_cost double")
    row = mart_budget_tracking(usage).first()
    assert row["budget_amount"] == budget
    assert row["budget_used_pct"] == pct
    assert row["budget_status"] == status


def test_budget_table_zero_budget_and_team_min(spark):
    usage = spark.createDataFrame(
        [("a", "zeta", 5.0), ("a", "alpha", 1.0), ("a", None, 1.0), ("b", "x", 2.0)],
        "project string, team string, total_cost double",
    )
    budgets = spark.createDataFrame([("a", 0), ("c", 10)], "project string, budget_amount bigint")
    out = {r["project"]: r for r in budget_tracking_by_table(usage, budgets).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"]["team"] == "alpha"
    assert out["a"]["budget_used_pct"] is None
    assert out["a"]["budget_status"] == "OVER_BUDGET"
    assert out["b"]["budget_amount"] == 100000


def test_budget_status_null_inputs(spark):
    df = spark.createDataFrame([(None, 10), (5.0, None)], "t double, b bigint")
    assert [r[0] for r in df.select(budget_status(F.col("t"), F.col("b"))).collect()] == ["OK", "OK"]
