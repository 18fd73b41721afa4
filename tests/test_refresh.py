"""The scheduled refresh keeps its state, and saved marts are checked against the lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cloudspend.operators import quality
from cloudspend.plans import refresh
from cloudspend.plans.reconcile import reconcile
from cloudspend.plans.scheduled import ScheduledRefresh
from cloudspend.schema import BILLING_COLUMNS
from tests.conftest import data_dir, rows_of

#: A made-up billing line for the test.
LINE = dict.fromkeys(BILLING_COLUMNS, "x") | {
    "billing_date": "2026-06-29", "environment": "prod", "usage_quantity": "1", "unit_cost": "1",
    "total_cost": "2.50", "currency": "USD", "is_tagged": "True",
}
STEPS = [(1, "load"), (2, "build"), (3, "test"), (4, "publish")]


def billing_lines(spark, *changes):
    types = {"usage_quantity": "double", "unit_cost": "double", "total_cost": "double", "is_tagged": "boolean"}
    rows = [tuple((LINE | change).values()) for change in changes]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LINE)).select(
        F.lit(1).cast("long").alias("line_id"), *[F.col(c).cast(types.get(c, "string")) for c in LINE],
        F.lit(1).cast("long").alias("batch_id"), F.localtimestamp().alias("loaded_at"),
    )


def files(spark, *batches):
    """Landing files of one line each; the file of an odd batch holds a negative cost and fails."""
    rows = []
    for batch in batches:
        line = LINE | ({"total_cost": "-1"} if batch % 2 else {})
        rows += [(batch, 0, ",".join(LINE)), (batch, 1, ",".join(line.values()))]
    landing = spark.createDataFrame(rows, "batch_id long, line_no long, line string")
    return landing, spark.createDataFrame([(b, f"landing/{b}.csv") for b in batches], "batch_id long, source_path string")


def steps_of(result):
    rows = sorted(result.collect())
    assert result.columns == ["step_no", "step", "status", "items"] and [tuple(row)[:2] for row in rows] == STEPS
    return [(row["status"], row["items"]) for row in rows]


def spend(spark, job):
    return spark.read.parquet(f"{job.report.current()[1]}/spend_summary").first()["total_spend"]


def test_state_outlives_a_run(spark, tmp_path, monkeypatch):
    clean, root = billing_lines(spark, {}), str(tmp_path)
    first = ScheduledRefresh(spark, root).run(clean, *files(spark, 2, 3))
    assert steps_of(first) == [("done", 1), ("done", 2), ("done", 0), ("done", 7)]

    # The next run finds the added file in the log and adds only the new one.
    job = ScheduledRefresh(spark, root)
    assert spend(spark, job) == 5.0
    assert steps_of(job.run(clean, *files(spark, 2, 3, 4))) == [("done", 1), ("done", 3), ("done", 0), ("done", 7)]
    assert spend(spark, job) == 7.5

    # A failed test keeps the report, while the models are those of the new lines.
    broken = billing_lines(spark, {}, {"service": None})
    assert steps_of(job.run(broken, *files(spark, 2, 3, 4))) == [("done", 0), ("done", 4), ("failed", 5), ("skipped", 0)]
    assert spend(spark, job) == 7.5 and job.models.current()[0] == 3 and job.report.current()[0] == 2

    # So does a stop while the report is being written; what was loaded before the stop stays loaded once.
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr("cloudspend.plans.scheduled.publish_report", stop)
        job.run(clean, *files(spark, 2, 4, 6))
    assert spend(spark, job) == 7.5
    assert steps_of(job.run(clean, *files(spark, 2, 4, 6)))[:2] == [("done", 0), ("done", 4)]
    assert spend(spark, job) == 10.0


def test_model_checks_equal_the_separate_tests(spark):
    plans = refresh.model_plans(spark.read.parquet(f"{data_dir('odd')}/billing_lines.parquet"))
    checks = quality.model_checks(plans)
    apart = quality.model_not_null_tests(plans).unionByName(quality.model_accepted_values_tests(plans))
    assert rows_of(checks.select(apart.columns).collect()) == rows_of(apart.collect())
    built = {row["model"]: tuple(row)[1:] for row in refresh.build_models(spark, data_dir("odd")).collect()}
    failed = {model: 0 for model in plans} | {row["model"]: row["count"] for row in apart.where("not passed").groupBy("model").count().collect()}
    assert built == {model: (plans[model].count(), failed[model]) for model in plans}


def test_stale_and_incomplete_marts_are_found(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('odd')}/billing_lines.parquet")
    refresh.build_model_tables(spark, lines, str(tmp_path))
    found = reconcile(spark, lines, str(tmp_path)).collect()
    assert len(found) == 5 and all(row["reconciles"] and row["built_from_these"] for row in found)
    total = found[0]["total_cost"]

    # A new line that costs much breaks the sums; one that costs nothing is noticed all the same.
    dear = lines.unionByName(billing_lines(spark, {"total_cost": "1e6"}))
    found = {row["table_name"]: row for row in reconcile(spark, dear, str(tmp_path)).collect()}
    assert [row["reconciles"] for row in found.values()] == [True, False, False, False, False]
    assert found["raw_cloud_billing"]["total_cost"] == pytest.approx(total + 1e6, abs=0.005)
    free = lines.unionByName(billing_lines(spark, {"total_cost": "0"}))
    found = reconcile(spark, free, str(tmp_path)).collect()
    assert all(row["reconciles"] for row in found)
    assert [row["built_from_these"] for row in found] == [True, False, False, False, False]
