"""An empty billing table gives NULL totals and empty lists without failing."""

from __future__ import annotations

import os
import shutil

from cloudspend.plans import refresh, report
from tests.conftest import TABLES, data_dir


def _empty_folder(spark, tmp_path):
    folder = str(tmp_path / "empty")
    os.makedirs(folder)
    for t in TABLES:
        src = os.path.join(data_dir("sf0.001"), f"{t}.parquet")
        if t == "billing_lines":
            spark.read.parquet(src).limit(0).write.parquet(os.path.join(folder, f"{t}.parquet"))
        else:
            shutil.copy(src, os.path.join(folder, f"{t}.parquet"))
    return folder


def test_report_on_empty_billing(spark, tmp_path):
    folder = _empty_folder(spark, tmp_path)
    summary = report.spend_summary(spark, folder).collect()
    assert [tuple(r) for r in summary] == [(None, None, None, None)]
    assert report.anomaly_count(spark, folder).first().anomaly_count == 0
    assert report.top_projects(spark, folder).count() == 0
    ex = report.executive_summary(spark, folder).first()
    assert (ex.total_spend, ex.top_service, ex.top_project, ex.anomaly_count, ex.over_budget_count) == (None, "N/A", "N/A", 0, 0)
    counts = {r.result: r.row_count for r in refresh.publish_cost_report(spark, folder).collect()}
    assert counts == {
        "spend_summary": 1,
        "anomaly_count": 1,
        "top_service_providers": 0,
        "top_projects": 0,
        "budget_status_summary": 0,
        "top_anomalies": 0,
        "executive_summary": 1,
    }


def test_display_copy_formats(spark):
    from datetime import date

    from cloudspend.operators.report import display_copy

    df = spark.createDataFrame(
        [(1, date(2026, 4, 5), -1234.5, 2437.734, 22500, "x"), (2, None, None, None, None, None)],
        "rank int, min_date date, total_spend double, growth_pct double, total_records bigint, name string",
    )
    rows = [tuple(r) for r in display_copy(df).orderBy("rank").collect()]
    assert rows == [
        (1, "2026-04-05", "$-1,234.50", "2437.73%", "22,500", "x"),
        (2, "N/A", "N/A", "N/A", "N/A", None),
    ]


def test_display_columns_matches_python_format(spark):
    from cloudspend.plans import report as report_jobs

    d = data_dir("sf0.01")

    def money(v):
        return "N/A" if v is None else "$" + ("-" if v < 0 else "") + f"{abs(v):,.2f}"

    top = report_jobs.top_anomalies(spark, d).collect()
    expected = [
        (
            r.rank,
            "N/A" if r.billing_date is None else r.billing_date.isoformat(),
            r.service,
            r.project,
            money(r.daily_cost),
            money(r.anomaly_amount),
            "N/A" if r.anomaly_pct is None else f"{r.anomaly_pct:.2f}%",
            r.anomaly_severity,
        )
        for r in top
    ]
    got = [tuple(r) for r in report_jobs.display_columns(spark, d).collect()]
    assert sorted(got) == sorted(expected)
