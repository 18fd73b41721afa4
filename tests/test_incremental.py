"""Incremental loads and score refreshes equal one full build, whatever the run pattern."""

from __future__ import annotations

import os
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from cloudspend.operators.anomalies import mart_cost_anomalies, score_daily_costs
from cloudspend.operators.models import stg_cloud_usage
from cloudspend.plans import incremental
from cloudspend.plans.incremental import DeliveryLoader, arrived_pending, in_id_ranges, run_schedule
from cloudspend.schema import LINE_COLUMNS
from tests.conftest import data_dir, rows_of
from tests.test_plans import executed_plan


def _tables(spark, folder):
    d = data_dir(folder)
    return spark.read.parquet(os.path.join(d, "billing_lines.parquet")), spark.read.parquet(
        os.path.join(d, "load_batches.parquet")
    )


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_load_with_stop_and_rerun(spark, folder, tmp_path):
    lines, batches = _tables(spark, folder)
    loader = DeliveryLoader(spark, str(tmp_path / "load"))
    times = run_schedule(batches, 3)
    loader.run(lines, batches, times[0], "first")
    # A run that stops after writing data and before recording it.
    stopped = arrived_pending(batches, loader.loaded().select("batch_id"), times[1])
    loader.load_data(lines, stopped)
    # The restart reloads those batches (replacing them), then the rest arrive.
    loader.run(lines, batches, times[1], "restart")
    loader.run(lines, batches, times[1], "rerun")
    loader.run(lines, batches, times[2], "last")
    assert _rows(loader.table()) == _rows(lines.select(*LINE_COLUMNS))
    log = loader.loaded()
    assert log.count() == batches.count()
    assert log.select("batch_id").distinct().count() == log.count()


def test_a_load_scans_only_near_the_ids_of_its_deliveries(spark, tmp_path):
    """Two sources number their deliveries far apart; one id is missing and one comes twice."""
    ids = [*range(100, 160), *range(90_000, 90_060)]
    spark.createDataFrame([(i,) for i in ids], "batch_id long").write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    pending = spark.createDataFrame([(i,) for i in [120, 120, None, 121, 125, 90_010, 90_012]], "batch_id long")
    near = lines.where(in_id_ranges(pending))
    assert {r.batch_id for r in near.collect()} == {120, 121, 125, 90_010, 90_012}
    many = spark.createDataFrame([(i,) for i in ids if i % 3], "batch_id long")
    found = {r.batch_id for r in lines.where(in_id_ranges(many)).collect()}
    assert found >= {i for i in ids if i % 3} and found <= set(ids)
    assert lines.where(in_id_ranges(pending.where("batch_id is null"))).isEmpty()


def test_a_load_pushes_its_batch_ids_to_the_scan(spark, tmp_path, monkeypatch):
    lines, batches = _tables(spark, "odd")
    plans = []
    monkeypatch.setattr(incremental, "write_batches", lambda df, path: plans.append(executed_plan(df)))
    DeliveryLoader(spark, str(tmp_path / "load")).load_data(lines, batches.orderBy("delivered_at").limit(3))
    assert "GreaterThanOrEqual(batch_id," in plans[0]


def test_incremental_billing_load_job(spark):
    lines, _ = _tables(spark, "sf0.01")
    assert _rows(incremental.incremental_billing_load(spark, data_dir("sf0.01"))) == _rows(lines.select(*LINE_COLUMNS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_anomaly_refresh_equals_full_build(spark, folder):
    lines, _ = _tables(spark, folder)
    expected = _rows(mart_cost_anomalies(stg_cloud_usage(lines)))
    assert _rows(incremental.incremental_anomaly_refresh(spark, data_dir(folder), runs=3)) == expected


def _series_deltas(spark, versions):
    """Deltas of one series from (day number, cost) pairs per version."""
    rows = [(v, date(2026, 1, 1) + timedelta(days=d), "EC2", "web", Decimal(cost), 1) for v, days in versions.items() for d, cost in days]
    return spark.createDataFrame(rows, "version int, billing_date date, service string, project string, _sum decimal(38,10), _n long")
