"""Loading files only when all ten checks pass, each replacing the whole table."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from cloudspend.plans.validated_load import ValidatedTable
from cloudspend.sources.csvfiles import write_billing_csv
from cloudspend.sources.versions import Log, Versions
from tests.conftest import data_dir


#: Made-up landing files: batch, hour of delivery, and (service, cost) of each line.
HEADER = "billing_date,provider,service,project,team,environment,region,resource_id,usage_quantity,usage_unit,unit_cost,total_cost,currency,tag_owner,tag_cost_center,is_tagged"


def landing(spark, files):
    rows = []
    for batch, _, lines in files:
        rows.append((batch, 0, HEADER))
        rows += [(batch, i + 1, f"2026-06-{10 + i},AWS,{s},p,t,prod,r,x,1,hours,1,{cost},USD,,,False") for i, (s, cost) in enumerate(lines)]
    delivered = [(batch, f"in/{batch}.csv", datetime(2026, 6, 1, hour)) for batch, hour, _ in files]
    return (
        spark.createDataFrame(rows, "batch_id long, line_no long, line string"),
        spark.createDataFrame(delivered, "batch_id long, source_path string, delivered_at timestamp_ntz"),
    )


FILES = [
    (5, 1, [("EC2", "-1")]),
    (9, 2, [("S3", "1.005"), ("EC2", "1"), ("EC2", "1"), ("GCS", "0.5"), ("EBS", "0.5"), ("SQS", ""), ("SNS", "")]),
    (3, 3, []),
    (2, 4, [("S3", "7")]),
    (1, 4, [("EC2", "2")]),
]


def test_each_passing_file_replaces_the_table(spark, tmp_path):
    table = ValidatedTable(spark, str(tmp_path))
    assert table.load(*landing(spark, FILES)) == 5
    day = lambda d: date(2026, 6, d)
    nine = (9, 7, 4.01, day(10), day(16), ["EC2", "S3", "EBS", "GCS", "SNS"])
    assert {row["batch_id"]: tuple(row)[1:] for row in table.summaries().collect()} == {
        5: (False, None, 0, 0.0, None, None, []),
        9: (True, *nine),
        3: (False, *nine),
        1: (True, 1, 1, 2.0, day(10), day(10), ["EC2"]),
        2: (True, 2, 1, 7.0, day(10), day(10), ["S3"]),
    }
    assert [row["service"] for row in table.rows().collect()] == ["S3"]


def test_files_in_several_runs_give_the_same_summaries(spark, tmp_path):
    whole, steps = ValidatedTable(spark, str(tmp_path / "whole")), ValidatedTable(spark, str(tmp_path / "steps"))
    files, batches = landing(spark, FILES)
    whole.load(files, batches)
    for batch, *_ in sorted(FILES, key=lambda file: (file[1], file[0])):
        assert steps.load(files.where(F.col("batch_id") == batch), batches) == 1
    assert steps.load(files, batches) == 0
    assert sorted(steps.log.rows().drop("folder").collect()) == sorted(whole.log.rows().drop("folder").collect())


def test_a_stop_before_the_log_entry_leaves_the_old_table(spark, tmp_path, monkeypatch):
    table = ValidatedTable(spark, str(tmp_path))
    table.load(*landing(spark, FILES[1:2]))

    def stop(self, rows):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(Log, "add", stop)
        table.load(*landing(spark, FILES))
    assert table.rows().count() == 7 and table.summaries().count() == 1
    table.load(*landing(spark, FILES))
    assert [row["service"] for row in table.rows().collect()] == ["S3"] and table.summaries().count() == 5


def test_a_half_written_version_is_not_read(spark, tmp_path):
    table = Versions(spark, str(tmp_path))
    assert table.read() is None
    table.replace(spark.range(3))
    spark.range(9).write.parquet(table.new_folder())  # written, but never switched to
    assert table.read().count() == 3
    assert table.replace(spark.range(5)) == 2 and table.read().count() == 5
