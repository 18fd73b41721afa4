"""Current-line merging, raw-table reloads and the CSV round trip."""

from __future__ import annotations

import os

import pytest
from cloudspend.plans import deliveries
from cloudspend.schema import BILLING_COLUMNS, LINE_COLUMNS
from cloudspend.sources.csvfiles import read_billing_csv_files, write_billing_csv
from tests.conftest import data_dir, rows_of


def _lines(spark, folder):
    return spark.read.parquet(os.path.join(data_dir(folder), "billing_lines.parquet"))


def test_load_raw_table_replaces(spark):
    d = data_dir("odd")
    out = deliveries.load_raw_table(spark, d)
    assert rows_of([tuple(r) for r in out.collect()]) == rows_of([tuple(r) for r in _lines(spark, "odd").select(*LINE_COLUMNS).collect()])


def test_csv_quotes_and_line_breaks(spark, tmp_path):
    # Made-up owner names with a comma, quotes, a line break and padding spaces.
    rows = [
        ("2026-01-01", "AWS", "EC2", "p", "t", "prod", "r", "x", 1.0, "hours", 0.5, 0.0001, "USD", 'Doe, "J"', "CC", True),
        ("2026-01-02", "AWS", "EC2", "p", "t", "prod", "r", "x", 2.0, "hours", 0.5, 1e-7, "USD", "two\nlines", " pad ", False),
    ]
    schema = ", ".join(f"{c} {'double' if c in ('usage_quantity', 'unit_cost', 'total_cost') else 'boolean' if c == 'is_tagged' else 'string'}" for c in BILLING_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "q")
    write_billing_csv(df, path)
    back = sorted(tuple(r) for r in read_billing_csv_files(spark, path).collect())
    assert back == sorted(rows)


def test_csv_files_stay_small(spark, tmp_path):
    lines = _lines(spark, "sf0.001").limit(25).coalesce(1)
    write_billing_csv(lines, str(tmp_path / "csv"), lines_per_file=10)
    assert len(list((tmp_path / "csv").glob("part-*.csv"))) == 3
    assert read_billing_csv_files(spark, str(tmp_path / "csv")).count() == 25
