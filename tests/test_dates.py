"""The fast ISO date parse agrees with the pattern parser."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cloudspend.functions.dates import parse_date, parse_date_with_pattern
from tests.conftest import data_dir

# Made-up date texts: valid, impossible, short, padded, signed and other layouts.
EDGE = [
    "2026-01-05", "2026-1-5", "2026-01-5", "2026-1-05", "2026-02-30", "2026-13-01", "+026-01-05",
    "-026-01-05", " 2026-01-05", "2026-01-05 ", "2026/01/05", "20260105", "2026-01-05T00:00",
    "1999-12-31", "2026-00-10", "2026-01-00", "2026-01-0a", "12026-01-05", "2026-011-5", "2026--01-5",
    "", "2026-04", "2024-02-29", "2025-02-29", None,
]


def test_fast_parse_matches_pattern(spark):
    df = spark.createDataFrame([(e,) for e in EDGE], "s string")
    for folder in ["sf0.01", "odd"]:
        lines = spark.read.parquet(os.path.join(data_dir(folder), "billing_lines.parquet"))
        df = df.unionByName(lines.select(F.col("billing_date").alias("s")).distinct())
    out = df.select("s", parse_date("s").alias("a"), parse_date_with_pattern("s").alias("b"))
    assert out.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
