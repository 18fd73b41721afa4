"""Landing text that only looks like a number, a date or a field separator."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cloudspend.functions.dates import parse_date


def only(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


@pytest.mark.parametrize("text", ["2026-01-1T", "2026-01-1 ", "2026-1-001", "2026-02-30"])
def test_other_texts_are_not_dates(spark, text):
    assert only(spark, text, parse_date) is None
