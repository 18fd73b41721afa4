"""Choices and breakdowns offered to dashboard users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_DIMENSIONS = ["provider", "environment", "project"]


def filter_options(fact: DataFrame) -> DataFrame:
    """(dimension, value) for every distinct non-NULL provider, environment and project."""
    stacked = fact.select(*FILTER_DIMENSIONS).unpivot([], FILTER_DIMENSIONS, "dimension", "value")
    return stacked.where(F.col("value").isNotNull()).distinct()
