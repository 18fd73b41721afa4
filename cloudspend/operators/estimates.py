"""Cheap estimates over line items: distinct resources, cost percentiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% gives 2^14 registers per group
# and keeps every estimate well inside a 5% error band.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]

# A resource is reported when it holds at least this share of the lines.
HEAVY_SHARE = 0.01


def approx_distinct_resources(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per project: lines with a resource and a HyperLogLog++ estimate of distinct resources.

    Sketches merge map-side, so a project holding most lines costs one small
    register array per task, not its resource list.
    """
    return (
        lines.where(F.col("resource_id").isNotNull())
        .groupBy("project")
        .agg(
            F.count(F.lit(1)).alias("exact_lines"),
            F.approx_count_distinct("resource_id", rsd).cast("double").alias("resource_estimate"),
        )
    )


def approx_cost_percentiles(lines: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per service: line count and approximate 50th, 90th and 99th percentile of line cost."""
    q = F.percentile_approx("total_cost", QUANTILES, accuracy)
    per_service = (
        lines.where(F.col("total_cost").isNotNull())
        .groupBy("service")
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
    )
    return per_service.select(
        "service",
        "line_count",
        F.col("_q")[0].alias("p50_cost"),
        F.col("_q")[1].alias("p90_cost"),
        F.col("_q")[2].alias("p99_cost"),
    )


def approx_top_resources(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Resources producing at least ``share`` of all lines that name a resource.

    Per-resource counts are partially aggregated on each task before the
    shuffle, so a resource holding a large part of the table moves as one
    count per task. The total is a scalar subquery evaluated once.
    """
    named = lines.where(F.col("resource_id").isNotNull())
    total = named.agg(F.count(F.lit(1)).cast("double")).scalar()
    counts = named.groupBy("resource_id").agg(F.count(F.lit(1)).cast("double").alias("line_estimate"))
    return counts.where(F.col("line_estimate") >= total * share).select(
        "resource_id", "line_estimate", (F.col("line_estimate") / total).alias("share_estimate")
    )
