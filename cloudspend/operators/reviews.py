"""Analyst verdicts on scored days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.money import exact_sum, money, ratio
from cloudspend.schema import ANOMALY_COLUMNS

REVIEW_KEYS = ["billing_date", "service", "project"]


def anomaly_severity_counts(scores: DataFrame) -> DataFrame:
    """Scored days and total rise over baseline per (project, severity), NORMAL included."""
    return scores.groupBy("project", "anomaly_severity").agg(
        F.count(F.lit(1)).alias("scored_days"),
        money(exact_sum("anomaly_amount")).alias("anomaly_amount_total"),
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One review per (billing_date, service, project): latest reviewed_at, then greatest review_id."""
    w = Window.partitionBy(*REVIEW_KEYS).orderBy(F.col("reviewed_at").desc_nulls_last(), F.col("review_id").desc_nulls_last())
    return (
        reviews.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(*REVIEW_KEYS, "verdict", "reviewed_at", "review_id")
    )


def reviewed_anomalies(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Scored days that have a review, with the latest verdict attached (exact key match)."""
    return scores.join(latest_reviews(reviews), REVIEW_KEYS, "inner").select(
        *ANOMALY_COLUMNS, "verdict", "reviewed_at", "review_id"
    )


def anomaly_review_precision(reviewed: DataFrame) -> DataFrame:
    """Per severity: reviewed days, confirmed days and the confirmed percent."""
    counts = reviewed.groupBy("anomaly_severity").agg(
        F.count(F.lit(1)).alias("reviewed_days"),
        F.count_if(F.col("verdict") == "confirmed").alias("confirmed_days"),
    )
    return counts.withColumn("confirmed_pct", ratio(F.col("confirmed_days") * 100, F.col("reviewed_days")))
