"""Jobs for spend analysis, analyst reviews and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloudspend.operators import budgets, detector, estimates, reviews, spend
from cloudspend.plans.context import BillingData


def monthly_service_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend and line count per provider and service."""
    return spend.monthly_service_spend(BillingData(spark, data_dir).usage)


def cost_center_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend and share per cost-center tag, untagged spend as its own line."""
    return spend.cost_center_chargeback(BillingData(spark, data_dir).usage)


def tag_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: spend and lines lacking cost tags."""
    return spend.tag_compliance(BillingData(spark, data_dir).lines)


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each service's spend from one calendar month to the next."""
    return spend.month_over_month_growth(BillingData(spark, data_dir).usage)


def top_resources_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most expensive resources of each project."""
    return spend.top_resources_by_project(BillingData(spark, data_dir).lines)


def anomaly_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored days per project and severity."""
    return reviews.anomaly_severity_counts(BillingData(spark, data_dir).scores)


def reviewed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly scores with each day's latest analyst verdict."""
    data = BillingData(spark, data_dir)
    return reviews.reviewed_anomalies(data.scores, data.table("anomaly_reviews"))


def anomaly_review_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviewed days analysts confirmed, per severity."""
    data = BillingData(spark, data_dir)
    return reviews.anomaly_review_precision(reviews.reviewed_anomalies(data.scores, data.table("anomaly_reviews")))


def approx_distinct_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct resources per project."""
    return estimates.approx_distinct_resources(BillingData(spark, data_dir).lines)


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line cost per service."""
    return estimates.approx_cost_percentiles(BillingData(spark, data_dir).lines)


def approx_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources producing an outsized share of billing lines."""
    return estimates.approx_top_resources(BillingData(spark, data_dir).lines)


def untagged_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly chargeback with each project's untagged spend shared out over its cost centers."""
    return spend.untagged_cost_allocation(BillingData(spark, data_dir).usage)


def budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a project's budget came at risk, was exceeded or recovered."""
    data = BillingData(spark, data_dir)
    return budgets.budget_alerts(data.usage, data.table("project_budgets"))


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged anomaly broken down by resource, against the resource's baseline."""
    data = BillingData(spark, data_dir, shared=True)
    return detector.anomaly_drivers(data.usage, data.daily)


def anomaly_detector_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How nine settings of the anomaly detector compare with analysts' verdicts."""
    data = BillingData(spark, data_dir)
    verdicts = detector.latest_verdicts(data.table("anomaly_reviews"), data.table("routine_reviews"))
    return detector.detector_tuning(data.daily, verdicts)
