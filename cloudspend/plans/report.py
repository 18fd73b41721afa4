"""Jobs returning the cost report's results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloudspend.operators import report
from cloudspend.plans.context import BillingData


def spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand spend, record count and date range from the daily fact."""
    return report.spend_summary(BillingData(spark, data_dir).fact)


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of days flagged as cost anomalies."""
    return report.anomaly_count(BillingData(spark, data_dir).scores)


def budget_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects per budget status."""
    return report.budget_status_summary(BillingData(spark, data_dir).budget)


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five services with most spend across providers, as the load summary shows."""
    return report.top_services(BillingData(spark, data_dir).usage)


def top_service_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five (service, provider) pairs with most spend."""
    return report.top_service_providers(BillingData(spark, data_dir).service_spend)


def top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five projects with most spend."""
    return report.top_projects(BillingData(spark, data_dir).fact)


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten flagged days furthest above their baseline."""
    return report.top_anomalies(BillingData(spark, data_dir).scores)


def report_results(data: BillingData) -> dict[str, DataFrame]:
    """The seven saved results of the cost report, lazily planned."""
    summary = report.spend_summary(data.fact)
    count = report.anomaly_count(data.scores)
    pairs = report.top_service_providers(data.service_spend)
    projects = report.top_projects(data.fact)
    statuses = report.budget_status_summary(data.budget)
    top = report.top_anomalies(data.scores)
    return {
        "spend_summary": summary,
        "anomaly_count": count,
        "top_service_providers": pairs,
        "top_projects": projects,
        "budget_status_summary": statuses,
        "top_anomalies": top,
        "executive_summary": report.executive_summary(summary, pairs, projects, count, statuses),
    }


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline facts for the report's closing summary."""
    return report_results(BillingData(spark, data_dir, shared=True))["executive_summary"]


def display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top anomalies formatted for export."""
    return report.display_columns(report.top_anomalies(BillingData(spark, data_dir).scores))
