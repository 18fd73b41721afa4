"""Jobs returning the staging models and marts of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloudspend.operators import anomalies, budgets, models
from cloudspend.plans.context import BillingData


def stg_cloud_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed billing lines: the 16 export columns, date parsed, nothing dropped."""
    return BillingData(spark, data_dir).usage


def service_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost category and row count of every service name."""
    return models.service_category(BillingData(spark, data_dir).usage)


def fact_daily_cloud_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily row count and spend per day and six dimensions."""
    return BillingData(spark, data_dir).fact


def stg_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, spend and distinct resources per project, team and cost center."""
    return models.stg_projects(BillingData(spark, data_dir).usage)


def stg_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, spend and rows per provider, service and usage unit."""
    return models.stg_services(BillingData(spark, data_dir).usage)


def mart_service_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, spend, mean line cost and date range per service and provider."""
    return BillingData(spark, data_dir).service_spend


def daily_service_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per service and project: the series that anomaly scoring reads."""
    return BillingData(spark, data_dir).daily


def mart_budget_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend against the built-in budgets per project."""
    return BillingData(spark, data_dir).budget


def mart_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of every (service, project) series scored against its trailing baseline."""
    return BillingData(spark, data_dir).scores


def flagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days scored as cost anomalies."""
    return anomalies.flagged_anomalies(BillingData(spark, data_dir).scores)


def budget_tracking_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend against the budgets of the project_budgets table.

    Raises ValueError when the budget table lists a project twice, since each
    duplicate would multiply that project's row.
    """
    data = BillingData(spark, data_dir)
    table = data.table("project_budgets")
    repeated = [r["project"] for r in budgets.duplicate_budget_projects(table).limit(20).collect()]
    if repeated:
        raise ValueError(f"budget table lists projects more than once: {repeated}")
    return budgets.budget_tracking_by_table(data.usage, table)
