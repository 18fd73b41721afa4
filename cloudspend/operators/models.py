"""Staging models and spend marts built from loaded billing lines.

Every model groups exactly: text keys are compared as stored (no trimming or
case folding) and NULL is a key value of its own. Money is summed exactly and
rounded to cents once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.dates import parse_date
from cloudspend.functions.money import exact_sum, money, money_sum, round_ratio
from cloudspend.schema import BILLING_COLUMNS

# Service names of each cost category; any other name (or NULL) is "other".
COMPUTE_SERVICES = ["EC2", "GCE", "Virtual Machines", "Lambda", "Cloud Functions"]
STORAGE_SERVICES = ["S3", "GCS", "Blob Storage", "EBS", "Cloud Storage"]
ML_SERVICES = ["SageMaker", "Vertex AI", "Azure ML"]

FACT_KEYS = ["billing_date", "provider", "service", "project", "team", "environment", "region"]


def stg_cloud_usage(lines: DataFrame) -> DataFrame:
    """The 16 billing columns with the date text typed; every row kept as is."""
    return lines.select(
        *[parse_date("billing_date").alias(c) if c == "billing_date" else F.col(c) for c in BILLING_COLUMNS]
    )


def category_of(service: Column | str) -> Column:
    """compute, storage, ml or other for a service name (exact match)."""
    s = F.col(service) if isinstance(service, str) else service
    return (
        F.when(s.isin(COMPUTE_SERVICES), "compute")
        .when(s.isin(STORAGE_SERVICES), "storage")
        .when(s.isin(ML_SERVICES), "ml")
        .otherwise("other")
    )


def service_category(usage: DataFrame) -> DataFrame:
    """One row per service value (NULL included) with its category and row count."""
    return (
        usage.groupBy("service")
        .agg(F.count(F.lit(1)).alias("usage_records"))
        .select("service", category_of("service").alias("service_category"), "usage_records")
    )


def fact_daily_cloud_cost(usage: DataFrame) -> DataFrame:
    """Row count and spend per day, provider, service, project, team, environment and region."""
    return usage.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("usage_records"),
        money_sum("total_cost").alias("total_cost"),
    )


def stg_projects(usage: DataFrame) -> DataFrame:
    """Date range, spend and exact distinct resources per project, team and cost center."""
    return usage.groupBy("project", "team", "tag_cost_center").agg(
        F.min("billing_date").alias("first_billing_date"),
        F.max("billing_date").alias("last_billing_date"),
        money_sum("total_cost").alias("total_cost"),
        F.count_distinct("resource_id").alias("resource_count"),
    )


def stg_services(usage: DataFrame) -> DataFrame:
    """Date range, spend and row count per provider, service and usage unit."""
    return usage.groupBy("provider", "service", "usage_unit").agg(
        F.min("billing_date").alias("first_billing_date"),
        F.max("billing_date").alias("last_billing_date"),
        money_sum("total_cost").alias("total_cost"),
        F.count(F.lit(1)).alias("usage_records"),
    )


def exact_mean_2dp(total: Column, count: Column) -> Column:
    """Exact decimal total / count rounded half away from zero to 2 places, as a double."""
    units = (total * F.lit(10**10)).cast("decimal(38,0)")
    return (round_ratio(units, count * F.lit(10**8)) / F.lit(100.0)).cast("double")


def _service_spend_columns(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "service",
        "provider",
        "usage_records",
        money(F.col("_sum")).alias("total_cost"),
        exact_mean_2dp(F.col("_sum"), F.col("_n")).alias("avg_record_cost"),
        "first_billing_date",
        "last_billing_date",
    )


def mart_service_spend(usage: DataFrame) -> DataFrame:
    """Row count, spend, mean line cost and date range per service and provider.

    The mean skips NULL costs; the row count does not.
    """
    grouped = usage.groupBy("service", "provider").agg(
        F.count(F.lit(1)).alias("usage_records"),
        exact_sum("total_cost").alias("_sum"),
        F.count("total_cost").alias("_n"),
        F.min("billing_date").alias("first_billing_date"),
        F.max("billing_date").alias("last_billing_date"),
    )
    return _service_spend_columns(grouped)


def exact_fact(usage: DataFrame) -> DataFrame:
    """The daily fact grain with unrounded exact totals, shared by several marts.

    Columns: the seven fact keys, ``_rows`` (lines), ``_sum`` (exact decimal sum
    of costs) and ``_n`` (lines with a cost). Every mart whose keys are a subset
    of the fact keys can be summed from it exactly, so one scan of the lines
    feeds them all.
    """
    return usage.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"),
        exact_sum("total_cost").alias("_sum"),
        F.count("total_cost").alias("_n"),
    )


def fact_from_exact(exact: DataFrame) -> DataFrame:
    """:func:`fact_daily_cloud_cost` from the exact fact."""
    return exact.select(*FACT_KEYS, F.col("_rows").alias("usage_records"), money(F.col("_sum")).alias("total_cost"))


def service_spend_from_exact(exact: DataFrame) -> DataFrame:
    """:func:`mart_service_spend` from the exact fact."""
    grouped = exact.groupBy("service", "provider").agg(
        F.sum("_rows").alias("usage_records"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.min("billing_date").alias("first_billing_date"),
        F.max("billing_date").alias("last_billing_date"),
    )
    return _service_spend_columns(grouped)
