"""Cost report results: totals, counts and top-k tables over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cloudspend.functions.formatting import count_text, date_text, money_text, or_not_available, percent_text
from cloudspend.functions.money import money_sum, money_sum_or_zero
from cloudspend.functions.ordering import asc, desc, top_k

TOP_ANOMALY_COLUMNS = [
    "billing_date",
    "service",
    "project",
    "daily_cost",
    "anomaly_amount",
    "anomaly_pct",
    "anomaly_severity",
]


def spend_summary(fact: DataFrame) -> DataFrame:
    """One row: exact sum of the fact's rounded totals, record count and date range.

    All NULL on an empty fact.
    """
    return fact.agg(
        money_sum("total_cost").alias("total_spend"),
        F.sum("usage_records").cast("bigint").alias("total_records"),
        F.min("billing_date").alias("min_date"),
        F.max("billing_date").alias("max_date"),
    )


def anomaly_count(scores: DataFrame) -> DataFrame:
    """One row: the number of days flagged as anomalies (0 when none)."""
    return scores.agg(F.count_if(F.col("is_anomaly")).cast("bigint").alias("anomaly_count"))


def budget_status_summary(budget: DataFrame) -> DataFrame:
    """Projects per budget status; statuses without projects have no row."""
    return budget.groupBy("budget_status").agg(F.count(F.lit(1)).alias("project_count"))


def top_services(usage: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` services with most spend, providers merged; NULL services left out."""
    per_service = usage.where(F.col("service").isNotNull()).groupBy("service").agg(
        money_sum_or_zero("total_cost").alias("total_cost")
    )
    return top_k(per_service, [desc("total_cost"), asc("service")], k)


def top_service_providers(service_spend: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (service, provider) rows of the service mart with most spend."""
    rows = service_spend.select("service", "provider", "total_cost")
    return top_k(rows, [desc("total_cost"), asc("service"), asc("provider")], k)


def top_projects(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` projects with most spend, summed from the fact's rounded totals."""
    per_project = fact.groupBy("project").agg(money_sum("total_cost").alias("total_cost"))
    return top_k(per_project, [desc("total_cost"), asc("project")], k)


def anomaly_order():
    """Largest rise first, then date, service and project."""
    return [desc("anomaly_amount"), asc("billing_date"), asc("service"), asc("project")]


def top_anomalies(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` flagged days furthest above their baseline."""
    flagged = scores.where(F.col("is_anomaly")).select(*TOP_ANOMALY_COLUMNS)
    return top_k(flagged, anomaly_order(), k)


def executive_summary(
    summary: DataFrame,
    top_pairs: DataFrame,
    top_project_rows: DataFrame,
    anomalies: DataFrame,
    statuses: DataFrame,
) -> DataFrame:
    """One row of headline facts assembled from five small results.

    Each input is reduced to one row by a global aggregate; the rows are
    stacked and folded into a single row, so no join is needed.
    """
    parts = [
        summary.agg(
            F.first("min_date").alias("min_date"),
            F.first("max_date").alias("max_date"),
            F.first("total_spend").alias("total_spend"),
        ),
        top_pairs.agg(
            F.when(F.count(F.lit(1)) == 0, F.lit("N/A"))
            .otherwise(F.min_by("service", F.col("rank")))
            .alias("top_service")
        ),
        top_project_rows.agg(
            F.when(F.count(F.lit(1)) == 0, F.lit("N/A"))
            .otherwise(F.min_by("project", F.col("rank")))
            .alias("top_project")
        ),
        anomalies.agg(F.coalesce(F.sum("anomaly_count"), F.lit(0)).cast("bigint").alias("anomaly_count")),
        statuses.agg(
            F.coalesce(F.sum(F.when(F.col("budget_status") == "OVER_BUDGET", F.col("project_count"))), F.lit(0))
            .cast("bigint")
            .alias("over_budget_count")
        ),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(
        F.max("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.max("total_spend").alias("total_spend"),
        F.max("top_service").alias("top_service"),
        F.max("top_project").alias("top_project"),
        F.max("anomaly_count").alias("anomaly_count"),
        F.max("over_budget_count").alias("over_budget_count"),
    )


def display_columns(top: DataFrame) -> DataFrame:
    """Top anomalies formatted for export: ISO dates, dollar amounts and percent text; N/A for NULL."""
    return top.select(
        "rank",
        or_not_available(date_text("billing_date")).alias("billing_date"),
        "service",
        "project",
        or_not_available(money_text("daily_cost")).alias("daily_cost"),
        or_not_available(money_text("anomaly_amount")).alias("anomaly_amount"),
        or_not_available(percent_text("anomaly_pct")).alias("anomaly_pct"),
        "anomaly_severity",
    )


# Columns of report results that hold dollar amounts or counts.
MONEY_COLUMNS = {
    "total_spend",
    "total_cost",
    "daily_cost",
    "anomaly_amount",
    "avg_previous_14_days",
    "stddev_previous_14_days",
    "avg_record_cost",
}
COUNT_COLUMNS = {"total_records", "anomaly_count", "project_count", "over_budget_count", "usage_records"}


def display_copy(result: DataFrame) -> DataFrame:
    """Any report result with dates, money, percents and counts as export text; N/A for NULL.

    Dates become yyyy-MM-dd, money '$1,234.50', percent columns (``*_pct``)
    '12.50%' and counts '22,500'; other columns (rank, names, labels) are kept.
    """
    cols = []
    for field in result.schema.fields:
        c, name = F.col(field.name), field.name
        if isinstance(field.dataType, T.DateType):
            cols.append(or_not_available(date_text(c)).alias(name))
        elif name in MONEY_COLUMNS:
            cols.append(or_not_available(money_text(c)).alias(name))
        elif name.endswith("_pct"):
            cols.append(or_not_available(percent_text(c)).alias(name))
        elif name in COUNT_COLUMNS:
            cols.append(or_not_available(count_text(c)).alias(name))
        else:
            cols.append(c)
    return result.select(*cols)
