"""Spend against budget per project.

Budgets have no period: all loaded spend counts against them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.money import exact_sum, money, ratio, to_cents

# Built-in budgets in USD by project, and the amount for any other named project.
DEFAULT_BUDGETS = {
    "analytics-platform": 120000,
    "ml-training": 180000,
    "customer-app": 150000,
    "internal-tools": 75000,
    "data-ingestion": 110000,
}
DEFAULT_BUDGET = 100000

# A project is at risk from this share of its budget on.
AT_RISK_SHARE_PERCENT = 80


def project_spend(usage: DataFrame) -> DataFrame:
    """Spend and the least team name per project (NULL project as one row).

    Spend is first summed per (project, team) so that the string ``min`` runs
    over a handful of pre-aggregated rows instead of every line.
    """
    per_team = usage.groupBy("project", "team").agg(exact_sum("total_cost").alias("_sum"))
    return per_team.groupBy("project").agg(
        F.min("team").alias("team"),
        money(F.sum("_sum")).alias("total_cost"),
    )


def project_spend_from_exact(exact: DataFrame) -> DataFrame:
    """:func:`project_spend` from the exact fact (see ``models.exact_fact``)."""
    per_team = exact.groupBy("project", "team").agg(F.sum("_sum").alias("_sum"))
    return per_team.groupBy("project").agg(F.min("team").alias("team"), money(F.sum("_sum")).alias("total_cost"))


def budget_lookup(project: Column, budgets: dict[str, int] | None = None, default: int = DEFAULT_BUDGET) -> Column:
    """Budget of a project from a literal mapping; ``default`` for other names, NULL for NULL."""
    budgets = DEFAULT_BUDGETS if budgets is None else budgets
    table = F.create_map(*[x for k, v in budgets.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    return F.when(project.isNotNull(), F.coalesce(F.element_at(table, project), F.lit(default).cast("bigint")))


def budget_status(total_cost: Column, budget_amount: Column) -> Column:
    """OVER_BUDGET above the budget, AT_RISK from 80% of it, else OK (also when either is NULL).

    Compares the rounded spend in exact cents, not the rounded percent.
    """
    cents = to_cents(total_cost)
    budget_cents = budget_amount.cast("decimal(38,0)") * 100
    return (
        F.when(cents.isNull() | budget_amount.isNull(), "OK")
        .when(cents > budget_cents, "OVER_BUDGET")
        .when(cents * 100 >= budget_cents * AT_RISK_SHARE_PERCENT, "AT_RISK")
        .otherwise("OK")
    )


def with_budget_status(spend: DataFrame) -> DataFrame:
    """Add budget_used_pct and budget_status to rows with total_cost and budget_amount."""
    pct = ratio(to_cents("total_cost"), F.col("budget_amount"))
    return spend.select(
        "project",
        "team",
        "total_cost",
        "budget_amount",
        pct.alias("budget_used_pct"),
        budget_status(F.col("total_cost"), F.col("budget_amount")).alias("budget_status"),
    )


def mart_budget_tracking(usage: DataFrame, budgets: dict[str, int] | None = None) -> DataFrame:
    """Spend, budget, percent used and status per project, with the built-in budgets."""
    return budget_tracking_from_spend(project_spend(usage), budgets)


def budget_tracking_from_spend(spend: DataFrame, budgets: dict[str, int] | None = None) -> DataFrame:
    """Budget tracking from per-project spend (project, team, total_cost)."""
    return with_budget_status(spend.withColumn("budget_amount", budget_lookup(F.col("project"), budgets)))


def attach_budget_table(spend: DataFrame, budgets: DataFrame, default: int = DEFAULT_BUDGET) -> DataFrame:
    """Left-join project spend to a budget table; ``default`` for unlisted projects.

    The budget table has one row per project (checked by the caller); it is
    joined on the exact project name, so the NULL project keeps a NULL budget.
    """
    b = budgets.select("project", F.col("budget_amount").cast("bigint").alias("_budget"))
    return spend.join(b, "project", "left").select(
        "project",
        "team",
        "total_cost",
        F.when(F.col("project").isNotNull(), F.coalesce("_budget", F.lit(default).cast("bigint"))).alias(
            "budget_amount"
        ),
    )


def duplicate_budget_projects(budgets: DataFrame) -> DataFrame:
    """Projects listed more than once in a budget table."""
    return budgets.groupBy("project").count().where(F.col("count") > 1)


def budget_tracking_by_table(usage: DataFrame, budgets: DataFrame, default: int = DEFAULT_BUDGET) -> DataFrame:
    """Like :func:`mart_budget_tracking` with budgets from a table (one row per project)."""
    return with_budget_status(attach_budget_table(project_spend(usage), budgets, default))


def budget_alerts(usage: DataFrame, budgets: DataFrame) -> DataFrame:
    """The days on which a project's budget status changed as its spend added up.

    Spend without a date counts after all dates. Spend is summed per project and
    day first, so only these sums are ordered.
    """
    days = usage.where(F.col("project").isNotNull()).groupBy("project", "billing_date").agg(exact_sum("total_cost").alias("_sum"))
    upto = Window.partitionBy("project").orderBy(F.col("billing_date").asc_nulls_last())
    spend = days.select("project", "billing_date", money(F.sum("_sum").over(upto)).alias("total_cost"))
    listed = budgets.select("project", F.col("budget_amount").cast("bigint").alias("_budget"))
    amount = F.coalesce("_budget", F.lit(DEFAULT_BUDGET).cast("bigint"))
    status = spend.join(listed, "project", "left").select("project", "billing_date", "total_cost", amount.alias("budget_amount"))
    status = status.withColumn("budget_status", budget_status(F.col("total_cost"), F.col("budget_amount")))
    before = F.lag("budget_status", 1, "OK").over(upto).alias("previous_status")
    return status.select("project", "billing_date", before, "budget_status", "total_cost", "budget_amount").where("budget_status <> previous_status")
