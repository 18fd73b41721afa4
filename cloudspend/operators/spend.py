"""Spend breakdowns: monthly, by cost center, tagging, growth and top resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.dates import month_text
from cloudspend.functions.money import CENTS, exact_sum, floor_div, money, money_sum, money_sum_or_zero, percent_of, to_cents
from cloudspend.functions.ordering import asc, desc, top_k_per_group


def monthly_service_spend(usage: DataFrame) -> DataFrame:
    """Lines and exact spend per (yyyy-MM month, provider, service); NULL keys kept."""
    return (
        usage.withColumn("billing_month", month_text("billing_date"))
        .groupBy("billing_month", "provider", "service")
        .agg(F.count(F.lit(1)).alias("usage_records"), money_sum("total_cost").alias("total_cost"))
    )


def cost_center_chargeback(usage: DataFrame) -> DataFrame:
    """Monthly lines, spend and share of the month per cost-center tag.

    A NULL tag is the untagged group, whatever the tag flag says. The month
    total is a window over the small per-(month, tag) aggregate.
    """
    per_tag = (
        usage.withColumn("billing_month", month_text("billing_date"))
        .groupBy("billing_month", "tag_cost_center")
        .agg(F.count(F.lit(1)).alias("usage_records"), exact_sum("total_cost").alias("_sum"))
    )
    month_total = F.sum("_sum").over(Window.partitionBy("billing_month"))
    return per_tag.select(
        "billing_month",
        "tag_cost_center",
        "usage_records",
        money(F.col("_sum")).alias("total_cost"),
        percent_of(to_cents(F.col("_sum")), to_cents(month_total)).alias("month_share_pct"),
    )


def tag_compliance(lines: DataFrame) -> DataFrame:
    """Per project: lines and spend, and how much of each lacks tags (is_tagged false or NULL)."""
    untagged = ~F.coalesce(F.col("is_tagged"), F.lit(False))
    per_project = lines.groupBy("project").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(untagged).alias("untagged_lines"),
        money_sum_or_zero("total_cost").alias("total_cost"),
        money_sum_or_zero(F.when(untagged, F.col("total_cost"))).alias("untagged_cost"),
    )
    return per_project.withColumn(
        "untagged_cost_pct", percent_of(to_cents("untagged_cost"), to_cents("total_cost"))
    )


def month_over_month_growth(usage: DataFrame) -> DataFrame:
    """Per service and month: spend, the previous calendar month's spend and the growth percent.

    The previous value is taken with ``lag`` and kept only when that row is
    exactly one calendar month earlier, so gaps give NULL.
    """
    per_month = (
        usage.where(F.col("billing_date").isNotNull())
        .withColumn("_month", F.trunc("billing_date", "month"))
        .groupBy("service", "_month")
        .agg(money_sum("total_cost").alias("total_cost"))
    )
    w = Window.partitionBy("service").orderBy("_month")
    prev_month = F.lag("_month").over(w)
    prev_total = F.lag("total_cost").over(w)
    with_prev = per_month.select(
        "service",
        "_month",
        "total_cost",
        F.when(prev_month == F.add_months(F.col("_month"), -1), prev_total).alias("previous_total_cost"),
    )
    change = to_cents("total_cost") - to_cents("previous_total_cost")
    return with_prev.select(
        "service",
        month_text("_month").alias("billing_month"),
        "total_cost",
        "previous_total_cost",
        percent_of(change, to_cents("previous_total_cost")).alias("growth_pct"),
    )


def top_resources_by_project(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive resources of each project (NULL project as a group)."""
    per_resource = (
        lines.where(F.col("resource_id").isNotNull())
        .groupBy("project", "resource_id")
        .agg(money_sum_or_zero("total_cost").alias("total_cost"), F.count(F.lit(1)).alias("line_count"))
    )
    ranked = top_k_per_group(per_resource, ["project"], [desc("total_cost"), asc("resource_id")], k)
    return ranked.select("project", "rank", "resource_id", "total_cost", "line_count")


def untagged_cost_allocation(usage: DataFrame) -> DataFrame:
    """Monthly cost per project and cost center, with untagged cost shared out in proportion to tagged cost.

    Shares are whole cents: each is cut toward zero, and the cents left over go to
    those that were cut most, so a project's month adds up to what it was before.
    """
    keys = ["billing_month", "project"]
    spend = usage.withColumn("billing_month", month_text("billing_date")).groupBy(*keys, "tag_cost_center").agg(exact_sum("total_cost").alias("total"))
    cents = spend.select(*keys, "tag_cost_center", F.coalesce(to_cents("total"), F.lit(0)).cast(CENTS).alias("direct"))
    untagged = F.col("tag_cost_center").isNull()
    taking = ~untagged & (F.col("direct") > 0)
    month = Window.partitionBy(*keys)
    whole = lambda c: F.coalesce(F.sum(c).over(month), F.lit(0)).cast(CENTS)
    shares = cents.select("*", taking.alias("taking"), whole(F.when(untagged, F.col("direct"))).alias("pool"), whole(F.when(taking, F.col("direct"))).alias("tagged"))
    part = F.when(F.col("taking"), F.abs("pool") * F.col("direct")).cast(CENTS)
    shares = shares.withColumn("share", floor_div(part, F.col("tagged"))).withColumn("cut", part - F.col("share") * F.col("tagged"))
    left_over = F.abs("pool") - whole(F.col("share"))
    most_cut = Window.partitionBy(*keys, "taking").orderBy(F.desc("cut"), asc("tag_cost_center"))
    extra = (F.row_number().over(most_cut) <= left_over).cast("int")
    taken = F.signum("pool").cast("int") * (F.col("share") + extra)
    given = F.when(untagged & (F.col("tagged") > 0), -F.col("pool")).otherwise(0)
    allocated = F.when(F.col("taking"), taken).otherwise(given).cast(CENTS)
    dollars = lambda c: (c / 100).cast("double")
    return shares.withColumn("allocated", allocated).select(
        *keys, "tag_cost_center", dollars(F.col("direct")).alias("direct_cost"), dollars(F.col("allocated")).alias("allocated_cost"),
        dollars(F.col("direct") + F.col("allocated")).alias("charged_cost"),
    )
