"""Do the saved marts still add up to the billing lines, and were they built from them?"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.functions.money import exact_sum, money
from cloudspend.operators.models import exact_fact, stg_cloud_usage
from cloudspend.plans.context import BillingData, run_folder
from cloudspend.plans.refresh import build_model_tables, read_tables

#: Marts round every row to cents, so each row may be off by half a cent.
CENTS_PER_ROW = "0.005"


def input_mark(exact: DataFrame) -> DataFrame:
    """One row that tells the lines behind an exact fact apart from others: row_count, total and checksum."""
    cells = F.xxhash64(*exact.columns).cast("decimal(38,0)")
    return exact.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"), F.sum("_sum").alias("total"), F.sum(cells).alias("checksum"))


def reconcile(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """Row count and spend of the billing lines and of each saved mart, and whether they agree.

    ``built_from_these`` is false for marts that were built from other lines, even
    if the totals happen to agree. The lines are read once, the marts as saved.
    """
    now = input_mark(exact_fact(stg_cloud_usage(lines))).first()
    then = input_mark(spark.read.parquet(f"{warehouse}/_exact_fact")).first()
    row = "table_name string, row_count long, total decimal(38,10), built_from_these boolean"
    found = spark.createDataFrame([("raw_cloud_billing", now["row_count"], now["total"], True)], row)
    for name, mart in read_tables(spark, warehouse).items():
        total = exact_sum("daily_cost" if name == "mart_cost_anomalies" else "total_cost")
        sums = mart.agg(F.count(F.lit(1)).alias("row_count"), total.alias("total"))
        found = found.union(sums.select(F.lit(name), "row_count", "total", F.lit(now == then)))
    cents = F.round(F.coalesce("total", F.lit(0).cast("decimal(38,10)")), 2)
    difference = cents - F.round(F.lit(now["total"] or Decimal(0)).cast("decimal(38,10)"), 2)
    allowed = F.lit(Decimal(CENTS_PER_ROW)) * (F.col("row_count") + 1)
    return found.select(
        "table_name", "row_count", money(cents).alias("total_cost"), difference.cast("double").alias("difference"),
        (F.abs(difference) <= allowed).alias("reconciles"), "built_from_these",
    )


def reconcile_marts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Check the marts saved in ``warehouse`` against a data folder's billing lines; without one they are built first."""
    lines = BillingData(spark, data_dir).lines
    if warehouse is None:
        warehouse = run_folder(spark, "warehouse")
        build_model_tables(spark, lines, warehouse)
    return reconcile(spark, lines, warehouse).drop("built_from_these")
