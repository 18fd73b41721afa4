"""Jobs that clean the billing table and build the models from what they leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.operators import names, quality
from cloudspend.plans.context import BillingData, run_folder
from cloudspend.plans.refresh import build_and_test, build_model_tables, publish_report
from cloudspend.schema import LINE_COLUMNS


def split_lines(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Accepted and quarantined lines, written as two tables under ``path``.

    Quarantined lines keep their ``failed_columns``; no value is repaired. Each
    table is written as the lines are read: one write into both would first sort
    every task's lines by table, in memory.
    """
    marked = quality.offending_columns(lines.select(*LINE_COLUMNS))
    offends = F.size("failed_columns") > 0
    marked.where(~offends).select(*LINE_COLUMNS).write.parquet(f"{path}/accepted")
    marked.where(offends).write.parquet(f"{path}/quarantined")
    return spark.read.parquet(f"{path}/accepted"), spark.read.parquet(f"{path}/quarantined")


def quarantine_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside lines that would fail a model test and publish the report from the others; returns those set aside.

    The models are tested before the report is published; a failed test would stop the job.
    """
    root = run_folder(spark, "quarantine")
    accepted, quarantined = split_lines(spark, BillingData(spark, data_dir).lines, f"{root}/lines")
    built = build_and_test(spark, accepted, f"{root}/warehouse")
    publish_report(spark, built.tables, f"{root}/report")
    return quarantined


def conform_billing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every name one spelling and rebuild the models; returns the spellings that were replaced."""
    root = run_folder(spark, "conformed")
    lines = BillingData(spark, data_dir).lines
    names.variant_spellings(lines).write.parquet(f"{root}/spellings")
    variants = spark.read.parquet(f"{root}/spellings")
    names.conform(lines, variants).write.parquet(f"{root}/billing_lines")
    build_model_tables(spark, spark.read.parquet(f"{root}/billing_lines"), f"{root}/warehouse")
    return variants
