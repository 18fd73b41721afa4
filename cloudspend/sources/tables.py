"""Parquet tables of a billing data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; scans are lazy and column-pruned."""
    return spark.read.parquet(table_path(data_dir, name))


def billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded billing line items (the raw table)."""
    return read_table(spark, data_dir, "billing_lines")
