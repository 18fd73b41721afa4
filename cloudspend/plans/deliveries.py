"""Jobs over deliveries of loaded billing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.operators import deliveries
from cloudspend.plans.context import BillingData, run_folder
from cloudspend.schema import LINE_COLUMNS
from cloudspend.sources.csvfiles import read_billing_csv_files, write_billing_csv as write_csv

# A merge sets lines with several rows apart if these are at most this share of all rows; with more, that costs more than it saves.
FEW_REPEATED = 0.1
# Nor does it if one line has more rows than this, as they would all come to one task.
MOST_COPIES = 1000


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and spend per billing day and days between usage and loading."""
    return deliveries.late_arrival_profile(BillingData(spark, data_dir).lines)


def batch_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items whose cost changed when their delivery was re-sent."""
    data = BillingData(spark, data_dir)
    return deliveries.batch_restatements(data.lines, data.table("load_batches"))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and re-sent line items per delivery."""
    data = BillingData(spark, data_dir)
    return deliveries.duplicate_line_report(data.lines, data.table("load_batches"))


def month_close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each billing month's spend was revised as late lines and restated costs arrived."""
    return deliveries.month_close_revisions(BillingData(spark, data_dir).lines)


def merge_current(current: DataFrame | None, delivery: DataFrame, folder: str | None = None) -> DataFrame:
    """Upsert a delivery into the current table by line_id; the latest loaded_at wins.

    With ``folder``, the ids of lines that have several rows are saved there first. If
    they are few, only these lines are merged and all others are kept as they are.
    """
    both = delivery if current is None else current.unionByName(delivery)
    if folder is None:
        return deliveries.current_lines(both)
    path = f"{folder}/repeated_lines"
    deliveries.repeated_lines(both).write.mode("overwrite").parquet(path)
    repeated = both.sparkSession.read.parquet(path)
    rows, most = repeated.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.max("copies"), F.lit(0))).first()
    apart = rows <= FEW_REPEATED * both.count() and most <= MOST_COPIES
    return deliveries.current_lines(both, repeated if apart else None)


def current_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per line item, written as a table and read back."""
    folder = run_folder(spark, "current-lines")
    out = f"{folder}/current_billing_lines"
    merge_current(None, BillingData(spark, data_dir).lines, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*LINE_COLUMNS)


def replace_raw_table(lines: DataFrame, path: str) -> None:
    """Replace the raw table at ``path`` in full with ``lines``."""
    lines.select(*LINE_COLUMNS).write.mode("overwrite").parquet(path)


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after loading the billing file twice: each load replaces the table."""
    path = f"{run_folder(spark, 'raw')}/raw_billing_lines"
    lines = BillingData(spark, data_dir).lines
    replace_raw_table(lines, path)
    replace_raw_table(lines, path)
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def write_billing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the billing lines as headered CSV and read them back by header."""
    path = f"{run_folder(spark, 'csv')}/billing_lines_csv"
    write_csv(BillingData(spark, data_dir).lines, path)
    return read_billing_csv_files(spark, path)
