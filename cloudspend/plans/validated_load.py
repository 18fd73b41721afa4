"""A raw table that always holds the last landing file that passed its checks.

Files are taken in the order of their delivery. Each passing file replaces the
whole table, a failing one leaves it as it was. All waiting files are parsed,
checked and written in one pass, each to its own part of a new folder; one log
entry per file then says which file's rows the table holds from there on.
Readers follow the last entry, so the table is whole wherever a load stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudspend.functions.money import money_sum_or_zero
from cloudspend.functions.ordering import asc, desc, top_k_per_group
from cloudspend.operators import deliveries
from cloudspend.plans.context import BillingData, run_folder
from cloudspend.plans.ingest import LANDING_TABLE, IngestPaths, ingest_files, loaded_lines, read_batches
from cloudspend.sources.versions import Log

#: What the table holds after a load, as shown in the load summary.
_TABLE = (
    "table_batch_id long, row_count long, total_cost double, min_billing_date date, max_billing_date date, top_services array<string>, folder string"
)
SUMMARY_COLUMNS = ["batch_id", "passed", *[part.split()[0] for part in _TABLE.split(", ")[:-1]]]


def batch_top_services(lines: DataFrame, k: int = 5) -> DataFrame:
    """(batch_id, top_services): each batch's ``k`` services with most spend, the highest first."""
    spend = lines.where(F.col("service").isNotNull()).groupBy("batch_id", "service").agg(money_sum_or_zero("total_cost").alias("total_cost"))
    best = top_k_per_group(spend, ["batch_id"], [desc("total_cost"), asc("service")], k)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "service")))
    return best.groupBy("batch_id").agg(ranked["service"].alias("top_services"))


class ValidatedTable:
    """The raw billing table under ``root`` and the summary of every load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = Log(spark, f"{self.root}/loads", f"load_no long, batch_id long, passed boolean, {_TABLE}")

    def summaries(self) -> DataFrame:
        """One row per file in any order: whether it passed, and the table after it."""
        return self.log.rows().select(SUMMARY_COLUMNS)

    def rows(self) -> DataFrame | None:
        """The table's rows, or None while no file has passed."""
        last = self.log.rows().orderBy(F.desc("load_no")).first()
        if last is None or last["folder"] is None:
            return None
        table = read_batches(self.spark, IngestPaths(last["folder"]).landing_table, LANDING_TABLE)
        return table.where(F.col("batch_id") == last["table_batch_id"])

    def load(self, landing: DataFrame, batches: DataFrame) -> int:
        """Load all files of ``landing`` that the log doesn't name yet; returns their number.

        ``batches`` gives the time of delivery; equal times go by batch_id.
        """
        waiting = landing.join(self.log.rows().select("batch_id"), "batch_id", "left_anti")
        if waiting.isEmpty():
            return 0
        folder = f"{self.root}/files/{uuid.uuid4().hex}"
        files = ingest_files(self.spark, waiting, batches, IngestPaths(folder))
        lines = loaded_lines(self.spark, IngestPaths(folder))
        loaded = deliveries.load_profile(lines).join(batch_top_services(lines), "batch_id", "left")
        loaded = loaded.withColumn("table_batch_id", F.col("batch_id")).withColumn("folder", F.lit(folder))
        state = F.struct([part.split()[0] for part in _TABLE.split(", ")]).alias("state")
        arrived = (
            files.select("batch_id", "passed").join(batches.select("batch_id", "delivered_at"), "batch_id", "left")
            .join(loaded.select("batch_id", state), "batch_id", "left").withColumn("load_no", F.lit(None).cast("long"))
        )
        last = self.log.rows().orderBy(F.desc("load_no")).limit(1)
        last = last.select("load_no", "batch_id", "passed", F.when(F.col("folder").isNotNull(), state).alias("state"))
        # One row per file, after the last one loaded before: a single task settles their order.
        order = Window.orderBy(F.desc_nulls_last("load_no"), "delivered_at", "batch_id")
        entries = arrived.unionByName(last, allowMissingColumns=True).select(
            F.coalesce(F.first("load_no").over(order), F.lit(1)).alias("start"), F.row_number().over(order).alias("place"),
            "load_no", "batch_id", "passed", F.last("state", ignorenulls=True).over(order).alias("held"),
        )
        entries = entries.where("load_no is null").select((F.col("start") + F.col("place") - 1).alias("load_no"), "batch_id", "passed", "held.*")
        services = F.coalesce("top_services", F.array().cast("array<string>"))
        self.log.add(entries.fillna({"row_count": 0, "total_cost": 0.0}).withColumn("top_services", services))
        return files.count()


def validated_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the waiting landing files of a data folder one after the other; one summary row per file.

    ``root`` names the folder of an earlier run's table to go on with.
    """
    data = BillingData(spark, data_dir)
    table = ValidatedTable(spark, root or run_folder(spark, "validated-load"))
    table.load(data.table("landing_rows"), data.table("load_batches"))
    return table.summaries()
