"""The project model kept current as deliveries arrive, with a log of what each day changed.

The saved state holds the model's exact sums and every resource seen so far. A
run reads only deliveries that it doesn't know yet, however many days they
span, and works out all of their days at once. Its model, log, new resources and
deliveries lie in one folder, which counts from a single step on; a run that
stopped before it is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudspend.functions.dates import parse_date
from cloudspend.functions.money import exact_sum, money
from cloudspend.plans.context import BillingData, run_folder
from cloudspend.plans.store import match_keys
from cloudspend.sources.versions import Versions

KEYS = ["project", "team", "tag_cost_center"]
VALUES = ["first_billing_date", "last_billing_date", "total_cost", "resource_count"]


class ProjectModel:
    """The project model under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = Versions(spark, root)

    def _parts(self, name: str) -> DataFrame | None:
        """What all runs so far have written under ``name``."""
        folders = [row["folder"] for row in self.versions.log.rows().select("folder").collect()]  # one per run
        return self.spark.read.parquet(*[f"{folder}/{name}" for folder in folders]) if folders else None

    def _state(self) -> DataFrame | None:
        current = self.versions.current()
        return current and self.spark.read.parquet(f"{current[1]}/days").where("is_last")

    def log(self) -> DataFrame | None:
        """One row per day of delivery and model row that got lines on it, with the values after that day."""
        days = self._parts("days")
        shown = ["delivery_date", *KEYS, *VALUES, "new_resources"]
        return days and days.where("delivery_date is not null").withColumn("total_cost", money("total_cost")).select(shown)

    def rows(self) -> DataFrame | None:
        """The model as of the last run."""
        state = self._state()
        return state and state.withColumn("total_cost", money("total_cost")).select(*KEYS, *VALUES)

    def refresh(self, lines: DataFrame, batches: DataFrame) -> bool:
        """Add all deliveries in ``batches`` that no run has added; False if there are none.

        Days are those of ``delivered_at``; refresh once a day is complete.
        """
        done, state = self._parts("batches"), self._state()
        new = batches.select("batch_id", F.to_date("delivered_at").alias("delivery_date"))
        new = new if done is None else new.join(done, "batch_id", "left_anti")
        if new.isEmpty():
            return False
        folder = self.versions.new_folder()
        new.select("batch_id").write.parquet(f"{folder}/batches")
        arrived = lines.join(new, "batch_id")

        seen = arrived.where("resource_id is not null").groupBy(*KEYS, "resource_id").agg(F.min("delivery_date").alias("delivery_date"))
        known = self._parts("resources")
        if known is not None:
            seen = match_keys(seen, known.select(*KEYS, "resource_id"), [*KEYS, "resource_id"], "left_anti")
        seen.write.parquet(f"{folder}/resources")
        seen = self.spark.read.parquet(f"{folder}/resources")

        day = parse_date("billing_date")
        spend = arrived.groupBy("delivery_date", *KEYS).agg(
            F.min(day).alias("first_billing_date"), F.max(day).alias("last_billing_date"), exact_sum("total_cost").alias("total_cost")
        )
        count = seen.groupBy("delivery_date", *KEYS).agg(F.count(F.lit(1)).alias("new_resources"))
        parts = spend.unionByName(count, allowMissingColumns=True)
        if state is not None:  # the rows so far stand before all new days
            before = state.select(F.lit(None).cast("date").alias("delivery_date"), *KEYS, *VALUES[:3], F.col("resource_count").alias("new_resources"))
            parts = parts.unionByName(before)
        days = parts.groupBy("delivery_date", *KEYS).agg(
            F.min("first_billing_date").alias("first_billing_date"), F.max("last_billing_date").alias("last_billing_date"),
            F.sum("total_cost").alias("total_cost"), F.coalesce(F.sum("new_resources"), F.lit(0)).alias("new_resources"),
        )
        upto = Window.partitionBy(*KEYS).orderBy(F.col("delivery_date").asc_nulls_first())
        days.select(
            "delivery_date", *KEYS, F.min("first_billing_date").over(upto).alias("first_billing_date"),
            F.max("last_billing_date").over(upto).alias("last_billing_date"),
            F.sum("total_cost").over(upto).cast("decimal(38,10)").alias("total_cost"),
            F.sum("new_resources").over(upto).alias("resource_count"), "new_resources",
            F.lead(F.lit(True), 1, False).over(upto).alias("has_next"),
        ).withColumn("is_last", ~F.col("has_next")).drop("has_next").write.parquet(f"{folder}/days")
        self.versions.switch(folder)
        return True


def incremental_project_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the project model with the deliveries that it lacks; returns the log of all refreshes.

    ``root`` names the folder of a saved model to go on with.
    """
    data = BillingData(spark, data_dir)
    model = ProjectModel(spark, root or run_folder(spark, "project-model"))
    model.refresh(data.lines, data.table("load_batches"))
    return model.log()
