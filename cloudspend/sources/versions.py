"""Logs whose entries appear at once, and tables that are replaced in one step."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Log:
    """An append-only table at ``path``.

    The rows of one :meth:`add` are written as a single file, which appears when
    it is complete. A stop before that leaves the log as it was. One job at a
    time may write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def rows(self) -> DataFrame:
        """All entries; none before the first :meth:`add`."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame | list[tuple]) -> None:
        """Append a few rows, one for a file, step or version."""
        if isinstance(rows, list):
            rows = self.spark.createDataFrame(rows, self.schema)
        rows.coalesce(1).write.mode("append").parquet(self.path)


class Versions:
    """Numbered versions of a table, or of a folder of tables, under ``root``.

    Each version is written to a folder of its own and counts only once it is
    complete and :meth:`switch` has logged it. Readers therefore see the old
    version or the new one, never a mixture, wherever a job stops. Earlier
    versions stay readable; nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = Log(spark, f"{self.root}/versions", "version long, folder string, since timestamp")

    def new_folder(self) -> str:
        """An unused folder for the next version."""
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def current(self) -> tuple[int, str] | None:
        """Number and folder of the version in force."""
        row = self.log.rows().orderBy(F.desc("version")).first()
        return row and (row["version"], row["folder"])

    def switch(self, folder: str) -> int:
        """Make a complete folder the version in force; returns its number."""
        version = (self.current() or (0, ""))[0] + 1
        self.log.add([(version, folder, datetime.now(UTC))])
        return version

    def replace(self, rows: DataFrame) -> int:
        """Replace the whole table by ``rows``."""
        folder = self.new_folder()
        rows.write.parquet(folder)
        return self.switch(folder)

    def read(self) -> DataFrame | None:
        """The table's rows, or None before its first version."""
        found = self.current()
        return found and self.spark.read.parquet(found[1])
