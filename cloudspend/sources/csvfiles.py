"""Billing lines as headered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.schema import BILLING_COLUMNS, NUMERIC_COLUMNS
from cloudspend.sources.landing import as_flag, as_number, missing_to_null

# RFC 4180 quoting: quote fields holding the delimiter, quotes or line breaks
# and double the quotes inside; keep spaces exactly.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Lines of a CSV file, at most. A file whose fields may span lines is read by one task.
LINES_PER_FILE = 250_000


def write_billing_csv(lines: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Write the 16 billing columns as a headered CSV dataset at ``path``, replacing it.

    Each part file carries the header line; NULL is an empty field and the tag
    flag is written as True or False. More lines than ``lines_per_file`` go to
    further files.
    """
    cols = [
        F.when(F.col(c), "True").when(~F.col(c), "False").alias(c) if c == "is_tagged" else F.col(c)
        for c in BILLING_COLUMNS
    ]
    lines.select(*cols).write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=lines_per_file).csv(path)


def read_billing_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headered billing CSV files, binding columns by header name, as billing types.

    Empty fields, null tokens and numbers that don't parse become NULL; fields may
    span lines when quoted. All files of a folder must have the same header; the
    read stops at a file whose columns differ or stand in another order.
    """
    raw = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "false").csv(path)
    text = raw.select(*[missing_to_null(F.col(c)).alias(c) for c in BILLING_COLUMNS])
    return text.select(
        *[
            as_number(F.col(c)).alias(c)
            if c in NUMERIC_COLUMNS
            else as_flag(F.col(c)).alias(c)
            if c == "is_tagged"
            else F.col(c)
            for c in BILLING_COLUMNS
        ]
    )
