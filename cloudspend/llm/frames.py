"""What the corpus operators share: written intermediate tables and stable folds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.plans.context import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the cluster's checkpoint folder and read back.

    The copy cuts the lineage and is visible to every executor, so a lost
    executor costs only its running tasks.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(row_id: Column, folds: int = 5) -> Column:
    """Stable fold of a row, from 0 to ``folds`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(row_id.cast("string"), F.lit("")).cast("binary")) % folds


def blocks_of(rows: int, size: int) -> int:
    """Number of blocks of about ``size`` rows that hold ``rows`` rows; at least one."""
    return max(1, math.ceil(rows / size))
