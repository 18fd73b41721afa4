"""One spelling for every provider, service, project, team and environment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.money import exact_sum, money
from cloudspend.schema import ALLOWED_ENVIRONMENTS

NAMES = ["provider", "service", "project", "team", "environment"]


def name_key(spelling: Column) -> Column:
    """What all spellings of a name share: no outer white space, no letter case, one hyphen between words."""
    inner = F.regexp_replace(spelling, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(inner, r"(?U)[\s_-]+", "-"))


def variant_spellings(lines: DataFrame) -> DataFrame:
    """(column_name, spelling, canonical_spelling, line_count, total_cost) of every spelling to be replaced.

    The canonical spelling is the one on most lines (ties: the first by code
    point); an accepted environment is always written as accepted. Lines are
    first summed per combination of names, of which there are few.
    """
    combined = lines.groupBy(*NAMES).agg(F.count(F.lit(1)).alias("lines"), exact_sum("total_cost").alias("cost"))
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in NAMES])
    spellings = combined.select(F.inline(each), "lines", "cost").where("spelling is not null").groupBy("column_name", "spelling").agg(
        F.sum("lines").alias("line_count"), F.sum("cost").alias("cost")
    )
    keyed = spellings.withColumn("key", name_key(F.col("spelling")))
    most = Window.partitionBy("column_name", "key").orderBy(F.desc("line_count"), "spelling")
    accepted = (F.col("column_name") == "environment") & F.col("key").isin(ALLOWED_ENVIRONMENTS)
    canonical = F.when(accepted, F.col("key")).otherwise(F.first("spelling").over(most))
    return keyed.select(
        "column_name", "spelling", canonical.alias("canonical_spelling"), "line_count", F.coalesce(money("cost"), F.lit(0.0)).alias("total_cost")
    ).where("spelling <> canonical_spelling")


def conform(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """``lines`` with every spelling in ``variants`` made canonical and all else unchanged."""
    found = lines
    for c in NAMES:
        own = variants.where(F.col("column_name") == c).select(F.col("spelling").alias(c), F.col("canonical_spelling").alias(f"_{c}"))
        found = found.join(own, c, "left").withColumn(c, F.coalesce(f"_{c}", c)).drop(f"_{c}")
    return found.select(*lines.columns)
