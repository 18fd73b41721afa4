"""Cloud billing analytics on Spark.

Loads and validates multi-cloud billing line items, builds daily, service and
project spend tables, tracks budgets, scores cost anomalies against a trailing
baseline and computes the report and dashboard tables, all as DataFrame
operators made of Spark's built-in functions.

Packages:

* ``functions``  column-level helpers: exact money arithmetic, date parsing,
  display formats and filter predicates.
* ``sources``    readers and writers: parquet tables, landing CSV text, CSV files.
* ``operators``  DataFrame -> DataFrame building blocks (models, marts, checks,
  report and dashboard panels, delivery analysis, estimators).
* ``plans``      runnable jobs that take ``(spark, data_dir)``, wire the
  operators to the stored tables and write their outputs.
* ``streaming``  Structured Streaming versions of the load and scoring jobs.
"""

__version__ = "0.1.0"
