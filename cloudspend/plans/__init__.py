"""Runnable jobs.

Every job takes ``(spark, data_dir)``: ``data_dir`` is the folder holding the
billing tables as parquet (``billing_lines.parquet`` and so on). Jobs that
write tables put them in a fresh folder under the session's checkpoint
directory (``spark.checkpoint.dir``), which on a cluster is shared storage.
"""
