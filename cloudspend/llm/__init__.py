"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and runs over whole tables:
duplicate removal, filters, mixing, tokenising, nearest neighbours and scoring.
``queries`` holds the runnable jobs over a folder of Parquet tables.
"""
