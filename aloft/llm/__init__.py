"""Preparing text corpora for training language models: filtering, deduplication,
decontamination, tokenisation and formatting, each as a Spark job over whole tables.

Every operator takes DataFrames and column names and returns a DataFrame; beside each stands the
job that applies it to its table in a folder of ``<name>.parquet`` tables.
"""
