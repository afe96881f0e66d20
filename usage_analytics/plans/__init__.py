"""Runnable jobs: each reads the raw tables of a data folder and returns its result.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.
"""
