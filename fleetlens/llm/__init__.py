"""Preparation of text, page and vector tables as training data.

Every operator takes DataFrames and column names, reads whole texts and keeps
unbounded groups out of single tasks.  ``fleetlens.llm.jobs`` holds the
operators as jobs of the form ``job(spark, tables_folder) -> DataFrame``.
"""
