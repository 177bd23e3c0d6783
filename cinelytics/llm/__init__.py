"""Preparing text corpora for language-model training: archives, filters, de-duplication, tokens.

Every operator takes DataFrames of whole texts and returns DataFrames; the
``(spark, data_dir)`` entry points are in :mod:`cinelytics.llm.jobs`.
"""
