"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operation: a general function on DataFrames and a job of
(spark, folder) that runs it over the tables of a corpus folder.
"""
