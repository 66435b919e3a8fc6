"""Operators that prepare text for training language models.

Each module holds one operator: a general function on DataFrames, and a job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
