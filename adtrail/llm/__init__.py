"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames, and a job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole stored table.
"""
