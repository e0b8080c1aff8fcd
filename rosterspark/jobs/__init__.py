"""Batch jobs that keep tables in a store up to date.

Each job provides a step function that takes DataFrames and a ``Store``, and an entry point
``(spark, data_dir, output=None)`` that runs it over a folder of input tables and returns a summary
read back from the store. If ``output`` is omitted, the store uses a temporary directory.
"""
