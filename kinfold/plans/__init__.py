"""Batch jobs. `cycle` runs the pipeline steps against stored tables; the other modules define the built-in jobs.

A job takes a SparkSession and a folder of input tables and returns a DataFrame.
"""
