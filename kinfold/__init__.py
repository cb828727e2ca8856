"""Kinfold: master data management on Spark.

Cleanses staged records, finds duplicates, merges them into golden records and re-keys transactions.
"""
