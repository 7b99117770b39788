"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds one Parquet file per table (``purchases.parquet``,
``customers.parquet``, ...). Jobs read the tables they need with their declared
schemas and call the DataFrame operators of :mod:`promosight.operators`.
"""
