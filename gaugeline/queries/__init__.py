"""Named queries over a folder of stored fleet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job run it on
the stored table, write to a new folder in the cluster's shared storage, and return the output.
The ``*_SQL`` constant next to a query is its DuckDB equivalent; the tests compare their results.
"""
