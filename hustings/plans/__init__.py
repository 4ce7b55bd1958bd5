"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse or a directory of ``<name>.parquet`` input tables; it is never modified.
A query that runs a job does so in a new warehouse under ``spark.checkpoint.dir`` and returns the
job's stored output. Queries that depend on the reporting date or a threshold also take ``rules``.
Where a query has a SQL equivalent, it is in ``sql/`` under the query's name.
"""
