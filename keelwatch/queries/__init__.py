"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains one ``<name>.parquet`` per table. Queries that write state, exports or models
also take a ``work_dir``, which should be a new directory. It defaults to a new directory under
``spark.checkpoint.dir``.
"""
