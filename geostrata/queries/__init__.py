"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet; see :class:`geostrata.queries.inputs.Inputs`.
Queries that write tables use a new scratch lake in the session's shared directory. To persist the
output, call the jobs in :mod:`geostrata.plans` and :mod:`geostrata.streaming` with your own lake.
"""
