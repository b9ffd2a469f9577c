"""Named queries over a data folder, each a function of ``(spark, data_dir)``.

A data folder contains the input tables as ``NAME.parquet``. Queries that run a job allocate a new
output folder for it under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, a
``*_SQL`` constant in the same module holds the DuckDB equivalent, and the tests compare the two.
"""
