"""Built-in jobs that run on a data directory (see ``labelwright.sources.tables``).

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept an
output directory, which defaults to a new one under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide brute-force DuckDB reference queries that the tests compare deterministic results against.
"""
