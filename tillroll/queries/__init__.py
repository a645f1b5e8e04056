"""All jobs and reports with default settings, exposed as functions of `(spark, data_dir)`.

`data_dir` contains the tables listed in `sources.schemas.TABLES`. Jobs write to a new directory
under `spark.checkpoint.dir` and return the output read back from it.

Each query with an exact result has a reference implementation in DuckDB SQL over the same tables.
The SQL favors clarity over scalability, and the tests compare each query's output against it.
"""
