"""Predefined queries over a data directory, each a function `(spark, data_dir) -> DataFrame`.

Queries that run a job write under `spark.checkpoint.dir` and return the output read from there.
Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL as an independent check.
"""
