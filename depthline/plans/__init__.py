"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables read their output back and return it. Unless given a `target`, they write to a new
directory under `spark.checkpoint.dir`; the jobs in `depthline.jobs` and `depthline.streaming` always take a target.
Each module has a companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as a reference.
"""
