"""Predefined queries. Each takes a SparkSession and the directory of exported tables, and returns a DataFrame.

Queries that also write output take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
