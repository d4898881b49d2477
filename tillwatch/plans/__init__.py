"""Built-in queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write tables also take `warehouse`, the output directory, which defaults to a new
directory under `spark.checkpoint.dir`. Each query module has a companion `<module>_sql.py` with an
independent DuckDB SQL reference implementation used by the tests.
"""
