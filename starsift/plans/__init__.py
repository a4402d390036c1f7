"""Named queries. Each takes a SparkSession and the input directory and returns a DataFrame.

A query that wraps a job runs it in a scratch directory and returns its published output. Each
module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL that the tests compare against.
"""
