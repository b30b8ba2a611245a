"""Named queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Queries run the library's jobs and operators on the tables in `sources.data_folder` and write any output to a
scratch directory. For deterministic queries, the `<NAME>_SQL` constant next to the query is an independent
reference implementation in DuckDB SQL, and the tests compare the two results.
"""
