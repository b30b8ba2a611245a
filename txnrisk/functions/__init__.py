"""Column expressions. All use built-in Spark SQL functions, so they work on both batch and streaming DataFrames."""
