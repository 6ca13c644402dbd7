"""DuckDB statements that state what some jobs return, over the input
tables registered as views under their own names. The test suite compares
each job with its statement."""
