"""The analyses and checks.

Every analysis is a function from DataFrames to a DataFrame.  Where a
result can be stated in SQL, the module keeps a DuckDB query over the same
tables (registered as views under their table names) beside the function;
the tests compare the two.
"""
