"""Named queries: functions of `(spark, data_dir)`, where `data_dir` contains the lender's tables.

Queries that run a job write its output to a new scratch directory and return the persisted result.
Queries expressible in SQL have a DuckDB equivalent, `<QUERY>_SQL`, in the same module, and the tests
compare the two results.
"""
