"""Predefined queries over a directory of Parquet tables, each a function of (spark, data_dir).

Queries that persist data write it to the run's scratch directory; use `tasteweave.plans` and
`tasteweave.streaming` to choose the paths. Each module has a `_sql` counterpart with equivalent
DuckDB SQL, which the tests use as the reference implementation.
"""
