"""Predefined jobs and reports over a data directory, each a function of (`spark`, `data_dir`).

The directory contains the Parquet tables named in `tillroll.sources.tables` and is treated as read-only.
Jobs that write use a new scratch directory, copy any input they need to modify, and return the
results read back from there.

Each module has a companion `*_sql` module with equivalent DuckDB SQL, which the tests compare against.
"""
