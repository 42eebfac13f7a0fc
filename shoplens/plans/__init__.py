"""Runnable jobs: each reads tables from a data folder, composes operators and returns or writes a result.

A job is a function of ``(spark, data_dir)``. Jobs that write also take ``output_dir``, overwrite their datasets there
and return the written rows; the default is a new folder under the cluster's shared folder. Date-dependent jobs
also take ``as_of``. Numbers in a job's docstring refer to its parameter defaults.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries, used by the tests.
"""
