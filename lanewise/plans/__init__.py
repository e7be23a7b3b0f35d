"""Batch jobs: each reads tables from ``data_dir``, runs an analysis and returns its result.

Jobs that write output take ``output_dir`` and write each result to a named subdirectory. If it is
omitted, they write to a new directory under ``spark.checkpoint.dir``.

``sql/`` contains a reference DuckDB query for each job that can be expressed in SQL. The tests
compare each job's output against its reference query.
"""
