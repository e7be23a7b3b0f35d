"""Structured Streaming jobs.

Each module has a ``writer`` function, which attaches the job to any streaming DataFrame and leaves
the trigger to the caller, and a ``stream_*`` job, which processes the files currently in
``data_dir`` and returns the result so far. When rerun with the same ``output_dir``, a job resumes
from its checkpoint without losing or duplicating data.

``sql/`` has an equivalent DuckDB query for each final result that can be expressed in SQL.
"""
