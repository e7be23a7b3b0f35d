"""Helpers for comparing job results with expected rows and reference SQL."""

import json
import math
from pathlib import Path

import duckdb

from lanewise.jobs import sql_statements


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_report_rows(report_dir, name):
    return [
        json.loads(line)
        for line in (Path(report_dir) / f"{name}.json").read_text().splitlines()
    ]


def run_duckdb_sql(data_dir, statement):
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table().to_pylist()


def reference_sql_rows(data_dir, job_name):
    """Return a job's expected rows by running its reference SQL."""
    return run_duckdb_sql(data_dir, sql_statements()[job_name])


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal, ignoring order. Floats may differ by a relative ``tolerance``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        within_tolerance = {
            name: value
            for name, value in expected_row.items()
            if isinstance(value, float)
            and actual_row.get(name) is not None
            and math.isclose(actual_row[name], value, rel_tol=tolerance, abs_tol=1e-12)
        }
        assert actual_row | within_tolerance == expected_row


def _sort_key(row):
    values = [value for _, value in sorted(row.items())]
    exact_values = [
        repr(value) for value in values if isinstance(value, int | str | None)
    ]
    timestamps = [value.timestamp() for value in values if hasattr(value, "timestamp")]
    dates = [value.toordinal() for value in values if type(value).__name__ == "date"]
    return (
        exact_values,
        timestamps,
        dates,
        [value for value in values if isinstance(value, float)],
    )
