"""Column expressions for arrays."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    when,
)


def array_literal(values: Sequence, sql_type: str) -> Column:
    """Build a numeric array, possibly nested, from a single literal instead of one per element."""
    return from_json(lit(json.dumps(values)), sql_type)


def explode_rows(names: Sequence[str], *rows: Sequence[Column | str | int]) -> Column:
    """Generate the given ``rows`` with columns ``names``. String values are column references."""

    def to_struct(row: Sequence[Column | str | int]) -> Column:
        values = [col(value) if isinstance(value, str) else lit(value) for value in row]
        return struct(
            *[value.alias(name) for name, value in zip(names, values, strict=True)]
        )

    return inline(array(*map(to_struct, rows)))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the ``conditions`` that are true."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def array_sum(values: Column) -> Column:
    """Sum the non-null integers in an array; return null if there are none."""
    initial = lit(None).cast("long")
    return aggregate(values, initial, lambda acc, x: coalesce(acc + x, acc, x))


def join_ids(ids: Column) -> Column:
    """Join the non-null ids with commas; return an empty string if there are none."""
    return array_join(ids.cast("array<string>"), ",")


def slice_after(array_col: str, index_col: str) -> Column:
    """Return the elements of ``array_col`` after the zero-based index in ``index_col``."""
    return F.slice(array_col, col(index_col) + 2, array_size(array_col))


def is_first_occurrence(array_col: str, value_col: str, index_col: str) -> Column:
    """Check whether ``value_col`` first occurs in ``array_col`` at the zero-based ``index_col``."""
    return array_position(array_col, col(value_col)) == col(index_col) + 1


def has_duplicates(values: Column) -> Column:
    """Check whether any non-null value occurs more than once."""
    non_null = array_compact(values)
    return array_size(array_distinct(non_null)) < array_size(non_null)
